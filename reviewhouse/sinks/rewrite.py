"""Replace the rows of a stored table so that a stop at any point loses none.

The new rows are first written whole to a copy beside the table, ``<table>.rewrite``.  Only then
is the table overwritten from that copy, and last the copy is removed.  A complete copy that is
found later means that a rewrite was stopped while overwriting; :func:`finish_rewrite` then puts its
rows into the table.  A copy that is not complete belongs to a table that is still untouched.

One job writes to a table at a time.  After a stop, run the rewrite again before anything else
writes to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewhouse.session import path_exists, remove_own_dir

#: Spark writes this file last.
_COMPLETE = "_SUCCESS"


def copy_path(path: str) -> str:
    return f"{path.rstrip('/')}.rewrite"


def finish_rewrite(spark: SparkSession, path: str) -> bool:
    """Complete a rewrite that was stopped while overwriting the table; True if there was one.

    Its copy stays until the next :func:`rewrite` of the table, which must follow.
    """
    copy = copy_path(path)
    if not path_exists(spark, f"{copy}/{_COMPLETE}"):
        return False
    spark.read.parquet(copy).write.mode("overwrite").parquet(path)
    return True


def rewrite(rows: DataFrame, path: str) -> int:
    """Replace the table at ``path`` by ``rows``, which may be read from it; return their number."""
    spark, copy = rows.sparkSession, copy_path(path)
    written = Observation()
    rows.observe(written, F.count("*").alias("rows")).write.mode("overwrite").parquet(copy)
    spark.read.parquet(copy).write.mode("overwrite").parquet(path)
    remove_own_dir(spark, copy)
    return written.get["rows"]
