"""Upsert of batches into a table keyed by id, without rewriting rows that are there.

The table is a Parquet folder with one sub-folder ``version=<n>`` per merge.  A merge only
adds its own folder.  Readers leave out rows whose key a later version brings again, by an
anti-join on the keys of the later versions.  A merge that stops halfway adds no rows, and
running it again completes it.  :func:`compact_keyed_table` writes the current rows to a new
table, which is due when so many versions have gathered that reading slows down.

Rows with a NULL key have nothing to be replaced by.  They are left out only where a later
version has the same batch name and the same NULL-key rows: the same batch, merged again.
One merge runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions.rows import row_hashes
from reviewhouse.session import child_names

VERSION = "version"
BATCH = "_batch"


def _write_version(df: DataFrame, path: str, batch: str | None, version: int) -> None:
    named = df.withColumn(BATCH, F.lit(batch).cast("string"))
    named.write.mode("errorifexists").parquet(f"{path}/{VERSION}={version}")


def write_keyed_table(df: DataFrame, path: str, batch: str | None = None) -> None:
    """Create a keyed table at ``path``, which must not hold one yet."""
    _write_version(df, path, batch, 0)


def merge_batch(spark: SparkSession, path: str, batch_df: DataFrame, batch: str) -> None:
    """Upsert ``batch_df``: its keys replace all earlier rows of these keys.

    Batch rows are kept as they are, repeats and NULL keys included.
    """
    versions = [int(name.split("=")[1]) for name in child_names(spark, path) if name.startswith(f"{VERSION}=")]
    _write_version(batch_df, path, batch, max(versions) + 1)


def read_keyed_table(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The table's current rows, without the bookkeeping columns."""
    table = spark.read.parquet(path)
    later = table.where((F.col(VERSION) > 0) & F.col(key).isNotNull())
    latest = later.groupBy(F.col(key).alias("__key")).agg(F.max(VERSION).alias("__latest"))
    keyed = table.where(F.col(key).isNotNull())
    keyed = keyed.join(latest, (F.col(key) == F.col("__key")) & (F.col(VERSION) < F.col("__latest")), "left_anti")

    unkeyed = table.where(F.col(key).isNull())
    sums = [F.sum(h.cast("decimal(38,0)")).alias(f"__sum{i}") for i, h in enumerate(row_hashes(table.drop(VERSION)))]
    merged = unkeyed.groupBy(VERSION, BATCH).agg(F.count("*").alias("__rows"), *sums)
    current = merged.groupBy(BATCH, "__rows", "__sum0", "__sum1").agg(F.max(VERSION).alias(VERSION))
    unkeyed = unkeyed.join(current.select(VERSION), VERSION, "left_semi").select(*table.columns)
    return keyed.unionByName(unkeyed).drop(VERSION, BATCH)


def compact_keyed_table(spark: SparkSession, path: str, key: str, target: str) -> None:
    """Write the current rows of the table at ``path`` as a new keyed table at ``target``."""
    write_keyed_table(read_keyed_table(spark, path, key), target)
