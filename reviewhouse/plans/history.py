"""Every version of the member profiles over successive full exports.

The history is stored in two parts, each with one folder per export date:

* ``current/export=<date>``: the versions that are valid after that export;
* ``ended/export=<date>``: the versions that it ended.

An export is compared only with the versions valid before it, so the work does not grow with the age of
the history, and nothing written earlier is changed.  The current versions are written last: until they
are complete, readers see the history as before, and applying the export again replaces what a stopped
run left.  ``current`` folders before the last two are not read again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.session import child_names, path_exists
from reviewhouse.sinks.intermediate import release, stored

_VERSION = "user_id string, user_name string, review_count bigint, valid_from date, valid_to date"
_VALUES = ("user_name", "review_count")


def _applied(spark: SparkSession, path: str) -> list[str]:
    """Dates of the exports that the history holds, oldest first."""
    if not path_exists(spark, f"{path}/current"):
        return []
    dates = [name.removeprefix("export=") for name in child_names(spark, f"{path}/current") if name.startswith("export=")]
    return sorted(d for d in dates if path_exists(spark, f"{path}/current/export={d}/_SUCCESS"))


def _versions(spark: SparkSession, *folders: str) -> DataFrame:
    return spark.read.schema(_VERSION).parquet(*folders) if folders else spark.createDataFrame([], _VERSION)


def apply_export(members: DataFrame, path: str, date: datetime.date) -> None:
    """Bring the history at ``path`` up to the full export ``members`` of ``date``.

    ``members`` has distinct, non-NULL ``user_id`` values, ``user_name`` and ``review_count``; two NULLs are the
    same value.  Members that it lacks have no valid version until they return.  The latest export can be
    applied again; an older one raises ``ValueError``.
    """
    spark, today = members.sparkSession, date.isoformat()
    applied = _applied(spark, path)
    if applied and today < applied[-1]:
        raise ValueError(f"the history already holds the export of {applied[-1]}, later than {today}")
    before = [d for d in applied if d < today][-1:]
    valid = _versions(spark, *(f"{path}/current/export={d}" for d in before))
    valid = valid.select("user_id", F.struct(*_VALUES, "valid_from").alias("old"))
    both = valid.join(members.select("user_id", F.struct(*_VALUES).alias("new")), "user_id", "full")
    same = F.col("old").isNotNull() & F.col("new").isNotNull()
    for name in _VALUES:
        same &= F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    compared = stored(both.withColumn("same", same), "member-versions")
    export = F.lit(today).cast("date")
    ended = compared.where(F.col("old").isNotNull() & ~F.col("same")).select("user_id", "old.*", export.alias("valid_to"))
    since = F.when(F.col("same"), F.col("old.valid_from")).otherwise(export).alias("valid_from")
    current = compared.where(F.col("new").isNotNull()).select("user_id", "new.*", since, F.lit(None).cast("date").alias("valid_to"))
    ended.write.mode("overwrite").parquet(f"{path}/ended/export={today}")
    current.write.mode("overwrite").parquet(f"{path}/current/export={today}")
    release(compared)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions with the dates between which each was valid; ``valid_to`` is NULL while it still is."""
    applied = _applied(spark, path)
    ended = _versions(spark, *(f"{path}/ended/export={d}" for d in applied))
    return ended.unionByName(_versions(spark, *(f"{path}/current/export={d}" for d in applied[-1:])))
