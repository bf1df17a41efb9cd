"""Upkeep of the stored warehouse tables: erasing members and compacting small files.

Both work on Parquet destinations and replace a table only through :mod:`reviewhouse.sinks.rewrite`,
so they can be stopped at any point and run again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.plans.loads import LOAD_ORDER
from reviewhouse.session import child_names, stored_bytes
from reviewhouse.settings import PARQUET, Destination
from reviewhouse.sinks.intermediate import stored
from reviewhouse.sinks.rewrite import finish_rewrite, rewrite
from reviewhouse.sources.tables import TableSet, tables

#: Tables with rows of a member, and with rows of a member's reviews.
BY_MEMBER = ("users", "tips", "reviews")
BY_REVIEW = ("review_words", "review_sentiment")
#: Most ids that are sent to every task.
FEW = 100_000
#: Bytes of a data file after compaction.
FILE_BYTES = 512 << 20


def _location(dest: Destination, table: str) -> str:
    if dest.type != PARQUET:
        raise ValueError(f"stored tables can be rewritten in Parquet destinations only, not in {dest.type!r}")
    return dest.table_location(table)


def _held(ids: DataFrame, label: str) -> DataFrame:
    """Ids that joins hold in memory, so that the rows matched with them are not sorted.

    A few are sent to every task, which leaves the rows where they are.
    """
    ids = stored(ids, label)
    return ids.hint("broadcast" if ids.count() <= FEW else "shuffle_hash")


def rows_by_id(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows of a table, ``n``, for each of some ids.

    They are counted before they are matched, so that counts are moved and not the rows themselves.
    """
    return table.groupBy(key).agg(F.count("*").alias("n")).join(ids, key, "left_semi")


def forget_members(spark: SparkSession, root: str | TableSet, dest: Destination, requests: DataFrame) -> DataFrame:
    """Erase the members in ``requests`` (column user_id) from the tables stored at ``dest``.

    Users, tips and reviews lose the members' rows.  Words and sentiment lose the rows of every
    review that the raw reviews under ``root`` give to one of them, loaded or not.  NULL ids match
    nothing.  Tables without such rows are not written.  Returns one row per table with
    ``rows_deleted`` and ``rows_kept``.
    """
    members = _held(requests.where(F.col("user_id").isNotNull()).select("user_id").distinct(), "forgotten-members")
    written = tables(root).read(spark, "reviews").select("review_id", "user_id").where(F.col("review_id").isNotNull())
    reviews = _held(written.join(members, "user_id", "left_semi").select("review_id").distinct(), "forgotten-reviews")
    report = []
    for name in LOAD_ORDER:
        path = _location(dest, name)
        stopped = finish_rewrite(spark, path)
        table = kept = spark.read.parquet(path)
        deleted = 0
        if name in BY_MEMBER + BY_REVIEW:
            key, gone = ("user_id", members) if name in BY_MEMBER else ("review_id", reviews)
            deleted = rows_by_id(table, key, gone).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
            kept = table.join(gone, key, "left_anti").select(*table.columns)
        # Rows that are written are counted on the way, without another scan.
        left = rewrite(kept, path) if deleted or stopped else table.count()
        report.append((name, deleted, left))
    return spark.createDataFrame(report, "table_name string, rows_deleted bigint, rows_kept bigint")


def data_files(spark: SparkSession, path: str) -> int:
    """The number of data files of a stored table."""
    return sum(name.startswith("part-") for name in child_names(spark, path))


def compact_table(spark: SparkSession, dest: Destination, table: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite a stored table into as few files of about ``file_bytes`` as it needs; return it read back.

    Rows and width tags stay as they are.  Files are joined without a shuffle.  A table that has no
    more files than it needs is left alone.
    """
    path = _location(dest, table)
    stopped = finish_rewrite(spark, path)
    needed = max(1, math.ceil(stored_bytes(spark, path) / file_bytes))
    if stopped or data_files(spark, path) > needed:
        rewrite(spark.read.parquet(path).coalesce(needed), path)
    return spark.read.parquet(path)


def compact_review_table(spark: SparkSession, dest: Destination) -> DataFrame:
    """Rewrite the review table that many appended batches have scattered over small files."""
    return compact_table(spark, dest, "reviews")
