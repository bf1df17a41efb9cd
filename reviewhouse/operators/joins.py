"""Equi-joins on one shared column.

No strategy hint is given: Catalyst broadcasts a side only when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-checks the
real size after the shuffle map stage), otherwise it shuffles both sides on the key and
sort-merges; skewed key partitions are split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def inner_join_using(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Inner join where ``left[column] == right[column]``; the column appears once.

    Values compare as they are (text ``01`` does not match ``1``); NULL keys never
    match; duplicate keys on both sides multiply rows.
    """
    return left.join(right, on=column, how="inner")
