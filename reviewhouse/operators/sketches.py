"""Bounded-memory summaries: frequent items, distinct counts and quantiles.

Frequent items use the Misra-Gries summary.  Each task folds its Arrow batches into at
most ``counters`` (item, count) pairs: counts of a batch are added, and whenever more
than ``counters`` items are held, the (counters+1)-th largest count is subtracted from
all and non-positive ones are dropped.  A count is then under the true count by at
most n_task / (counters + 1).  The per-task summaries are small and are summed with an
ordinary aggregation; the total undercount stays at most n / (counters + 1), and every
item whose true count exceeds n / (counters + 1) is present.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _reduce(counts: pd.Series, counters: int) -> pd.Series:
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def frequent_items(df: DataFrame, column: str, counters: int = 10_000) -> DataFrame:
    """Misra-Gries estimates ``(item, estimate)`` of the most frequent non-NULL values.

    Estimates never exceed true counts and are at most ``n / (counters + 1)`` below them.
    """
    field = df.schema[column]
    out_schema = StructType([StructField(column, field.dataType), StructField("estimate", LongType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].dropna().value_counts()
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), counters)
        yield pd.DataFrame({column: summary.index.astype(object), "estimate": summary.values.astype("int64")})

    partial = df.select(column).mapInPandas(summarize, out_schema)
    return partial.groupBy(column).agg(F.sum("estimate").alias("estimate"))


def top_frequent_items(df: DataFrame, column: str, k: int = 100, counters: int = 10_000) -> DataFrame:
    """The ``k`` items with the largest Misra-Gries estimates (ties by item)."""
    items = frequent_items(df, column, counters)
    return items.orderBy(F.col("estimate").desc(), F.col(column).asc()).limit(k)
