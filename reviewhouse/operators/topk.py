"""Top-k rows per group.

``row_number() <= k`` over a window lets Spark insert a per-partition group limit
before the shuffle (window group-limit optimisation), so a hot group sends at most
``k`` rows per input partition to its final task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_column: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``; ``rank_column`` is 1-based, no gaps."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w)).where(F.col(rank_column) <= k)
