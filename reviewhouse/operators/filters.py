"""The length rule of the text loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.text import fits_length


def max_length_filter(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Keep rows whose ``column`` has at most ``limit`` code points.

    NULL drops and the empty string stays; over-long text drops the whole row and is
    never truncated.
    """
    return df.where(fits_length(column, limit))


def split_by_length(df: DataFrame, column: str, limit: int) -> tuple[DataFrame, DataFrame]:
    """Return ``(kept, dropped)`` for the length rule; together they hold every input row."""
    ok = fits_length(column, limit)
    return df.where(ok), df.where(F.coalesce(~ok, F.lit(True)))
