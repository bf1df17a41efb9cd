"""Hashes that stand for a whole row, so that comparing rows moves no long text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hashes(df: DataFrame) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row; NULL counts as a value of its own."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    values = [*columns, *(c.isNull() for c in columns)]
    return F.xxhash64(F.lit(1), *values), F.xxhash64(F.lit(2), *values)
