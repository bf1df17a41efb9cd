"""Renames, projections and drops."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns in one projection, keeping their positions.

    A name absent from ``df`` is skipped, as Spark's ``withColumnRenamed`` does.  The
    pairs apply at once (swapping two names works); a rename that would leave two
    columns with one name is rejected.
    """
    out = [renames.get(c, c) for c in df.columns]
    if len(set(out)) != len(out):
        raise ValueError(f"renaming {dict(renames)} would duplicate a column name in {out}")
    if out == df.columns:
        return df
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, out, strict=True)])


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in that order; a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the input {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Remove columns and keep the rest; a missing name is ignored."""
    return df.drop(*columns)
