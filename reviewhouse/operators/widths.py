"""Column width tags.

A width tag is ``maxlength`` metadata on a string column.  It changes no value and
filters nothing; sinks read it to size the destination column (a JDBC table declares
``VARCHAR(n)``).  Tagging merges with any metadata the column already carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_LENGTH_KEY = "maxlength"


def tag_width(df: DataFrame, column: str, width: int) -> DataFrame:
    """Tag ``column`` as at most ``width`` characters wide."""
    if width <= 0:
        raise ValueError("width must be positive")
    existing = dict(df.schema[column].metadata)
    existing[MAX_LENGTH_KEY] = int(width)
    return df.withMetadata(column, existing)


def column_width(df: DataFrame, column: str) -> int | None:
    """The tagged width of ``column``, or None."""
    value = df.schema[column].metadata.get(MAX_LENGTH_KEY)
    return int(value) if value is not None else None
