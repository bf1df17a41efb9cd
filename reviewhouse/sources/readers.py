"""Scans of raw inputs.

* JSON lines: one record per line.  Without a declared schema the schema is inferred
  (one extra pass over the input); a malformed line reads as a row of NULLs and never
  fails the read.
* CSV: every column is text.  With ``header=True`` the first line names the columns;
  without it the columns are ``_c0``, ``_c1``, ...  Spark's defaults apply: backslash
  escape, one record per line, short rows padded with NULL, long rows cut.
* Parquet: exports that were already parsed; the schema travels with the files.

Pass a declared schema wherever one is known: it skips inference and makes the column
list independent of what the data happens to contain.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORMATS = ("json", "csv", "parquet")


@dataclass(frozen=True)
class Source:
    """Where and how to read one input."""

    path: str
    format: str = "json"
    header: bool = False
    schema: StructType | str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(f"unknown source format {self.format!r}; expected one of {FORMATS}")


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options: str
) -> DataFrame:
    """Read JSON lines, inferring the schema unless one is given."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = False,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV with every column as text; ``header`` chooses named or positional columns."""
    reader = spark.read.options(**options).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a :class:`Source`."""
    if source.format == "json":
        return read_json(spark, source.path, source.schema, **source.options)
    if source.format == "csv":
        return read_csv(spark, source.path, source.header, source.schema, **source.options)
    reader = spark.read.options(**source.options)
    if source.schema is not None:
        reader = reader.schema(source.schema)
    return reader.parquet(source.path)
