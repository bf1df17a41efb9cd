"""Gzip CSV staging folders for bulk loaders.

The CSV settings are chosen so that reading a staged folder back with
:func:`read_staged_csv` returns exactly the staged rows:

* NULL is written as an empty, unquoted field and the empty string as ``""``, so the
  two stay distinct without any marker text in the file;
* quotes are doubled, a value holding a delimiter, quote or line break is quoted,
  white space is never trimmed, and the reader lets a quoted record span lines.

On reading, an unquoted empty field is mapped to a sentinel that is then read as NULL;
the sentinel never appears in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_READ_NULL_SENTINEL = "\u0000null\u0000"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}
_WRITE = {**_COMMON, "nullValue": "", "emptyValue": '""'}
_READ = {**_COMMON, "nullValue": _READ_NULL_SENTINEL, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def stage_csv_gzip(
    df: DataFrame,
    folder: str,
    parts: int | None = None,
    max_rows_per_file: int = 1_000_000,
) -> str:
    """Write ``df`` to ``folder`` as gzip-compressed CSV parts, replacing the folder.

    Every task writes its own parts, so the folder holds many files that a bulk loader
    copies in parallel (gzip files cannot be split, so many parts also keep reading
    parallel).  ``parts`` rebalances rows across that many tasks first (one round-robin
    shuffle); ``max_rows_per_file`` bounds each file.
    """
    out = df.repartition(parts) if parts else df
    (
        out.write.mode("overwrite")
        .options(**_WRITE)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max_rows_per_file)
        .csv(folder)
    )
    return folder


def read_staged_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a staged folder back with the settings it was written with."""
    return spark.read.options(**_READ).schema(schema).csv(folder)
