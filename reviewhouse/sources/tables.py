"""The nine raw inputs of the review warehouse and how to find them in a folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewhouse.sources.readers import Source, read_source

# Raw input name -> (raw export format, has header line).
RAW_TABLES = {
    "members": ("json", False),
    "venues": ("csv", True),
    "tips": ("json", False),
    "checkins": ("json", False),
    "checkin_log": ("json", False),
    "reviews": ("json", False),
    "review_words": ("csv", False),
    "review_lines": ("csv", False),
    "review_scores": ("csv", True),
}

# Columns of the JSON-lines exports.
JSON_SCHEMAS = {
    "members": "user_id string, name string, average_stars double, review_count bigint, member_since string, "
    "fans bigint, elite string, friends string",
    "tips": "business_id string, user_id string, text string, date string, likes bigint, compliment_count bigint",
    "checkins": "business_id string, week bigint, day string, checkins bigint",
    "checkin_log": "business_id string, date string",
    "reviews": "review_id string, user_id string, business_id string, stars bigint, useful bigint, funny bigint, "
    "cool bigint, text string, date string",
}


@dataclass(frozen=True)
class TableSet:
    """A folder holding the raw inputs.

    With ``layout="parquet"`` each input is ``<root>/<name>.parquet`` (exports already
    parsed, as the loads receive them).  With ``layout="raw"`` each input is the raw
    export ``<root>/<name>.json`` or ``<root>/<name>.csv`` in the format listed in
    :data:`RAW_TABLES`, JSON with the columns of :data:`JSON_SCHEMAS`: nothing is inferred,
    and a malformed line is a row of NULLs.  ``schemas`` declares other schemas.
    """

    root: str
    layout: str = "parquet"
    schemas: Mapping[str, StructType | str] = field(default_factory=dict)

    def source(self, name: str) -> Source:
        fmt, header = RAW_TABLES[name]
        base = self.root.rstrip("/")
        schema = self.schemas.get(name)
        if self.layout == "parquet":
            return Source(f"{base}/{name}.parquet", "parquet", schema=schema)
        if self.layout == "raw":
            return Source(f"{base}/{name}.{fmt}", fmt, header=header, schema=schema or JSON_SCHEMAS.get(name))
        raise ValueError(f"unknown layout {self.layout!r}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_source(spark, self.source(name))


def tables(root: str | TableSet) -> TableSet:
    """Accept a folder path or a ready :class:`TableSet`."""
    return root if isinstance(root, TableSet) else TableSet(root)
