"""A full refresh from raw JSON-lines and CSV files gives the same tables as from Parquet."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reviewhouse.plans.loads import LOAD_ORDER, load_all
from reviewhouse.settings import parquet_destination
from reviewhouse.sources import RAW_TABLES, TableSet

# CSV writer settings that keep values as they are, so the raw files hold the same text.
CSV_WRITE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _write_raw(spark, parquet: TableSet, root: str) -> None:
    for name, (fmt, header) in RAW_TABLES.items():
        df = parquet.read(spark, name)
        path = os.path.join(root, f"{name}.{fmt}")
        if fmt == "json":
            df.write.json(path)
        else:
            df.write.options(**CSV_WRITE).option("header", header).csv(path)


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_raw_refresh_matches_parquet_refresh(spark, sf001, scratch):
    parquet = TableSet(sf001)
    raw_root = os.path.join(scratch, "raw")
    _write_raw(spark, parquet, raw_root)
    schemas = {name: parquet.read(spark, name).schema for name in ("members", "tips", "reviews")}
    from_parquet = parquet_destination(os.path.join(scratch, "p"))
    from_raw = parquet_destination(os.path.join(scratch, "r"))
    load_all(spark, parquet, from_parquet)
    load_all(spark, TableSet(raw_root, layout="raw", schemas=schemas), from_raw)
    for table in LOAD_ORDER:
        p = spark.read.parquet(from_parquet.table_location(table))
        r = spark.read.parquet(from_raw.table_location(table))
        assert r.columns == p.columns, table
        if table == "businesses":
            # Default CSV reading turns empty fields into NULL, as raw CSV loads do.
            p = p.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in p.columns])
        assert _same(p, r), table
