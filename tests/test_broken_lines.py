"""Audits and cleaning of raw JSON-lines files that hold a malformed line."""

from __future__ import annotations

import os

from reviewhouse.plans import audits, prep
from reviewhouse.sources import RAW_TABLES, TableSet


def test_malformed_lines_are_counted_and_cleaned(spark, sf001, scratch):
    parquet, raw = TableSet(sf001), TableSet(os.path.join(scratch, "raw"), layout="raw")
    for name, (fmt, header) in RAW_TABLES.items():
        path = raw.source(name).path
        parquet.read(spark, name).write.option("header", header).format(fmt).save(path)
        if fmt == "json":
            with open(os.path.join(path, "part-broken.json"), "w") as f:
                f.write('{"business_id": "cut o\n')  # a line broken on purpose for this test

    def by_table(job, tables):
        return {r.table_name: r for r in job(spark, tables).collect()}

    good, broken = (by_table(audits.malformed_record_audit, t) for t in (parquet, raw))
    assert {n: r.null_rows + 1 for n, r in good.items()} == {n: r.null_rows for n, r in broken.items()}
    good, broken = (by_table(audits.duplicate_row_audit, t) for t in (parquet, raw))
    for name in ("members", "tips", "checkins", "checkin_log", "reviews"):
        assert broken[name].row_count == good[name].row_count + 1
        assert broken[name].first_column_distinct == good[name].first_column_distinct
    clean = [prep.clean_reviews(spark, t) for t in (parquet, raw)]
    assert clean[0].exceptAll(clean[1]).count() == clean[1].exceptAll(clean[0]).count() == 0
