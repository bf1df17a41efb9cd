"""Raw readers: JSON lines with malformed lines, CSV defaults, declared and stored schemas."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql.types import StructType

from reviewhouse.sources import Source, TableSet, read_csv, read_json, read_source
from reviewhouse.sources.schemas import load_schema, read_job_description, schema_from_text


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_malformed_json_line_reads_as_null_row(spark, scratch):
    # Made-up member records; the second line is deliberately broken.
    path = _write(
        os.path.join(scratch, "members.json"),
        '{"user_id": "u1", "name": "Ann", "average_stars": 4.5, "review_count": 3}\n'
        "{broken\n"
        '{"user_id": "u2", "name": "", "average_stars": 1, "review_count": 0}\n',
    )
    df = read_json(spark, path).select("user_id", "name", "average_stars", "review_count")
    rows = sorted(df.collect(), key=lambda r: str(r.user_id))
    assert len(rows) == 3
    assert rows[0].user_id is None and rows[0].name is None
    assert dict(df.dtypes)["average_stars"] == "double"
    assert dict(df.dtypes)["review_count"] == "bigint"
    assert [r.name for r in rows if r.user_id == "u2"] == [""]


def test_csv_header_short_and_long_rows(spark, scratch):
    path = _write(os.path.join(scratch, "v.csv"), "id,v\n4\n5,x,extra\n")
    rows = sorted(read_csv(spark, path, header=True).collect())
    assert [tuple(r) for r in rows] == [("4", None), ("5", "x")]


def test_csv_headerless_is_positional_text(spark, scratch):
    path = _write(os.path.join(scratch, "w.csv"), "r1,word\nr2,\nr3,12\n")
    df = read_csv(spark, path)
    assert df.columns == ["_c0", "_c1"]
    assert dict(df.dtypes) == {"_c0": "string", "_c1": "string"}
    assert sorted(tuple(r) for r in df.collect()) == [("r1", "word"), ("r2", None), ("r3", "12")]


def test_quoted_newline_needs_multiline(spark, scratch):
    path = _write(os.path.join(scratch, "q.csv"), 'id,text\n1,"two\nlines"\n')
    assert read_csv(spark, path, header=True).count() == 2
    assert read_csv(spark, path, header=True, multiLine="true").count() == 1


def test_declared_schema_skips_inference(spark, scratch):
    path = _write(os.path.join(scratch, "m.json"), '{"user_id": "u1", "fans": 3}\n')
    df = read_json(spark, path, schema="user_id string, name string")
    assert df.columns == ["user_id", "name"]
    assert df.collect()[0].name is None


def test_source_rejects_unknown_format():
    with pytest.raises(ValueError):
        Source("x", "xml")


def test_table_set_layouts():
    assert TableSet("/data").source("venues").path == "/data/venues.parquet"
    raw = TableSet("/data", layout="raw").source("venues")
    assert (raw.path, raw.format, raw.header) == ("/data/venues.csv", "csv", True)
    words = TableSet("/data", layout="raw").source("review_words")
    assert (words.format, words.header) == ("csv", False)


def test_raw_layout_round_trip_matches_parquet(spark, sf001, scratch):
    """Raw JSON written from the Parquet inputs loads to the same rows as the Parquet."""
    from reviewhouse.plans.loads import loaded

    parquet = TableSet(sf001)
    raw_root = os.path.join(scratch, "raw")
    parquet.read(spark, "reviews").write.json(os.path.join(raw_root, "reviews.json"))
    from_raw = loaded(spark, TableSet(raw_root, layout="raw"), "reviews")
    from_parquet = loaded(spark, parquet, "reviews")
    assert from_raw.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_raw).count() == 0


def test_stored_schema_json_and_ddl(spark, scratch):
    schema = StructType.fromDDL("user_id STRING, since DATE")
    path = _write(os.path.join(scratch, "s.json"), schema.json())
    assert load_schema(spark, path) == schema
    assert schema_from_text("user_id STRING, since DATE") == schema


def test_job_description_names_both_schemas(spark, scratch):
    i = _write(os.path.join(scratch, "in.json"), StructType.fromDDL("a STRING").json())
    o = _write(os.path.join(scratch, "out.json"), StructType.fromDDL("a INT").json())
    job = _write(os.path.join(scratch, "job.json"), json.dumps({"input_schema": i, "output_schema": o}))
    got_in, got_out = read_job_description(spark, job)
    assert got_in.names == ["a"] and got_out.fields[0].dataType.typeName() == "integer"
    bad = _write(os.path.join(scratch, "bad.json"), json.dumps({"input_schema": i}))
    with pytest.raises(ValueError):
        read_job_description(spark, bad)


def test_parquet_source(spark, sf001):
    df = read_source(spark, Source(os.path.join(sf001, "members.parquet"), "parquet"))
    assert "user_id" in df.columns
