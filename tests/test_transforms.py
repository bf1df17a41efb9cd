"""Schema and SQL transforms: lenient and strict conversion, required fields, positional names."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from reviewhouse.operators.transforms import SchemaMismatch, schema_transform, sql_transform
from reviewhouse.plans.transforms import declared_scan, reading_schema
from reviewhouse.sources import Source


def test_lenient_conversion_gives_null_for_bad_values(spark):
    df = spark.createDataFrame(
        [("1.5", "12", "1", "2019-01-05 10:11:12"), ("1e3", "+7", "0", "2019-13-45 99:00:00"),
         (" 2", "9223372036854775808", "yes", "2019-01-05"), ("-0.25", "-3", None, " 2019-01-05 10:11:12")],
        "stars string, review_count string, is_open string, date string",
    )
    out = StructType.fromDDL("stars DOUBLE, review_count BIGINT, is_open BOOLEAN, date TIMESTAMP_NTZ, lang STRING")
    rows = [tuple(r) for r in schema_transform(df, out).collect()]
    assert [r[0] for r in rows] == [1.5, None, None, -0.25]
    assert [r[1] for r in rows] == [12, 7, None, -3]
    assert [r[2] for r in rows] == [True, False, None, None]
    assert [str(r[3]) if r[3] else None for r in rows] == ["2019-01-05 10:11:12", None, None, None]
    assert all(r[4] is None for r in rows)


def test_strict_conversion_raises(spark):
    df = spark.createDataFrame([("abc",)], "n string")
    with pytest.raises(Exception):
        schema_transform(df, StructType.fromDDL("n BIGINT"), strict=True).collect()


def test_missing_required_field_fails(spark):
    df = spark.createDataFrame([("a",)], "x string")
    out = StructType.fromJson({"type": "struct", "fields": [
        {"name": "x", "type": "string", "nullable": True, "metadata": {}},
        {"name": "y", "type": "string", "nullable": False, "metadata": {}},
    ]})
    with pytest.raises(SchemaMismatch, match="y"):
        schema_transform(df, out, strict=True)


def test_names_match_case_sensitively(spark):
    df = spark.createDataFrame([("a", "b")], "Name string, name string")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        out = schema_transform(df, StructType.fromDDL("name STRING"))
        assert out.collect()[0].name == "b"
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_sql_transform_names_by_position(spark):
    df = spark.createDataFrame([("u1", "Ann")], "user_id string, name string")
    out = sql_transform(df, "raw_members", "SELECT user_id, name FROM raw_members", ["user_id", "user_name"])
    assert out.columns == ["user_id", "user_name"]
    with pytest.raises(ValueError):
        sql_transform(df, "raw_members", "SELECT user_id FROM raw_members", ["a", "b"])


def test_declared_scan_types_dates_strictly(spark, scratch):
    path = Path(scratch) / "m.json"
    # Made-up member records with well-formed and malformed join dates.
    path.write_text(
        '{"user_id": "u1", "member_since": "2015-02-03", "fans": 2}\n'
        '{"user_id": "u2", "member_since": "2015-02-03 10:00:00"}\n'
        '{"user_id": "u3", "member_since": " 2015-02-03"}\n'
        '{"user_id": "u4", "member_since": "2015-02-30"}\n'
        "{broken\n"
    )
    declared = StructType.fromDDL("user_id STRING, member_since DATE")
    assert reading_schema(declared).fields[1].dataType.typeName() == "string"
    rows = sorted(declared_scan(spark, Source(str(path), "json"), declared).collect(), key=lambda r: str(r.user_id))
    assert [(r.user_id, str(r.member_since) if r.member_since else None) for r in rows] == [
        (None, None), ("u1", "2015-02-03"), ("u2", "2015-02-03"), ("u3", None), ("u4", None),
    ]
