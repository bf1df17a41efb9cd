"""Values and files at the edge of what the jobs accept."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from reviewhouse.functions.timefmt import strict_date, strict_timestamp
from reviewhouse.operators.merge import merge_batch, read_keyed_table, write_keyed_table
from reviewhouse.operators.transforms import schema_transform
from reviewhouse.streaming.loads import StreamSource, stream_load


def test_a_trailing_line_break_is_not_part_of_a_value(spark):
    df = spark.createDataFrame([("2020-01-01 00:00:00\n", "12\n", "1.5\n")], "t string, i string, d string")
    assert tuple(df.select(strict_timestamp("t"), strict_date("t")).first()) == (None, None)
    out = schema_transform(df, spark.createDataFrame([], "i int, d double").schema)
    assert tuple(out.first()) == (None, None)


def test_strict_transform_raises_on_bad_booleans_and_missing_values(spark):
    df = spark.createDataFrame([("yes",), (None,)], "b string")
    schema = spark.createDataFrame([], "b boolean").schema
    assert [r.b for r in schema_transform(df, schema).collect()] == [None, None]
    with pytest.raises(Exception, match="not a boolean"):
        schema_transform(df, schema, strict=True).collect()
    required = spark.createDataFrame([], "b boolean").schema
    required.fields[0].nullable = False
    with pytest.raises(Exception, match="required field"):
        schema_transform(df.where("b is null"), required, strict=True).collect()


def test_reusing_a_batch_name_loses_no_rows(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = lambda *ids: spark.createDataFrame([(i, 1) for i in ids], "id string, n int")
    write_keyed_table(rows("a"), path)
    merge_batch(spark, path, rows(*"bcdefg", None), "daily")
    merge_batch(spark, path, rows("x", None, None), "daily")
    ids = [r.id for r in read_keyed_table(spark, path, "id").orderBy(F.col("id").asc_nulls_first()).collect()]
    assert [i for i in ids if i] == list("abcdefgx") and ids.count(None) == 3


def test_stream_reads_old_files_that_arrive_late(spark, sf001, scratch):
    tips = spark.read.parquet(os.path.join(sf001, "tips.parquet")).where("length(text) < 100")
    incoming = os.path.join(scratch, "in")
    source = StreamSource(incoming, tips.schema, format="parquet")
    places = [os.path.join(scratch, x) for x in ("out", "state")]
    for n, age_days in enumerate((0, 10)):
        part = os.path.join(scratch, f"part{n}")
        tips.coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.makedirs(incoming, exist_ok=True)
        when = time.time() - 86400 * age_days
        os.utime(os.path.join(part, name), (when, when))
        os.rename(os.path.join(part, name), os.path.join(incoming, f"tips{n}.parquet"))
        stream_load(spark, "tips", source, *places).awaitTermination(120)
    assert spark.read.parquet(places[0]).count() == 2 * tips.count()
