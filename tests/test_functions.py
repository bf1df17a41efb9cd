"""Column functions against plain-Python brute force on generated and hand-picked values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewhouse.functions import (
    byte_length,
    char_length,
    day_abbrev,
    iso_week,
    normalize_day_name,
    split_items,
    strict_date,
    strict_timestamp,
)

TS = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
DATE = re.compile(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?")


def _py_ts(s):
    if s is None or not TS.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _py_date(s):
    if s is None or not DATE.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s[:10], "%Y-%m-%d").date()
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=2, max_size=2)
stamps = st.builds(
    lambda y, m, d, h, mi, s, sep: f"{y:04d}-{m}-{d}{sep}{h}:{mi}:{s}",
    st.integers(1900, 2100), digits, digits, digits, digits, digits, st.sampled_from([" ", "T", "  "]),
)
values = st.one_of(st.none(), stamps, st.builds(lambda s: s[:10], stamps), st.text(max_size=22))

HAND_PICKED = [
    "2020-02-29 23:59:59", "2019-02-29 00:00:00", "2019-13-45 99:00:00", "2019/01/05 10:00:00",
    "2019-01-05", " 2019-01-05 10:11:12", "2019-01-05 10:11:12 ", "2019-01-05 10:11:60", "2019-1-5 10:11:12",
    "20190-01-05 10:11:12", "", None,
]


@settings(max_examples=40, deadline=None)
@given(st.lists(values, max_size=40))
def test_strict_parsing_matches_python(spark, texts):
    texts = texts + HAND_PICKED
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", strict_timestamp("s").alias("ts"), strict_date("s").alias("d")).collect()
    for row in got:
        assert row.ts == _py_ts(row.s), row.s
        assert row.d == _py_date(row.s), row.s


@settings(max_examples=30, deadline=None)
@given(st.lists(st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)), min_size=1, max_size=30))
def test_iso_week_and_day_name(spark, days):
    df = spark.createDataFrame([(dt.datetime.combine(d, dt.time(12)),) for d in days], "ts timestamp_ntz")
    got = df.select("ts", iso_week("ts").alias("w"), day_abbrev("ts").alias("day")).collect()
    for row in got:
        assert row.w == row.ts.isocalendar()[1]
        assert row.day == row.ts.strftime("%a")


def test_day_names_fold_case_and_spaces(spark):
    df = spark.createDataFrame([(" mon ",), ("SUN",), ("Tue",), ("Monday",), (None,), ("",)], "d string")
    assert [r[0] for r in df.select(normalize_day_name("d")).collect()] == ["Mon", "Sun", "Tue", None, None, None]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=15)), max_size=20))
def test_lengths_and_splitting_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", char_length("s").alias("c"), byte_length("s").alias("b"),
                    split_items("s").alias("items")).collect()
    for row in got:
        if row.s is None:
            assert row.c is None and row.b is None and row.items is None
            continue
        assert row.c == len(row.s)
        assert row.b == len(row.s.encode("utf-8"))
        assert row.items == [p.strip(" ") for p in row.s.split(",") if p.strip(" ")]
