"""The loads' rules on hand-built rows: length bounds, NULL and empty text, code points,
width tags, renames, the sentiment join's text matching, and table independence."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewhouse.operators import column_width, rename_columns, select_columns, split_by_length
from reviewhouse.plans import loads
from reviewhouse.plans.loads import (
    BUSINESSES,
    REVIEW_WORDS,
    REVIEWS,
    TIPS,
    USERS,
    run_load,
    shape,
    shape_review_sentiment,
)
from reviewhouse.settings import parquet_destination

TIP_COLS = "business_id string, user_id string, text string, date string, likes bigint, compliment_count bigint"


def _tips(spark, texts):
    return spark.createDataFrame([("b", "u", t, "2020-01-01 00:00:00", 1, 0) for t in texts], TIP_COLS)


@pytest.mark.parametrize("limit,spec", [(1024, TIPS)])
def test_bound_is_inclusive_and_never_truncates(spark, limit, spec):
    texts = ["a" * (limit - 1), "a" * limit, "a" * (limit + 1)]
    out = shape(_tips(spark, texts), spec).collect()
    assert sorted(len(r.tip_text) for r in out) == [limit - 1, limit]


def test_review_and_word_bounds(spark):
    reviews = spark.createDataFrame(
        [("b", "u", f"r{n}", 1, 0, 0, 0, "x" * n, "d") for n in (2047, 2048, 2049)],
        "business_id string, user_id string, review_id string, stars bigint, useful bigint, funny bigint, "
        "cool bigint, text string, date string",
    )
    kept = shape(reviews, REVIEWS)
    assert sorted(r.review_id for r in kept.collect()) == ["r2047", "r2048"]
    assert kept.columns == ["business_id", "user_id", "review_id", "review_date", "review_text", "star_rating"]
    words = spark.createDataFrame([("r1", "w" * 15), ("r1", "w" * 16), ("r2", None), ("r3", "")], "_c0 string, _c1 string")
    assert sorted(r.word for r in shape(words, REVIEW_WORDS).collect()) == ["", "w" * 15]


def test_null_drops_and_empty_stays(spark):
    out = shape(_tips(spark, [None, ""]), TIPS).collect()
    assert [r.tip_text for r in out] == [""]


def test_length_counts_code_points(spark):
    # 1024 accented letters are 2048 bytes but 1024 characters; an emoji is one character.
    texts = ["é" * 1024, "👍" * 1024, "👍" * 1025, "a" * 1023 + "​", " " * 1024]
    kept = sorted(len(r.tip_text) for r in shape(_tips(spark, texts), TIPS).collect())
    assert kept == [1024, 1024, 1024, 1024]


def test_width_tag_changes_nothing(spark):
    venues = spark.createDataFrame([("b1", "x" * 601), ("b2", None)], "business_id string, categories string")
    out = shape(venues, BUSINESSES)
    assert column_width(out, "categories") == 600
    assert sorted((r.business_id, len(r.categories or "")) for r in out.collect()) == [("b1", 601), ("b2", 0)]


def test_width_tag_survives_parquet(spark, scratch):
    dest = parquet_destination(scratch)
    df = shape(_tips(spark, ["hello"]), TIPS)
    df.write.parquet(dest.table_location("tips"))
    assert column_width(spark.read.parquet(dest.table_location("tips")), "tip_text") == 1024


def test_missing_column_in_closing_select_is_an_error(spark):
    members = spark.createDataFrame([("u1", 4.0)], "user_id string, average_stars double")
    with pytest.raises(ValueError):
        shape(members, USERS)


def test_renames_apply_at_once_and_skip_missing(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    swapped = rename_columns(df, {"a": "b", "b": "a", "zzz": "q"})
    assert swapped.columns == ["b", "a"] and tuple(swapped.collect()[0]) == (1, 2)
    with pytest.raises(ValueError):
        rename_columns(df, {"a": "b"})
    assert select_columns(df, ["b", "a"]).columns == ["b", "a"]


def test_sentiment_join_matches_text_exactly(spark):
    index = spark.createDataFrame(
        [("r1", "1"), ("r2", "01"), ("r3", None), ("r4", "4"), ("r5", "5"), ("r6", " 4")], "_c0 string, _c1 string"
    )
    scores = spark.createDataFrame(
        [("1", "P"), (None, "N"), ("4", "A"), ("4", "B"), ("9", "Z")], "line string, sentiment string"
    )
    out = shape_review_sentiment(index, scores)
    assert out.columns == ["review_id", "sentiment"]
    assert sorted(tuple(r) for r in out.collect()) == [("r1", "P"), ("r4", "A"), ("r4", "B")]


def test_header_case_still_resolves(spark):
    index = spark.createDataFrame([("r1", "1")], "_c0 string, _c1 string")
    scores = spark.createDataFrame([("1", "P")], "Line string, sentiment string")
    assert shape_review_sentiment(index, scores).count() == 1


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=20)), max_size=30), st.integers(min_value=0, max_value=20))
def test_kept_plus_dropped_is_input(spark, texts, limit):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    kept, dropped = split_by_length(df, "t", limit)
    k, d = kept.collect(), dropped.collect()
    assert len(k) + len(d) == len(texts)
    assert all(r.t is not None and len(r.t) <= limit for r in k)
    assert all(r.t is None or len(r.t) > limit for r in d)


def test_report_counts_rows_during_the_write(spark, sf001, scratch):
    dest = parquet_destination(scratch)
    m = run_load(spark, "reviews", sf001, dest)
    assert m.rows_read == m.rows_written + m.rows_dropped
    assert spark.read.parquet(dest.table_location("reviews")).count() == m.rows_written
    assert m.bytes and m.bytes > 0
    s = run_load(spark, "review_sentiment", sf001, dest)
    assert spark.read.parquet(dest.table_location("review_sentiment")).count() == s.rows_written


def test_report_drops_equal_quarantine_and_join_audit(spark, odd):
    from reviewhouse.plans import audits
    from reviewhouse.plans.loads import load_report
    from reviewhouse.sources.tables import TableSet

    report = {r.table_name: r for r in load_report(spark, odd).collect()}
    quarantined = {r.source: r["count"] for r in audits.quarantined_rows(spark, odd).groupBy("source").count().collect()}
    assert report["tips"].rows_dropped == quarantined.get("tips", 0)
    assert report["reviews"].rows_dropped == quarantined.get("reviews", 0)
    assert report["review_words"].rows_dropped == quarantined.get("review_words", 0)
    joined = audits.sentiment_join_audit(spark, odd).agg({"joined_rows": "sum"}).collect()[0][0]
    assert report["review_sentiment"].rows_written == joined
    ts = TableSet(odd)
    for table, source in (("users", "members"), ("businesses", "venues"), ("checkins", "checkins")):
        assert report[table].rows_read == report[table].rows_written == ts.read(spark, source).count()
    assert report["review_sentiment"].rows_read == ts.read(spark, "review_lines").count()


def test_byte_length_rule_for_byte_sized_destinations(spark):
    texts = ["é" * 1024, "a" * 1024, "é" * 512]
    by_chars = sorted(len(r.tip_text) for r in shape(_tips(spark, texts), TIPS).collect())
    by_bytes = sorted(len(r.tip_text) for r in shape(_tips(spark, texts), TIPS, "bytes").collect())
    assert by_chars == [512, 1024, 1024] and by_bytes == [512, 1024]
    with pytest.raises(ValueError):
        shape(_tips(spark, texts), TIPS, "words")


def test_csv_loads_pass_extra_columns_through(spark):
    venues = spark.createDataFrame([("b1", "x" * 5, "extra")], "business_id string, categories string, added string")
    out = shape(venues, BUSINESSES)
    assert out.columns == ["business_id", "categories", "added"]
    words = spark.createDataFrame([("r1", "word", "3", "pos")], "_c0 string, _c1 string, _c2 string, _c3 string")
    out = shape(words, REVIEW_WORDS)
    assert out.columns == ["review_id", "word", "_c2", "_c3"]
    index = spark.createDataFrame([("r1", "1", "batch-7")], "_c0 string, _c1 string, _c2 string")
    scores = spark.createDataFrame([("1", "POSITIVE", "0.9")], "line string, sentiment string, positive string")
    assert shape_review_sentiment(index, scores).columns == ["review_id", "_c2", "sentiment", "positive"]


def test_words_get_partitions_by_their_number(spark, tmp_path, monkeypatch):
    rows = [(f"r{i % 50}", "word") for i in range(1000)]
    spark.createDataFrame(rows, "_c0 string, _c1 string").write.parquet(f"{tmp_path}/review_words.parquet")
    monkeypatch.setattr(loads, "WORDS_PER_TASK", 10)
    words = loads.words_by_review(spark, str(tmp_path))
    assert words.rdd.getNumPartitions() == 100 and words.count() == 1000
    assert loads.words_by_review(spark, str(tmp_path), weight=2).rdd.getNumPartitions() == 200
