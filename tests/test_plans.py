"""Physical plans: single-source loads stay one stage, scans read only needed columns."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from reviewhouse.plans import analytics, audits, loads, search
from reviewhouse.plans.loads import SPECS, loaded


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("table", sorted(SPECS))
def test_single_source_loads_have_no_shuffle(spark, sf001, table):
    plan = _plan(loaded(spark, sf001, table))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_users_scan_is_pruned(spark, sf001):
    plan = _plan(loaded(spark, sf001, "users"))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for dropped in ("fans", "elite", "friends"):
        assert dropped not in read_schema


def test_length_rule_reaches_the_scan(spark, sf001):
    plan = _plan(loaded(spark, sf001, "reviews"))
    assert "PushedFilters: [IsNotNull(text)]" in plan
    assert "useful" not in [line for line in plan.splitlines() if "ReadSchema" in line][0]


def test_top_words_limits_each_group_before_the_shuffle(spark, sf001):
    plan = _plan(analytics.top_words_per_business(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_reports_aggregate_partially_before_shuffling(spark, sf001):
    plan = _plan(analytics.business_review_summary(spark, sf001))
    assert "partial_count" in plan and "Exchange" in plan


def test_words_of_dropped_reviews_are_not_sorted(spark, tmp_path):
    spark.createDataFrame([("r1", "x" * 3000), ("r2", "short")], "review_id string, text string").write.parquet(f"{tmp_path}/reviews.parquet")
    spark.createDataFrame([("r1", "a"), ("r2", "b")], "_c0 string, _c1 string").write.parquet(f"{tmp_path}/review_words.parquet")
    found = audits.words_of_dropped_reviews(spark, str(tmp_path))
    assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("r1", "a")]


def test_search_index_moves_words_once_to_count_them(spark, sf001):
    plan = search.index_entries(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_stored_search_index_keeps_each_review_in_one_file(spark, tmp_path):
    words = [(f"r{i % 40}", f"Word{i % 7}") for i in range(400)] + [("r1", "word1"), ("r1", "word1"), (None, "lost"), ("r2", None)]
    spark.createDataFrame(words, "_c0 string, _c1 string").write.parquet(f"{tmp_path}/review_words.parquet")
    search.index_reviews(spark, str(tmp_path), f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index/words")
    assert index.select("review_id", F.input_file_name()).distinct().count() == 40
    assert index.where("review_id = 'r1' and word = 'word1'").select("uses", "length").collect() == [(4, 12)]
    assert spark.read.parquet(f"{tmp_path}/index/totals").collect() == [(40, 402)]


def test_searches_do_not_gather_the_reviews_of_a_word(spark, tmp_path, monkeypatch):
    words = [(f"r{i}", word) for i in range(30) for word in ("the", f"w{i}")]
    spark.createDataFrame(words, "_c0 string, _c1 string").write.parquet(f"{tmp_path}/review_words.parquet")
    search.index_reviews(spark, str(tmp_path), f"{tmp_path}/index")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = search.search_index(spark, f"{tmp_path}/index", ["The W7", "unknown"], 3)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [word" in plan
    assert [(r.search, r.result_rank, r.review_id) for r in found.orderBy("result_rank").collect()] == [
        ("The W7", 1, "r7"), ("The W7", 2, "r0"), ("The W7", 3, "r1")
    ]
    # More words than one condition lists one by one.
    many = search.search_index(spark, f"{tmp_path}/index", [f"w{i}" for i in range(600)])
    assert many.count() == 30
    assert search.search_index(spark, f"{tmp_path}/index", []).count() == 0


def test_top_words_hold_and_sort_no_words_to_join_them(spark, tmp_path, monkeypatch):
    reviews = [("r1", "b1", "a"), ("r1", "b1", "b"), ("r1", "b2", "a"), ("r2", "b1", "a"), (None, "b1", "a"), ("r3", None, "a")]
    spark.createDataFrame(reviews, "review_id string, business_id string, text string").selectExpr(
        "*", "'u' AS user_id", "5L AS stars", "'d' AS date"
    ).write.parquet(f"{tmp_path}/reviews.parquet")
    words = [("r1", "good")] * 3 + [("r2", "good"), ("r2", "bad"), ("r3", "lost"), (None, "lost"), ("r1", None), ("r9", "lost")]
    spark.createDataFrame(words, "_c0 string, _c1 string").write.parquet(f"{tmp_path}/review_words.parquet")
    monkeypatch.setattr(loads, "WORDS_PER_TASK", 0.1)
    top = analytics.top_words_per_business(spark, str(tmp_path))
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert ", 90), REPARTITION_BY_NUM" in plan  # ten partitions a word
    assert {tuple(r) for r in top.collect()} == {("b1", 1, "good", 4), ("b1", 2, "bad", 1), ("b2", 1, "good", 3)}
