"""Merge against a brute-force result, month folders, numbering, tokens and estimate bounds."""

from __future__ import annotations

import collections
import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from reviewhouse.operators.merge import compact_keyed_table, read_keyed_table
from reviewhouse.operators.numbering import number_rows
from reviewhouse.operators.sketches import frequent_items
from reviewhouse.operators.tokenize import tokenize
from reviewhouse.plans import estimates, exports, prep
from reviewhouse.plans.loads import loaded

COLS = "review_id string, business_id string, review_text string"


def test_merge_replaces_every_version_and_is_idempotent(spark, scratch):
    a = [("r1", "b", "old"), ("r1", "b", "older"), ("r2", "b", "keep"), (None, "b", "null id a"), ("r3", "c", "x")]
    b = [("r1", "b", "new"), ("r4", "d", "added"), ("r4", "d", "added"), (None, "e", "null id b")]
    path = os.path.join(scratch, "reviews")
    exports.create_review_table(spark.createDataFrame(a, COLS), path)
    expected = sorted([r for r in a if r[0] is None or r[0] not in {"r1", "r4"}] + b, key=repr)
    for _ in range(2):
        got = exports.merge_reviews(spark, path, spark.createDataFrame(b, COLS), "B")
        assert sorted(map(tuple, got.select("review_id", "business_id", "review_text").collect()), key=repr) == expected


def _files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}


def test_merge_leaves_existing_files_alone(spark, scratch):
    path, compacted = (os.path.join(scratch, x) for x in ("reviews", "compacted"))
    exports.create_review_table(spark.createDataFrame([(f"r{i}", "b", "t") for i in range(200)], COLS), path)
    before = _files(path)
    batch = spark.createDataFrame([(f"r{i}", "b", "new") for i in range(0, 200, 2)], COLS)
    merged = exports.merge_reviews(spark, path, batch, "B")
    assert before.items() <= _files(path).items()
    assert merged.count() == 200 and merged.where("review_text = 'new'").count() == 100
    compact_keyed_table(spark, path, "review_id", compacted)
    assert read_keyed_table(spark, compacted, "review_id").exceptAll(merged).count() == 0
    assert len(os.listdir(compacted)) == 1


def test_month_export_reads_single_months(spark, sf001, scratch):
    folder = os.path.join(scratch, "by-month")
    reviews = loaded(spark, sf001, "reviews")
    exports.write_reviews_by_month(reviews, folder)
    schema = exports.export_schema(reviews)
    whole = exports.read_reviews_by_month(spark, folder, schema)
    assert whole.count() == reviews.count()
    month = whole.where(F.col("review_month").isNotNull()).select("review_month").first()[0]
    one = exports.read_reviews_by_month(spark, folder, schema, month)
    assert one.count() == whole.where(F.col("review_month") == month).count() > 0
    assert whole.where(F.col("review_month").isNull()).count() == exports.with_review_month(reviews).where(
        F.col("review_month").isNull()).count()


def test_numbering_is_dense(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("k", F.col("id") % 3)
    numbered = number_rows(df, "n")
    ns = sorted(r.n for r in numbered.collect())
    assert ns == list(range(1, 1001))


def test_number_review_lines_export(spark, sf001, scratch):
    folder = os.path.join(scratch, "lines")
    index = prep.number_review_lines(spark, sf001, folder)
    n = index.count()
    assert sorted(int(r.line) for r in index.collect()) == list(range(1, n + 1))
    assert index.select("review_id").distinct().count() == n
    assert all(not r.line.startswith("0") for r in index.collect())
    texts = prep.scorer_text(spark, folder)
    assert texts.count() == n


def test_tokenize_letter_runs(spark):
    # Made-up text mixing apostrophes, digits, emoji, combining marks and underscores.
    df = spark.createDataFrame([("r1", "Don't stop_2 me👍now Café"), ("r2", "123 !!"), ("r3", None)], "id string, t string")
    got = [(r.id, r.position, r.word) for r in tokenize(df, "id", "t").orderBy("id", "position").collect()]
    assert got == [("r1", 1, "Don"), ("r1", 2, "t"), ("r1", 3, "stop"), ("r1", 4, "me"), ("r1", 5, "now"),
                   ("r1", 6, "Café")]
    combining = spark.createDataFrame([("r", "Café x")], "id string, t string")
    assert [r.word for r in tokenize(combining, "id", "t").collect()] == ["Cafe", "x"]


def test_frequent_items_bounds_against_exact(spark, sf001):
    words = loaded(spark, sf001, "review_words").repartition(5)
    n = words.count()
    exact = {r.word: r.c for r in words.groupBy("word").agg(F.count("*").alias("c")).collect()}
    est = {r.word: r.estimate for r in frequent_items(words, "word", counters=200).collect()}
    bound = n / 201
    assert all(0 <= exact[w] - e <= bound for w, e in est.items())
    assert all(w in est for w, c in exact.items() if c > bound)


def test_approx_top_words_bounds(spark, sf01):
    words = loaded(spark, sf01, "review_words")
    n = words.count()
    exact = {r.word: r.c for r in words.groupBy("word").agg(F.count("*").alias("c")).collect()}
    top = {r.word: r.occurrences for r in estimates.approx_top_words(spark, sf01).collect()}
    assert len(top) <= 100
    assert all(abs(exact[w] - c) <= 0.001 * n for w, c in top.items())
    assert all(w in top for w, c in exact.items() if c > 0.01 * n)
    if sum(1 for c in exact.values() if c >= 0.005 * n) >= 100:
        assert all(exact[w] >= 0.005 * n for w in top)


def test_approx_distinct_reviewers_bounds(spark, sf01):
    exact = {
        r.business_id: r.n
        for r in loaded(spark, sf01, "reviews").where(F.col("business_id").isNotNull())
        .groupBy("business_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    got = {r.business_id: r.reviewers for r in estimates.approx_distinct_reviewers(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for b, e in exact.items():
        assert abs(got[b] - e) <= (2 if e < 40 else 0.05 * e)


def test_length_quantiles_ranks(spark, sf01):
    from reviewhouse.sources.tables import TableSet

    rows = {r.source: r for r in estimates.approx_text_length_quantiles(spark, sf01).collect()}
    for source in ("tips", "reviews"):
        lengths = sorted(
            r[0] for r in TableSet(sf01).read(spark, source).select(F.length("text")).collect() if r[0] is not None
        )
        n = len(lengths)
        got = rows[source]
        assert got.texts == n and got.max_length == lengths[-1]
        for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            assert v in lengths
            lo, hi = lengths.index(v) + 1, n - lengths[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_sample_fraction_and_subset(spark, sf01):
    reviews = loaded(spark, sf01, "reviews")
    n = reviews.count()
    s1 = estimates.sample_reviews_for_scoring(spark, sf01)
    k = s1.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.0099 * n)
    assert s1.exceptAll(reviews).count() == 0
    assert s1.exceptAll(estimates.sample_reviews_for_scoring(spark, sf01)).count() == 0


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=400),
    st.integers(1, 6),
    st.integers(2, 20),
)
def test_misra_gries_bounds_hold_for_any_split(spark, values, parts, counters):
    items = [(f"w{v % 7 if v < 20 else v}",) for v in values]
    df = spark.createDataFrame(items, "w string").repartition(parts)
    exact = collections.Counter(w for (w,) in items)
    est = {r.w: r.estimate for r in frequent_items(df, "w", counters=counters).collect()}
    bound = len(items) / (counters + 1)
    assert all(0 <= exact[w] - e <= bound for w, e in est.items())
    assert all(w in est for w, c in exact.items() if c > bound)


@pytest.mark.parametrize("n,parts", [(0, 3), (1, 4), (17, 9)])
def test_numbering_with_empty_partitions(spark, n, parts):
    df = spark.range(0, n, 1, parts)
    assert sorted(r.n for r in number_rows(df, "n").collect()) == list(range(1, n + 1))


def test_small_tables_are_staged_in_several_files(spark, sf001, scratch):
    from reviewhouse.session import child_names

    exports.stage_reviews_gzip_csv(spark, sf001, scratch)
    assert sum(name.endswith(".csv.gz") for name in child_names(spark, scratch)) > 1
