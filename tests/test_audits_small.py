"""Audits and reports on small hand-built tables with odd rows."""

from __future__ import annotations

import os

from reviewhouse.plans import analytics, audits

REVIEW_SCHEMA = (
    "review_id string, user_id string, business_id string, stars bigint, useful bigint, funny bigint, "
    "cool bigint, text string, date string"
)
VENUE_COLUMNS = ("business_id", "name", "address", "city", "state", "postal_code", "latitude", "longitude",
                 "stars", "review_count", "is_open", "categories")


def _save(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))


def _venue(bid, city, categories="A, B"):
    return (bid, "n", None, city, "NV", None, None, None, "4", "1", "1", categories)


def test_sentiment_join_audit_counts_each_text_value(spark, scratch):
    _save(spark, scratch, "review_lines", [("r1", "5"), ("r2", " 5"), ("r3", "05"), ("r4", None), ("r5", "5"),
                                           ("r6", "7")], "_c0 string, _c1 string")
    _save(spark, scratch, "review_scores", [("5", "POSITIVE"), ("5", "NEGATIVE"), (None, "MIXED"), ("9", "NEUTRAL")],
          "line string, sentiment string")
    got = {r.line: (r.index_rows, r.score_rows, r.joined_rows, r.status)
           for r in audits.sentiment_join_audit(spark, scratch).collect()}
    assert got == {
        "5": (2, 2, 4, "matched"), " 5": (1, 0, 0, "index_only"), "05": (1, 0, 0, "index_only"),
        "7": (1, 0, 0, "index_only"), "9": (0, 1, 0, "score_only"), None: (1, 1, 0, "null"),
    }


def test_conflicting_ids_ignore_exact_repeats(spark, scratch):
    base = ("r1", "u", "b", 5, 0, 0, 0, "great", "2020-01-01 10:00:00")
    edited = ("r2", "u", "b", 4, 0, 0, 0, "fine", "2020-01-01 10:00:00")
    rows = [base, base, edited, edited[:3] + (2,) + edited[4:],
            (None, None, None, None, None, None, None, None, None),
            ("r3", "u", "b", 9, 0, 0, 0, None, "2019-13-45 99:00:00")]
    _save(spark, scratch, "reviews", rows, REVIEW_SCHEMA)
    got = sorted((r.review_id or "", r.rule) for r in audits.review_rule_violations(spark, scratch).collect())
    assert got == sorted([
        ("r2", "conflicting_id"), ("r2", "conflicting_id"),
        ("", "missing_id"), ("", "bad_stars"), ("", "bad_date"), ("", "bad_text"),
        ("r3", "bad_stars"), ("r3", "bad_date"), ("r3", "bad_text"),
    ])


def test_city_keys_fold_case_and_spaces(spark, scratch):
    venues = [_venue("b1", "Las Vegas"), _venue("b2", "las vegas  "), _venue("b3", " LAS VEGAS"),
              _venue("b1", "Henderson"), _venue(None, "Reno"), _venue("b4", "   "), _venue("b5", None)]
    _save(spark, scratch, "venues", venues, ", ".join(f"{c} string" for c in VENUE_COLUMNS))
    reviews = [("r1", "u", "b1", 5, 0, 0, 0, "t", "d"), ("r2", "u", "b2", 1, 0, 0, 0, "t", "d"),
               ("r3", "u", "b2", 0, 0, 0, 0, "t", "d"), ("r4", "u", "b9", 3, 0, 0, 0, "t", "d")]
    _save(spark, scratch, "reviews", reviews, REVIEW_SCHEMA)
    got = {r.city_key: (r.businesses, r.review_rows, r.avg_stars)
           for r in analytics.city_review_stats(spark, scratch).collect()}
    assert got == {"las vegas": (3, 3, 3.0), "henderson": (1, 1, 5.0), "reno": (0, 0, None)}


def test_categories_split_trim_and_dedupe(spark, scratch):
    venues = [_venue("b1", "c", "Food, Bars ,, Food"), _venue("b1", "c", "Food, Bars ,, Food"),
              _venue("b2", "c", "food"), _venue("b3", "c", None), _venue("b4", "c", "x" * 601)]
    _save(spark, scratch, "venues", venues, ", ".join(f"{c} string" for c in VENUE_COLUMNS))
    got = sorted(tuple(r) for r in analytics.business_categories(spark, scratch).collect())
    assert got == [("b1", "Bars"), ("b1", "Food"), ("b2", "food"), ("b4", "x" * 601)]
    wide = [tuple(r) for r in audits.categories_width_audit(spark, scratch).collect()]
    assert wide == [("b4", 601, 601)]


def test_clean_only_load_keeps_rows_breaking_no_rule(spark, scratch):
    from reviewhouse.settings import parquet_destination

    good = ("r1", "u", "b", 5, 0, 0, 0, "great", "2020-01-01 10:00:00")
    rows = [good, good, ("r2", "u", "b", 7, 0, 0, 0, "odd", "2020-01-01 10:00:00"),
            ("r3", "u", "b", 3, 0, 0, 0, "x" * 2049, "2020-01-01 10:00:00")]
    src = os.path.join(scratch, "in")
    _save(spark, src, "reviews", rows, REVIEW_SCHEMA)
    dest = parquet_destination(os.path.join(scratch, "dw"))
    quarantine = audits.validate_reviews(spark, src, dest, load_clean=True)
    assert sorted((r.review_id, r.rule) for r in quarantine.collect()) == [("r2", "bad_stars"), ("r3", "bad_text")]
    loaded = spark.read.parquet(dest.table_location("reviews"))
    assert [r.review_id for r in loaded.collect()] == ["r1", "r1"]
    assert loaded.columns == ["business_id", "user_id", "review_id", "review_date", "review_text", "star_rating"]
