"""Streams over arriving JSON files, stopped and restarted after every arrival."""

from __future__ import annotations

import json
import os

from reviewhouse.plans.loads import REVIEWS, TIPS, shape
from reviewhouse.streaming import (
    StreamSource,
    current_counts,
    stream_checkin_counts,
    stream_daily_review_counts,
    stream_load,
    stream_review_sentiment,
)

REVIEW_SCHEMA = (
    "review_id string, user_id string, business_id string, stars bigint, useful bigint, funny bigint, "
    "cool bigint, text string, date string"
)


def _arrive(folder: str, n: int, records: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, f".batch-{n}.tmp")
    with open(tmp, "w", encoding="utf-8") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")
    os.replace(tmp, os.path.join(folder, f"batch-{n}.json"))


def _review(i: int, text: str = "ok", date: str = "2020-01-01 10:00:00", stars: int | None = 4, biz: str = "b1"):
    return {"review_id": f"r{i}", "user_id": "u", "business_id": biz, "stars": stars, "useful": 0, "funny": 0,
            "cool": 0, "text": text, "date": date}


# Made-up review records in three arrivals: a repeated row, a late record, over-long text.
BATCHES = [
    [_review(1), _review(1), _review(2, "x" * 2049), _review(3, date="2019-05-05 00:00:00")],
    [_review(4, stars=None), _review(5, date="2018-12-31 23:59:59", stars=1)],
    [_review(6, date="2013-01-01 00:00:00", stars=6), _review(7, date="bad"), _review(8, biz="b2")],
]


def test_review_stream_survives_restarts(spark, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    source = StreamSource(src, spark.createDataFrame([], REVIEW_SCHEMA).schema)
    for n, batch in enumerate(BATCHES):
        _arrive(src, n, batch)
        q = stream_load(spark, "reviews", source, out, ck)
        q.awaitTermination()
    # A restart with nothing new writes nothing twice.
    stream_load(spark, "reviews", source, out, ck).awaitTermination()
    got = spark.read.parquet(out)
    expected = shape(spark.createDataFrame([tuple(r.values()) for b in BATCHES for r in b], REVIEW_SCHEMA), REVIEWS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.schema["review_text"].metadata.get("maxlength") == 2048


def test_tip_stream(spark, scratch):
    schema = "business_id string, user_id string, text string, date string, likes bigint, compliment_count bigint"
    src, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    rows = [{"business_id": "b", "user_id": "u", "text": t, "date": "d", "likes": 1, "compliment_count": 0}
            for t in ("a", "a", None, "y" * 1025, "")]
    source = StreamSource(src, spark.createDataFrame([], schema).schema)
    for n in range(2):
        _arrive(src, n, rows[n * 3:(n + 1) * 3])
        stream_load(spark, "tips", source, out, ck).awaitTermination()
    expected = shape(spark.createDataFrame([tuple(r.values()) for r in rows], schema), TIPS)
    got = spark.read.parquet(out)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_daily_counts_include_late_records(spark, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    source = StreamSource(src, spark.createDataFrame([], REVIEW_SCHEMA).schema)
    late = [_review(9, date="2020-01-01 23:00:00", stars=2)]
    for n, batch in enumerate([*BATCHES, late]):
        _arrive(src, n, batch)
        stream_daily_review_counts(spark, source, out, ck).awaitTermination()
    got = {(r.business_id, str(r.day)): (r.review_rows, r.stars_sum)
           for r in current_counts(spark, out, ["business_id", "day"]).collect()}
    assert got == {
        ("b1", "2020-01-01"): (4, 4 + 4 + 0 + 2),
        ("b1", "2019-05-05"): (1, 4),
        ("b1", "2018-12-31"): (1, 1),
        ("b1", "2013-01-01"): (1, 0),
        ("b2", "2020-01-01"): (1, 4),
    }


def test_checkin_stream_counts(spark, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    source = StreamSource(src, spark.createDataFrame([], "business_id string, date string").schema)
    # 2021-01-04 is a Monday in ISO week 1; 2021-01-03 is a Sunday in ISO week 53 of 2020.
    _arrive(src, 0, [{"business_id": "b", "date": "2021-01-04 10:00:00, 2021-01-03 09:00:00"}])
    stream_checkin_counts(spark, source, out, ck).awaitTermination()
    _arrive(src, 1, [{"business_id": "b", "date": " 2021-01-04 11:00:00 ,bad, 2021-13-01 00:00:00"}])
    stream_checkin_counts(spark, source, out, ck).awaitTermination()
    got = {(r.business_id, r.week, r.day): r.checkins for r in current_counts(spark, out, ["business_id", "week", "day"]).collect()}
    assert got == {("b", 1, "Mon"): 2, ("b", 53, "Sun"): 1}


def test_sentiment_stream_against_static_scores(spark, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    scores = spark.createDataFrame([("1", "POSITIVE"), ("4", "A"), ("4", "B")], "line string, sentiment string")
    source = StreamSource(src, spark.createDataFrame([], "_c0 string, _c1 string").schema)
    _arrive(src, 0, [{"_c0": "r1", "_c1": "1"}, {"_c0": "r2", "_c1": "01"}])
    stream_review_sentiment(spark, source, scores, out, ck).awaitTermination()
    _arrive(src, 1, [{"_c0": "r4", "_c1": "4"}, {"_c0": "r5", "_c1": None}])
    stream_review_sentiment(spark, source, scores, out, ck).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("review_id", "sentiment").collect())
    assert got == [("r1", "POSITIVE"), ("r4", "A"), ("r4", "B")]


def test_stop_mid_stream_then_resume_is_exact(spark, scratch):
    """Stop a running query after some micro-batches, restart it, and lose or repeat nothing."""
    import time

    src, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    batches = [[_review(100 * n + i, stars=1 + i % 5) for i in range(5)] for n in range(12)]
    for n, batch in enumerate(batches):
        _arrive(src, n, batch)
    schema = spark.createDataFrame([], REVIEW_SCHEMA).schema
    source = StreamSource(src, schema, max_files_per_trigger=1)
    running = stream_load(spark, "reviews", source, out, ck, available_now=False, interval="100 milliseconds")
    deadline = time.time() + 120
    while time.time() < deadline:
        progress = running.recentProgress
        if progress and max(p["batchId"] for p in progress) >= 2:
            break
        time.sleep(0.2)
    running.stop()
    partial = spark.read.parquet(out).count() if os.path.exists(os.path.join(out, "_spark_metadata")) else 0
    assert partial < sum(len(b) for b in batches)
    stream_load(spark, "reviews", source, out, ck).awaitTermination()
    expected = shape(spark.createDataFrame([tuple(r.values()) for b in batches for r in b], REVIEW_SCHEMA), REVIEWS)
    got = spark.read.parquet(out)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_snapshot_fold_gives_the_same_totals(spark, scratch):
    from reviewhouse.streaming import snapshot_counts

    src, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    source = StreamSource(src, spark.createDataFrame([], REVIEW_SCHEMA).schema)
    keys = ["business_id", "day"]
    snapshot = None
    for n, batch in enumerate([*BATCHES, [_review(9, date="2020-01-01 23:00:00", stars=2)]]):
        _arrive(src, n, batch)
        stream_daily_review_counts(spark, source, out, ck).awaitTermination()
        if n in (0, 1):
            snapshot = snapshot_counts(spark, out, keys, os.path.join(scratch, f"snap-{n}"), snapshot)
    full = sorted(tuple(r) for r in current_counts(spark, out, keys).collect())
    folded = sorted(tuple(r) for r in current_counts(spark, out, keys, snapshot).collect())
    assert folded == full and len(full) == 5
