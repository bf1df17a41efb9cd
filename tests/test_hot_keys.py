"""Reports stay exact when one business holds a third of all rows (hand-built tables)."""

from __future__ import annotations

import collections
import os
import random

from reviewhouse.plans import analytics

REVIEW_SCHEMA = (
    "review_id string, user_id string, business_id string, stars bigint, useful bigint, funny bigint, "
    "cool bigint, text string, date string"
)
WORDS = ["the", "good", "bad", "tacos", "Tacos", "café", "x"]


def _build(spark, root: str):
    rng = random.Random(7)
    reviews, words = [], []
    for i in range(3000):
        biz = "hot" if i % 3 == 0 else f"b{rng.randrange(200)}"
        stars = rng.choice([1, 2, 3, 4, 5, 0, None])
        date = f"20{rng.randrange(10, 24)}-{rng.randrange(1, 13):02d}-{rng.randrange(1, 29):02d} 12:00:00"
        reviews.append((f"r{i}", f"u{rng.randrange(300)}", biz, stars, 0, 0, 0, "text", date))
        for _ in range(rng.randrange(1, 8)):
            words.append((f"r{i}", rng.choice(WORDS)))
    reviews.append(reviews[0])
    spark.createDataFrame(reviews, REVIEW_SCHEMA).write.parquet(os.path.join(root, "reviews.parquet"))
    spark.createDataFrame(words, "_c0 string, _c1 string").write.parquet(os.path.join(root, "review_words.parquet"))
    return reviews, words


def test_hot_business_summary_and_top_words(spark, scratch):
    reviews, words = _build(spark, scratch)
    got = {r.business_id: r for r in analytics.business_review_summary(spark, scratch).collect()}
    per_biz = collections.defaultdict(list)
    for r in reviews:
        per_biz[r[2]].append(r)
    assert set(got) == set(per_biz)
    hot = got["hot"]
    rated = [r[3] for r in per_biz["hot"] if r[3] is not None and 1 <= r[3] <= 5]
    assert hot.review_rows == len(per_biz["hot"]) and hot.rated_rows == len(rated)
    assert abs(hot.avg_stars - sum(rated) / len(rated)) < 1e-9

    biz_of = collections.defaultdict(set)
    for r in reviews:
        biz_of[r[0]].add(r[2])
    counts = collections.Counter((b, w) for rid, w in words for b in biz_of[rid])
    top = analytics.top_words_per_business(spark, scratch).where("business_id = 'hot'").orderBy("word_rank").collect()
    expected = sorted(((w, c) for (b, w), c in counts.items() if b == "hot"), key=lambda x: (-x[1], x[0].encode()))
    assert [(r.word, r.occurrences) for r in top] == expected[:10]
