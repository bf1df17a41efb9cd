"""Suggestions are new to their member, complete, and find planted tastes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from reviewhouse.plans import recommend


def reviews_of(spark, rows):
    return spark.createDataFrame(rows, "user_id string, business_id string, review_date string")


def planted_reviews(groups: int) -> list[tuple[str | None, str | None, str | None]]:
    """Members who review 6 of their group's 25 businesses, and now and then one that all know."""
    draw = random.Random(1)
    rows = []
    for m in range(600):
        own = [f"b{m % groups}-{i}" for i in draw.sample(range(25), 6)] + [f"hot{draw.randrange(3)}"]
        draw.shuffle(own)
        rows += [(f"m{m}", b, f"2024-01-{d + 1:02} 10:00:00") for d, b in enumerate(own)]
    return rows


def test_planted_tastes_are_found(spark):
    suggestions, report = recommend.learn_suggestions(reviews_of(spark, planted_reviews(8)))
    assert report.held_out == 600 and report.groups > 1
    assert report.share > 2 * report.most_reviewed_share
    assert suggestions.count() == 6000


def test_without_common_taste_the_most_reviewed_win(spark):
    rows = planted_reviews(1)[:1000]
    rows += [("m1", None, "2024-02-01 10:00:00"), (None, "b0-1", None), rows[0], ("single", "b0-1", None), ("undated", "b0-1", "x"),
             ("undated", "b0-2", "2024-13-01 00:00:00"), ("tied", "b0-4", "2025-01-01 00:00:00"), ("tied", "b0-3", "2025-01-01 00:00:00")]
    suggestions, report = recommend.learn_suggestions(reviews_of(spark, rows))
    assert report.groups == 1
    dated = defaultdict(dict)
    for user, business, when in rows:
        if user and business:
            dated[user][business] = max(when if when and when[:2] == "20" and when[5:7] < "13" else "", dated[user].get(business, ""))
    training = {u: set(b) for u, b in dated.items()}
    for user, own in dated.items():
        newest = max(own.values())
        if len(own) > 1 and newest:
            training[user].remove(min(b for b, when in own.items() if when == newest))
    counts = Counter(b for own in training.values() for b in own)
    ranking = sorted(counts, key=lambda b: (-counts[b], b))
    found = defaultdict(dict)
    for r in suggestions.collect():
        found[r.user_id][r.recommendation_rank] = r.business_id
    assert found == {u: dict(enumerate([b for b in ranking if b not in own][:10], 1)) for u, own in training.items()}


def test_members_who_reviewed_nearly_everything(spark, monkeypatch):
    monkeypatch.setattr(recommend, "FRONT", 3)  # places beyond it take the other join
    rows = [("all", f"b{i}", None) for i in range(12)] + [("one", "b0", None), ("two", "b12", None)]
    suggestions, _ = recommend.learn_suggestions(reviews_of(spark, rows))
    per_member = defaultdict(list)
    for r in suggestions.orderBy("recommendation_rank").collect():
        per_member[r.user_id].append(r.business_id)
    assert per_member["all"] == ["b12"] and len(per_member["one"]) == 10 == len(set(per_member["two"]))
    assert recommend.learn_suggestions(reviews_of(spark, rows[:0]))[0].count() == 0
