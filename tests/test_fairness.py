"""Corrected ratings agree with a direct solution of their equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reviewhouse.operators.fairness import PENALTY, fair_ratings


def solve(ratings: list[tuple[str, str, float]]) -> dict[str, float]:
    raters = {r: i for i, r in enumerate(sorted({r for r, _, _ in ratings}))}
    items = {b: len(raters) + i for i, b in enumerate(sorted({b for _, b, _ in ratings}))}
    size, mean = len(raters) + len(items), np.mean([s for *_, s in ratings])
    left, right = np.eye(size) * PENALTY, np.zeros(size)
    for r, b, stars in ratings:
        at = [raters[r], items[b]]
        left[np.ix_(at, at)] += 1
        right[at] += stars - mean
    found = np.linalg.solve(left, right)
    return {b: mean + found[i] for b, i in items.items()}


@pytest.mark.parametrize("kind", ["sparse", "everybody rates everything"])
def test_within_a_thousandth(spark, kind):
    draw = random.Random(4)
    chance = 0.08 if kind == "sparse" else 1.0
    # One item is rated by everybody.
    ratings = [
        (f"u{u}", f"b{b}", float(min(5, max(1, draw.gauss(2 + u % 3 + b % 2, 1)))))
        for u in range(80) for b in range(40) if b == 0 or draw.random() < chance
    ]
    exact = solve(ratings)
    found = fair_ratings(spark.createDataFrame(ratings, "u string, b string, stars double")).collect()
    assert {r.item for r in found} == exact.keys()
    assert all(abs(r.fair_stars - exact[r.item]) <= 1e-3 * abs(exact[r.item]) for r in found)
    for r in found:
        stars = [s for _, b, s in ratings if b == r.item]
        assert (r.raters, round(r.avg_stars, 9)) == (len(stars), round(sum(stars) / len(stars), 9))


def test_without_ratings(spark):
    assert fair_ratings(spark.createDataFrame([], "u string, b string, stars double")).count() == 0
