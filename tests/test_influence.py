"""Influence values agree with a direct solution of their equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reviewhouse.operators.influence import influence


def solve(members: list[str], links: set[tuple[str, str]]) -> dict[str, float]:
    n, at = len(members), {m: i for i, m in enumerate(members)}
    spread = np.zeros((n, n))
    for m in members:
        targets = [b for a, b in links if a == m]
        if targets:
            for b in targets:
                spread[at[b], at[m]] = 1 / len(targets)
        else:
            spread[:, at[m]] = 1 / n
    return dict(zip(members, np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15))))


def sample_links(kind: str) -> tuple[list[str], set[tuple[str, str]]]:
    draw = random.Random(2)
    members = [f"m{i}" for i in range(60)]
    if kind == "star":
        return members, {(m, "m0") for m in members[1:]}
    if kind == "ring":  # the slowest to settle: nothing mixes
        return members, {(members[i], members[(i + 1) % 30]) for i in range(30)}
    return members, {(a, b) for a in members[:45] for b in draw.sample(members, 4) if a != b}


@pytest.mark.parametrize("kind", ["random", "star", "ring"])
def test_within_a_thousandth(spark, kind):
    members, links = sample_links(kind)
    nodes = spark.createDataFrame([(m,) for m in members], "user_id string")
    found = dict(influence(nodes, spark.createDataFrame(sorted(links), "a string, b string")).collect())
    exact = solve(members, links)
    assert found.keys() == exact.keys()
    assert all(abs(found[m] - exact[m]) <= 1e-3 * exact[m] for m in members)


def test_without_links_and_members(spark):
    nodes = spark.createDataFrame([("a",), ("b",)], "user_id string")
    links = spark.createDataFrame([], "a string, b string")
    assert dict(influence(nodes, links).collect()) == {"a": 1.0, "b": 1.0}
    assert influence(nodes.limit(0), links).count() == 0
