"""Links among similar sets connect the same sets as comparing all pairs."""

from __future__ import annotations

import time

import numpy as np
import pytest

from reviewhouse.llm.set_links import SetLinks


def connected(n: int, links) -> list[int]:
    label = list(range(n))

    def root(i):
        while label[i] != i:
            label[i] = label[label[i]]
            i = label[i]
        return i

    for a, b in links:
        x, y = sorted((root(a), root(b)))
        label[y] = x
    return [root(i) for i in range(n)]


def found(sets: list[set[int]], groups: list[int]) -> list[tuple[int, int]]:
    flat = np.array([e for s in sets for e in sorted(s)], np.uint64)
    finder = SetLinks(np.array([len(s) for s in sets]), flat, np.array(groups), 75)
    return [(int(a), int(b)) for x, y in finder.find() for a, b in zip(x, y)]


def variants(seed: int, count: int, length: int, changes: int) -> list[set[int]]:
    """Sets made from a common one by replacing runs of elements, some of them with common replacements."""
    draw = np.random.default_rng(seed)
    out = []
    for _ in range(count):
        items = list(range(length))
        for _ in range(draw.integers(0, changes + 1)):
            at, width = draw.integers(0, length), draw.integers(1, 6)
            new = draw.integers(0, 4) * 1000 if draw.random() < 0.4 else draw.integers(1, 10**9) * 1000
            items[at : at + width] = [int(new) + 100 + at + k for k in range(draw.integers(0, width + 2))]
        out.append(set(items) or {7})
    return out


@pytest.mark.parametrize(("length", "changes"), [(8, 1), (30, 1), (30, 3), (45, 4), (60, 2)])
@pytest.mark.parametrize("seed", [1, 2])
def test_same_components_as_all_pairs(seed, length, changes):
    sets = variants(seed, 500, length, changes)
    similar = lambda a, b: 100 * len(a & b) >= 75 * len(a | b)
    true = [(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j])]
    links = found(sets, list(range(len(sets))))
    assert all(similar(sets[a], sets[b]) for a, b in links)
    assert connected(len(sets), links) == connected(len(sets), true)
    groups = [i // 2 * 2 for i in range(len(sets))]  # neighbours count as connected already
    given = [(i, g) for i, g in enumerate(groups)]
    assert connected(len(sets), found(sets, groups) + given) == connected(len(sets), true + given)


def test_work_stays_small_for_many_texts_from_one_template():
    """Forty thousand sets, each five elements off the common one, none of them similar."""
    sets = [set(range(30)) - set(range(p, p + 5)) | {10**6 + 5 * i + k for k in range(5)} for i in range(40_000) for p in [i % 26]]
    begin = time.monotonic()
    assert found(sets, list(range(len(sets)))) == []
    assert time.monotonic() - begin < 60
