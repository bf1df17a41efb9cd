"""Shards are even to one document, slots have no gaps and links stay together."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from reviewhouse.llm import sharding


@pytest.mark.parametrize(("rows", "shards"), [(1, 4), (5, 8), (997, 10)])
def test_even_shards_with_few_cut_links(spark, rows, shards):
    # A third of the rows share one link; others come in pairs, alone, or without a link.
    link = lambda i: "hot" if i % 3 == 0 else f"pair{i // 6}" if i % 3 == 1 else None if i % 2 else f"own{i}"
    data = [(i // 2, link(i), 9) for i in range(rows)]
    df = spark.createDataFrame(data, "doc_id long, link string, slot int").repartition(3)
    out = sharding.shard_linked(df, shards, "link").collect()
    assert sorted((r.doc_id, r.link or "") for r in out) == sorted((d, x or "") for d, x, _ in data)
    sizes = Counter(r.shard for r in out)
    assert all(0 <= s < shards for s in sizes)
    assert max(sizes.values()) - min(sizes.get(s, 0) for s in range(shards)) <= 1
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    if rows > 100:
        homes = defaultdict(set)
        for r in out:
            homes[r.link].add(r.shard)
        split = [k for k, s in homes.items() if k and k.startswith("pair") and len(s) > 1]
        assert not split
        assert len(homes["hot"]) <= shards // 3 + 3


def test_links_that_fit_stay_whole(spark):
    """Groups of up to two thirds of a shard, among enough documents without a link."""
    sizes = [16, 6, 16, 2, 3, 11, 16, 2, 6, 9] * 3
    links = [f"group{i}" for i, n in enumerate(sizes) for _ in range(n)]
    rows = [(i, x) for i, x in enumerate(links + [None] * (1000 - len(links)))]
    out = sharding.shard_linked(spark.createDataFrame(rows, "doc_id long, link string").repartition(5), 40, "link").collect()
    assert set(Counter(r.shard for r in out).values()) == {25}
    assert len({(r.link, r.shard) for r in out if r.link}) == len(sizes)


def test_empty_table(spark):
    assert sharding.shard_linked(spark.createDataFrame([], "doc_id long, link long"), 4, "link").count() == 0
