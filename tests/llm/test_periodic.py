"""Periodic runs and collapsed texts agree with a direct search over all starts and periods."""

from __future__ import annotations

import random
import re

from reviewhouse.llm import periodic


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)  # the smallest period comes first
            start = end - q + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def sample_texts() -> list[str | None]:
    draw = random.Random(5)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "la la\tla la\nla la LA la la", "a b " * 30, "á b" * 9]
    texts += ["x " * 3000 + "y", "a b a b a b a b a a a a a a a a b a b a b a b", "same text", "same text"]
    for _ in range(150):
        words = [draw.choice("abc") for _ in range(draw.randrange(40))]
        unit = [draw.choice("ab") for _ in range(draw.randrange(1, 23))]
        words += unit * draw.randrange(1, 7) + unit[: draw.randrange(len(unit) + 1)] + words[:5]
        texts.append(" ".join(words))
    return texts


def test_matches_direct_search(spark):
    texts = sample_texts()
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = periodic.find_runs(df.repartition(3))
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = runs_of(words)
        assert [tuple(r) for r in rows[i].runs] == expected, text
        assert rows[i].collapsed == collapsed(words, expected)


def test_empty_table(spark):
    assert periodic.find_runs(spark.createDataFrame([], "text string")).count() == 0
