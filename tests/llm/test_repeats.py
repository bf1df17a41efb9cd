"""Removed bytes against a set of all 100-byte strings seen so far."""

from __future__ import annotations

import random

import pytest

from reviewhouse.llm import repeats


def brute(rows):
    seen, out = set(), []
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            part = data[i : i + 100]
            if part in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(part)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def corpus(seed):
    rng = random.Random(seed)
    words = ["wé" + str(i) for i in range(400)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    shared = [line(rng.randrange(10, 60)) for _ in range(6)]
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 101, "ab" * 300, "ba" * 200, shared[0], shared[0], shared[0][:101]]
    for _ in range(60):
        parts = [line(rng.randrange(1, 40)) if rng.random() < 0.6 else rng.choice(shared) for _ in range(rng.randrange(1, 6))]
        texts.append(rng.choice(["", " ", "\n"]).join(parts))
    texts += [t[: len(t) // 2] + "!" + t[len(t) // 2 :] for t in texts[15:35]]
    rng.shuffle(texts)
    return [(3 * i - 50, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_same_bytes_as_a_set_of_all_strings(spark, seed):
    rows = corpus(seed)
    df = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, kept int").repartition(5)
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(df).collect())
    assert got == brute(rows)


def test_levels_keep_the_earliest():
    import numpy as np

    rng, index, seen = np.random.default_rng(0), repeats.Levels(), []
    for _ in range(40):
        part = [rng.integers(0, 50, 20).astype(np.uint64), rng.integers(0, 9, 20), rng.integers(0, 99, 20)]
        index.add(*part)
        seen += list(zip(*(x.tolist() for x in part)))
        assert len(index.levels) <= 8
    keys, docs, starts = index.kept()
    first = {k: min(x[1:] for x in seen if x[0] == k) for k, *_ in seen}
    assert dict(zip(keys.tolist(), zip(docs.tolist(), starts.tolist()))) == first
    assert len(index.found()[0]) == len(seen) - len(first)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_other_columns_come_along(spark):
    rows = [(1, "a" * 150, "x", None), (2, "b" * 40, None, 7), (3, "a" * 150, "z", 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string, place int").repartition(2)
    got = repeats.remove_repeats(df, carry=["kept", "place"]).select("doc_id", "n_removed", "carried.*").collect()
    assert sorted(map(tuple, got)) == [(1, 149, "x", None), (2, 0, None, 7), (3, 150, "z", 9)]


def test_rows_with_one_id_keep_one_copy(spark):
    rows = [(1, "a%d " % n * 60) for n in (10, 11)] + [(2, "".join(map(str, range(200))))] * 3 + [(3, "short")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = repeats.remove_repeats(df).collect()
    assert len(got) == len(rows)
    assert sorted(r.n_removed for r in got if r.doc_id == 2) == [0, 490, 490]
    assert sorted(bytes(r.kept)[:3] for r in got if r.doc_id == 1) == [b"a10", b"a11"]
    assert [bytes(r.kept) for r in got if r.doc_id == 3] == [b"short"] * 2


def test_short_phrases_cost_nothing(spark):
    # Made-up texts that share a phrase of 60 bytes, so no string of 100 bytes.
    rng = random.Random(6)
    noise = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200))
    phrase = noise()[:60]
    df = spark.createDataFrame([(i, 0, noise() + phrase + noise()) for i in range(50)], "doc long, number long, text string")
    assert repeats._find(df, 3).filter("open").isEmpty()
    opening = df.selectExpr("doc", "number", f"concat('{noise()[:60]}', text) AS text")
    assert repeats._find(opening, 3).filter("open").isEmpty()
