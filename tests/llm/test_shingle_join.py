"""The shingle join against comparing all pairs of sets."""

from __future__ import annotations

import random
import re

import pytest

from reviewhouse.llm import shingle_join


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute(rows, percent):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return sorted((i, len(s), root(i)) for i, s in sets.items())


def corpus(seed):
    """Copies edited more or less, around the threshold, with a passage that many texts share."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(300))
    passage = [word() for _ in range(25)]
    texts = [None, "", " \t\n", "One two", "one  TWO", "one two three", "É x y z w v", "é x y z w v", "a a a a a a a", "a\x85b", "a b"]
    for _ in range(60):
        base = [word() for _ in range(rng.choice([3, 5, 6, 8, 12, 20, 40, 90, 160]))]
        if rng.random() < 0.5:
            base = passage + base
        texts.append(" ".join(base))
        for _ in range(rng.randrange(6)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 25 + 1)):
                copy[rng.randrange(len(copy))] = word()
            copy += [word() for _ in range(rng.randrange(1 + len(copy) // 8))]
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_same_groups_as_all_pairs(spark, seed):
    rows = corpus(seed)
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(4)
    got = sorted(tuple(r) for r in shingle_join.near_duplicates(df).collect())
    assert got == brute(rows, 75)


def test_empty_table_and_long_text(spark):
    df = spark.createDataFrame([(1, "x y z " * 200_000), (2, "x y z " * 150_000), (2, "x y z " * 150_000)], "doc_id long, text string")
    assert sorted(tuple(r) for r in shingle_join.near_duplicates(df).collect()) == [(1, 3, 1), (2, 3, 1), (2, 3, 1)]
    assert shingle_join.near_duplicates(df.limit(0)).count() == 0


def test_passage_that_many_texts_share(spark):
    """Texts that consist mostly of one passage link only where the rest is similar too."""
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, rows = words(80), []
    for i in range(130):
        own = words(rng.choice([4, 8, 12, 20, 60]))
        rows.append((3 * i, " ".join(passage + own)))
        if i % 3 == 0:
            rows.append((3 * i + 1, " ".join(passage + own[:-1] + words(rng.choice([1, 5])))))
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert sorted(tuple(r) for r in shingle_join.near_duplicates(df).collect()) == brute(rows, 75)


def test_many_short_texts_from_one_template(spark):
    """Each text differs from the others in a word or two; only some pairs reach the threshold."""
    rng = random.Random(4)
    template, rows = [f"t{i}" for i in range(34)], []
    for i in range(700):
        words = list(template)
        words[rng.randrange(34)] = f"w{rng.randrange(40 if i % 2 else 10**6)}"
        if i % 5 == 0:
            words[-1] = f"w{i}"
        if i % 50 == 0:
            words = words[:31]
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    assert sorted(tuple(r) for r in shingle_join.near_duplicates(df).collect()) == brute(rows, 75)
