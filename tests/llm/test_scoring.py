"""Model scores equal plain context-tree weighting; counts and base are exact."""

from __future__ import annotations

import functools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from reviewhouse.llm import scoring


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_counts_base_and_held_out_scores(spark):
    rng = random.Random(4)
    parts = "the ing er on st ré ß".split()
    text = lambda: " ".join("".join(rng.choices(parts, k=rng.randrange(1, 6))).title() for _ in range(rng.randrange(1, 60)))
    texts = [None, "", "  ", "É é A a", "x" * 50_000] + [text() for _ in range(300)] + ["same text here"] * 4
    rows = [(i, t, i % 5 != 1) for i, t in enumerate(texts)]
    out = {r.doc_id: r for r in scoring.score(spark.createDataFrame(rows, "doc_id long, text string, train boolean").repartition(4), "train").collect()}
    count = Counter(w for _, t, train in rows if train for w in tokens(t))
    n, v = sum(count.values()), len(count)
    assert len(out) == len(rows)
    for i, t, _ in rows:
        r, own = out[i], tokens(t)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), n)
        assert abs(r.base_score - sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)) < 1e-6
        assert math.isfinite(r.score) and r.score < 0
    # The base gives all new words one share; to compare, it also has to spell them.
    held = [(out[i].score, out[i].base_score, tokens(t)) for i, t, train in rows if not train and i > 4]
    spelling = sum(math.log10(20) * len(w) for *_, own in held for w in own if not count[w])
    assert sum(s for s, *_ in held) > sum(b for _, b, _ in held) - spelling


def plain_scores(rows: list[tuple]) -> dict[int, float]:
    """Context-tree weighting with a dictionary of counts for every context and bits so far."""
    end = (255,)

    def decisions(text):
        data = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()
        sequence = end * scoring.DEPTH + tuple(data) + end
        for at in range(scoring.DEPTH, len(sequence)):
            bits = format(sequence[at], "08b")
            for i in range(8):
                yield sequence[at - scoring.DEPTH : at], bits[:i], int(bits[i])

    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for _, text, train in rows:
        for context, before, bit in decisions(text) if train else ():
            for d in range(scoring.DEPTH + 1):
                own = context[scoring.DEPTH - d :]
                counts[own, before][bit] += 1
                if d:
                    longer[own[1:], before].add(own)

    def estimate(zeros, ones):
        gamma = math.lgamma
        return gamma(zeros + 0.5) + gamma(ones + 0.5) - gamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def weight(context, before):
        own = estimate(*counts[context, before])
        if len(context) == scoring.DEPTH:
            return own
        return float(np.logaddexp(own, sum(weight(c, before) for c in longer[context, before]))) - math.log(2)

    def chance(context, before):
        settled, share, result = 0.0, 1.0, 0.5
        for d in range(scoring.DEPTH + 1):
            node = context[scoring.DEPTH - d :], before
            if node not in counts:
                break
            zeros, ones = counts[node]
            one = (ones + 0.5) / (zeros + ones + 1)
            result = settled + share * one
            stop = math.exp(estimate(zeros, ones) - math.log(2) - weight(*node)) if d < scoring.DEPTH else 1
            settled, share = settled + share * stop * one, share * (1 - stop)
        return result

    def cost(context, before, bit):
        one = chance(context, before)
        return math.log10(one if bit else 1 - one)

    return {i: sum(cost(*d) for d in decisions(text)) for i, text, _ in rows}


def test_scores_equal_plain_context_trees(spark, monkeypatch):
    monkeypatch.setattr(scoring, "GATHERED", 5)
    rng = random.Random(6)
    text = lambda: " ".join("".join(rng.choices(["th", "e", "in", "é", "A", "\n"], k=3)) for _ in range(rng.randrange(12)))
    rows = [(i, text(), i % 4 > 0) for i in range(60)] + [(60, None, True), (61, "", False), (62, "zzz 日本", False), (63, "the " * 300, True)]
    df = spark.createDataFrame(rows, "doc_id long, text string, train boolean").repartition(3)
    found = {r.doc_id: r.score for r in scoring.score(df, "train").collect()}
    expected = plain_scores(rows)
    assert found.keys() == expected.keys()
    assert all(abs(found[i] - expected[i]) < 1e-6 * max(1, -expected[i]) for i in expected)


def test_repeated_ids_and_null_ids(spark):
    rows = [(1, "a b", True, 7.0), (1, "a b", True, 7.0), (1, "other", False, 7.0), (None, "a", True, 7.0)]
    found = scoring.score(spark.createDataFrame(rows, "doc_id long, text string, train boolean, score double"), "train").collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in found) == [(0, 2, 2), (1, 2, 1), (1, 3, 3), (1, 3, 3)]


def test_untrained_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b", False), (2, None, None)], "doc_id long, text string, train boolean")
    assert {(r.n_known, r.train_tokens) for r in scoring.score(df, "train").collect()} == {(0, 0)}
    assert scoring.score(df.limit(0), "train").count() == 0
