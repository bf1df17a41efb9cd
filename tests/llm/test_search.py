"""Vector searches against comparing all pairs."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from reviewhouse.llm import exact_search, onebit_search


def odd_vectors(n=700, d=12, seed=2):
    rng = np.random.default_rng(seed)
    rows = [(int(i), [float(v) for v in x]) for i, x in enumerate(rng.standard_normal((n, d)) * rng.random((n, 1)) * 2)]
    same = rows[3][1]
    rows += [(n + i, same) for i in range(200)]  # one very common vector
    rows += [(2000, None), (2001, [math.nan] * d), (2002, [math.inf] * d), (2003, [None] * d), (2004, [1.0]), (2005, [0.0] * d), (2006, [])]
    return rows


def brute(rows, queries, k, change, zero):
    kept = [(i, x) for i, x in rows if x and len(x) == 12 and all(v is not None and math.isfinite(v) for v in x)]
    kept = [(i, x) for i, x in kept if zero or any(x)]
    ids, m = np.array([i for i, _ in kept]), change(np.array([x for _, x in kept]))
    out = {}
    for i, q in zip(ids.tolist(), m):
        if queries(i):
            scores = (m * q).sum(axis=1)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out[i] = [(r + 1, int(ids[j]), scores[j]) for r, j in enumerate(order)]
    return out


def collected(df):
    out = {}
    for r in sorted(df.collect()):
        out.setdefault(r["query"], []).append((r["rank"], r.vec, r.score))
    return out


def test_exact_search_equals_brute_force(spark):
    rows = odd_vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = collected(exact_search.search(df, df.filter("vec_id % 7 = 0"), k=5))
    assert got == brute(rows, lambda i: i % 7 == 0, 5, lambda m: np.floor(256 * m), True)


@pytest.mark.parametrize("search", [exact_search.search, onebit_search.search])
def test_few_or_no_vectors(spark, search):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None)], "vec_id long, embedding array<float>")
    assert [tuple(r)[:3] for r in search(df, df).orderBy("query").collect()] == [(1, 1, 2), (2, 1, 1)]
    assert search(df.filter("vec_id = 3"), df).count() == 0


def test_onebit_search_recall_and_scores(spark, sf01):
    rows = odd_vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = collected(onebit_search.search(df, df.filter("vec_id % 7 = 0"), k=20))
    wanted = brute(rows, lambda i: i % 7 == 0, 20, lambda m: m, False)
    assert got.keys() == wanted.keys()
    hits = sum(len({v for _, v, _ in got[q]} & {v for _, v, _ in wanted[q]}) for q in wanted)
    assert hits >= 0.97 * 20 * len(wanted)
    exact = {i: np.array(x) for i, x in rows if x}
    assert all(abs(exact[q] @ exact[v] - s) < 1e-12 for q, found in got.items() for _, v, s in found)

    table = spark.read.parquet(os.path.join(sf01, "embeddings.parquet"))
    m = {r.vec_id: np.array(r.embedding) for r in table.collect()}
    got = collected(onebit_search.search(table, table.filter("vec_id % 20 = 0")))
    for q, found in got.items():
        top = sorted((i for i in m if i != q), key=lambda i: -(m[i] @ m[q]))[:20]
        assert len({v for _, v, _ in found} & set(top)) >= 18
