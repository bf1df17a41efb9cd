"""Codes, errors and codebooks agree with k-means that compares every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from reviewhouse.llm import vector_codes


def plain(vectors: list[list[float]], parts: int, entries: int, rounds: int, scale: int):
    x = np.floor(scale * np.array(vectors)).astype(int)
    codes, errors, books = [], np.zeros(len(x), int), []
    for part in np.array_split(np.arange(x.shape[1]), parts):
        rows, book = x[:, part], x[:entries, part].copy()
        for turn in range(rounds + 1):
            away = ((rows[:, None] - book) ** 2).sum(axis=2)
            code = away.argmin(axis=1)
            if turn < rounds:
                for e in set(code.tolist()):
                    book[e] = rows[code == e].sum(axis=0) // (code == e).sum()
        codes.append(code)
        errors += away.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), errors, books


@pytest.mark.parametrize("rounds", [0, 2, 6])
def test_matches_full_comparison(spark, rounds):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(9, 12))
    vectors = (centres[draw.integers(0, 9, 700)] + draw.normal(scale=0.2, size=(700, 12))).tolist()
    vectors[50:60] = vectors[:10]  # repeated vectors, so equal entries and ties
    vectors[70] = [0.0] * 12
    odd = [None, [], [float("nan")] * 12, [1.0] * 11 + [None], [float("inf")] * 12, [1.0] * 5]
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors)] + [(-1 - i, v, 0) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code long").repartition(4)
    found, books = vector_codes.compress(df, parts=5, entries=40, rounds=rounds, scale=16)
    assert found.columns == ["vec_id", "code", "error"]
    found = sorted(found.collect())
    codes, errors, expected = plain(vectors, 5, 40, rounds, 16)
    assert [r.vec_id for r in found] == list(range(700))
    assert [list(r.code) for r in found] == codes.tolist()
    assert [r.error for r in found] == errors.tolist()
    assert all((a == b).all() for a, b in zip(books, expected, strict=True))


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>")
    found, books = vector_codes.compress(df, parts=2)
    assert [(list(r.code), r.error) for r in found.collect()] == [([0, 0], 0)] * 2
    assert [b.tolist() for b in books] == [[[128], [128]], [[256], [256]]]
    assert vector_codes.compress(df.limit(0))[0].count() == 0
