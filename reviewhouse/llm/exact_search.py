"""Exact search for the largest integer inner products with a pivot-distance index.

Components are turned into integers.  One more coordinate lifts all vectors onto a sphere,
where a larger inner product with a query means a smaller distance.  Each vector is filed
under its nearest pivot and in a ring of that pivot by distance; the number of rings is
fixed, so their bounds fit in memory at any table size.  A query first visits the rings that
can hold the nearest vectors.  Its k-th best score then gives a radius, and by the triangle
inequality every ring whose distances differ by more than that from the query's own distance
to the pivot is left out.  The rest is visited in a second pass.

Vectors that do not take part are described in ``vectors``.  Repeated vectors are separate
candidates; ties go to the smaller id.  With fewer than k candidates all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.stored import stored
from reviewhouse.llm.vectors import Leaders, best, matrix, usable

#: Pivots, and rings for each of them: the bound on what every task knows of the index.
PIVOTS, RINGS = 32, 24
#: Candidates that a query's first visits should offer for each result wanted.
FIRST = 40
#: Queries whose best candidates a task holds before it passes them on.
HELD_QUERIES = 50_000
_BLOCK = "ring int, ids binary, rows binary"


def integers(rows: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(scale * rows)


@dataclass
class Pivots:
    """Pivots on the sphere of ``radius`` that all lifted vectors lie on."""

    points: np.ndarray
    radius2: float
    width: float

    def lift(self, rows: np.ndarray) -> np.ndarray:
        last = np.sqrt(np.maximum(0, self.radius2 - (rows**2).sum(axis=1)))
        return np.hstack([rows, last[:, None]])

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        squares = (lifted**2).sum(axis=1)[:, None] + (self.points**2).sum(axis=1) - 2 * lifted @ self.points.T
        return np.sqrt(np.maximum(0, squares))

    def rings(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's ring, numbered over all pivots, and its distance from the pivot."""
        away = self.distances(self.lift(rows))
        pivot = away.argmin(axis=1)
        near = away[np.arange(len(rows)), pivot]
        return pivot * RINGS + np.minimum(RINGS - 1, near // self.width).astype(int), near


def _index(vectors: DataFrame, pivots: Pivots, scale: int) -> DataFrame:
    """Blocks of vectors by ring, with the least and greatest distance in each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, rows = batch.column(0).to_numpy(), integers(matrix(batch.column(1)), scale)
            ring, near = pivots.rings(rows)
            order = np.argsort(ring, kind="stable")
            groups = np.split(order, np.flatnonzero(np.diff(ring[order])) + 1)
            out = [(int(ring[g[0]]), ids[g].tobytes(), rows[g].tobytes(), len(g), near[g].min(), near[g].max()) for g in groups]
            yield pa.RecordBatch.from_pylist([dict(zip(("ring", "ids", "rows", "n", "low", "high"), x)) for x in out], schema)

    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.float64(), pa.float64()]
    schema = pa.schema(list(zip(("ring", "ids", "rows", "n", "low", "high"), kinds)))
    return stored(vectors.mapInArrow(run, f"{_BLOCK}, n long, low double, high double"), "rings")


def _visits(queries: DataFrame, pivots: Pivots, bounds: np.ndarray, k: int, scale: int, first: bool) -> DataFrame:
    """Blocks of queries for each ring to visit.  ``bounds``: ring, vectors, least, greatest distance."""
    ring, size, low, high = bounds[:, 0].astype(int), bounds[:, 1], bounds[:, 2], bounds[:, 3]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, rows = batch.column(0).to_numpy(), integers(matrix(batch.column(1)), scale)
            norm2 = (rows**2).sum(axis=1)
            away = pivots.distances(np.hstack([rows, np.zeros((len(rows), 1))]))[:, ring // RINGS]
            gap = np.maximum(0, np.maximum(low - away, away - high))
            order = np.argsort(gap, axis=1, kind="stable")
            offered = np.cumsum(size[order], axis=1) - size[order]
            early = np.zeros_like(gap, bool)
            np.put_along_axis(early, order, offered < FIRST * k + 1, axis=1)
            chosen = early
            if not first:
                least = batch.column(2).to_numpy(zero_copy_only=False).astype(float)  # NaN: fewer than k so far
                reach = np.sqrt(np.maximum(0, norm2 + pivots.radius2 - 2 * least))
                slack = 1e-6 * (1 + np.sqrt(pivots.radius2) + np.sqrt(norm2))
                chosen = ~early & ~(gap > (reach + slack)[:, None])
            for j in np.flatnonzero(chosen.any(axis=0)):
                q = chosen[:, j]
                arrays = [pa.array([int(ring[j])], pa.int32()), pa.array([ids[q].tobytes()]), pa.array([rows[q].tobytes()])]
                yield pa.RecordBatch.from_arrays(arrays, names=["ring", "q_ids", "q_rows"])

    return queries.mapInArrow(run, "ring int, q_ids binary, q_rows binary")


def _scores(visits: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """The best candidates of each query among the vectors of its rings, task by task."""
    pairs = visits.join(index.select("ring", "ids", "rows"), "ring").select("q_ids", "q_rows", "ids", "rows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = Leaders(k)
        for batch in batches:
            for q_ids, q_rows, ids, rows in zip(*(c.to_pylist() for c in batch.columns)):
                q_ids, ids = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64)
                a, b = (np.frombuffer(x, float).reshape(len(n), -1) for x, n in ((q_rows, q_ids), (rows, ids)))
                # Doubles hold the sums exactly unless components are huge.
                exact = a.shape[1] * np.abs(a).max() * np.abs(b).max() < 2**53
                products = a @ b.T if exact else a.astype(np.int64) @ b.astype(np.int64).T
                for q, scores in zip(q_ids.tolist(), products.astype(np.int64)):
                    keep = ids != q
                    if (floor := leaders.floor(q)) is not None:
                        keep &= scores >= floor
                    if keep.any():
                        leaders.add(q, scores[keep], ids[keep])
            if len(leaders.found) > HELD_QUERIES:
                yield leaders.batch(["query", "vec", "score"], pa.int64())
        yield leaders.batch(["query", "vec", "score"], pa.int64())

    return pairs.mapInArrow(run, "query long, vec long, score long")


def search(
    df: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each query vector its ``k`` highest inner products over the other rows of ``df``.

    Components become floor(scale * x).  Returns query, rank (from 1), vec, score.
    """
    vectors, asked = usable(df, vec_id, vector), usable(queries, vec_id, vector)
    norm2 = F.aggregate("x", F.lit(0.0), lambda total, v: total + F.pow(F.floor(v * scale).cast("double"), F.lit(2)))
    longest = vectors.agg(F.max(norm2)).first()[0]
    spark = df.sparkSession
    if longest is None:
        return spark.createDataFrame([], "query long, rank int, vec long, score long")
    drawn = vectors.orderBy(F.xxhash64("vec"), "vec").limit(PIVOTS).select("x").collect()
    rows = integers(np.array([r.x for r in drawn]), scale)
    pivots = Pivots(rows, longest, 1.0)
    pivots.points = pivots.lift(rows)
    pivots.width = max(1e-9, 1.5 * np.sqrt(longest) / RINGS)
    index = _index(vectors, pivots, scale)
    bounds = index.groupBy("ring").agg(F.sum("n"), F.min("low"), F.max("high")).orderBy("ring").collect()
    bounds = np.array([tuple(r) for r in bounds], float)
    near = stored(best(_scores(_visits(asked, pivots, bounds, k, scale, True), index, k), k), "near")
    least = near.filter(F.col("rank") == k).select("query", F.col("score").cast("double").alias("least"))
    bounded = asked.join(least, asked["vec"] == least["query"], "left").select("vec", "x", "least")
    far = _scores(_visits(bounded, pivots, bounds, k, scale, False), index, k)
    return best(near.select("query", "vec", "score").unionByName(far), k).select("query", "rank", "vec", "score")
