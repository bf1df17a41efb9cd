"""Approximate nearest neighbours by inner product with randomly rotated one-bit codes.

All vectors are turned by the same random rotation and stored as one sign bit per dimension
with two correction scalars: the vector's length and how well its code points its way.  From
these a query estimates its inner product with every vector, and an error bound that holds
with high probability.  Only vectors whose upper bound reaches the k-th best exact score so
far are compared with their original components, so the scores returned are exact.

Vectors that do not take part are described in ``vectors``; zero vectors are left out too.
Ties go to the smaller id.  With fewer than k candidates all are returned.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.stored import stored
from reviewhouse.llm.vectors import Leaders, best, matrix, usable

#: Standard deviations of the estimate that the error bound covers.
WIDTH = 3.0
#: Queries in a block, which meets every block of the index.
QUERY_BLOCK = 512
_INDEX = "place int, ids binary, codes binary, lengths binary, fits binary, rows binary"


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(rows: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and the cosine between each vector and its code."""
    turned = rows @ turn
    lengths = np.linalg.norm(rows, axis=1)
    fits = np.abs(turned).sum(axis=1) / (lengths * np.sqrt(rows.shape[1]))
    return np.packbits(turned > 0, axis=1), lengths, fits


def estimate(
    queries: np.ndarray, codes: np.ndarray, lengths: np.ndarray, fits: np.ndarray, turn: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (query x vector) and their error bounds."""
    d = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1
    products = (queries @ turn).astype(np.float32) @ signs.T / np.sqrt(d) * (lengths / fits)
    spread = np.sqrt(np.maximum(0, 1 - fits**2) / max(1, d - 1)) / fits * lengths
    return products, WIDTH * np.linalg.norm(queries, axis=1)[:, None] * spread + 1e-5 * lengths


def search(df: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query vector about its ``k`` largest inner products over the other rows of ``df``.

    Returns query, rank (from 1), vec, score.
    """
    spark = df.sparkSession
    nonzero = F.exists("x", lambda v: v != 0)
    vectors, asked = usable(df, vec_id, vector).filter(nonzero), usable(queries, vec_id, vector).filter(nonzero)
    one = vectors.select(F.size("x")).first()
    if one is None:
        return spark.createDataFrame([], "query long, rank int, vec long, score double")
    turn = rotation(one[0])
    places = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["place", "ids", "codes", "lengths", "fits", "rows"]
        for batch in filter(len, batches):
            ids, rows = batch.column(0).to_numpy(), matrix(batch.column(1))
            parts = [ids, *encode(rows, turn), rows]
            for at in range(0, len(ids), 2048):
                cut = [pa.array([x[at : at + 2048].tobytes()], pa.binary()) for x in parts]
                place = pa.array([zlib.crc32(ids[at : at + 1].tobytes()) % places], pa.int32())
                yield pa.RecordBatch.from_arrays([place, *cut], names=names)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, rows = batch.column(0).to_numpy(), matrix(batch.column(1))
            for at in range(0, len(ids), QUERY_BLOCK):
                parts = [pa.array([x[at : at + QUERY_BLOCK].tobytes()], pa.binary()) for x in (ids, rows)]
                yield pa.RecordBatch.from_arrays(parts, names=["q_ids", "q_rows"])

    index = stored(vectors.mapInArrow(store, _INDEX), "codes")
    used = index.select("place").distinct()
    blocks = stored(asked.mapInArrow(gather, "q_ids binary, q_rows binary"), "queries")
    # Every block of queries goes to each place that holds part of the index.
    sent = blocks.withColumn("place", F.explode(F.array(*map(F.lit, sorted(r[0] for r in used.collect())))))
    pairs = sent.join(index, "place").select("q_ids", "q_rows", "ids", "codes", "lengths", "fits", "rows")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = Leaders(k)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                q_ids, ids = np.frombuffer(row[0], np.int64), np.frombuffer(row[2], np.int64)
                asked_rows = np.frombuffer(row[1]).reshape(len(q_ids), -1)
                codes = np.frombuffer(row[3], np.uint8).reshape(len(ids), -1)
                rows = np.frombuffer(row[6]).reshape(len(ids), -1)
                about, error = estimate(asked_rows, codes, np.frombuffer(row[4]), np.frombuffer(row[5]), turn)
                high = about + error
                for j, q in enumerate(q_ids.tolist()):
                    floor = leaders.floor(q)
                    if floor is None:  # the best estimates give a first floor
                        most = np.argsort(-about[j])[: 2 * k]
                        most = most[ids[most] != q]
                        sure = np.sort(rows[most] @ asked_rows[j])[::-1]
                        floor = sure[k - 1] if len(sure) >= k else -np.inf
                    near = np.flatnonzero((high[j] >= floor) & (ids != q))
                    if len(near):
                        leaders.add(q, (rows[near] * asked_rows[j]).sum(axis=1), ids[near])
            if len(leaders.found) > 50_000:
                yield leaders.batch(["query", "vec", "score"], pa.float64())
        yield leaders.batch(["query", "vec", "score"], pa.float64())

    found = pairs.mapInArrow(compare, "query long, vec long, score double")
    return best(found, k).select("query", "rank", "vec", "score")
