"""Vectors as binary blocks for matrix work inside tasks, and the best results per query.

A vector takes part if it is not null, has no null or non-finite component and has the
length that most such vectors of the table have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Columns ``vec`` and ``x`` (doubles) of the vectors that take part."""
    plain = df.select(F.col(vec_id).alias("vec"), F.col(vector).cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = plain.filter(F.col("vec").isNotNull() & F.col("x").isNotNull() & (F.size("x") > 0) & finite)
    sizes = good.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    return good.filter(F.size("x") == (sizes[0].d if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column of doubles, all of one length."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def best(df: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their ranks; ties go to the smaller id."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


class Leaders:
    """The ``k`` best candidates of each query seen so far in one task."""

    def __init__(self, k: int):
        self.k, self.found = k, {}

    def floor(self, query: int):
        """A score that a newcomer must reach, or None while there is room."""
        kept = self.found.get(query)
        return -kept[-1][0] if kept and len(kept) == self.k else None

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(ids) > self.k:  # all that reach the k-th score stay, then ties are settled
            least = np.partition(scores, -self.k)[-self.k]
            scores, ids = scores[scores >= least], ids[scores >= least]
            order = np.lexsort((ids, -scores))[: self.k]
            scores, ids = scores[order], ids[order]
        merged = self.found.get(query, []) + [(-s, i) for s, i in zip(scores.tolist(), ids.tolist())]
        self.found[query] = sorted(merged)[: self.k]

    def batch(self, names: list[str], kind: pa.DataType) -> pa.RecordBatch:
        rows = [(q, i, -s) for q, kept in self.found.items() for s, i in kept]
        self.found = {}
        columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64())]
        return pa.RecordBatch.from_arrays([*columns, pa.array([r[2] for r in rows], kind)], names=names)
