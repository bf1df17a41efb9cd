"""Compress vectors to one byte per part, with codebooks learnt by bounded k-means.

Components become integers and each vector is cut into consecutive parts.  Every part position
has a codebook, which starts as that part of the vectors with the smallest ids.  Each round
assigns all parts to their nearest entries and moves the entries to the means of their parts.

To save distances, a table in the shared folder keeps for every part its closest entries, a lower
bound on the distance to each, and one outer bound for all others.  When entries move, bounds
shrink by the distance moved.  A part whose own distance is below all its bounds stays as it is.
One that is below the outer bound looks at its listed entries only, and any other at the whole
codebook.  Whatever the bounds leave open is settled by exact integer distances, ties to the lower
entry, so the result is that of comparing everything.  The list grows where whole codebooks were
searched and shrinks where its end was not needed, block by block.

Vectors that do not take part are described in ``vectors``; they get no code.  Scaled components
beyond ``LIMIT`` count as that.  Rows that share an id are separate vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.stored import release, stored
from reviewhouse.llm.vectors import matrix, usable

#: Largest scaled component: sums of squared differences stay exact in double precision.
LIMIT = 1 << 22
#: Entries listed for each part at first, at least and at most.
LISTED, FEWEST, MOST = 4, 2, 16
_SLACK = 1e-6


def _down(bounds: np.ndarray) -> np.ndarray:
    """Half-precision numbers that are not above the given ones."""
    small = np.clip(bounds, 0, 60_000).astype(np.float16)
    return np.where(small > bounds, np.nextafter(small, np.float16(0)), small)


def _squares(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all entries."""
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ book.T + (book**2).sum(axis=1)


def search(rows: np.ndarray, book: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Closest entries, their bounds with the outer one last, and the least squared distance."""
    away = _squares(rows, book)
    order = np.argsort(away, axis=1, kind="stable")
    ranked = np.sqrt(np.take_along_axis(away, order, axis=1))
    outer = ranked[:, listed : listed + 1] if listed < len(book) else np.full((len(rows), 1), np.inf)
    return order[:, :listed], np.hstack([ranked[:, :listed], outer]), away[np.arange(len(rows)), order[:, 0]]


def refine(
    rows: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The same from earlier entries and bounds; also how long the list should be next time."""
    bounds = bounds.astype(float) - np.hstack([moved[near], np.full((len(rows), 1), moved.max())])
    best = ((rows - book[near[:, 0]]) ** 2).sum(axis=1)
    bounds[:, 0] = np.sqrt(best)
    reach = bounds[:, 0] * (1 + _SLACK) + _SLACK
    far = reach >= bounds[:, -1]
    close = np.flatnonzero(~far & (reach >= bounds[:, 1:].min(axis=1)))
    deepest = 0
    if len(close):
        options = np.sort(near[close], axis=1)  # equal distances then go to the lower entry
        away = ((rows[close, None] - book[options]) ** 2).sum(axis=2)
        order = np.argsort(away, axis=1, kind="stable")
        chosen = np.take_along_axis(options, order, axis=1)
        deepest = int((near[close] == chosen[:, :1]).argmax(axis=1).max())
        near[close], best[close] = chosen, away[np.arange(len(close)), order[:, 0]]
        bounds[close, :-1] = np.sqrt(np.take_along_axis(away, order, axis=1))
    listed = near.shape[1]
    if far.any():
        near[far], bounds[far], best[far] = search(rows[far], book, listed)
    wanted = 2 * listed if far.mean() > 0.1 else max(FEWEST, deepest + 1)
    return near, bounds, best, wanted


def _resized(near: np.ndarray, bounds: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray]:
    """Shorten lists; the outer bound then covers what they lose."""
    return near[..., :listed], np.concatenate([bounds[..., :listed], bounds[..., listed:].min(axis=-1, keepdims=True)], axis=-1)


def _blobs(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _assign(table: DataFrame, cuts: np.ndarray, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """Assign all parts; ``table`` has row, x and, after the first round, near and bounds."""
    parts, entries = len(cuts) - 1, len(books)

    def block(x: np.ndarray, near: np.ndarray | None, bounds: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, wanted = [], min(LISTED, entries)
        for p in range(parts):
            rows, book = x[:, cuts[p] : cuts[p + 1]], books[:, cuts[p] : cuts[p + 1]]
            if near is None:
                found.append(search(rows, book, wanted))
            else:
                *kept, ask = refine(rows, book, moved[:, p], near[:, p], bounds[:, p])
                found.append(kept)
                wanted = max(wanted if p else 0, ask)
        near, bounds, best = (np.stack(a, axis=1) for a in zip(*found))
        listed = min(wanted, MOST, entries)
        if listed > near.shape[2]:  # longer lists need the whole codebooks once
            found = [search(x[:, a:b], books[:, a:b], listed) for a, b in zip(cuts[:-1], cuts[1:])]
            near, bounds = (np.stack(a, axis=1) for a in list(zip(*found))[:2])
        return *_resized(near, bounds, listed), best.sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            if moved is None:
                groups = [(batch, None)]
            else:  # blocks of different list lengths may share a batch
                sizes = np.array([len(v) for v in batch.column(2).to_pylist()]) // parts
                groups = [(batch.take(pa.array(np.flatnonzero(sizes == s))), int(s)) for s in np.unique(sizes)]
            for rows, listed in groups:
                x = np.frombuffer(b"".join(rows.column(1).to_pylist()), np.int32).reshape(len(rows), -1).astype(float)
                near = bounds = None
                if listed:
                    near, bounds = (np.frombuffer(b"".join(rows.column(i).to_pylist()), kind).reshape(len(rows), parts, -1)
                                    for i, kind in ((2, np.uint8), (3, np.float16)))
                near, bounds, best = block(x, None if near is None else near.astype(np.int64), bounds)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), _blobs(near.astype(np.uint8)), _blobs(_down(bounds)),
                     _blobs(near[:, :, 0].astype(np.uint8)), pa.array(best.astype(np.int64))],
                    names=["row", "x", "near", "bounds", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    schema = table.select("row", "x").schema.add("near", "binary").add("bounds", "binary").add("code", "binary").add("error", "long")
    return table.select(*[c for c in ("row", "x", "near", "bounds") if c in kinds]).mapInArrow(run, schema)


def _means(table: DataFrame, cuts: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Entries moved to the means of their parts, rounded down; entries without parts stay."""
    entries, width = books.shape
    part = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((entries, width), np.int64), np.zeros((entries, width), np.int64)
        for batch in filter(len, batches):
            x = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32).reshape(len(batch), -1)
            code = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(len(batch), -1)[:, part]
            at = (code, np.broadcast_to(np.arange(width), code.shape))
            np.add.at(total, at, x)
            np.add.at(members, at, 1)
        used = np.nonzero(members)
        columns = [used[0].astype(np.int32), used[1].astype(np.int32), total[used], members[used]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["entry", "place", "total", "members"])

    sums = table.select("x", "code").mapInArrow(run, "entry int, place int, total long, members long")
    sums = sums.groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
    after = books.copy()
    for entry, place, total, members in sums.collect():  # one row per codebook component
        after[entry, place] = total // members
    return after


def compress(
    df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors that take part, and the codebook (entries by components) of each part.

    The table has the other columns of ``df``, ``code`` (one byte per part) and ``error`` (squared
    distance between the scaled vector and its entries).  A codebook holds up to 256 entries, and
    as many as there are vectors if these are fewer.
    """
    rest = F.struct(*(c for c in df.columns if c != vector and c.lower() not in ("code", "error")))
    good = usable(df.select(rest.alias("row"), F.col(vector).alias("v")), "row", "v").toDF("row", "x")
    whole = F.transform("x", lambda v: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(v * scale))).cast("double"))
    good = good.withColumn("x", whole)
    seeds = good.orderBy(F.col("row")[vec_id], "x").limit(entries).select("x").collect()
    if not seeds:
        return good.select("row.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), []
    books = np.array([s.x for s in seeds])
    width = books.shape[1]
    cuts = np.array([len(a) for a in np.array_split(np.arange(width), parts)]).cumsum()
    cuts = np.concatenate([[0], cuts])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = matrix(batch.column(1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), _blobs(x)], names=["row", "x"])

    packed = good.mapInArrow(pack, good.select("row").schema.add("x", "binary"))
    moved, table, earlier = None, packed, None
    for _ in range(rounds):
        table = stored(_assign(table, cuts, books, moved), "vector_codes")
        if earlier is not None:
            release(earlier)
        after, earlier = _means(table, cuts, books), table
        moved = np.sqrt(np.stack([((after - books)[:, a:b] ** 2).sum(axis=1) for a, b in zip(cuts[:-1], cuts[1:])], axis=1))
        books = after
    final = stored(_assign(table, cuts, books, moved).select("row", "code", "error"), "vector_codes")
    if earlier is not None:
        release(earlier)
    return final.select("row.*", "code", "error"), [books[:, a:b].astype(np.int64) for a, b in zip(cuts[:-1], cuts[1:])]
