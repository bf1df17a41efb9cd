"""Remove passages of 100 bytes or more that occurred earlier in the corpus.

Suffixes are indexed at anchors: positions that the bytes around them select, such that each
100-byte string holds one, and equal strings the same one.  An anchor stands for the run of
100-byte strings that selected it.  Anchors are dealt out by fingerprint.  Wherever they meet,
each batch becomes an array sorted by fingerprint that is merged into a logarithmic family
of levels: arrays of about the same size are merged into one of the next size, and equal
entries met while merging are repeats of the earliest one, which alone stays in the index.
Where the runs around equal anchors differ, they may still share some strings.  A shared string
reaches at least ``SIDE`` bytes beyond the anchor on one side, so only runs that are equal that far
on one side have their 100-byte strings indexed one by one in the same way.  Short grams that recur by
chance, as they do ever more often in a growing corpus, thus cost nothing.  The repeats found go
back to the documents and are cut out of the bytes.

Fingerprints have 64 bits.  All strings are judged on the input.  A null text counts as empty,
and texts under 100 bytes lose nothing.  Ids are whole numbers; rows that share one are told apart
by a number of their own and come in its order, so the first of equal rows keeps its text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewhouse.llm.arrowtext import slices, text_bytes
from reviewhouse.llm.row_numbers import numbered
from reviewhouse.llm.shingles import _BASE, _powers, mix
from reviewhouse.llm.stored import stored

#: Length of the strings compared and of the grams that serve as anchors.
LENGTH, GRAM = 100, 32
#: A string of ``LENGTH`` bytes around a gram holds at least so many on one side of it.
SIDE = (LENGTH - GRAM) // 2
#: Text bytes whose anchors are found at once, few enough for the processor's cache.
PIECE = 1 << 17
#: Entries in the smallest level of an index.
BATCH = 1 << 18
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_BLOB = "place int, docs binary, numbers binary, starts binary, counts binary, sides binary, runs binary"
_PLACED = "place int, docs binary, numbers binary, starts binary, counts binary"


class Fingerprints:
    """Fingerprints of any substring of some bytes."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(1 << max(21, len(data).bit_length()))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * power[: len(data)], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def anchors(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each anchor: its row, first string and number of strings, and fingerprints.

    These are of the gram, of its sides (the gram with what comes before it in the upper half, with
    what follows in the lower) and of the whole run.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, *[none.view(np.uint64)] * 3
    prints = Fingerprints(data)
    at = np.arange(len(data) - GRAM + 1)
    bits = np.uint64(len(data).bit_length())
    least = (prints.of(at, at + GRAM) >> bits << bits) | at.astype(np.uint64)
    width, span = LENGTH - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    start = np.flatnonzero(np.arange(len(least)) + LENGTH <= offsets[row + 1])
    anchor = (least[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(start)))
    low, anchor = start[first], anchor[first]
    whole = prints.of(low, low + count - 1 + LENGTH) + mix((anchor - low).astype(np.uint64) * np.uint64(128) + count.astype(np.uint64))
    # Where no string of the run reaches that far on a side, nothing is shared there.
    before, after = whole.copy(), whole.copy()
    far = np.flatnonzero(low <= anchor - SIDE)
    before[far] = prints.of(anchor[far] - SIDE, anchor[far] + GRAM)
    far = np.flatnonzero(low + count > anchor - SIDE)
    after[far] = prints.of(anchor[far], anchor[far] + GRAM + SIDE)
    sides = (before >> np.uint64(32) << np.uint64(32)) | (after >> np.uint64(32))
    return row[low], low - offsets[row[low]], count, prints.of(anchor, anchor + GRAM), sides, whole


def _recurring(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    again = np.zeros(len(values), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again


class Levels:
    """A logarithmic family of sorted arrays that keeps the earliest entry of each key.

    Entries are ordered by their first ``ordered`` columns: the key, then the place in the corpus.
    """

    def __init__(self, ordered: int = 3):
        self.ordered = ordered
        self.levels: list[tuple[np.ndarray, ...]] = []
        self.repeats: list[tuple[np.ndarray, ...]] = []

    def add(self, keys: np.ndarray, *more: np.ndarray) -> None:
        level = self._settled((keys, *more))
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            level = self._settled(tuple(map(np.concatenate, zip(self.levels.pop(), level))))
        self.levels.append(level)

    def _settled(self, level: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        """Sort by key and place; all but the first of a key are repeats."""
        order = np.argsort(level[0])
        keys = level[0][order]
        again = np.zeros(len(order), bool)
        again[1:] = keys[1:] == keys[:-1]
        tied = again.copy()
        tied[:-1] |= again[1:]
        equal = order[tied]  # few keys repeat, and only those are sorted by place
        order[tied] = equal[np.lexsort([x[equal] for x in level[: self.ordered]][::-1])]
        level = tuple(x[order] for x in level)
        self.repeats.append(tuple(x[again] for x in level[1:]))
        return tuple(x[~again] for x in level)

    def kept(self) -> tuple[np.ndarray, ...]:
        while len(self.levels) > 1:
            self.levels.append(self._settled(tuple(map(np.concatenate, zip(self.levels.pop(), self.levels.pop())))))
        return self.levels[0]

    def found(self) -> tuple[np.ndarray, ...]:
        return tuple(map(np.concatenate, zip(*self.repeats)))


def _dealt(place: np.ndarray, columns: list[np.ndarray], names: list[str], extra: dict | None = None) -> Iterator[pa.RecordBatch]:
    """One row of packed arrays for each place."""
    small = place.max(initial=0) < 1 << 16  # such numbers are sorted in linear time
    order = np.argsort(place.astype(np.uint16) if small else place, kind="stable")
    for cut in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
        if len(cut):
            blobs = [pa.array([x[cut].tobytes()], pa.binary()) for x in columns]
            yield pa.RecordBatch.from_arrays([pa.array([int(place[cut[0]])], pa.int32()), *blobs], names=names)


def _unpacked(batches: Iterator[pa.RecordBatch], kinds: list) -> Iterator[tuple[np.ndarray, ...]]:
    """The packed arrays of many rows, joined until they hold a batch for the index."""
    held, size = [], 0
    for batch in batches:
        for blobs in zip(*(c.to_pylist() for c in batch.columns[1:])):
            held.append([np.frombuffer(b, k) for b, k in zip(blobs, kinds)])
            size += len(held[-1][0])
            if size >= BATCH:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _beside_texts(texts: DataFrame, placed: DataFrame, places: int, use, schema: str) -> DataFrame:
    """Bring packed positions to their documents; ``use`` gets a batch of texts and its positions.

    Positions come as the first and last place of each text in arrays of starts and counts.
    Columns of ``texts`` after doc, number and text are added to what ``use`` returns, one row per text.
    """
    more = [texts.schema[name] for name in texts.columns[3:]]
    slim = texts.select(F.pmod("doc", F.lit(places)).cast("int").alias("place"), F.lit(1).alias("kind"), *texts.columns)
    packed = ["docs", "numbers", "starts", "counts"]
    for name in packed:
        slim = slim.withColumn(name, F.lit(None).cast("binary"))
    slim = slim.select("place", "kind", "doc", "number", "text", *packed, *(f.name for f in more))
    other = placed.select("place", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("doc"), F.lit(None).cast("long").alias("number"), F.lit(None).cast("string").alias("text"), *packed, *(F.lit(None).cast(f.dataType).alias(f.name) for f in more))
    # Positions come before the texts of their place.
    together = slim.union(other).repartition(places, "place").sortWithinPartitions("place", "kind")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, known = None, [], None
        for batch in batches:
            place, kind = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for cut in np.split(np.arange(len(batch)), np.flatnonzero((np.diff(place) != 0) | (np.diff(kind) != 0)) + 1):
                if not len(cut):
                    continue
                part = batch.slice(int(cut[0]), len(cut))
                if place[cut[0]] != now:
                    now, held, known = place[cut[0]], [], None
                if not kind[cut[0]]:
                    for blobs in zip(*(part.column(i).to_pylist() for i in (5, 6, 7, 8))):
                        held.append([np.frombuffer(b, k) for b, k in zip(blobs, (np.int64, np.int64, np.int32, np.uint8))])
                    continue
                if known is None:
                    found = list(map(np.concatenate, zip(*held))) if held else [np.zeros(0, np.int64)] * 4
                    order = np.lexsort(found[2::-1])
                    known, held = [x[order].astype(np.int64) for x in found], []
                for piece in slices(part, 4):
                    docs, numbers = piece.column(2).to_numpy(), piece.column(3).to_numpy()
                    first, last = (np.searchsorted(known[0], docs, side=side) for side in ("left", "right"))
                    for i in np.flatnonzero((numbers > 0) & (first < last)):  # other rows have the same id
                        own = known[1][first[i] : last[i]]
                        first[i], last[i] = first[i] + np.searchsorted(own, [numbers[i], numbers[i] + 1])
                    for out in use(docs, numbers, piece.column(4), first, last, *known[2:]):
                        names = [*out.schema.names, *piece.schema.names[9:]]
                        yield pa.RecordBatch.from_arrays([*out.columns, *piece.columns[9:]], names=names)

    return together.mapInArrow(run, StructType([*StructType.fromDDL(schema), *more]))


def _find(texts: DataFrame, places: int) -> DataFrame:
    """Runs of strings by first string and count: ``open`` ones must be compared string by string."""
    names = [c.split()[0] for c in _BLOB.split(", ")]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2, 8 << 20):
                found = []
                for piece in slices(part, 2, PIECE):
                    row, low, count, gram, sides, whole = anchors(*text_bytes(piece.column(2)))
                    place = (gram % np.uint64(places)).astype(np.int32)
                    found.append((place, piece.column(0).to_numpy()[row], piece.column(1).to_numpy()[row], low.astype(np.int32), count.astype(np.uint8), sides, whole))
                place, *columns = map(np.concatenate, zip(*found))
                yield from _dealt(place, columns, names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Levels(ordered=4)
        for *where, sides, runs in _unpacked(batches, [np.int64, np.int64, np.int32, np.uint8, np.uint64, np.uint64]):
            index.add(runs, *where, sides)
        if not index.levels:
            return
        _, *where, sides = index.kept()
        apart = _recurring(sides >> np.uint64(32)) | _recurring(sides & np.uint64((1 << 32) - 1))
        for is_open, columns in ((True, [x[apart] for x in where]), (False, index.found()[:4])):
            for batch in _dealt((columns[0] % places).astype(np.int32), columns, names[:5]):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([is_open])], names=[*batch.schema.names, "open"])

    filed = texts.mapInArrow(file, _BLOB).repartition(places, "place")
    return stored(filed.mapInArrow(meet, f"{_PLACED}, open boolean"), "runs")


def _windows(texts: DataFrame, open_runs: DataFrame, places: int) -> DataFrame:
    """Repeats among the single strings of open runs."""

    def cut(docs, numbers, column: pa.Array, first, last, starts: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        offsets, data = text_bytes(column)
        total = last - first
        if not total.sum():
            return
        row = np.repeat(np.arange(len(docs)), total)
        run = np.arange(total.sum()) - (np.cumsum(total) - total)[row] + first[row]
        count = counts[run]
        owner = np.repeat(np.arange(len(run)), count)
        start = starts[run][owner] + np.arange(count.sum()) - (np.cumsum(count) - count)[owner]
        at = offsets[row[owner]] + start
        prints = Fingerprints(data)
        # A string and its gram go to the same place, whatever run they were found in.
        keys = prints.of(at, at + LENGTH)
        columns = [docs[row[owner]], numbers[row[owner]], start.astype(np.int32), keys]
        yield from _dealt((keys % np.uint64(places)).astype(np.int32), columns, ["place", "docs", "numbers", "starts", "keys"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Levels(ordered=4)
        for *where, keys in _unpacked(batches, [np.int64, np.int64, np.int32, np.uint64]):
            index.add(keys, *where)
        if index.levels:
            index.kept()
            docs, numbers, starts = index.found()
            columns = [docs, numbers, starts, np.ones(len(docs), np.uint8)]
            yield from _dealt((docs % places).astype(np.int32), columns, ["place", "docs", "numbers", "starts", "counts"])

    filed = _beside_texts(texts, open_runs, places, cut, "place int, docs binary, numbers binary, starts binary, keys binary")
    return filed.repartition(places, "place").mapInArrow(meet, _PLACED)


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """The bytes of each text without repeated strings.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``.
    Columns named in ``carry`` come along unchanged in a struct, ``carried``.
    """
    carried = [F.struct(*(F.col(name) for name in carry)).alias("carried")] if carry else []
    whole = numbered(df.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"), *carried), "doc", "number")
    texts = whole.select("doc", "number", "text")
    places = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    runs = _find(texts, places)
    repeats = runs.filter("not open").drop("open").union(_windows(texts, runs.filter("open").drop("open"), places))
    names = [doc_id, "n_bytes", "n_removed", "n_spans", "kept"]

    def cut(docs, numbers, column: pa.Array, first, last, starts: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        offsets, data = text_bytes(column)
        total = last - first
        row = np.repeat(np.arange(len(docs)), total)
        run = np.arange(total.sum()) - (np.cumsum(total) - total)[row] + first[row]
        change = np.zeros(len(data) + 1, np.int32)
        begin = offsets[row] + starts[run]
        np.add.at(change, begin, 1)
        np.add.at(change, begin + counts[run] + LENGTH - 1, -1)
        gone = np.cumsum(change)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = offsets[:-1][np.diff(offsets) > 0]
        opens[inner] = gone[inner]
        removed = np.concatenate([[0], np.cumsum(gone)])[offsets]
        spans = np.concatenate([[0], np.cumsum(opens)])[offsets]
        ends = offsets - removed
        kept = pa.Array.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[~gone])])
        yield pa.RecordBatch.from_arrays([pa.array(docs), *map(pa.array, (np.diff(offsets), np.diff(removed), np.diff(spans))), kept], names=names)

    if carry:
        texts = whole.select("doc", "number", "text", "carried")
    return _beside_texts(texts, repeats, places, cut, f"{doc_id} long, n_bytes long, n_removed long, n_spans long, kept binary")
