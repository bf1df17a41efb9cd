"""Score texts with a context-tree weighting model of the corpus, next to a word-frequency base.

A text is a sequence of bytes, with A-Z in lower case, and an end.  Each byte is eight binary
decisions.  Every decision has a tree of contexts: the bytes before it, from none up to ``DEPTH``,
across words; what comes before the text counts as ends.  Every node estimates the decision from its
own counts (Krichevsky-Trofimov), and context-tree weighting mixes the nodes along a path by how
well each has coded the corpus.  Where the corpus lacks a context, the longest one that it has
takes its place.  The score is the log10 probability of the whole text with its end.

An event is a byte with its context.  Each batch of texts is reduced to its distinct events, which
are dealt out by their two nearest context bytes.  So whole subtrees meet in one place: there the
events of all batches are counted, every one of them, and get their costs.  Only the sums for
contexts of one byte, at most 65,280, pass through the driver, which mixes the top of the trees.
Costs go back to the batches, and these to their texts.  Words take the same way for their counts.

Words are told apart by 63-bit fingerprints.  A null or empty text is an end alone.  Without
training texts, every decision is a coin toss.  Rows that share an id are separate texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.arrowtext import slices, text_bytes
from reviewhouse.llm.repeats import Fingerprints
from reviewhouse.llm.shingles import _LOWER, mix, words
from reviewhouse.llm.stored import stored

#: Bytes of context.
DEPTH = 6
#: Places that events are dealt out to, and as many for words.
PLACES = 512
#: Text bytes whose events are looked up together, and those worked on at once.
BATCH_BYTES, SLICE_BYTES = 20 << 20, 1 << 19
#: Entries that a place, and a batch, gathers before it sums equal ones.
GATHERED, HELD = 1 << 22, 1 << 20
_END = 255  # no UTF-8 text holds this byte
_TEXTS = -1  # the place of texts, which come before what their batch looked up
_CODEC = pa.Codec("zstd", compression_level=3)
_BYTE, _ONE = np.uint64(255), np.uint64(1)
_ROW = "batch long, place int, keys binary, numbers binary, docs array<long>"
_NAMES = ["batch", "place", "keys", "numbers", "docs"]


def events(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The events of all texts, each text's end included, and the offsets of the texts among them.

    The byte takes the lowest eight bits, and the bytes before it those above, nearest lowest.
    """
    size = np.diff(offsets)
    start = np.concatenate([[0], np.cumsum(size + DEPTH + 1)])
    place = np.arange(len(data)) + np.repeat(start[:-1] - offsets[:-1] + DEPTH, size)
    spread = np.full(start[-1], _END, np.uint64)
    spread[place] = data
    event = spread.copy()
    for d in range(1, DEPTH + 1):
        event[d:] |= spread[:-d] << np.uint64(8 * d)
    inside = np.ones(len(event), bool)
    inside[(start[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return event[inside], np.concatenate([[0], np.cumsum(size + 1)])


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and their sums."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


def _tally(keys: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of less than 64 bits, with one more bit for training, and their numbers."""
    marked = np.sort(keys << _ONE | train.astype(np.uint64))
    first = np.flatnonzero(np.concatenate([[True], marked[1:] != marked[:-1]])[: len(marked)])
    return marked[first], np.diff(np.append(first, len(marked))).astype(np.int32)


def _word_prints(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, first = words(offsets, data)
    return Fingerprints(data).of(start, end) >> _ONE, first


def _pack(x: np.ndarray) -> bytes:
    """Compressed numbers: all first bytes, then all second bytes and so on, which differ little in sorted keys."""
    planes = np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T)
    return len(x).to_bytes(8, "little") + _CODEC.compress(planes.tobytes(), asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size, wide = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = _CODEC.decompress(packed[8:], size * wide, asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(wide, size).T).view(kind).reshape(size)


def _arrays(table: pa.RecordBatch, row: int, *kinds: type) -> list[np.ndarray]:
    return [_unpack(table.column(2 + i)[row].as_py(), kind) for i, kind in enumerate(kinds)]


def _record(batch: int, place: int, keys: np.ndarray, numbers: np.ndarray, docs: list | None = None) -> tuple:
    return batch, place, _pack(keys), _pack(numbers), docs


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=_NAMES)


def _places(keys: np.ndarray, kind: int) -> np.ndarray:
    """Where events (kind 0) and words (1) are dealt to; events with the same two context bytes stay together."""
    near = keys if kind else keys >> np.uint64(8) & np.uint64(0xFFFF)
    return (mix(near) % np.uint64(PLACES)).astype(np.int32) + kind * PLACES


def _inventory(texts: DataFrame) -> DataFrame:
    """Each batch's distinct events and words with their training numbers, by place, and its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = (part for batch in batches if len(batch) for part in slices(batch, 1, BATCH_BYTES))
        for number, batch in enumerate(whole):
            key = (TaskContext.get().partitionId() << 24) + number
            tallies, waiting = [[], []], 0
            for part in slices(batch, 1, SLICE_BYTES):
                offsets, data = text_bytes(part.column(1))
                data = _LOWER[data]
                train = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
                for kind, (found, first) in enumerate((events(offsets, data), _word_prints(offsets, data))):
                    tallies[kind].append(_tally(found, np.repeat(train, np.diff(first))))
                    waiting += len(tallies[kind][-1][0])
                if waiting > HELD:
                    tallies, waiting = [[summed(*map(np.concatenate, zip(*tally)))] for tally in tallies], 0
                yield _records([_record(key, _TEXTS, offsets, data, part.column(0).to_pylist())])
            for kind, tally in enumerate(tallies):
                marked, times = map(np.concatenate, zip(*tally))
                keys, learnt = summed(marked >> _ONE, times * (marked & _ONE).astype(np.int64))
                place = _places(keys, kind)
                order = np.argsort(place, kind="stable")
                cuts = np.flatnonzero(np.diff(place[order])) + 1
                if len(order):
                    yield _records([_record(key, int(place[c[0]]), keys[c], learnt[c]) for c in np.split(order, cuts)])

    return stored(texts.mapInArrow(run, _ROW), "events")


_HALVES = np.concatenate([[0], np.cumsum(np.log(np.arange(1 << 12) + 0.5))])
_WHOLES = np.concatenate([[0], np.cumsum(np.log(np.arange(1 << 12) + 1.0))])


def _log_rising(n: np.ndarray, start: float, table: np.ndarray) -> np.ndarray:
    """Log of start * (start + 1) * ... with n factors: from a table, or by Stirling's series."""
    out = table[np.minimum(n, len(table) - 1).astype(np.int64)]
    large = np.flatnonzero(n >= len(table))
    x = n[large] + start
    base = 0.5 * np.log(np.pi) if start == 0.5 else 0.0
    out[large] = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - base
    return out


def _log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that Krichevsky-Trofimov coding gives to so many zeros and ones."""
    return _log_rising(zeros, 0.5, _HALVES) + _log_rising(ones, 0.5, _HALVES) - _log_rising(zeros + ones, 1.0, _WHOLES)


class Level:
    """The nodes of one context length: context and bits so far, their counts and their weights."""

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.nodes, self.zeros, self.ones = nodes, zeros, ones
        own = _log_block(zeros, ones)
        if below is None:
            self.weighted, self.stop = own, np.ones(len(own))
        else:
            self.weighted = np.logaddexp(own, below) - np.log(2)
            self.stop = np.exp(np.minimum(0, own - np.log(2) - self.weighted))

    def shorten(self, depth: int) -> tuple[np.ndarray, ...]:
        """Contexts cut to ``depth`` bytes: nodes, zeros, ones and the joint weight of what lies below."""
        mask = np.uint64((0xFF << 56) | ((1 << 8 * (depth + 1)) - 256))
        nodes, self.parent = np.unique(self.nodes & mask, return_inverse=True)
        return nodes, *(np.bincount(self.parent, x, len(nodes)) for x in (self.zeros, self.ones, self.weighted))

    def mix(self, above: tuple[np.ndarray, ...] | None) -> tuple[np.ndarray, ...]:
        """Chance of a one if this is the longest known context; what is settled; the share left for longer ones."""
        one = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        if above is None:
            return one, self.stop * one, 1 - self.stop
        chance, settled, share = (x[self.parent] for x in above)
        known = self.zeros + self.ones > 0
        return (
            np.where(known, settled + share * one, chance),
            settled + share * self.stop * one,
            share * (1 - self.stop),
        )


def _decision(keys: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
    """The node of each event's bit i, with the bits before it led by a one in the top byte, and the bit."""
    byte = keys & _BYTE
    node = (keys & ~_BYTE) | ((byte | np.uint64(256)) >> np.uint64(8 - i)) << np.uint64(56)
    return node, (byte >> np.uint64(7 - i) & _ONE).astype(np.int64)


def _subtrees(keys: np.ndarray, times: np.ndarray, i: int) -> tuple[list[Level], np.ndarray, np.ndarray, tuple]:
    """Levels from ``DEPTH`` down to two bytes for bit i, each event's node and bit, and the sums above."""
    node, bit = _decision(keys, i)
    nodes, at = np.unique(node, return_inverse=True)
    ones = np.bincount(at, times * bit, len(nodes))
    levels = [Level(nodes, np.bincount(at, times, len(nodes)) - ones, ones, None)]
    for depth in range(DEPTH - 1, 1, -1):
        levels.append(Level(*levels[-1].shorten(depth)))
    return levels, at, bit, levels[-1].shorten(1)


def costs(keys: np.ndarray, times: np.ndarray, top: tuple[np.ndarray, ...]) -> np.ndarray:
    """Log10 probability of each event's byte; ``top`` has the nodes of one byte and their mixture."""
    total = np.zeros(len(keys))
    for i in range(8):
        levels, at, bit, (above, *_) = _subtrees(keys, times, i)
        mixed = tuple(x[np.searchsorted(top[0], above)] for x in top[1:])
        for level in reversed(levels):
            mixed = level.mix(mixed)
        chance = mixed[0][at]
        total += np.log10(np.where(bit, chance, 1 - chance))
    return total


def _by_place(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[pa.RecordBatch, int]]]]:
    """Rows in groups of equal places; they come sorted."""
    rows = ((batch.column(1)[r].as_py(), batch, r) for batch in batches for r in range(len(batch)))
    for place, group in groupby(rows, key=lambda row: row[0]):
        yield place, ((batch, r) for _, batch, r in group)


def _count(found: DataFrame) -> DataFrame:
    """One row per place: all its keys with their numbers in the training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, rows in _by_place(batches):
            held, waiting = [], 0
            for batch, r in rows:
                held.append(_arrays(batch, r, np.uint64, np.int64))
                waiting += len(held[-1][0])
                if waiting > GATHERED:
                    held = [summed(*map(np.concatenate, zip(*held)))]
                    waiting = 0
            yield _records([_record(-1, place, *summed(*map(np.concatenate, zip(*held))))])

    asked = found.filter(F.col("place") > _TEXTS)
    return stored(asked.repartition("place").sortWithinPartitions("place").mapInArrow(run, _ROW), "event-counts")


def _top(counts: DataFrame) -> tuple[np.ndarray, ...]:
    """The nodes of one context byte and their mixture with those of none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                keys, times = _arrays(batch, r, np.uint64, np.int64)
                for i in range(8):
                    nodes, *sums = _subtrees(keys, times, i)[-1]
                    yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), *map(pa.array, sums)], names=["node", "zeros", "ones", "below"])

    parts = counts.filter(F.col("place") < PLACES).mapInArrow(run, "node long, zeros double, ones double, below double")
    sums = parts.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toArrow()
    nodes, zeros, ones, below = (sums.column(i).to_numpy() for i in range(4))
    order = np.argsort(nodes.view(np.uint64))
    single = Level(nodes.view(np.uint64)[order], zeros[order], ones[order], below[order])
    return single.nodes, *single.mix(Level(*single.shorten(0)).mix(None))


def _answer(found: DataFrame, counts: DataFrame, top: tuple[np.ndarray, ...]) -> DataFrame:
    """For each batch and place the cost of its events, or the count of its words, in the order of their keys."""
    none = np.zeros(0, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, rows in _by_place(batches):
            for n, (batch, r) in enumerate(rows):
                keys, times = _arrays(batch, r, np.uint64, np.int64)
                if n == 0:  # the counts come first
                    known, value = keys, costs(keys, times, top).astype(np.float32) if place < PLACES else times
                else:  # the batch can list its words again, but sends its events along
                    answer = value[np.searchsorted(known, keys)]
                    yield _records([_record(batch.column(0)[r].as_py(), place, keys if place < PLACES else none, answer)])

    asked = found.filter(F.col("place") > _TEXTS).union(counts)
    return asked.repartition("place").sortWithinPartitions("place", "batch").mapInArrow(run, _ROW)


def _look_up(keys: np.ndarray, value: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of keys that repeat: a few sorted look-ups instead of one for each."""
    wanted, at = np.unique(wanted, return_inverse=True)
    return value[np.searchsorted(keys, wanted)][at]


def _apply(answered: DataFrame, schema: str, rate: Callable[..., list[np.ndarray]]) -> DataFrame:
    """Give the texts of each batch what their events and words were answered."""
    names = [field.split()[0] for field in schema.split(", ")]

    def finish(texts: list[tuple], byte_costs: list[tuple], counts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        events_asked, cost = map(np.concatenate, zip(*byte_costs))
        order = np.argsort(events_asked)
        events_asked, cost = events_asked[order], cost[order]
        own = [np.unique(_word_prints(_unpack(a, np.int64), _unpack(b, np.uint8))[0]) for a, b, _ in texts]
        words_asked = np.unique(np.concatenate(own))
        times = np.zeros(len(words_asked), np.int64)
        if counts:  # they come by place, and there in the order of the words
            times[np.argsort(_places(words_asked, 1), kind="stable")] = np.concatenate(counts)
        for offsets, data, docs in texts:
            results = rate(_unpack(offsets, np.int64), _unpack(data, np.uint8), (events_asked, cost), (words_asked, times))
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), *map(pa.array, results)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, held = None, ([], [], [])
        for batch in batches:
            for r in range(len(batch)):
                number, place, keys, numbers, docs = (batch.column(i)[r].as_py() for i in range(5))
                if number != owner and held[0]:
                    yield from finish(*held)
                    held = ([], [], [])
                owner = number
                if place == _TEXTS:
                    held[0].append((keys, numbers, docs))
                elif place < PLACES:
                    held[1].append((_unpack(keys, np.uint64), _unpack(numbers, np.float32)))
                else:
                    held[2].append(_unpack(numbers, np.int64))
        if held[0]:
            yield from finish(*held)

    return answered.repartition("batch").sortWithinPartitions("batch", "place").mapInArrow(run, schema)


def _per_text(value: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.bincount(np.repeat(np.arange(len(first) - 1), np.diff(first)), value, len(first) - 1)


def score(df: DataFrame, train: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all texts with a model learnt from those where the boolean column ``train`` is true.

    Returns the id, n_tokens, n_known, train_tokens, base_score and score, and no other column.
    """
    texts = df.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    learnt = texts.filter("train").count()
    found = _inventory(texts)
    counts = _count(found)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = [_arrays(batch, r, np.uint64, np.int64)[1] for r in range(len(batch))]
            yield pa.RecordBatch.from_arrays([pa.array([int(t.sum()) for t in times]), pa.array([int((t > 0).sum()) for t in times])], names=["tokens", "kinds"])

    totals = counts.filter(F.col("place") >= PLACES).mapInArrow(sizes, "tokens long, kinds long")
    tokens, kinds = totals.agg(F.sum("tokens"), F.sum("kinds")).first()
    tokens, kinds = (tokens or 0) + learnt, (kinds or 0) + (learnt > 0)
    room = tokens + 0.5 * (kinds + 1)

    def rate(offsets: np.ndarray, data: np.ndarray, byte_costs: tuple, word_counts: tuple) -> list[np.ndarray]:
        event, first = events(offsets, data)
        model = _per_text(_look_up(*byte_costs, event), first)
        prints, first = _word_prints(offsets, data)
        times = _look_up(*word_counts, prints)
        n = np.diff(first).astype(np.int64) + 1
        known = _per_text(times > 0, first).astype(np.int64) + (learnt > 0)
        base = _per_text(np.log10((times + 0.5) / room), first) + np.log10((learnt + 0.5) / room)
        return [n, known, np.full(len(n), tokens), base, model]

    answers = _answer(found, counts, _top(counts))
    schema = f"{doc_id} long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _apply(answers.union(found.filter(F.col("place") == _TEXTS)), schema, rate)
