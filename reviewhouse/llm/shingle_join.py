"""Exact Jaccard join of documents on their word shingles, by partitioning the universe.

Documents with the same set become one candidate.  Sets are banded by size, so that similar
ones lie in the same or in neighbouring bands.  Each band splits all possible shingles by
hash into segments.  Two sets that reach the threshold differ in few shingles, so of any
``d + 1`` segments, where d is the largest allowed difference, at least one is the same in
both.  Which segments a set relies on is chosen by cost: those with rare shingles first, from
counts over the whole corpus.  All sets rank segments alike, so the cheapest segment that two
similar sets share is among the first ``d + 1`` of each, and only those are filed.  In bands of
small sets all segments are filed, also with any one shingle left out; a segment that may
differ by one shingle then counts for two, and it suffices that one of the sets relies on it.

A first pass compares the members of a tenth of the segments with one of them each, which
gathers large groups of near copies.  The second pass uses all segments and names pairs of
groups, not of documents, so a large group costs no more than a single document.  Segments
of frequent shingles are filed with a digest of the set, which rules out most texts that only
have a common passage in common.  Small sets are filed there as a whole and linked at once by
their differences from what most of them share, so many short texts from one template cost
little.  Members of two groups that remain are compared by sketches first: counts of shingles
in ``SKETCH`` buckets, which differ by no more than the sets do.  Every pair left is verified
on whole texts.

A null or empty text has no shingles and no links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from reviewhouse.llm.arrowtext import add_columns, slices, text_bytes
from reviewhouse.llm.components import components
from reviewhouse.llm.set_links import SetLinks, allowed, ranges
from reviewhouse.llm.shingles import mix, shingle_sets
from reviewhouse.llm.stored import release, stored

#: Largest sets whose segments are also filed with one shingle left out.
SMALL = 48
#: Shingles counted as common at most; any number gives the same links.
COMMON = 1 << 18
#: Leading bits by which most shingles are seen not to be common.
LEADING = 21
#: Buckets of a sketch, and members of a group compared in one row.
SKETCH, BLOCK = 256, 256
_NEVER = 1 << 20
#: From this many occurrences a segment counts as frequent; bits of the digests filed with it.
FREQUENT, BITS = 64, 1024
#: What is filed with a frequent segment: the digest of the set, or all of a small set.
DIGEST, WHOLE = 1, 2


def bands(percent: int, most: int) -> np.ndarray:
    """First set size of each band; similar sets are at most one band apart."""
    edges = [1, 2]
    while edges[-1] <= most:
        edges.append(max(edges[-1] + 1, 100 * (edges[-1] - 1) // percent + 1))
    return np.array([*edges, max(edges[-1] + 1, 100 * (edges[-1] - 1) // percent + 1)])


def parities(rows: np.ndarray, sets: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Digests of some sets: whether each of ``BITS`` buckets holds an odd number of shingles.

    Two digests differ in no more bits than the sets differ in shingles.
    """
    size = (rows[1:] - rows[:-1])[which]
    row = np.repeat(np.arange(len(which)), size)
    bucket = (mix(sets[ranges(rows[which], size)] ^ np.uint64(55)) % np.uint64(BITS)).astype(np.int64)
    odd = np.bincount(row * BITS + bucket, minlength=len(which) * BITS) % 2
    return np.packbits(odd.astype(np.uint8).reshape(len(which), BITS), axis=1)


def _summaries(texts: DataFrame, width: int) -> DataFrame:
    """Size and digest of each set; in rows of their own, shingles that are common in a task."""
    names = ["doc", "n", "high", "low", "shingle", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            every = []
            for part in slices(batch, 1):
                rows, sets = shingle_sets(*text_bytes(part.column(1)), width)
                sums = []
                for salt in (1, 2):
                    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets + np.uint64(salt)), dtype=np.uint64)])
                    sums.append(pa.array((total[rows[1:]] - total[rows[:-1]]).view(np.int64)))
                none = pa.nulls(len(part), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(rows)), *sums, none, none], names=names)
                every.append(sets)
            shingles = np.sort(np.concatenate(every))
            first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]])[: len(shingles)])
            times = np.diff(np.append(first, len(shingles)))
            often = times >= 4
            none = pa.nulls(int(often.sum()), pa.int64())
            found = [pa.array(shingles[first[often]].view(np.int64)), pa.array(times[often])]
            yield pa.RecordBatch.from_arrays([none, none, none, none, *found], names=names)

    return stored(texts.mapInArrow(run, "doc long, n long, high long, low long, shingle long, times long"), "sets")


class Segments:
    """Signatures of sets under the segments of their bands."""

    def __init__(self, percent: int, common: np.ndarray, times: np.ndarray):
        self.percent, self.common, self.times = percent, common, times
        #: Which leading bits common shingles have; most others are told apart by these alone.
        self.leading = np.zeros(1 << LEADING, bool)
        self.leading[common >> np.uint64(64 - LEADING)] = True

    def cost(self, sets: np.ndarray) -> np.ndarray:
        cost = np.ones(len(sets), np.int64)
        maybe = np.flatnonzero(self.leading[sets >> np.uint64(64 - LEADING)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.common, sets[maybe]), len(self.common) - 1)
            cost[maybe] = np.where(self.common[at] == sets[maybe], self.times[at], 1)
        return cost

    def signatures(self, rows: np.ndarray, sets: np.ndarray, lower: bool) -> tuple[np.ndarray, ...]:
        """Row, signature, whether the row relies on it and what is filed with it as it is frequent.

        With ``lower``, the signatures by which sets look into the band below their own.
        """
        size = np.diff(rows)
        edges = bands(self.percent, int(size.max(initial=1)))
        band = np.searchsorted(edges, size, side="right") - 1 - lower
        used = np.flatnonzero((size > 0) & (band >= 0))
        if lower:  # only sets that can have a partner there
            used = used[self.percent * size[used] <= 100 * (edges[band[used] + 1] - 1)]
        if not len(used):
            return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, np.int8)
        band, top = band[used], edges[band[used] + 1] - 1
        widest = edges[band + 2] - 1
        small = top <= SMALL
        segments = allowed(top + widest, self.percent) + 1 + np.where(small, top // 6, top)
        # Where both sides rely on their cheapest segments, a set has to allow for its largest partner.
        largest = np.where(small, size[used], 100 * size[used] // self.percent)
        needed = allowed(size[used] + (top if lower else largest), self.percent) + 1
        base = np.concatenate([[0], np.cumsum(segments)])
        item = np.repeat(np.arange(len(used)), size[used])
        place = np.arange(len(item)) - np.concatenate([[0], np.cumsum(size[used])])[item] + rows[used][item]
        shingle = sets[place]
        cell = base[item] + (mix(shingle ^ np.uint64(77)) % segments[item].astype(np.uint64)).astype(np.int64)
        owner = np.repeat(np.arange(len(used)), segments)
        total = np.zeros(base[-1], np.uint64)
        np.add.at(total, cell, shingle)
        held = np.bincount(cell, minlength=base[-1])
        each = self.cost(shingle)
        cost = np.full(base[-1], _NEVER)
        np.minimum.at(cost, cell, each)
        # First unit: the segment as it is.  Second unit: also with one shingle left out.
        second = np.flatnonzero(small[owner] & (held >= 3))
        unit = np.concatenate([np.arange(base[-1]), second])
        price = np.concatenate([np.minimum(cost * 2, _NEVER) * 16 - np.minimum(held, 15), np.minimum(cost[second] * 8, _NEVER - 1) * 16])
        # Ties go by segment, so that all sets put segments that they share in the same order.
        order = _ranked(owner[unit], price)
        ranked = owner[unit[order]]
        each_has = np.bincount(ranked, minlength=len(used))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(each_has) - each_has, each_has)
        chosen = np.zeros(len(unit), bool)
        chosen[order] = rank < needed[ranked]
        relied, loose = chosen[: base[-1]], np.zeros(base[-1], bool)
        loose[second] = chosen[base[-1] :]
        name = mix(((np.arange(base[-1]) - base[owner]) * 4096 + band[owner]).astype(np.uint64) + np.uint64(99))
        filed = relied | small[owner]
        frequent = np.where(cost >= FREQUENT, np.where(small[owner], WHOLE, DIGEST), 0).astype(np.int8)
        out = [(owner[filed], total[filed], name[filed], relied[filed], frequent[filed])]
        few = np.flatnonzero(small[item])
        item, shingle, cell, each = item[few], shingle[few], cell[few], each[few]
        left = np.flatnonzero(held[cell] >= 2)
        # Without its cheapest shingle, a segment costs as much as the next one.
        order = np.lexsort((each, cell))
        new = np.concatenate([[True], cell[order][1:] != cell[order][:-1]])[: len(cell)]
        cheapest, following = np.zeros(len(cell), bool), np.full(base[-1], _NEVER)
        cheapest[order[new]] = True
        np.minimum.at(following, cell[~cheapest], each[~cheapest])
        rest = np.where(cheapest[left], following[cell[left]], cost[cell[left]])
        whole = np.where(rest >= FREQUENT, WHOLE, 0).astype(np.int8)
        out.append((item[left], total[cell[left]] - shingle[left], name[cell[left]], loose[cell[left]], whole))
        who, total, name, relied, frequent = (np.concatenate(x) for x in zip(*out))
        if lower:
            who, total, name, relied, frequent = (x[relied] for x in (who, total, name, relied, frequent))
        return used[who], mix(total ^ name), relied, frequent


def _ranked(owner: np.ndarray, price: np.ndarray) -> np.ndarray:
    """Order by owner, then price, then position; prices are below ``16 * _NEVER``."""
    bits, most = len(owner).bit_length(), (16 * _NEVER).bit_length()
    key = (owner.astype(np.uint64) << np.uint64(most)) | price.astype(np.uint64)
    if int(owner.max(initial=0)).bit_length() + most + bits > 64:
        return np.argsort(key, kind="stable")
    # With the position in the key, numbers are sorted, which is several times faster than positions.
    key = (key << np.uint64(bits)) | np.arange(len(owner), dtype=np.uint64)
    key.sort()
    return (key & np.uint64((1 << bits) - 1)).astype(np.int64)


def _pairs(texts: DataFrame, segments: Segments, width: int, places: int, gather: bool) -> DataFrame:
    """Candidate pairs of groups, and pairs of documents that are ``sure`` to be similar.

    ``texts`` has doc, text, n and group; pairs within a group are left out.  With ``gather``, members
    of a tenth of the segments are paired with one of them only, and no pair is sure.
    """

    names = ["place", "ids", "groups", "sizes", "signs", "entries", "known", "digests", "listed", "sets"]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 8 << 20):
                start, found, digests = 0, [], np.zeros((len(part), BITS // 8), np.uint8)
                brief, lengths = [], []
                for piece in slices(part, 1):
                    rows, sets = shingle_sets(*text_bytes(piece.column(1)), width)
                    for lower in (False,) if gather else (False, True):
                        row, *rest = segments.signatures(rows, sets, lower)
                        found.append((row + start, *rest))
                        some = np.unique(row[rest[-1] == DIGEST])
                        if len(some) and not gather:
                            digests[start + some] = parities(rows, sets, some)
                    start += len(piece)
                    size = np.diff(rows)
                    lengths.append(np.where(size <= 2 * SMALL, size, 0))
                    brief.append(sets[np.repeat(size <= 2 * SMALL, size)])
                length, brief = np.concatenate(lengths), np.concatenate(brief)
                begin = np.cumsum(length) - length
                who, signs, relied, frequent = (np.concatenate(x) for x in zip(*found))
                if gather:
                    keep = mix(signs) % np.uint64(10) == 0
                    who, signs, relied, frequent = who[keep], signs[keep], relied[keep], np.zeros(keep.sum(), np.int8)
                place = ((signs & np.uint64((1 << 32) - 1)) % np.uint64(places)).astype(np.int64)
                order = np.argsort(place * len(part) + who)
                who, signs, relied, place, frequent = (x[order] for x in (who, signs, relied, place, frequent))
                ids, groups, sizes = (part.column(i).to_numpy() for i in (0, 3, 2))
                for cut in np.split(np.arange(len(who)), np.flatnonzero(np.diff(place)) + 1):
                    if len(cut):
                        present, local = np.unique(who[cut], return_inverse=True)
                        entry = local.astype(np.uint32) << np.uint32(1) | relied[cut]
                        short = (signs[cut] >> np.uint64(32)).astype(np.uint32)
                        known, listed = (np.unique(local[frequent[cut] == kind]).astype(np.int32) for kind in (DIGEST, WHOLE))
                        blobs = [ids[present], groups[present], sizes[present].astype(np.int32), short, _narrow(entry)]
                        whole = present[listed]
                        blobs += [known, digests[present[known]], listed, brief[ranges(begin[whole], length[whole])]]
                        arrays = [pa.array([int(place[cut[0]])], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in blobs)]
                        yield pa.RecordBatch.from_arrays(arrays, names=names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_place: dict[int, list] = {}
        for batch in batches:
            for place, *blobs in zip(*(c.to_pylist() for c in batch.columns)):
                by_place.setdefault(place, []).append(blobs)
        for blobs in by_place.values():
            yield from _compare(blobs, gather, segments.percent)

    filed = texts.mapInArrow(file, "place int, " + ", ".join(f"{n} binary" for n in names[1:]))
    return filed.repartition(places, "place").mapInArrow(meet, "a long, b long, sure boolean").distinct()


def _narrow(entry: np.ndarray) -> np.ndarray:
    """Two bytes an entry where they do; the reader tells by the length."""
    return entry.astype(np.uint16) if entry.max(initial=0) < 1 << 16 else entry


def _compare(blobs: list, gather: bool, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of groups whose members share a signature on which one of them relies, or sure pairs of members."""
    ids, groups, sizes = (np.concatenate([np.frombuffer(b[i], t) for b in blobs]) for i, t in ((0, np.int64), (1, np.int64), (2, np.int32)))
    starts = np.cumsum([0, *(len(b[0]) // 8 for b in blobs)])
    signs = []
    for blob, start in zip(blobs, starts):
        sign = np.frombuffer(blob[3], np.uint32).astype(np.uint64)
        entry = np.frombuffer(blob[4], np.uint16 if len(blob[4]) == 2 * len(sign) else np.uint32)
        signs.append((sign << np.uint64(32)) | (entry.astype(np.uint64) + (np.uint64(start) << np.uint64(1))))
    signs = np.concatenate(signs)
    signs.sort()
    key, relied = signs >> np.uint64(32), (signs & np.uint64(1)) > 0
    who = ((signs & np.uint64((1 << 32) - 1)) >> np.uint64(1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    count = np.diff(np.append(first, len(key)))
    mixed = np.logical_or.reduceat(relied, first) & (np.minimum.reduceat(groups[who], first) != np.maximum.reduceat(groups[who], first))
    priority = mix(ids.view(np.uint64))
    known = np.concatenate([np.frombuffer(b[5], np.int32) + start for b, start in zip(blobs, starts)])
    digests = np.frombuffer(b"".join(b[6] for b in blobs), np.uint8).reshape(-1, BITS // 8)
    digest_of = np.full(len(ids), -1)
    digest_of[known] = np.arange(len(known))
    listed = np.concatenate([np.frombuffer(b[7], np.int32) + start for b, start in zip(blobs, starts)])
    shingles = np.frombuffer(b"".join(b[8] for b in blobs), np.uint64)
    set_of = np.full(len(ids), -1)
    set_of[listed] = np.cumsum(sizes[listed]) - sizes[listed]
    a, b = [], []
    sure_a, sure_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def pair(x, y):
        fits = (ids[x] != ids[y]) & (groups[x] != groups[y])
        small, large = np.minimum(sizes[x], sizes[y]).astype(np.int64), np.maximum(sizes[x], sizes[y])
        fits &= 100 * small >= percent * large
        a.append(np.minimum(groups[x], groups[y])[fits])
        b.append(np.maximum(groups[x], groups[y])[fits])

    two = first[mixed & (count == 2)]
    pair(who[two], who[two + 1])
    for at, n in zip(first[mixed & (count > 2)], count[mixed & (count > 2)]):
        members = who[at : at + n]
        if gather:
            pair(np.full(n, members[priority[members].argmin()]), members)
        elif n > 8 and (digest_of[members] >= 0).all():
            for x, y in _near_groups(groups[members], sizes[members], digests[digest_of[members]], percent):
                a.append(x)
                b.append(y)
        elif n > 8 and (set_of[members] >= 0).all():
            members = np.unique(members)
            size = sizes[members].astype(np.int64)
            for x, y in SetLinks(size, shingles[ranges(set_of[members], size)], groups[members], percent).find():
                sure_a.append(np.minimum(ids[members[x]], ids[members[y]]))
                sure_b.append(np.maximum(ids[members[x]], ids[members[y]]))
        else:
            every, sure = np.unique(groups[members]), np.unique(groups[members[relied[at : at + n]]])
            x, y = np.repeat(sure, len(every)), np.tile(every, len(sure))
            a.append(np.minimum(x, y)[x != y])
            b.append(np.maximum(x, y)[x != y])
    for sure, sides in ((False, (a, b)), (True, (sure_a, sure_b))):
        found = np.unique(np.stack([np.concatenate(side) for side in sides], axis=1), axis=0)
        columns = [pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(np.full(len(found), sure))]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "sure"])


def _near_groups(groups: np.ndarray, sizes: np.ndarray, digests: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of groups, smaller first, of which some members may be similar by their digests."""
    order = np.argsort(groups, kind="stable")
    every, first = np.unique(groups[order], return_index=True)
    bits = np.unpackbits(digests[order], axis=1)
    low, high = (f.reduceat(sizes[order].astype(np.int64), first) for f in (np.minimum, np.maximum))
    # Buckets that are odd, or even, in all members of a group: where two groups are certain to differ.
    odd = np.minimum.reduceat(bits, first).astype(np.float32)
    even = 1 - np.maximum.reduceat(bits, first).astype(np.float32)
    step = max(1, (1 << 22) // len(every))
    for at in range(0, len(every), step):
        to = slice(at, at + step)
        apart = odd[to] @ even[at:].T + even[to] @ odd[at:].T
        near = apart <= allowed(high[to, None] + high[None, at:], percent)
        near &= (100 * high[to, None] >= percent * low[None, at:]) & (100 * high[None, at:] >= percent * low[to, None])
        x, y = np.nonzero(np.triu(near, 1))
        yield every[at + x], every[at + y]


def _close_members(groups: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of documents from pairs of groups that their sketches do not rule out.

    ``texts`` has doc, text, group and members (the size of the group).
    """

    def sketch(column: pa.Array) -> list[pa.Array]:
        rows, sets = shingle_sets(*text_bytes(column), width)
        row = np.repeat(np.arange(len(column)), np.diff(rows))
        counts = np.bincount(row * SKETCH + (sets >> np.uint64(40)).astype(np.int64) % SKETCH, minlength=len(column) * SKETCH)
        counts = np.minimum(counts, 255).astype(np.uint8).reshape(len(column), SKETCH)
        return [pa.array(np.diff(rows)), pa.array([c.tobytes() for c in counts], pa.binary())]

    fields = [StructField("size", LongType()), StructField("sketch", BinaryType())]
    salt = F.pmod(F.xxhash64("doc"), F.ceil(F.col("members") / BLOCK))
    members = add_columns(texts.select("doc", "group", salt.alias("salt"), "text"), "text", fields, sketch).drop("text")
    blocks = members.groupBy("group", "salt").agg(F.collect_list(F.struct("doc", "size", "sketch")).alias("members"))
    blocks = stored(blocks.drop("salt"), "blocks")
    joined = groups.join(blocks.toDF("a", "one"), "a").join(blocks.toDF("b", "two"), "b").select("one", "two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sides = []
            for column in batch.columns:
                inner = column.flatten()
                doc, size, packed = (inner.field(i) for i in range(3))
                sketches = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, SKETCH)
                ends = np.cumsum(column.value_lengths().to_numpy())
                sides.append((doc.to_numpy(), size.to_numpy(), sketches, np.diff(ends, prepend=0), ends))
            (doc, size, sketches, n, ends), (doc2, size2, sketches2, n2, ends2) = sides
            done, row, total = np.cumsum(n * n2), 0, 0
            while row < len(batch):
                to = max(row + 1, int(np.searchsorted(done, total + (1 << 16), side="right")))
                each = (n * n2)[row:to]
                which = np.repeat(np.arange(row, to), each)
                k = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                x, y = (ends - n)[which] + k // n2[which], (ends2 - n2)[which] + k % n2[which]
                fits = 100 * np.minimum(size[x], size2[y]) >= percent * np.maximum(size[x], size2[y])
                x, y = x[fits], y[fits]
                apart = np.abs(sketches[x].astype(np.int16) - sketches2[y]).sum(axis=1)
                near = apart <= allowed(size[x] + size2[y], percent)
                x, y = doc[x[near]], doc2[y[near]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["a", "b"])
                row, total = to, int(done[to - 1])

    return stored(joined.mapInArrow(run, "a long, b long"), "candidates")


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole texts reach the threshold."""
    left = texts.select(F.col("doc").alias("a"), F.col("text").alias("one"))
    right = texts.select(F.col("doc").alias("b"), F.col("text").alias("two"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                (at, one), (to, two) = (shingle_sets(*text_bytes(part.column(i)), width) for i in (2, 3))
                keep = []
                for i in range(len(part)):
                    x, y = one[at[i] : at[i + 1]], two[to[i] : to[i + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both) > 0)
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "one", "two")
    return stored(joined.mapInArrow(run, "a long, b long"), "links")


def near_duplicates(
    df: DataFrame, percent: int = 75, width: int = 5, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of documents linked by Jaccard similarity of at least ``percent`` hundredths.

    Returns doc_id, n_shingles and component_id, the smallest id reachable by links.  Ids are
    whole numbers; rows that repeat an id are one document each with a shared id.
    """
    spark = df.sparkSession
    texts = df.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    places = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    summaries = _summaries(texts, width)
    sets = summaries.filter("shingle is null")
    common = summaries.filter("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
    common = common.orderBy(F.desc("times"), "shingle").limit(COMMON).toArrow()
    shingles = common.column(0).to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    segments = Segments(percent, shingles[order], np.minimum(common.column(1).to_numpy()[order], _NEVER // 16))

    same = ["n", "high", "low"]
    classes = stored(sets.filter("n > 0").groupBy(*same).agg(F.min("doc").alias("first")), "classes")
    chosen = classes.select(F.col("first").alias("doc"), "n")
    kept = stored(texts.join(chosen, "doc").select("doc", "text", "n"), "texts")

    gathered = _pairs(kept.withColumn("group", F.col("doc")), segments, width, places, True).drop("sure")
    links = _verified(gathered, kept, width, percent)
    groups = components(links)
    members = groups.groupBy("component").agg(F.count("*").alias("members"))
    grouped = kept.join(groups.join(members, "component"), F.col("doc") == F.col("node"), "left")
    grouped = grouped.select(
        "doc", "text", "n", F.coalesce("component", "doc").alias("group"), F.coalesce("members", F.lit(1)).alias("members")
    )
    near = stored(_pairs(grouped.drop("members"), segments, width, places, False), "group_pairs")
    close = _close_members(near.filter("not sure").drop("sure"), grouped, width, percent)
    more = _verified(close, kept, width, percent)
    whole = components(links.union(more).union(near.filter("sure").drop("sure")))
    release(kept, near, close)
    whole = whole.withColumnRenamed("node", "first")
    named = classes.join(whole, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    out = sets.join(named, same, "left")
    return out.select(
        F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )
