"""Links among many small sets that have most of their elements in common.

Such sets differ little from their core, the elements that more than half of them hold.  Two
sets are similar if their differences from the core are few, or if they share some of them.
The first kind is linked through one set of each size.  For the second, sets are listed under
their rarest differences; two sets that share enough of them meet in a list near its front.
No list holds more than half of the sets, and long ones are searched in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Longest lists in which all pairs are compared, and entries or pairs handled at once.
LEAF, STEP = 64, 1 << 16


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def allowed(total: np.ndarray, percent: int) -> np.ndarray:
    """Elements in which two similar sets with ``total`` elements together can differ."""
    return (100 - percent) * total // (100 + percent)


class SetLinks:
    """Finds links that connect all sets whose Jaccard similarity reaches ``percent`` hundredths.

    ``elements`` holds the sorted elements of one set after the other.  Sets of the same group
    are connected already.
    """

    def __init__(self, sizes: np.ndarray, elements: np.ndarray, groups: np.ndarray, percent: int):
        self.sizes, self.groups, self.percent = sizes.astype(np.int64), groups, percent
        self.starts = np.cumsum(self.sizes) - self.sizes
        names, self.codes = np.unique(elements, return_inverse=True)
        self.width = max(1, len(names))
        self.keys = np.repeat(np.arange(len(sizes)), self.sizes) * self.width + self.codes
        self.reach = allowed(self.sizes + 100 * self.sizes // percent, percent)

    def similar(self, x: np.ndarray, y: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The pairs that reach the threshold."""
        for at in range(0, len(x), STEP):
            a, b = x[at : at + STEP], y[at : at + STEP]
            pair = np.repeat(np.arange(len(a)), self.sizes[a])
            wanted = b[pair] * self.width + self.codes[ranges(self.starts[a], self.sizes[a])]
            there = np.searchsorted(self.keys, wanted)
            held = self.keys[np.minimum(there, len(self.keys) - 1)] == wanted
            both = np.bincount(pair[held], minlength=len(a))
            near = 100 * both >= self.percent * (self.sizes[a] + self.sizes[b] - both)
            yield a[near], b[near]

    def find(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        every = np.arange(len(self.sizes))
        if len(every) <= LEAF:
            x, y = np.triu_indices(len(every), 1)
            apart = self.groups[x] != self.groups[y]
            yield from self.similar(x[apart], y[apart])
            return
        waiting = [(every, self.groups)]
        while waiting:
            members, groups = waiting.pop()
            if (groups != groups[0]).any():
                yield from self._split(members, groups.copy(), waiting)

    def _differences(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Member and element of each difference from the core, the rarest of a member first."""
        size = self.sizes[members]
        row, code = np.repeat(np.arange(len(members)), size), self.codes[ranges(self.starts[members], size)]
        names, code, times = np.unique(code, return_inverse=True, return_counts=True)
        core = 2 * times > len(members)
        inside = core[code]
        has = np.zeros((len(members), core.sum()), bool)
        has[row[inside], (np.cumsum(core) - 1)[code[inside]]] = True
        lacks, what = np.nonzero(~has)
        owner, item = np.concatenate([row[~inside], lacks]), np.concatenate([code[~inside], np.flatnonzero(core)[what]])
        order = np.lexsort((item, np.bincount(item, minlength=len(names))[item], owner))
        return owner[order], item[order]

    def _split(self, members: np.ndarray, groups: np.ndarray, waiting: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links through the core and in short lists; long lists are left ``waiting``."""
        size, reach = self.sizes[members], self.reach[members]
        owner, item = self._differences(members)
        away = np.bincount(owner, minlength=len(members))
        for n in np.unique(size):
            same = np.flatnonzero(size == n)
            hub = same[away[same].argmin()]
            near = away + away[hub] <= allowed(size + n, self.percent)
            near[hub] = True
            joined, one = np.unique(groups[near], return_index=True)
            if len(joined) > 1:
                other = np.flatnonzero(near)[one[joined != groups[hub]]]
                yield members[other], np.full(len(other), members[hub])
                groups[np.isin(groups, joined)] = joined[0]
        rank = np.arange(len(owner)) - (np.cumsum(away) - away)[owner]
        order = np.lexsort((rank, item))
        owner, item, rank = owner[order], item[order], rank[order]
        for _ in range(2):  # the second time, sets whose list has become too short go
            new = np.concatenate([[True], item[1:] != item[:-1]])[: len(item)]
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(item)))
            least = np.repeat(rank[first], count)
            keep = (rank + least <= reach[owner]) & (np.repeat(count, count) > 1)
            owner, item, rank = owner[keep], item[keep], rank[keep]
        first = np.flatnonzero(np.concatenate([[True], item[1:] != item[:-1]])[: len(item)])
        count = np.diff(np.append(first, len(item)))
        for at, n in zip(first[count > LEAF], count[count > LEAF]):
            waiting.append((members[owner[at : at + n]], groups[owner[at : at + n]]))
        short = np.where(count > LEAF, 0, count)
        entry = ranges(first, short)
        after = np.repeat(first + short, short) - entry - 1
        for at in range(0, len(entry), STEP):
            e, n = entry[at : at + STEP], after[at : at + STEP]
            x, y = np.repeat(e, n), ranges(e + 1, n)
            fits = rank[x] + rank[y] <= np.minimum(reach[owner[x]], reach[owner[y]])
            x, y = owner[x[fits]], owner[y[fits]]
            fits = (groups[x] != groups[y]) & (np.abs(away[x] - away[y]) <= np.minimum(reach[x], reach[y]))
            pairs = np.unique(np.minimum(x, y)[fits] * len(members) + np.maximum(x, y)[fits])
            yield from self.similar(members[pairs // len(members)], members[pairs % len(members)])
