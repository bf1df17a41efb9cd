"""Distinct word shingles of texts as 64-bit hashes, computed for many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.  A text with
fewer words than a shingle counts as one shingle; one without words has none.
"""

from __future__ import annotations

import functools

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b)]), dtype=np.uint64) for b in (_BASE, inverse))


def words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of the first word of each row."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def shingle_sets(offsets: np.ndarray, data: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and the sorted distinct shingle hashes of each row."""
    start, end, first = words(offsets, data)
    power, inverse = _powers(1 << max(21, len(data).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTERS[data] * power[: len(data)], dtype=np.uint64)])
    word = mix((sums[end] - sums[start]) * inverse[start])
    count = np.diff(first)
    total = np.zeros(max(0, len(word) - width + 1), np.uint64)
    for j in range(width):
        total = total * _BASE + word[j : j + len(total)]
    sizes = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    rows = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(rows[-1], np.uint64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(out)) - rows[row] + first[row]
    full = count[row] >= width
    out[full] = total[at[full]]
    for r in np.flatnonzero((count > 0) & (count < width)):
        value = np.uint64(count[r])
        for w in word[first[r] : first[r + 1]]:
            value = np.uint64((int(value) * int(_BASE) + int(w)) % (1 << 64))
        out[rows[r]] = value
    out = mix(out)
    for a, b in zip(rows[:-1], rows[1:]):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (row[1:] != row[:-1])
    return np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=len(sizes)))]), out[new]
