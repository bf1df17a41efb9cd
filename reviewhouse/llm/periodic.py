"""Find stretches of text that repeat themselves word by word, and collapse them.

A run is a stretch of consecutive words with a smallest period q: words q apart are equal.  It
is at least ``PERIODS`` periods long and cannot grow on either side.  Runs come from a
dictionary of basic factors.  For each power of two, all factors of that many words are
numbered, equal ones alike, by pairing the numbers of their halves.  In a run whose period is
at most the factor's length and more than half of it, every factor comes again after exactly
one period.  So the places of a run are neighbours with one common step to their next equal
factor, and each such progression is one whole run, found at one length only.

A factor that occurs once in its text cannot be part of a longer one that occurs twice.  Only
repeated factors go on to the next length, which in ordinary prose leaves few after four words.

Words are what lies between ASCII white space and compare exactly.  Null and empty texts have no
words and no runs.  Rows are worked on alone, so repeated rows get equal results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from reviewhouse.llm.arrowtext import add_columns, text_bytes
from reviewhouse.llm.shingles import _SPACE, words

#: Periods that a run must cover; the method needs three or more.
PERIODS = 4
#: Words that a run must cover.
WORDS = 6

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _word_numbers(data: np.ndarray, size: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Number words so that equal numbers mean equal words of one row."""
    letters = data[~_SPACE[data]]
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    spelled = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    coded = spelled.dictionary_encode()
    return row * len(coded.dictionary) + coded.indices.to_numpy()


def word_runs(number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of a sequence of numbers, by start, then period."""
    found = [np.zeros((3, 0), np.int64)]
    label = np.empty(len(number), np.int64)
    place, span = np.arange(len(number)), 1
    while len(place):
        order = np.argsort(number, kind="stable")
        at, number = place[order], number[order]
        again, step = number[1:] == number[:-1], np.diff(at)
        near = np.flatnonzero(again & (step <= span) & (2 * step > span))
        near = near[np.argsort(at[near])]
        first, step = at[near], step[near]
        opens = np.flatnonzero(np.concatenate([[True], (np.diff(first) != 1) | (np.diff(step) != 0)])[: len(first)])
        closes = np.append(opens[1:], len(first))[: len(opens)] - 1
        length = first[closes] - first[opens] + span + step[opens]
        whole = length >= np.maximum(WORDS, PERIODS * step[opens])
        found.append(np.stack([first[opens], length, step[opens]])[:, whole])

        several = np.zeros(len(at), bool)
        several[1:] = again
        several[:-1] |= again
        same = np.cumsum(np.concatenate([[True], ~again]))
        label[:] = 0
        label[at[several]] = same[several]
        place = np.flatnonzero(label[: max(0, len(label) - span)])
        place = place[label[place + span] > 0]
        number = label[place] * (same[-1] + 1) + label[place + span]
        span *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(column: pa.Array) -> list[pa.Array]:
    """The runs of each text, and its words without those that only repeat a run's first period."""
    offsets, data = text_bytes(column)
    begin, end, first = words(offsets, data)
    size, count = end - begin, np.diff(first)
    row = np.repeat(np.arange(len(column)), count)
    start, length, period = word_runs(_word_numbers(data, size, row))

    cover = np.zeros(len(size) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, start + length, -1)
    keep = np.cumsum(cover[:-1]) == 0
    letters = data[~_SPACE[data]][np.repeat(keep, size)]
    size, kept_row = size[keep], row[keep]
    spaced = np.ones(len(size), bool)
    spaced[:-1] = kept_row[1:] == kept_row[:-1]
    spaced[-1:] = False
    ends = np.cumsum(size + spaced)
    text = np.full(ends[-1] if len(ends) else 0, 32, np.uint8)
    inside = np.ones(len(text), bool)
    inside[ends[spaced] - 1] = False
    text[inside] = letters
    bounds = np.concatenate([[0], ends])[np.searchsorted(kept_row, np.arange(len(column) + 1))].astype(np.int32)

    owner = row[start]
    bounds_of_runs = np.searchsorted(owner, np.arange(len(column) + 1)).astype(np.int32)
    fields = [pa.array(x.astype(np.int64)) for x in (start - first[owner], length, period)]
    runs = pa.StructArray.from_arrays(fields, names=RUN.names)
    return [
        pa.ListArray.from_arrays(pa.array(bounds_of_runs), runs),
        pa.Array.from_buffers(pa.string(), len(column), [None, pa.py_buffer(bounds), pa.py_buffer(text)]),
    ]


def find_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (start and length in words, and period) and ``collapsed`` to every row.

    ``collapsed`` holds the text's words, joined by single spaces, without those that a run
    contains after its first period.  Columns that already have one of the two names are replaced.
    """
    fields = [StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]
    return add_columns(df, text, fields, _collapse)
