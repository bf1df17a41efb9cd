"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1.  For each position a binary classifier on
byte trigrams learns which side a text is on, from the log-odds of the trigrams in the
languages of either side.  A text's margins are then compared with all codewords: the one
with the least logistic loss, weighted by how well each position separates the training
texts, names the language.  The runner-up tells how sure that is; close calls are flagged.

Texts that are null, empty or without a letter are ``und`` with score 0.  Rows without a
language or a letter teach nothing.  Without any labelled text everything is ``und``.  Texts are read
whole at any length, and equal texts get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from reviewhouse.llm.arrowtext import add_columns, slices, text_bytes

UNKNOWN = "und"
_SLOTS = 16  # bits of a trigram's slot
_GRAIN = 1 << 30
_LETTER = regex.compile(r"\p{L}")


def _folded() -> np.ndarray:
    """Letters in lower case, other ASCII as spaces, further bytes as they are."""
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    table[:128][[not chr(c).isalpha() for c in range(128)]] = 32
    return table


_FOLD = _folded()


def trigram_slots(data: np.ndarray) -> np.ndarray:
    """A slot for the trigram that begins at each byte; the last two look past the end at spaces."""
    low = np.concatenate([_FOLD[data], np.full(2, 32, np.uint32)])
    code = (low[:-2] << np.uint32(16)) | (low[1:-1] << np.uint32(8)) | low[2:]
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - _SLOTS)).astype(np.int32)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages, with rows as far apart as a short search finds.

    Up to six languages get every way to split them in two; more get the best of many draws.
    """
    if n <= 6:
        columns = [c for c in product((1, -1), repeat=n) if c[0] == 1 and -1 in c]
        return np.array(columns, np.float32).reshape(-1, n).T
    rng, best, apart = np.random.default_rng(0), None, -1
    for _ in range(200):
        code = rng.choice(np.array([1, -1], np.float32), (n, 4 * n.bit_length() + 3))
        near = int(((code.shape[1] - code @ code.T) / 2 + np.eye(n) * 1e9).min())
        if near > apart and (np.abs(code.sum(axis=0)) < n).all():
            best, apart = code, near
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # language x bit
    odds: np.ndarray  # slot x bit
    weight: np.ndarray  # bit

    def margins(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Summed log-odds of each row and bit, damped for longer texts."""
        size = np.diff(offsets)
        total = np.zeros((len(size), self.odds.shape[1]))
        rows = np.flatnonzero(size)
        if len(rows):
            slots = trigram_slots(data)
            if len(rows) == 1:  # a long text comes alone; counting its trigrams takes the same room at any length
                total[rows] = np.bincount(slots, minlength=len(self.odds)) @ self.odds
            else:
                total[rows] = np.add.reduceat(self.odds[slots], offsets[rows], axis=0)
        return total / np.sqrt(size + 1)[:, None]

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Loss-weighted decoding: a share for each row and language."""
        loss = np.zeros((len(margins), len(self.languages)))
        for k, word in enumerate(self.code):
            loss[:, k] = (np.logaddexp(0, -margins * word) * self.weight).sum(axis=1)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return share / share.sum(axis=1, keepdims=True)


def fit(df: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1000) -> LanguageModel:
    """Learn from a fixed random sample of about ``per_language`` labelled texts of each language.

    Rows are drawn by all their columns, so texts that many rows share are drawn like others.  A language
    of which no row is drawn is learnt from one of its texts.
    """
    labelled = df.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    if not counts:
        return LanguageModel([], codewords(1), np.zeros((1 << _SLOTS, 0), np.float32), np.zeros(0))
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64(*df.columns), F.lit(_GRAIN)) / F.lit(float(_GRAIN))
    sample = labelled.filter(drawn < F.element_at(share, F.col(lang))).select(lang, text).toArrow()
    missed = sorted(set(counts) - set(sample.column(0).unique().to_pylist()))
    if missed:
        one = labelled.filter(F.col(lang).isin(missed)).groupBy(lang).agg(F.max(text).alias(text))
        sample = pa.concat_tables([sample, one.toArrow().cast(sample.schema)])
    parts = [part for batch in sample.to_batches() for part in slices(batch, 1)]
    parts = [p.filter(pa.array([bool(_LETTER.search(t)) for t in p.column(1).to_pylist()], pa.bool_())) for p in parts]
    languages = sorted({name for p in parts for name in p.column(0).to_pylist()})
    code = codewords(max(1, len(languages)))
    if not languages:
        return LanguageModel([], code, np.zeros((1 << _SLOTS, 0), np.float32), np.zeros(0))
    tallies = np.zeros((len(languages), 1 << _SLOTS))
    which = [np.array([languages.index(name) for name in p.column(0).to_pylist()], int) for p in parts]
    for part, labels in zip(parts, which):
        offsets, data = text_bytes(part.column(1))
        slots = trigram_slots(data)
        for row, k in enumerate(labels):
            tallies[k] += np.bincount(slots[offsets[row] : offsets[row + 1]], minlength=1 << _SLOTS)
    share_of = tallies / np.maximum(1, tallies.sum(axis=1, keepdims=True))
    smooth = 0.1 / (1 << _SLOTS)
    side = lambda sign: (code == sign).T.astype(float) @ share_of / (code == sign).sum(axis=0)[:, None] + smooth
    odds = np.log(side(1) / side(-1)).T.astype(np.float32) if code.shape[1] else np.zeros((1 << _SLOTS, 0), np.float32)
    model = LanguageModel(languages, code, odds, np.ones(code.shape[1]))
    right = np.concatenate([model.margins(*text_bytes(p.column(1))) * code[k] > 0 for p, k in zip(parts, which)]).mean(axis=0)
    model.weight = np.log((right + 0.01) / (1.01 - right)).clip(0.1)
    return model


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (the winner's share) and ``ambiguous`` (the runner-up is close)."""
    fields = [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
        StructField("ambiguous", BooleanType()),
    ]

    def run(column: pa.Array) -> list[pa.Array]:
        lettered = np.array([bool(t and _LETTER.search(t)) for t in column.to_pylist()], bool)
        if not model.languages:
            lettered[:] = False
            shares = np.ones((len(column), 1))
        else:
            shares = model.chances(model.margins(*text_bytes(column)))
        best = shares.argmax(axis=1)
        top = np.where(lettered, shares.max(axis=1), 0.0)
        second = np.sort(shares, axis=1)[:, -2] if shares.shape[1] > 1 else np.zeros(len(best))
        names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)]
        return [pa.array(names, pa.string()), pa.array(top), pa.array(~lettered | (second > top / 2))]

    return add_columns(df, text, fields, run)
