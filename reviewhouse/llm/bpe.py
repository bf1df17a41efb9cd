"""Byte-pair encoding and decoding of whole texts in constant working memory.

A text is cut into pieces by the byte-level split pattern.  Each piece runs through a
transducer that merges a short window of bytes and emits a token once nothing further
to the right can change it.  How far that is follows from the merge list alone:
``sufficient_lookahead`` adds up the longest chain of merges in which each one is
prevented by an earlier-ranked merge to its right.  Pieces shorter than the window,
nearly all of them, are merged at once and remembered.

Decoding joins the tokens' bytes and feeds them to an incremental UTF-8 decoder, which
keeps the bytes of an unfinished character between blocks.  Bytes that are no UTF-8
become U+FFFD.

Null and empty texts give no tokens.  Ids unknown to the vocabulary and null ids are
skipped on decoding; null id lists decode to the empty text.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from reviewhouse.llm.arrowtext import add_columns

#: The split pattern of byte-level vocabularies: contractions, words, numbers, signs, spaces.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Characters split at once, and how many pieces a worker remembers.
CHUNK, REMEMBERED = 1 << 16, 600_000
DECODED_AT_ONCE = 1 << 14


def read_tokenizer(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The JSON text of a tokenizer file; by default ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if printable, else the next one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes to the right of a token that can decide whether it stands.

    Merge r = (a, b) fails only if b, or a part on b's right edge before b is complete, is
    taken by an earlier-ranked merge with what follows; that merge in turn depends on what
    lies right of it.  Ranks fall along such a chain, so one pass in rank order finds the
    longest.  A token stands for good once no merge can take it, hence the final maximum.
    """
    takes: dict[bytes, list[tuple[int, int]]] = defaultdict(list)  # by left part: rank, reach so far
    made: dict[bytes, int] = {}
    longest = 0

    def reach(token: bytes, before: int) -> int:
        known = takes.get(token, [])
        at = bisect_left(known, (before,))
        return known[at - 1][1] if at else 0

    for rank, (a, b) in enumerate(merges):
        beyond, edge = reach(b, rank), b
        while edge in made:
            built = made[edge]
            edge = merges[built][1]
            beyond = max(beyond, reach(edge, built))
        total = len(b) + beyond
        takes[a].append((rank, max(total, takes[a][-1][1] if takes[a] else 0)))
        made.setdefault(a + b, rank)
        longest = max(longest, total)
    return longest


class _Pieces(dict):
    """The ids of each piece, as packed 32-bit integers, computed when first asked for."""

    def __init__(self, coder: BytePairCoder):
        self.coder = coder

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        ids = np.fromiter(self.coder.stream(data), np.int32).tobytes()
        if len(data) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class BytePairCoder:
    """Encoder and decoder of one byte-level vocabulary, given as the tokenizer's JSON text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocabulary = spec["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: as_bytes(t) for t, i in vocabulary.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [vocabulary.get(c) for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.merges = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = [vocabulary[a + b] for a, b in pairs]
        self.lookahead = sufficient_lookahead([(as_bytes(a), as_bytes(b)) for a, b in pairs])
        # The longest token must fit before the lookahead, or a window might end without one that is stable.
        self.window = max(64, 4 * self.lookahead, self.lookahead + max(map(len, self.bytes_of.values()), default=0) + 1)
        self.split = regex.compile(SPLIT).findall
        self.cut = regex.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
        self.specials = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.pieces = _Pieces(self)

    def merge(self, data: bytes) -> list[int]:
        """Apply the merges to ``data``, lowest rank first and leftmost among equals."""
        ids, rule, none = [self.byte_ids[b] for b in data], self.merges.get, len(self.made)
        ranks = [rule(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i : i + 2] = [token := self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rule((ids[i - 1], token), none)
            if i < len(ranks):
                ranks[i] = rule((token, ids[i + 1]), none)
        return ids

    def stream(self, data: bytes) -> Iterator[int]:
        """Tokens of one piece; at most a window of bytes is held, and a token leaves once it is stable."""
        at = 0
        while len(data) - at > self.window:
            held = data[at : at + self.window]
            done = 0
            for token in self.merge(held):
                size = len(self.bytes_of[token])
                if done + size > self.window - self.lookahead:
                    break
                done += size
                yield token
            at += done
        yield from self.merge(data[at:])

    def chunks(self, text: str) -> Iterator[str]:
        """Cut a text where a piece surely ends: before a space between two ASCII letters."""
        at = 0
        while len(text) - at > CHUNK:
            found = self.cut.search(text, at + CHUNK)
            if not found:
                break
            yield text[at : found.start()]
            at = found.start()
        yield text[at:] if at else text

    def encode(self, text: str) -> bytes:
        """The text's token ids as packed 32-bit integers."""
        if self.specials and self.specials.search(text):
            out, at = [], 0
            for m in self.specials.finditer(text):
                out += [self._plain(text[at : m.start()]), np.int32(self.special[m[0]]).tobytes()]
                at = m.end()
            return b"".join([*out, self._plain(text[at:])])
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        return b"".join(b"".join(map(self.pieces.__getitem__, self.split(chunk))) for chunk in self.chunks(text))

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, decoded block by block."""
        state, out, get = codecs.getincrementaldecoder("utf-8")("replace"), [], self.bytes_of.get
        for at in range(0, len(ids), DECODED_AT_ONCE):
            out.append(state.decode(b"".join([get(i, b"") for i in ids[at : at + DECODED_AT_ONCE]])))
        return "".join([*out, state.decode(b"", True)])


@functools.lru_cache(maxsize=2)
def coder(spec: str) -> BytePairCoder:
    """One coder per worker process and vocabulary."""
    return BytePairCoder(spec)


def encode_texts(df: DataFrame, spec: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as an array column."""

    def run(column: pa.Array) -> list[pa.Array]:
        encode = coder(spec).encode
        packed = [encode(t) if t else b"" for t in column.to_pylist()]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))]

    return add_columns(df, text, [StructField(ids, ArrayType(IntegerType()))], run)


def decode_ids(df: DataFrame, spec: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each array of token ids."""

    def run(column: pa.Array) -> list[pa.Array]:
        decode = coder(spec).decode
        return [pa.array((decode(row.values.to_pylist()) if row.is_valid else "" for row in column), pa.string())]

    return add_columns(df, ids, [StructField(text, StringType())], run)
