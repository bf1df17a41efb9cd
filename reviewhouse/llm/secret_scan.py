"""Find credentials in texts with a trigram index in front of the regular expressions.

Each rule's expression is turned into a Boolean query over the three-byte strings that
every match must contain.  Each slice of documents gets an inverted index of the trigrams
that the queries name; only documents that satisfy a rule's query are searched with its
expression.  A rule without mandatory trigrams, such as long hexadecimal strings, is run
over every document.  Letters are compared without case in the index, which can only add
candidates.

Null and empty texts hold no secrets.  Rules are independent: spans of different kinds may
overlap, those of one kind do not.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from re import _parser as regex_tree

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from reviewhouse.llm.arrowtext import add_columns, text_bytes


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches count if the given group has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: A private key up to its END line.  Without one, its headers and encoded lines, whose breaks may be
#: spaces, escapes or quotes; a short last piece counts if it ends its line or is no plain word.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?:\s*(?:Proc-Type|DEK-Info):[^\n]*)*"
    r"(?:(?:\\[nr]|[\s\"'+>,\\])*+[A-Za-z0-9+/]{16,}+={0,2})*+"
    r"(?:(?:\\[nr]|[\s\"'+>,\\])*+(?:[A-Za-z]*+[0-9+/=][A-Za-z0-9+/=]*+|[A-Za-z]++(?=[\"']?[^\S\n]*(?:\n|\Z))))?)"
)

#: Spans with the same start are listed in this order.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
    # It starts where no character of a token comes before it, so a long run of them is read once.
    Rule("signed", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]*"),
    Rule("private", PRIVATE_KEY),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
)

#: Alternatives followed exactly; beyond these a part of an expression counts as unknown.
MOST_STRINGS = 64

Query = bytes | tuple | bool  # a trigram, ("all" or "any", queries...), or True for no condition


def _all(queries: list[Query]) -> Query:
    queries = [q for q in dict.fromkeys(queries) if q is not True]
    return ("all", *queries) if len(queries) > 1 else queries[0] if queries else True


def _any(queries: list[Query]) -> Query:
    queries = list(dict.fromkeys(queries))
    return True if True in queries or not queries else ("any", *queries) if len(queries) > 1 else queries[0]


def _of_strings(strings: set[str]) -> Query:
    """What holds for a text that contains one of the strings."""
    found = []
    for s in sorted(strings):
        data = s.encode().lower()
        found.append(_all([data[i : i + 3] for i in range(len(data) - 2)]))
    return _any(found)


def _part(op, value) -> tuple[set[str] | None, Query]:
    """All strings that a part can match, or None and a condition for the rest."""
    name = str(op)
    if name == "LITERAL":
        return {chr(value).lower()}, True
    if name == "IN" and all(str(o) == "LITERAL" for o, _ in value) and len(value) <= 8:
        return {chr(v).lower() for _, v in value}, True
    if name == "SUBPATTERN":
        return _sequence(value[-1])
    if name == "BRANCH":
        parts = [_sequence(x) for x in value[1]]
        if all(exact is not None for exact, _ in parts):
            return set().union(*(exact for exact, _ in parts)), True
        return None, _any([q if exact is None else _of_strings(exact) for exact, q in parts])
    if name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        least, most, inner = value
        exact, query = _sequence(inner)
        if exact is not None and most == 1:
            return exact | {""}, True
        if exact is not None and least == most and len(exact) ** min(least, 99) <= MOST_STRINGS:
            return {"".join(x) for x in product(exact, repeat=least)}, True
        return None, (query if exact is None else _of_strings(exact)) if least else True
    if name in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}, True
    return None, True


def _sequence(parts) -> tuple[set[str] | None, Query]:
    run, queries, whole = {""}, [], True
    for op, value in parts:
        exact, query = _part(op, value)
        if exact is not None and len(run) * len(exact) <= MOST_STRINGS:
            run = {a + b for a in run for b in exact}
            continue
        whole = False
        queries += [_of_strings(run), query]
        run = exact or {""}
    return (run, True) if whole else (None, _all([*queries, _of_strings(run)]))


def trigram_query(pattern: str) -> Query:
    """The trigrams that any text matching ``pattern`` contains; True if none is mandatory."""
    exact, query = _sequence(regex_tree.parse(pattern))
    return query if exact is None else _of_strings(exact)


def _trigrams(query: Query) -> set[bytes]:
    if isinstance(query, bytes):
        return {query}
    return set().union(*map(_trigrams, query[1:])) if isinstance(query, tuple) else set()


class TrigramIndex:
    """Postings of chosen trigrams over one slice of documents."""

    def __init__(self, wanted: list[bytes]):
        self.wanted = {t: i + 1 for i, t in enumerate(wanted)}
        self.slots = np.zeros(1 << 24, np.uint8 if len(wanted) < 255 else np.uint16)
        for t, i in self.wanted.items():
            self.slots[int.from_bytes(t)] = i
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        self.fold = fold

    def index(self, offsets: np.ndarray, data: np.ndarray) -> None:
        """Set, for each trigram, which rows hold it."""
        self.rows = len(offsets) - 1
        self.postings = np.zeros((len(self.wanted) + 1, self.rows), bool)
        if len(data) < 3:
            return
        low = self.fold[data].astype(np.uint32)
        found = self.slots[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]]
        at = np.flatnonzero(found)
        row = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 2 < offsets[row + 1]
        self.postings[found[at[inside]], row[inside]] = True

    def candidates(self, query: Query) -> np.ndarray:
        """A flag for each row: whether it satisfies the query."""
        if query is True:
            return np.ones(self.rows, bool)
        if isinstance(query, bytes):
            return self.postings[self.wanted[query]]
        parts = [self.candidates(q) for q in query[1:]]
        return np.logical_and.reduce(parts) if query[0] == "all" else np.logical_or.reduce(parts)


SPANS = ArrayType(
    StructType(
        [StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]
    )
)


class Scanner:
    """All rules compiled, with their queries and the index they share."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
        self.index = TrigramIndex(sorted(set().union(*(_trigrams(q) for *_, q in self.rules))))

    def spans(self, column: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For each text (start, place of the rule, end), sorted."""
        self.index.index(*text_bytes(column))
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
        texts = column.to_pylist()
        for order, (rule, pattern, query) in enumerate(self.rules):
            for row in np.flatnonzero(self.index.candidates(query)):
                for m in pattern.finditer(texts[row] or ""):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[row].append((m.start(), order, m.end()))
        for spans in found:
            spans.sort()
        return found


def find_secrets(df: DataFrame, text: str = "text", out: str = "secrets", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add an array of (kind, start, end) by start; positions count code points, ends are exclusive."""
    made: list[Scanner] = []

    def run(column: pa.Array) -> list[pa.Array]:
        if not made:
            made.append(Scanner(rules))
        found = made[0].spans(column)
        flat = [s for spans in found for s in spans]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        parts = [
            pa.array([rules[order].kind for _, order, _ in flat], pa.string()),
            pa.array([start for start, *_ in flat], pa.int32()),
            pa.array([end for *_, end in flat], pa.int32()),
        ]
        return [pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(parts, ["kind", "start", "end"]))]

    return add_columns(df, text, [StructField(out, SPANS)], run)


def redact_secrets(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace each secret in the text by its kind in angle brackets; overlapping ones count as the first."""
    made: list[Scanner] = []

    def run(column: pa.Array) -> list[pa.Array]:
        if not made:
            made.append(Scanner(rules))
        texts = column.to_pylist()
        for row, spans in enumerate(made[0].spans(column)):
            out, at = [], 0
            for start, order, end in spans:
                if start >= at:
                    out += [texts[row][at:start], f"<{rules[order].kind}>"]
                at = max(at, end)
            if out:
                texts[row] = "".join([*out, texts[row][at:]])
        return [pa.array(texts, pa.string())]

    columns = df.columns
    return add_columns(df, text, [StructField(text, StringType())], run).select(*columns)
