"""Dropped lines agree with plain counting, whichever way a line is counted."""

from __future__ import annotations

from collections import defaultdict

import pytest

from reviewhouse.llm import line_dedup

BLANK = " \t\n\x0b\x0c\r"


def key_of(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def sample_texts() -> list[str | None]:
    texts = [None, "", "\n", "only", "HOT line\nown 1\n\nhot line \n", "É\n\xa0É", "é\n\xa0É", "tail\n"]
    texts += [f"Hot Line\nunique {i}\n\tshared {i % 7}\r\n\n{'menu' if i % 2 else 'MENU'}\n é {i % 2}" for i in range(40)]
    return texts + ["long\n" * 3000 + "end", "hot line"]


@pytest.mark.parametrize("spare_first", [False, True])
@pytest.mark.parametrize("share", [3, 2000])  # with 3, the commonest lines are counted by partial sums
def test_matches_plain_counting(spark, monkeypatch, share, spare_first):
    monkeypatch.setattr(line_dedup, "SHARE", share)
    texts = sample_texts()
    places = defaultdict(list)
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            places[key_of(line)].append((i, n))
    shared = {k for k, at in places.items() if k and len({i for i, _ in at}) >= 4}
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[4:6], "doc_id long, text string, kept string").repartition(5)
    bitmaps = line_dedup.shared_lines(df, min_documents=4, spare_first=spare_first)
    found = line_dedup.drop_lines(df, bitmaps).collect()
    assert len(found) == len(rows) + 2  # equal rows are one document, but both are returned
    for row in found:
        lines = (row.text or "").split("\n")
        keep = [
            line for n, line in enumerate(lines)
            if key_of(line) not in shared or (spare_first and places[key_of(line)][0] == (row.doc_id, n))
        ]
        assert (row.n_lines, row.n_dropped, row.kept) == (len(lines), len(lines) - len(keep), "\n".join(keep))


def test_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, f"x\n{i}") for i in range(5)], "doc_id long, text string")
    found = line_dedup.drop_lines(df, line_dedup.shared_lines(df, min_documents=5)).collect()
    assert sorted(r.kept for r in found) == ["0", "1", "2", "3", "4"]
    none = df.limit(0)
    assert line_dedup.drop_lines(none, line_dedup.shared_lines(none)).count() == 0
