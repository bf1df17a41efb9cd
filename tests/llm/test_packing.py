"""Packed pieces put together again give the documents' tokens, and sequences have no gaps."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from reviewhouse.llm import bpe, packing


@pytest.fixture(scope="module")
def spec():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_tokenizer()


@pytest.mark.parametrize("width", [1, 7, 2048])
def test_pieces_round_trip(spark, spec, width):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(spec)
    texts = [None, "", "a b c", "same text", "same text", "x" * 500, "<|endoftext|> end", "word " * 400, " " * 300_000]
    texts = texts[: 8 if width == 1 else 9] + ["tail"] * 5
    df = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    pieces = packing.pack(df.repartition(4), spec, width=width).collect()
    stream, docs = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0 and p.offset + p.length <= width
        stream[p.sequence_id][p.offset] = ids
        docs[p.doc_id][p.start] = (ids, p.doc_tokens)
    for i, text in enumerate(texts):
        whole = [x for _, (ids, _) in sorted(docs[i].items()) for x in ids]
        assert whole == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert {n for _, n in docs[i].values()} == {len(whole)}
    filled = [sum(map(len, stream[s].values())) for s in range(len(stream))]
    assert all(n == width for n in filled[:-1])
    for parts in stream.values():
        at = 0
        for offset, ids in sorted(parts.items()):
            assert offset == at
            at += len(ids)


def test_empty_table(spark, spec):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), spec).count() == 0
