"""Byte-pair coding against the tokenizers library and against merging whole strings."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest

from reviewhouse.llm import bpe

ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces \n\n x", "it's we'll I'M they'd", "<|endoftext|>", "a<|endoftext|>b <|endo",
    "tab\tnew\r\nline\x0b\x0c\x1c\x1f\x85  　end", "ünïcödé 中文字 🙂🙂🏽 é", "\x00\x01﻿�",
    "a" * 5000, " " * 3000 + "x", "!?" * 4000, "١٢٣ 123456789" * 300, "ab " * 60000, "é" * 3000, "​‍",
]


@pytest.fixture(scope="module")
def spec():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_tokenizer()


def test_same_ids_and_text_as_the_library(spark, spec):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(spec)
    df = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(df, spec), spec).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].token_ids == ids, repr(text)[:60]
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_broken_characters_decode_like_the_library(spark, spec):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(spec)
    ids = library.encode("a🙂b é").ids
    lists = [ids[:2], ids[2:], ids[::-1], [], [50256, 10**6]]
    df = spark.createDataFrame([(i, x) for i, x in enumerate([*lists, None])], "n int, token_ids array<int>")
    got = {r.n: r.decoded for r in bpe.decode_ids(df, spec).collect()}
    assert got == {i: library.decode(x, skip_special_tokens=False) for i, x in enumerate(lists)} | {len(lists): ""}


def test_stream_equals_merging_the_whole_string():
    """Random merge lists: tokens emitted after the sufficient lookahead never change later."""
    rng = random.Random(5)
    letters = {b: c for c, b in bpe.byte_letters().items()}
    for _ in range(150):
        vocabulary = {letters[b]: b for b in range(256)}
        merges, known = [], ["a", "b", "c"]
        for _ in range(rng.randrange(1, 14)):
            a, b = rng.choice(known), rng.choice(known)
            if a + b not in vocabulary:
                vocabulary[a + b] = len(vocabulary)
                merges.append([a, b])
                known.append(a + b)
        coder = bpe.BytePairCoder(json.dumps({"model": {"vocab": vocabulary, "merges": merges}}))
        for window in [coder.window] * 2 + [coder.lookahead + max(map(len, known)) + 1] * 10:
            coder.window = window
            data = "".join(rng.choices("abc", k=rng.randrange(0, 160))).encode()
            assert list(coder.stream(data)) == coder.merge(data)


def test_tokens_longer_than_the_lookahead():
    """A token built byte by byte needs little lookahead, yet must fit into the window."""
    letters = {b: c for c, b in bpe.byte_letters().items()}
    vocabulary = {letters[b]: b for b in range(256)}
    merges = []
    for n in range(1, 300):
        merges.append(["a" * n, "a"])
        vocabulary["a" * (n + 1)] = len(vocabulary)
    coder = bpe.BytePairCoder(json.dumps({"model": {"vocab": vocabulary, "merges": merges}}))
    data = b"a" * 2000 + b"b" + b"a" * 50
    assert b"".join(coder.bytes_of[i] for i in coder.stream(data)) == data


def test_extra_columns_stay_and_clashing_ones_are_replaced(spark, spec):
    df = spark.createDataFrame([("x", "the text", 7)], "token_ids string, text string, n int")
    out = bpe.encode_texts(df, spec)
    assert out.columns == ["text", "n", "token_ids"]
    assert np.array_equal(out.first().token_ids, [1169, 2420])
    assert bpe.encode_texts(df.limit(0), spec).count() == 0
