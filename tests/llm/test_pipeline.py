"""The pipeline's decisions take effect stage by stage.  Texts and the credential are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("the ing er on st and".split(), k=3)) for _ in range(n))
    passage = prose(30)
    texts = {1: prose(80), 3: "123 456", 4: None, 5: prose(20) + passage, 6: passage + prose(20), 7: "key password=abcdef123456 " + prose(9)}
    texts[2] = texts[1] + " end"
    schema = spark.read.parquet(os.path.join(sf001, "documents.parquet")).schema
    docs = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in sorted(texts.items())], schema)
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == schema.names
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert [sorted(x) for x in left] == [[1, 2, 5, 6, 7], [1, 5, 6, 7], [1, 5, 6, 7], [1, 5, 6, 7]]
    assert left[2][1] == texts[1] and passage not in left[2][6] and passage in left[2][5]
    assert left[3][7].startswith("key <assign> ")
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf001).collect()
    assert {p.doc_id for p in pieces} == {1, 5, 6, 7}


def test_one_of_equal_rows_is_left(spark, sf001):
    prose = lambda seed: " ".join(random.Random(seed).choices("the ring was lost in a deep lake near old town".split(), k=90))
    schema = spark.read.parquet(os.path.join(sf001, "documents.parquet")).schema
    texts = [(1, prose(1)), (1, prose(1)), (1, prose(2)), (2, prose(3)), (3, prose(2) + " end")]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t)) for i, t in texts], schema)
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, sf001)
        assert sorted((r.doc_id, r.text) for r in docs.collect()) == sorted([(1, prose(1)), (1, prose(2)), (2, prose(3))])


def test_texts_without_language_labels_stay(spark, sf001):
    schema = spark.read.parquet(os.path.join(sf001, "documents.parquet")).schema
    texts = [(1, "some words " * 50), (2, "été"), (3, "123 456"), (4, None)]
    docs = spark.createDataFrame([(i, t, None, "src", len(t or "")) for i, t in texts], schema)
    kept = corpus_pipeline.keep_identified_languages(spark, docs, sf001).collect()
    assert sorted(r.doc_id for r in kept) == [1, 2]


def test_other_columns_and_odd_characters_stay(spark, sf001):
    prose = lambda seed: " ".join(random.Random(seed).choices("the ring was lost in a deep lake near old town".split(), k=60))
    shared = "é" * 60  # 120 bytes, of which a cut may leave half a character
    rows = [(i, f"\ufffd {prose(i)} {shared} {i} \ufffd", "en", "a", "b", 0.5, "c") for i in range(4)] + [(9, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, number string, score double, carried string")
    docs = docs.withColumn("n_chars", F.length("text"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
    found = docs.collect()
    assert sorted(r.doc_id for r in found) == [0, 1, 2, 3]
    assert all(r.text.count("\ufffd") == 2 and (r.key, r.number, r.score, r.carried) == ("a", "b", 0.5, "c") for r in found)
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        none = stage(spark, none, sf001)
    assert none.count() == 0
