"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last returns the pieces of the packed sequences.  ``run`` writes every stage's
result to the shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm import bpe, language, packing, repeats, secret_scan, shingle_join
from reviewhouse.llm.row_numbers import numbered
from reviewhouse.llm.stored import stored

#: Stands for U+FFFD of the documents while that marks cut characters; no text may hold it.
_KEPT_MARK = "\uffff"


def _as_rows(docs: DataFrame) -> DataFrame:
    """Whole rows in one column, beside id and text, so that no name can clash with those of a stage."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no language: null and empty ones, and those without a letter.

    Texts whose language is ambiguous stay, whatever their length.
    """
    model = language.fit(docs)
    if not model.languages:  # no labels to learn from, so no text can be called ambiguous
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language.predict(_as_rows(docs), model).filter(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id."""
    # Rows that share an id are documents of their own, so they get keys of their own.
    key = F.when(F.col("number") == 0, F.col("doc_id")).otherwise(F.xxhash64("doc_id", "number"))
    rows = numbered(_as_rows(docs), "doc_id", "number").withColumn("key", key)
    groups = shingle_join.near_duplicates(rows, doc_id="key").select("key", "component_id")
    places = groups.join(rows.select("key", "doc_id", "number"), "key")
    first = places.groupBy("component_id").agg(F.min_by("key", F.struct("doc_id", "number")).alias("key"))
    return rows.join(first, "key", "left_semi").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred earlier; documents of which nothing is left go."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    cut = repeats.remove_repeats(docs, carry=others).filter("n_removed < n_bytes or n_bytes = 0")
    # Characters cut in two become U+FFFD, which is dropped; those that the document had stay.
    marked = F.replace(F.col("kept").cast("string"), F.lit("�"), F.lit(_KEPT_MARK))
    text = F.replace(F.make_valid_utf8(marked), F.lit("�"), F.lit(""))
    text = F.replace(text, F.lit(_KEPT_MARK), F.lit("�"))
    text = F.when(F.col("n_removed") > 0, text).otherwise(F.col("kept").cast("string"))
    new = cut.select("doc_id", text.alias("text"), *(F.col("carried")[name].alias(name) for name in others))
    return new.withColumn("n_chars", F.length("text")).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by their kind."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut into sequences of 2048."""
    return packing.pack(docs, bpe.read_tokenizer(), end_id=1, width=2048)


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
