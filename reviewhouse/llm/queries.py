"""The corpus operators applied to the tables of a data folder, one function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm import (
    bpe,
    exact_search,
    language,
    line_dedup,
    onebit_search,
    packing,
    periodic,
    repeats,
    scoring,
    secret_scan,
    sharding,
    shingle_join,
    vector_codes,
)


def _documents(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select(*columns)


def encode_decode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary, decode it again, and digest both."""
    spec = bpe.read_tokenizer()
    encoded = bpe.encode_texts(_documents(spark, sf_dir, "doc_id", "text"), spec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "token_ids",
    )
    return bpe.decode_ids(encoded, spec).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document, each followed by the end token, into sequences of 2048 tokens."""
    pieces = packing.pack(_documents(spark, sf_dir, "doc_id", "text"), bpe.read_tokenizer(), end_id=1, width=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def scan_documents_for_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts and digest of the three base kinds, and all spans."""
    found = secret_scan.find_secrets(_documents(spark, sf_dir, "doc_id", "text"))
    base = ("assign", "access", "hex")

    def of_kind(kind):
        return F.filter("secrets", lambda s: s.kind == kind)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(F.filter("secrets", lambda s: s.kind.isin(*base))), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the ids."""
    documents = _documents(spark, sf_dir, "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(documents.filter(~held_out))
    return language.predict(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in one of 40 shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    sized = _documents(spark, sf_dir, "doc_id", "text").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("same_text"),
    )
    return sharding.shard_linked(sized, 40, link="same_text").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector with all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    found = exact_search.search(vectors, vectors.filter("vec_id % 50 = 0"), k=5, scale=256)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("vec").alias("vec_id"), "score")


def nearest_approximate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the twenty largest inner products of every twentieth vector with all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    found = onebit_search.search(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("vec").alias("vec_id"), "score")


def link_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more on five-word shingles."""
    return shingle_join.near_duplicates(_documents(spark, sf_dir, "doc_id", "text"), percent=75, width=5)


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 100-byte strings that started earlier in the corpus, as digests."""
    cut = repeats.remove_repeats(_documents(spark, sf_dir, "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from four fifths of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    documents = _documents(spark, sf_dir, "doc_id", "text").withColumn("train", ~held_out)
    return scoring.score(documents, "train").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def report_periodic_runs(documents: DataFrame) -> DataFrame:
    """Per document the runs that repeat at least four times: their number, the longest one and digests."""
    found = periodic.find_runs(documents.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("rank"), r.start, r.length, r.period)))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"longest.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def compress_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector as sixteen bytes, with its squared error and that of all vectors of its label."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    codes, books = vector_codes.compress(vectors, parts=16, entries=64, rounds=2, scale=256)
    digits = ",".join(str(x) for book in books for x in book.ravel().tolist())
    salts = 32  # a common label meets its total in many tasks
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    totals = totals.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    same = F.col("label").eqNullSafe(F.col("of")) & (F.pmod(F.hash("vec_id"), F.lit(salts)) == F.col("slot"))
    return codes.join(totals, same).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(digits), 256).alias("codebooks_sha256"),
    )


def drop_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that at least ten documents have, as a digest."""
    documents = _documents(spark, sf_dir, "doc_id", "text")
    cleaned = line_dedup.drop_lines(documents, line_dedup.shared_lines(documents, min_documents=10))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
