"""Preparation of the inputs the loads read: cleaned reviews, words, check-in counts, lines.

These jobs produce, from raw dumps, the files the warehouse loads consume: a cleaned
JSON-lines review file, the headerless word CSV, the JSON-lines check-in counts and the
line index (plus text) exchanged with the external sentiment scorer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.checkins import count_checkins
from reviewhouse.operators.numbering import number_rows
from reviewhouse.operators.tokenize import tokenize
from reviewhouse.plans.analytics import COUNT_CHECKINS_FROM_LOG_SQL
from reviewhouse.plans.loads import shape_review_sentiment
from reviewhouse.session import new_run_dir, path_exists
from reviewhouse.sinks.staging import read_staged_csv, stage_csv_gzip
from reviewhouse.sources.readers import read_json
from reviewhouse.sources.tables import tables

__all__ = ["COUNT_CHECKINS_FROM_LOG_SQL"]


# Spaces around ids and words are part of them.
_EXACT_CSV = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def cleaned_reviews(raw: DataFrame) -> DataFrame:
    """Drop malformed records (rows of all NULLs) and exact repeated rows.

    Edited reviews (one id, different text) are all kept; the review load keeps every
    version too.  The repeat removal is one aggregation on every column, combined
    map-side.
    """
    all_null = reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNull() for c in raw.columns])
    return raw.where(~all_null).dropDuplicates()


def clean_reviews(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the cleaned review file (JSON lines) that the review load reads; return it read back."""
    folder = folder or new_run_dir(spark, "reviews-clean")
    raw = tables(tables_dir).read(spark, "reviews")
    cleaned_reviews(raw).write.mode("overwrite").option("compression", "gzip").json(folder)
    return read_json(spark, folder, schema=raw.schema)


_REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date")
CLEAN_REVIEWS_SQL = (
    "SELECT DISTINCT * FROM reviews WHERE NOT ("
    + " AND ".join(f"{c} IS NULL" for c in _REVIEW_COLUMNS)
    + ")"
)


def tokenize_review_words(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Split review text into words (one row per occurrence, in order) and write the word CSV.

    The words are tokenized once and kept as Parquet (``<folder>/tokens``, with
    positions); the headerless ``review id, word`` CSV the word load reads
    (``<folder>/csv``) is written from that copy.  Returns the tokens read back.
    """
    folder = folder or new_run_dir(spark, "review-words")
    reviews = tables(tables_dir).read(spark, "reviews")
    tokenize(reviews, "review_id", "text").write.mode("overwrite").parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    tokens.select("review_id", "word").write.mode("overwrite").csv(f"{folder}/csv", **_EXACT_CSV)
    return tokens


TOKENIZE_REVIEW_WORDS_SQL = """
SELECT review_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS word
FROM (SELECT review_id, regexp_extract_all(text, '\\p{L}+') AS w FROM reviews
      WHERE review_id IS NOT NULL AND text IS NOT NULL)
"""


def count_checkins_from_log(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Count check-ins per business, ISO week and day from the raw log; write them as JSON lines.

    The JSON lines have the check-in load's input columns (business_id, week, day,
    checkins); the counts are returned read back.
    """
    folder = folder or new_run_dir(spark, "checkin-counts")
    counts = count_checkins(tables(tables_dir).read(spark, "checkin_log"))
    counts.write.mode("overwrite").json(folder)
    return read_json(spark, folder, schema="business_id string, week bigint, day string, checkins bigint")


def _sent_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL review ids with a text, each with its latest-dated one."""
    reviews = tables(tables_dir).read(spark, "reviews")
    return (
        reviews.where(F.col("review_id").isNotNull() & F.col("text").isNotNull())
        .groupBy("review_id")
        .agg(F.max(F.struct("date", "text")).getField("text").alias("text"))
    )


def number_review_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Number the reviews sent to the scorer 1..n and export the line index and the text.

    Reviews sent: distinct non-NULL ids with at least one non-NULL text.  Writes
    ``<folder>/index`` (headerless CSV ``review id, line``) and ``<folder>/text``
    (gzip CSV ``line, text``, the latest-dated text of each id); returns the index,
    with ids exactly as they are.
    """
    folder = folder or new_run_dir(spark, "review-lines")
    numbered = number_rows(_sent_reviews(spark, tables_dir), "n").withColumn("line", F.col("n").cast("string")).drop("n")
    numbered.select("review_id", "line").write.mode("overwrite").csv(f"{folder}/index", **_EXACT_CSV)
    stage_csv_gzip(numbered.select("line", "text"), f"{folder}/text")
    return numbered.select("review_id", "line")


def _last_number(lines: DataFrame) -> int:
    """The largest line number: text of 1 to 18 digits without surrounding white space; 0 if there is none."""
    digits = F.regexp_extract(lines.columns[0], r"^\s*([0-9]{1,18})\s*\z", 1)
    return lines.agg(F.max(digits.try_cast("bigint"))).first()[0] or 0


def queue_unscored_reviews(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Give every review that has no sentiment yet a line number that was never used.

    Reviews whose line met no score wait again.  New numbers follow the largest one in the line
    index or the scores.  They are added to the stored index ``<folder>/index`` (headerless CSV
    ``review id, line``), which starts as a copy of the given one and keeps its lines.  The texts go to
    ``<folder>/text`` (gzip CSV ``line, text``).  Returns the new lines.
    """
    folder = folder or new_run_dir(spark, "review-queue")
    ts = tables(tables_dir)
    if path_exists(spark, f"{folder}/index/_SUCCESS"):
        index = spark.read.schema("_c0 string, _c1 string").csv(f"{folder}/index", **_EXACT_CSV)
    else:
        index = ts.read(spark, "review_lines").select("_c0", "_c1")
        index.write.mode("overwrite").csv(f"{folder}/index", **_EXACT_CSV)
    scores = ts.read(spark, "review_scores")
    scored = shape_review_sentiment(index, scores).where(F.col("sentiment").isNotNull()).select("review_id")
    waiting = _sent_reviews(spark, tables_dir).join(scored, "review_id", "left_anti")
    used = max(_last_number(index.select("_c1")), _last_number(scores.select("line")))
    numbered = number_rows(waiting, "n").withColumn("line", (F.col("n") + used).cast("string"))
    stage_csv_gzip(numbered.select("line", "text"), f"{folder}/text")
    numbered.select("review_id", "line").write.mode("append").csv(f"{folder}/index", **_EXACT_CSV)
    return numbered.select("review_id", "line")


def scorer_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``line, text`` export written by :func:`number_review_lines`."""
    return read_staged_csv(spark, f"{folder}/text", schema="line string, text string")
