"""Estimates over the loaded tables that trade exactness for bounded memory: distinct
reviewers per business, text length percentiles, the most frequent words, and a
Bernoulli sample of reviews for the external scorer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions.text import char_length
from reviewhouse.operators.sketches import top_frequent_items
from reviewhouse.plans.loads import loaded
from reviewhouse.sources.tables import tables

# Registers of the HyperLogLog sketch, as a power of two: a relative standard error of 1%.
DISTINCT_REGISTERS = 14
# Accuracy of percentile_approx: rank error at most 1/10,000 of the values.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business, an estimate of the distinct members who wrote loaded reviews.

    The sketch of a business with few reviewers stays small.
    """
    reviews = loaded(spark, tables_dir, "reviews").where(F.col("business_id").isNotNull())
    return reviews.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", DISTINCT_REGISTERS)).alias("reviewers")
    )


APPROX_DISTINCT_REVIEWERS_EXACT_SQL = """
SELECT business_id, count(DISTINCT user_id) AS reviewers
FROM reviews WHERE length(text) <= 2048 AND business_id IS NOT NULL GROUP BY business_id
"""


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile and exact maximum of raw tip and review text lengths."""
    ts = tables(tables_dir)

    def profile(name: str) -> DataFrame:
        lengths = ts.read(spark, name).select(char_length("text").alias("n")).where(F.col("n").isNotNull())
        q = F.percentile_approx("n", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
        return lengths.agg(F.count(F.lit(1)).alias("texts"), q.alias("q"), F.max("n").alias("max_length")).select(
            F.lit(name).alias("source"),
            "texts",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
            "max_length",
        )

    return reduce(DataFrame.unionByName, [profile("tips"), profile("reviews")])


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent loaded words with estimated counts, in one bounded-memory pass."""
    words = loaded(spark, tables_dir, "review_words")
    top = top_frequent_items(words, "word", k=k, counters=10_000)
    return top.select("word", F.col("estimate").cast("bigint").alias("occurrences"))


def sample_reviews_for_scoring(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20240101
) -> DataFrame:
    """Keep each loaded review independently with probability ``fraction`` (fixed seed)."""
    return loaded(spark, tables_dir, "reviews").sample(withReplacement=False, fraction=fraction, seed=seed)
