"""Full-text search over the loaded review words.

The index is a Parquet table with one row per word and review.  Each file covers some whole reviews and is
sorted by word, so that a search reads only the pages with its own words.  Beside it lies one row with the
number of reviews and of their words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.operators.topk import top_k_per_group
from reviewhouse.plans.duck import LOADED
from reviewhouse.plans.loads import loaded, words_by_review
from reviewhouse.session import new_run_dir

#: Spark looks up each word of a list in the page statistics if there are no more than these, else only their range.
LISTED = 10
#: Most lists in one condition.
LISTS = 50
SEARCHES = ("friendly staff", "cold soup", "overpriced dinner menu", "the jalapeño tacos", "rude waiter wrong bill")


def _is_any(column: str, words: Sequence[str]):
    """True for the given words, in short lists of neighbours, so that pages without them are skipped."""
    words, size = sorted(words), max(LISTED, math.ceil(len(words) / LISTS))
    lists = [words[i : i + size] for i in range(0, len(words), size)]
    return reduce(or_, [F.col(column).isin(some) for some in lists], F.lit(False))


def index_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review and lower-cased word: its uses and the review's length."""
    # Dealt out by review, the words are counted, measured and sorted where they are.
    words = words_by_review(spark, tables_dir, weight=2).where(F.col("review_id").isNotNull())
    uses = words.groupBy("review_id", F.lower("word").alias("word")).agg(F.count("*").alias("uses"))
    return uses.withColumn("length", F.sum("uses").over(Window.partitionBy("review_id")))


def index_reviews(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Store the index of the loaded words, lower-cased, at ``folder``; repeated rows count."""
    # Entries are stored where they were counted; gathering those of a word would move them all again.
    entries = index_entries(spark, tables_dir).sortWithinPartitions("word")
    entries.write.mode("overwrite").parquet(f"{folder}/words")
    reviews = loaded(spark, tables_dir, "review_words").where(F.col("review_id").isNotNull())
    reviews = reviews.groupBy("review_id").agg(F.count("*").alias("length"))
    totals = reviews.agg(F.count("*").alias("reviews"), F.sum("length").alias("words"))
    totals.write.mode("overwrite").parquet(f"{folder}/totals")


def search_index(spark: SparkSession, folder: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` reviews of the stored index that match each search best (``search, result_rank, review_id, score``).

    A search's words stand between spaces, in any case; each counts once.  Rare words weigh more, and
    more uses in a short review score higher (BM25).  A search without a known word has no rows.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(F.split(F.lower("search"), " "))).alias("word"))
    terms = [row.word for row in asked.select("word").distinct().collect()]
    entries = spark.read.parquet(f"{folder}/words").where(_is_any("word", terms))
    reviews, words = spark.read.parquet(f"{folder}/totals").first()
    holding = entries.groupBy("word").agg(F.count("*").alias("holding"))
    weight = F.log(1 + (reviews - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    size = F.col("length") / F.lit((words or 1) / (reviews or 1))
    score = F.sum(F.col("weight") * 2.2 * F.col("uses") / (F.col("uses") + 0.3 + 0.9 * size))
    weighed = asked.join(holding, "word").select("search", "word", weight.alias("weight"))
    # One row per searched word, however many reviews there are.
    scores = entries.join(F.broadcast(weighed), "word").groupBy("search", "review_id").agg(score.alias("score"))
    order = [F.round("score", 6).desc(), F.col("review_id")]
    best = top_k_per_group(scores, ["search"], order, k, "result_rank")
    return best.select("search", "result_rank", "review_id", "score")


def search_reviews(spark: SparkSession, tables_dir: str, searches: Sequence[str] = SEARCHES, folder: str | None = None) -> DataFrame:
    """Index all loaded reviews by their words and answer ``searches`` with ten reviews each."""
    folder = folder or new_run_dir(spark, "review-index")
    index_reviews(spark, tables_dir, folder)
    return search_index(spark, folder, searches)


SEARCH_REVIEWS_SQL = f"""
WITH {LOADED},
w AS (SELECT review_id, lower(word) AS word FROM loaded_words WHERE review_id IS NOT NULL),
lengths AS (SELECT review_id, count(*) AS l FROM w GROUP BY 1),
totals AS (SELECT count(*) AS n, avg(l) AS a FROM lengths),
uses AS (SELECT review_id, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS d FROM w GROUP BY 1, 2),
asked AS (SELECT search, unnest(string_split(search, ' ')) AS word
          FROM (VALUES {", ".join(f"('{s}')" for s in SEARCHES)}) s(search)),
scores AS (SELECT search, review_id, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / a)) AS score
           FROM asked JOIN uses USING (word) JOIN lengths USING (review_id), totals GROUP BY 1, 2)
SELECT search, (row_number() OVER (PARTITION BY search ORDER BY round(score, 6) DESC, review_id))::INT AS result_rank,
       review_id, score
FROM scores QUALIFY result_rank <= 10
"""
