"""Suggest to every member the businesses they are likely to review next.

Members with similar taste are put into groups: alternating least squares turns the member and
business pairs into factors, and k-means groups the members by theirs.  Each group ranks all
businesses by how many of its members reviewed them, with ``PRIOR`` more reviews spread like
those of all members, so small groups stay close to the overall ranking.  A member gets the
first ten businesses of the group's ranking that they have not reviewed.

How many groups to use is learnt too.  Each member's latest training pair is set aside, and the
number whose suggestions find most of these pairs wins.  One group means that taste does not
help, and everybody gets the most reviewed businesses.

A member with t businesses needs only the first 10 + t places of a ranking, so the work grows
with the number of pairs, and nobody is compared with every business.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions.timefmt import strict_timestamp
from reviewhouse.operators.numbering import number_rows
from reviewhouse.operators.topk import top_k_per_group
from reviewhouse.plans.loads import loaded
from reviewhouse.sinks.intermediate import release, stored

log = logging.getLogger("reviewhouse.recommend")

SUGGESTED = 10
#: Numbers of taste groups to choose from.
GROUPS = (1, 8, 32)
#: Reviews added to each group, spread like those of all members.
PRIOR = 100
#: With fewer pairs set aside than this, chance would choose; everybody is then in one group.
LEAST_PAIRS = 300
#: Places of each ranking that are sent to all tasks, at most ``max(GROUPS)`` times as many rows.
FRONT = 1000
SEED = 17


@dataclass(frozen=True)
class SuggestionReport:
    """Held-out pairs, the share that suggestions find, and the share found by the most reviewed businesses."""

    held_out: int
    share: float
    most_reviewed_share: float
    groups: int


def member_pairs(reviews: DataFrame) -> DataFrame:
    """Distinct member and business pairs of loaded reviews with the time of the latest valid one."""
    known = reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    return known.groupBy("user_id", "business_id").agg(F.max(strict_timestamp("review_date")).alias("latest"))


def latest_pairs(pairs: DataFrame) -> DataFrame:
    """The latest pair of each member with two or more, ties to the smallest business id."""
    age = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz") - F.col("latest")
    newest = F.min(F.when(F.col("latest").isNotNull(), F.struct(age.alias("age"), "business_id")))
    per_member = pairs.groupBy("user_id").agg(F.count("*").alias("pairs"), newest.alias("newest"))
    return per_member.where((F.col("pairs") > 1) & F.col("newest").isNotNull()).select("user_id", "newest.business_id")


def taste_factors(pairs: DataFrame) -> DataFrame:
    """A unit vector of taste for each member."""
    users = number_rows(pairs.select("user_id").distinct(), "user")
    items = number_rows(pairs.select("business_id").distinct(), "item")
    rated = pairs.join(users, "user_id").join(items, "business_id")
    rated = rated.select(F.col("user").cast("int"), F.col("item").cast("int"), F.lit(1.0).alias("rating"))
    als = ALS(rank=16, maxIter=8, regParam=0.05, alpha=10.0, implicitPrefs=True, userCol="user", itemCol="item", seed=SEED)
    factors = als.fit(rated).userFactors.join(users, F.col("id") == F.col("user"))
    factors = factors.select("user_id", array_to_vector("features").alias("raw"))
    return stored(Normalizer(inputCol="raw", outputCol="features").transform(factors).drop("raw"), "taste-factors")


def taste_groups(factors: DataFrame, groups: int) -> DataFrame:
    """The group (from 0) of each member."""
    model = KMeans(k=groups, seed=SEED, predictionCol="taste").fit(factors)
    return model.transform(factors).select("user_id", "taste")


def rankings(grouped: DataFrame, groups: int) -> DataFrame:
    """Each group's ranking of all businesses as (taste, business_id, place), places from 1."""
    overall = grouped.groupBy("business_id").agg(F.count("*").alias("all_pairs"))
    total = grouped.count()
    own = grouped.groupBy("taste", "business_id").agg(F.count("*").alias("own_pairs"))
    every = overall.withColumn("taste", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    score = F.coalesce("own_pairs", F.lit(0)) + PRIOR * F.col("all_pairs") / max(1, total)
    scored = every.join(own, ["taste", "business_id"], "left").select("taste", "business_id", score.alias("score"))
    numbered = number_rows(scored.orderBy("taste", F.desc("score"), "business_id"), "n")
    first = numbered.groupBy("taste").agg(F.min("n").alias("first"))
    return numbered.join(first, "taste").select("taste", "business_id", (F.col("n") - F.col("first") + 1).alias("place"))


def suggest(pairs: DataFrame, tastes: DataFrame | None, groups: int) -> DataFrame:
    """Ten businesses for each member of ``pairs`` that none of the member's pairs has, best first."""
    if tastes is None:
        grouped = pairs.withColumn("taste", F.lit(0))
    else:
        grouped = pairs.join(tastes, "user_id")
    ranked = stored(rankings(grouped, groups), "business-rankings")
    members = grouped.groupBy("user_id", "taste").agg(F.count("*").cast("int").alias("own"))
    wanted = members.select("user_id", "taste", F.explode(F.sequence(F.lit(1), F.col("own") + SUGGESTED)).alias("place"))
    front = wanted.where(F.col("place") <= FRONT).join(F.broadcast(ranked.where(F.col("place") <= FRONT)), ["taste", "place"])
    back = wanted.where(F.col("place") > FRONT).join(ranked.where(F.col("place") > FRONT), ["taste", "place"])
    fresh = front.unionByName(back).join(pairs, ["user_id", "business_id"], "left_anti")
    best = top_k_per_group(fresh, ["user_id"], [F.col("place")], SUGGESTED, "recommendation_rank")
    return best.select("user_id", "recommendation_rank", "business_id")


def found_share(suggestions: DataFrame, held: DataFrame) -> tuple[int, float]:
    """The number of held-out pairs and the share of them that is suggested."""
    marked = held.join(suggestions.withColumn("hit", F.lit(1)), ["user_id", "business_id"], "left")
    count, hits = marked.agg(F.count("*"), F.count("hit")).first()
    return count, hits / max(1, count)


def choose_groups(pairs: DataFrame) -> int:
    """The number of groups whose suggestions find most of each member's latest pair."""
    held = stored(latest_pairs(pairs), "latest-pairs")
    shares = {1: 0.0}
    if held.count() >= LEAST_PAIRS:
        known = stored(pairs.join(held, ["user_id", "business_id"], "left_anti"), "earlier-pairs")
        factors = taste_factors(known)
        for groups in GROUPS:
            tastes = taste_groups(factors, groups) if groups > 1 else None
            shares[groups] = found_share(suggest(known, tastes, groups), held)[1]
        release(known, factors)
    release(held)
    log.info("share of latest pairs found, by number of taste groups: %s", shares)
    return max(sorted(shares), key=shares.get)


def learn_suggestions(reviews: DataFrame) -> tuple[DataFrame, SuggestionReport]:
    """Suggestions for every member, learnt without each member's latest pair, and how well they find it."""
    pairs = stored(member_pairs(reviews), "member-pairs")
    held = stored(latest_pairs(pairs), "held-out-pairs")
    training = stored(pairs.join(held, ["user_id", "business_id"], "left_anti"), "training-pairs")
    groups = choose_groups(training)
    suggestions = stored(suggest(training, None, 1), "suggestions")
    count, most_reviewed = found_share(suggestions, held)
    share = most_reviewed
    if groups > 1:
        release(suggestions)
        suggestions = stored(suggest(training, taste_groups(taste_factors(training), groups), groups), "suggestions")
        share = found_share(suggestions, held)[1]
    release(pairs, held, training)
    report = SuggestionReport(count, share, most_reviewed, groups)
    log.info("suggestions: %s", report)
    return suggestions, report


def recommend_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten businesses for every member with loaded reviews, best first.

    The metadata of column ``business_id`` holds the share of held-out pairs found, beside that
    of the most reviewed businesses.
    """
    suggestions, report = learn_suggestions(loaded(spark, tables_dir, "reviews"))
    return suggestions.withMetadata("business_id", asdict(report))


def recommendation_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: held-out pairs, the share suggested, that of the most reviewed businesses, and taste groups."""
    _, report = learn_suggestions(loaded(spark, tables_dir, "reviews"))
    kinds = "held_out bigint, share double, most_reviewed_share double, groups int"
    return spark.createDataFrame([tuple(asdict(report).values())], kinds)
