"""Ratings corrected for lenient and strict raters.

With m the mean of all ratings, a rating of rater u for item b is explained as m + a(u) + o(b).  The
leniencies a and offsets o minimise the squared errors plus ``PENALTY`` times the squares of all a and
o, which draws raters and items with few ratings towards the mean.

For given offsets the best leniencies are plain means, and the other way round.  A step takes both in
turn: two joins, each with a sum that is combined before the shuffle, so a hot item is no burden.

How far a value can still be off follows from its item's last change.  In the equations for the
offsets alone, each item outweighs all others by ``weight = PENALTY + sum of PENALTY / (n + PENALTY)``
over its raters, n being a rater's number of ratings.  So the largest error is at most the largest
change times (raters + PENALTY) / weight.  Steps go on until that is below ``tolerance``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.sinks.intermediate import release, stored

log = logging.getLogger("reviewhouse.fairness")

PENALTY = 5.0
#: Steps between two written tables.
STEPS = 4


def _step(items: DataFrame, ratings: DataFrame) -> DataFrame:
    def best(known: DataFrame, key: str, value: str, other: str) -> DataFrame:
        rest = F.sum(F.col("above") - F.col(value)) / (F.count("*") + PENALTY)
        return ratings.join(known, key).groupBy(other).agg(rest.alias("best"))

    raters = best(items.select("item", "offset"), "item", "offset", "rater")
    after = items.join(best(raters, "rater", "best", "item"), "item")
    change = F.col("best") - F.col("offset")
    return after.select("item", "raters", "stars", "weight", F.col("best").alias("offset"), change.alias("change"))


def fair_ratings(ratings: DataFrame, tolerance: float = 2e-4) -> DataFrame:
    """Per item its ``raters``, mean rating ``avg_stars`` and corrected rating ``fair_stars``.

    ``ratings`` has one row (rater, item, stars) per distinct pair.  ``fair_stars`` is within
    ``tolerance`` of the exact solution.  Without ratings the result is empty.
    """
    ratings = stored(ratings.toDF("rater", "item", "stars"), "ratings")
    mean = ratings.agg(F.avg("stars")).first()[0] or 0.0
    counts = ratings.groupBy("rater").agg(F.count("*").alias("given"))
    items = ratings.join(counts, "rater").groupBy("item").agg(
        F.count("*").alias("raters"),
        F.avg("stars").alias("stars"),
        (PENALTY + F.sum(PENALTY / (F.col("given") + PENALTY))).alias("weight"),
    )
    items = stored(items.withColumn("offset", F.lit(0.0)), "fair-ratings")
    above = ratings.select("rater", "item", (F.col("stars") - mean).alias("above"))
    residual = F.col("change") * (F.col("raters") + PENALTY)
    # Leniencies and offsets trade a common amount only slowly, so its best value is put in at once.
    common = 1 - F.col("weight") / (F.col("raters") + PENALTY)
    steps, shift = 0, 0.0
    while True:
        after = items.withColumn("offset", F.col("offset") + shift * common)
        for _ in range(STEPS):
            after = _step(after, above)
        earlier, items = items, stored(after, "fair-ratings")
        release(earlier)
        steps += STEPS
        missing, total, weight = items.agg(F.max(F.abs(residual) / F.col("weight")), F.sum(residual), F.sum("weight")).first()
        if missing is None or missing <= tolerance:
            break
        shift = total / weight
    log.info("fair ratings after %d steps, error below %.2g", steps, missing or 0.0)
    return items.select("item", "raters", F.col("stars").alias("avg_stars"), (F.col("offset") + mean).alias("fair_stars"))
