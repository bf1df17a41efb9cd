"""Business scorecards, fair ratings, rating trends and the ratings that go with words.

Every kind of activity is summed per business before it meets another, so none multiplies the
rows of another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.functions.timefmt import month_key, strict_timestamp
from reviewhouse.operators.fairness import fair_ratings
from reviewhouse.plans.analytics import BUSINESS_SENTIMENT_SHARE_SQL, business_sentiment_share
from reviewhouse.plans.duck import LOADED, strict_ts
from reviewhouse.plans.loads import loaded, words_by_review


def business_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business and month with rated reviews: their mean rating, and that of two trailing years.

    Frames span calendar months, so a month without reviews still counts as one of the twelve.
    """
    reviews = loaded(spark, tables_dir, "reviews").withColumn("ts", strict_timestamp("review_date"))
    rated = reviews.where(F.col("business_id").isNotNull() & F.col("star_rating").between(1, 5) & F.col("ts").isNotNull())
    number = F.year("ts") * 12 + F.month("ts")
    monthly = rated.groupBy("business_id", number.alias("number"), month_key("ts").alias("month"))
    monthly = monthly.agg(F.count("*").alias("review_rows"), F.sum("star_rating").alias("stars"))
    months = Window.partitionBy("business_id").orderBy("number")
    year, prior = months.rangeBetween(-11, 0), months.rangeBetween(-23, -12)
    return monthly.select(
        "business_id",
        "month",
        "review_rows",
        (F.col("stars") / F.col("review_rows")).alias("avg_stars"),
        F.sum("review_rows").over(year).alias("year_rows"),
        (F.sum("stars").over(year) / F.sum("review_rows").over(year)).alias("year_avg_stars"),
        (F.sum("stars").over(prior) / F.sum("review_rows").over(prior)).alias("prior_year_avg_stars"),
    )


BUSINESS_RATING_TREND_SQL = f"""
WITH {LOADED},
rated AS (SELECT business_id, star_rating, {strict_ts('review_date')} AS ts FROM loaded_reviews
          WHERE business_id IS NOT NULL AND star_rating BETWEEN 1 AND 5),
monthly AS (SELECT business_id, year(ts) * 12 + month(ts) AS number, strftime(ts, '%Y-%m') AS month,
                   count(*) AS n, sum(star_rating) AS stars
            FROM rated WHERE ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.business_id, m.month, m.n AS review_rows, (m.stars / m.n)::DOUBLE AS avg_stars,
       (sum(o.n) FILTER (WHERE m.number - o.number BETWEEN 0 AND 11))::BIGINT AS year_rows,
       (sum(o.stars) FILTER (WHERE m.number - o.number BETWEEN 0 AND 11)
        / sum(o.n) FILTER (WHERE m.number - o.number BETWEEN 0 AND 11))::DOUBLE AS year_avg_stars,
       (sum(o.stars) FILTER (WHERE m.number - o.number BETWEEN 12 AND 23)
        / sum(o.n) FILTER (WHERE m.number - o.number BETWEEN 12 AND 23))::DOUBLE AS prior_year_avg_stars
FROM monthly m JOIN monthly o ON m.business_id = o.business_id GROUP BY ALL
"""


def business_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per loaded business with its reviews, tips, check-ins, sentiment and last activity."""
    businesses = loaded(spark, tables_dir, "businesses").select("business_id").where("business_id is not null").distinct()
    reviews = loaded(spark, tables_dir, "reviews").groupBy("business_id").agg(
        F.count("*").alias("review_rows"),
        F.avg(F.when(F.col("star_rating").between(1, 5), F.col("star_rating"))).alias("avg_stars"),
        F.max(strict_timestamp("review_date")).alias("last_review"),
    )
    tips = loaded(spark, tables_dir, "tips").groupBy("business_id")
    tips = tips.agg(F.count("*").alias("tips"), F.max(strict_timestamp("tip_date")).alias("last_tip"))
    checkins = loaded(spark, tables_dir, "checkins").groupBy("business_id").agg(F.sum("checkin_count").alias("checkins"))
    sentiment = business_sentiment_share(spark, tables_dir).select("business_id", "scored", "positive")
    card = reduce(lambda a, b: a.join(b, "business_id", "left"), [reviews, tips, checkins, sentiment], businesses)

    def counted(name: str):
        return F.coalesce(name, F.lit(0)).alias(name)

    return card.select(
        "business_id", counted("review_rows"), "avg_stars", counted("tips"), counted("checkins"), counted("scored"),
        counted("positive"), F.greatest("last_review", "last_tip").alias("last_activity"),
    )


BUSINESS_SCORECARD_SQL = f"""
WITH {LOADED},
b AS (SELECT DISTINCT business_id FROM venues WHERE business_id IS NOT NULL),
r AS (SELECT business_id, count(*) AS n, avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS a,
             max({strict_ts('review_date')}) AS last FROM loaded_reviews GROUP BY 1),
t AS (SELECT business_id, count(*) AS n, max({strict_ts('tip_date')}) AS last FROM loaded_tips GROUP BY 1),
c AS (SELECT business_id, sum(checkin_count) AS n FROM loaded_checkins GROUP BY 1),
s AS ({BUSINESS_SENTIMENT_SHARE_SQL})
SELECT b.business_id, coalesce(r.n, 0) AS review_rows, r.a AS avg_stars, coalesce(t.n, 0) AS tips,
       coalesce(c.n, 0)::BIGINT AS checkins, coalesce(s.scored, 0) AS scored, coalesce(s.positive, 0) AS positive,
       greatest(r.last, t.last) AS last_activity
FROM b LEFT JOIN r ON b.business_id = r.business_id LEFT JOIN t ON b.business_id = t.business_id
LEFT JOIN c ON b.business_id = c.business_id LEFT JOIN s ON b.business_id = s.business_id
"""


def word_star_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded word the number of rated reviews that use it and their mean rating.

    A review with several ratings counts with their mean, and repeated rows change nothing.
    """
    reviews = loaded(spark, tables_dir, "reviews").where("review_id is not null and star_rating between 1 and 5")
    ratings = reviews.select("review_id", "star_rating").distinct().groupBy("review_id").agg(F.avg("star_rating").alias("stars"))
    words = words_by_review(spark, tables_dir).where(F.col("review_id").isNotNull())
    # Joined first, words stay where their review is, and leaving out repeats moves nothing.
    used = words.join(ratings.hint("shuffle_hash"), "review_id").distinct()
    return used.groupBy("word").agg(F.count("*").alias("rated_reviews"), F.avg("stars").alias("avg_stars"))


WORD_STAR_RATINGS_SQL = f"""
WITH {LOADED},
ratings AS (SELECT review_id, avg(star_rating) AS stars
            FROM (SELECT DISTINCT review_id, star_rating FROM loaded_reviews WHERE star_rating BETWEEN 1 AND 5)
            WHERE review_id IS NOT NULL GROUP BY 1)
SELECT word, count(*) AS rated_reviews, avg(stars) AS avg_stars
FROM (SELECT DISTINCT review_id, word FROM loaded_words) w JOIN ratings USING (review_id) GROUP BY word
"""


def fair_business_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business its raters, their mean rating and the rating corrected for lenient and strict members.

    A member who rated a business several times counts once, with the mean of the different ratings.
    """
    reviews = loaded(spark, tables_dir, "reviews").where("user_id is not null and business_id is not null")
    ratings = reviews.where(F.col("star_rating").between(1, 5)).select("user_id", "business_id", "star_rating").distinct()
    pairs = ratings.groupBy("user_id", "business_id").agg(F.avg("star_rating").alias("stars"))
    return fair_ratings(pairs).withColumnRenamed("item", "business_id")
