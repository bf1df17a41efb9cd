"""Reports over the loaded tables.

Each report is computed from the rows the loads write (``loaded``), read straight
from the raw inputs so Catalyst prunes columns and pushes filters into the scans.
Aggregations are partial before the shuffle, so a hot business (a tenth of all
reviews) is combined map-side; joins between facts and a per-business summary
aggregate the fact side first so the join sees one row per business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions.lists import split_items
from reviewhouse.functions.text import strip_space
from reviewhouse.functions.timefmt import month_key, normalize_day_name, strict_timestamp
from reviewhouse.operators.checkins import count_checkins
from reviewhouse.operators.topk import top_k_per_group
from reviewhouse.plans.duck import LOADED, day_name, strict_ts
from reviewhouse.plans.loads import loaded, words_by_review
from reviewhouse.sources.tables import tables

SENTIMENT_LABELS = ("POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED")


def _rated(c: str = "star_rating"):
    return F.col(c).between(1, 5)


def _per_business_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per business: loaded review rows, rated rows and the sum of ratings 1 to 5."""
    reviews = loaded(spark, root, "reviews")
    return reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_rated()).alias("rated"),
        F.sum(F.when(_rated(), F.col("star_rating"))).alias("stars_sum"),
    )


def business_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: review rows, rated rows, mean rating and first and last review time."""
    reviews = (
        loaded(spark, tables_dir, "reviews")
        .where(F.col("business_id").isNotNull())
        .withColumn("ts", strict_timestamp("review_date"))
    )
    ts = F.col("ts")
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count_if(_rated()).alias("rated_rows"),
        F.avg(F.when(_rated(), F.col("star_rating"))).alias("avg_stars"),
        F.min(ts).alias("first_review"),
        F.max(ts).alias("last_review"),
    )


BUSINESS_REVIEW_SUMMARY_SQL = f"""
WITH {LOADED}
SELECT business_id, count(*) AS review_rows,
       count(*) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS rated_rows,
       avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS avg_stars,
       min({strict_ts('review_date')}) AS first_review, max({strict_ts('review_date')}) AS last_review
FROM loaded_reviews WHERE business_id IS NOT NULL GROUP BY business_id
"""


def member_stated_vs_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member profile's stated review count and rating against the reviews loaded."""
    members = tables(tables_dir).read(spark, "members")
    profiles = (
        members.where(F.col("user_id").isNotNull())
        .select("user_id", "review_count", "average_stars")
        .distinct()
    )
    per_user = (
        loaded(spark, tables_dir, "reviews")
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.when(_rated(), F.col("star_rating"))).alias("loaded_avg_stars"),
        )
    )
    joined = profiles.join(per_user, "user_id", "left")
    loaded_reviews = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(
        "user_id",
        "review_count",
        "average_stars",
        loaded_reviews.alias("loaded_reviews"),
        "loaded_avg_stars",
        (F.col("review_count") - loaded_reviews).alias("count_gap"),
    )


MEMBER_STATED_VS_LOADED_SQL = f"""
WITH {LOADED},
profiles AS (SELECT DISTINCT user_id, review_count, average_stars FROM members WHERE user_id IS NOT NULL),
per_user AS (SELECT user_id, count(*) AS n,
                    avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS a
             FROM loaded_reviews WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT p.user_id, p.review_count, p.average_stars, coalesce(u.n, 0) AS loaded_reviews,
       u.a AS loaded_avg_stars, p.review_count - coalesce(u.n, 0) AS count_gap
FROM profiles p LEFT JOIN per_user u ON p.user_id = u.user_id
"""


def checkins_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded check-in counts summed per business and day of week (Mon..Sun)."""
    c = loaded(spark, tables_dir, "checkins")
    day = normalize_day_name("day_name")
    return (
        c.where(F.col("business_id").isNotNull() & F.col("checkin_count").isNotNull())
        .select("business_id", day.alias("day_name"), "checkin_count")
        .where(F.col("day_name").isNotNull())
        .groupBy("business_id", "day_name")
        .agg(F.sum("checkin_count").alias("checkin_count"))
    )


CHECKINS_BY_WEEKDAY_SQL = f"""
WITH {LOADED}
SELECT business_id, {day_name('day_name')} AS day_name, sum(checkin_count) AS checkin_count
FROM loaded_checkins
WHERE business_id IS NOT NULL AND checkin_count IS NOT NULL AND {day_name('day_name')} IS NOT NULL
GROUP BY 1, 2
"""


def weekly_checkin_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded check-ins per week of year with the number of distinct businesses seen."""
    c = loaded(spark, tables_dir, "checkins")
    return (
        c.where(F.col("week_number").isNotNull() & F.col("checkin_count").isNotNull())
        .groupBy("week_number")
        .agg(
            F.sum("checkin_count").alias("checkin_count"),
            F.countDistinct("business_id").alias("businesses"),
        )
    )


WEEKLY_CHECKIN_TOTALS_SQL = f"""
WITH {LOADED}
SELECT week_number, sum(checkin_count) AS checkin_count, count(DISTINCT business_id) AS businesses
FROM loaded_checkins WHERE week_number IS NOT NULL AND checkin_count IS NOT NULL GROUP BY week_number
"""


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded word: occurrences and the number of distinct reviews using it."""
    words = loaded(spark, tables_dir, "review_words")
    return words.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("review_id").alias("reviews")
    )


WORD_FREQUENCIES_SQL = f"""
WITH {LOADED}
SELECT word, count(*) AS occurrences, count(DISTINCT review_id) AS reviews FROM loaded_words GROUP BY word
"""


def _review_business_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = loaded(spark, tables_dir, "reviews")
    return (
        reviews.where(F.col("review_id").isNotNull() & F.col("business_id").isNotNull())
        .select("review_id", "business_id")
        .distinct()
    )


def top_words_per_business(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used review words of each business (ties by word, code-point order).

    Words are dealt out by review, so many to a task, and pass by the (review, business)
    pairs held there, so no task holds or sorts words.  They are counted per (business,
    word) with a partial aggregation before the next shuffle, so the raw words cross the
    network once and a hot business is combined map-side; the top-k then uses a per-task
    group limit.
    """
    words = words_by_review(spark, tables_dir).where(F.col("review_id").isNotNull())
    pairs = _review_business_pairs(spark, tables_dir)
    counts = (
        words.join(pairs.hint("shuffle_hash"), "review_id")
        .groupBy("business_id", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    ranked = top_k_per_group(
        counts, ["business_id"], [F.col("occurrences").desc(), F.col("word").asc()], k, "word_rank"
    )
    return ranked.select("business_id", F.col("word_rank").cast("int"), "word", "occurrences")


TOP_WORDS_PER_BUSINESS_SQL = f"""
WITH {LOADED},
pairs AS (SELECT DISTINCT review_id, business_id FROM loaded_reviews
          WHERE review_id IS NOT NULL AND business_id IS NOT NULL),
counts AS (SELECT p.business_id, w.word, count(*) AS occurrences
           FROM loaded_words w JOIN pairs p ON w.review_id = p.review_id GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY occurrences DESC, word ASC) AS r
           FROM counts)
SELECT business_id, CAST(r AS INTEGER) AS word_rank, word, occurrences FROM ranked WHERE r <= 10
"""


def _sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded(spark, tables_dir, "review_sentiment")


def sentiment_by_star_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded sentiment labels cross-tabulated against the loaded star ratings of the same reviews."""
    reviews = loaded(spark, tables_dir, "reviews")
    pairs = reviews.where(F.col("review_id").isNotNull()).select("review_id", "star_rating").distinct()
    joined = _sentiment(spark, tables_dir).select("review_id", "sentiment").join(pairs, "review_id")
    return joined.groupBy("star_rating", "sentiment").agg(F.count(F.lit(1)).alias("joined_rows"))


SENTIMENT_BY_STAR_RATING_SQL = f"""
WITH {LOADED},
pairs AS (SELECT DISTINCT review_id, star_rating FROM loaded_reviews WHERE review_id IS NOT NULL)
SELECT p.star_rating, s.sentiment, count(*) AS joined_rows
FROM loaded_sentiment s JOIN pairs p ON s.review_id = p.review_id GROUP BY 1, 2
"""


def business_sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment labels per business and the share of positive ones."""
    labelled = _sentiment(spark, tables_dir).where(F.col("sentiment").isin(*SENTIMENT_LABELS))
    joined = labelled.select("review_id", "sentiment").join(_review_business_pairs(spark, tables_dir), "review_id")
    counts = [F.count_if(F.col("sentiment") == lab).alias(lab.lower()) for lab in SENTIMENT_LABELS]
    agg = joined.groupBy("business_id").agg(F.count(F.lit(1)).alias("scored"), *counts)
    return agg.withColumn("positive_share", F.col("positive") / F.col("scored"))


BUSINESS_SENTIMENT_SHARE_SQL = f"""
WITH {LOADED},
pairs AS (SELECT DISTINCT review_id, business_id FROM loaded_reviews
          WHERE review_id IS NOT NULL AND business_id IS NOT NULL),
j AS (SELECT p.business_id, s.sentiment FROM loaded_sentiment s JOIN pairs p ON s.review_id = p.review_id
      WHERE s.sentiment IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL', 'MIXED'))
SELECT business_id, count(*) AS scored,
       count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS neutral,
       count(*) FILTER (WHERE sentiment = 'MIXED') AS mixed,
       (count(*) FILTER (WHERE sentiment = 'POSITIVE'))::DOUBLE / count(*) AS positive_share
FROM j GROUP BY business_id
"""


def _category_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    venues = tables(tables_dir).read(spark, "venues")
    items = split_items("categories", ",", strip_space)
    return (
        venues.where(F.col("business_id").isNotNull() & F.col("categories").isNotNull())
        .select("business_id", F.explode(items).alias("category"))
        .distinct()
    )


def business_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per business and category of its comma-separated category list."""
    return _category_pairs(spark, tables_dir)


_CATEGORY_PAIRS_SQL = """
category_pairs AS (
  SELECT DISTINCT business_id, category FROM (
    SELECT business_id, regexp_replace(unnest(string_split(categories, ',')), '^\\s+|\\s+$', '', 'g') AS category
    FROM venues WHERE business_id IS NOT NULL AND categories IS NOT NULL)
  WHERE category <> '')
"""
BUSINESS_CATEGORIES_SQL = f"WITH {_CATEGORY_PAIRS_SQL} SELECT business_id, category FROM category_pairs"


def category_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: businesses, loaded review rows and mean rating of its businesses' reviews."""
    per_business = _per_business_reviews(spark, tables_dir)
    joined = _category_pairs(spark, tables_dir).join(per_business, "business_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("review_rows"),
        F.try_divide(F.sum("stars_sum"), F.sum("rated")).alias("avg_stars"),
    )


CATEGORY_REVIEW_STATS_SQL = f"""
WITH {LOADED}, {_CATEGORY_PAIRS_SQL}
SELECT c.category, count(DISTINCT c.business_id) AS businesses, count(r.business_id) AS review_rows,
       avg(r.star_rating) FILTER (WHERE r.star_rating BETWEEN 1 AND 5) AS avg_stars
FROM category_pairs c LEFT JOIN loaded_reviews r ON r.business_id = c.business_id
GROUP BY c.category
"""


def reviews_with_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded reviews with their sentiment rows attached; reviews without any are kept."""
    reviews = loaded(spark, tables_dir, "reviews").select(
        "review_id", "business_id", "user_id", "star_rating", "review_date"
    )
    sentiment = _sentiment(spark, tables_dir).withColumnRenamed("review_id", "scored_review_id")
    joined = reviews.join(sentiment, reviews["review_id"] == sentiment["scored_review_id"], "left")
    return joined.drop("scored_review_id")


REVIEWS_WITH_SENTIMENT_SQL = f"""
WITH {LOADED}
SELECT r.review_id, r.business_id, r.user_id, r.star_rating, r.review_date,
       s.sentiment, s.positive, s.negative, s.neutral, s.mixed
FROM loaded_reviews r LEFT JOIN loaded_sentiment s ON r.review_id = s.review_id
"""


def monthly_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded reviews per calendar month: rows, distinct reviews and mean rating."""
    reviews = loaded(spark, tables_dir, "reviews").withColumn("ts", strict_timestamp("review_date"))
    return (
        reviews.where(F.col("ts").isNotNull())
        .groupBy(month_key("ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("review_rows"),
            F.countDistinct("review_id").alias("distinct_reviews"),
            F.avg(F.when(_rated(), F.col("star_rating"))).alias("avg_stars"),
        )
    )


MONTHLY_REVIEW_VOLUME_SQL = f"""
WITH {LOADED}
SELECT strftime({strict_ts('review_date')}, '%Y-%m') AS month, count(*) AS review_rows,
       count(DISTINCT review_id) AS distinct_reviews,
       avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS avg_stars
FROM loaded_reviews WHERE {strict_ts('review_date')} IS NOT NULL GROUP BY 1
"""


def tips_per_business_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded tips and their likes per business and calendar month."""
    tips_ = loaded(spark, tables_dir, "tips").withColumn("ts", strict_timestamp("tip_date"))
    return (
        tips_.where(F.col("business_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("business_id", month_key("ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("tips"),
            F.coalesce(F.sum("likes_count"), F.lit(0)).cast("bigint").alias("likes"),
        )
    )


TIPS_PER_BUSINESS_MONTHLY_SQL = f"""
WITH {LOADED}
SELECT business_id, strftime({strict_ts('tip_date')}, '%Y-%m') AS month, count(*) AS tips,
       coalesce(sum(likes_count), 0) AS likes
FROM loaded_tips WHERE business_id IS NOT NULL AND {strict_ts('tip_date')} IS NOT NULL GROUP BY 1, 2
"""


def checkin_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precomputed check-in counts against counts rebuilt from the raw check-in log."""
    c = loaded(spark, tables_dir, "checkins")
    day = normalize_day_name("day_name")
    loaded_side = (
        c.where(
            F.col("business_id").isNotNull()
            & F.col("week_number").isNotNull()
            & F.col("checkin_count").isNotNull()
        )
        .select("business_id", F.col("week_number").alias("week"), day.alias("day"), "checkin_count")
        .where(F.col("day").isNotNull())
        .groupBy("business_id", "week", "day")
        .agg(F.sum("checkin_count").alias("loaded_count"))
    )
    log_side = count_checkins(tables(tables_dir).read(spark, "checkin_log")).withColumnRenamed(
        "checkins", "log_count"
    )
    joined = loaded_side.join(log_side, ["business_id", "week", "day"], "full")
    lc = F.coalesce("loaded_count", F.lit(0)).cast("bigint")
    gc = F.coalesce("log_count", F.lit(0)).cast("bigint")
    return joined.select(
        "business_id", "week", "day", lc.alias("loaded_count"), gc.alias("log_count"), (lc - gc).alias("difference")
    )


_LOG_COUNTS_SQL = f"""
log_items AS (
  SELECT business_id, {strict_ts('trim(item)')} AS ts
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS item FROM checkin_log
        WHERE business_id IS NOT NULL AND date IS NOT NULL)),
log_counts AS (
  SELECT business_id, CAST(weekofyear(ts) AS BIGINT) AS week, strftime(ts, '%a') AS day, count(*) AS checkins
  FROM log_items WHERE ts IS NOT NULL GROUP BY 1, 2, 3)
"""
COUNT_CHECKINS_FROM_LOG_SQL = f"WITH {_LOG_COUNTS_SQL} SELECT business_id, week, day, checkins FROM log_counts"

CHECKIN_RECONCILIATION_SQL = f"""
WITH {LOADED}, {_LOG_COUNTS_SQL},
loaded_side AS (
  SELECT business_id, week_number AS week, {day_name('day_name')} AS day, sum(checkin_count) AS loaded_count
  FROM loaded_checkins
  WHERE business_id IS NOT NULL AND week_number IS NOT NULL AND checkin_count IS NOT NULL
    AND {day_name('day_name')} IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT coalesce(l.business_id, g.business_id) AS business_id, coalesce(l.week, g.week) AS week,
       coalesce(l.day, g.day) AS day, coalesce(l.loaded_count, 0) AS loaded_count,
       coalesce(g.checkins, 0) AS log_count, coalesce(l.loaded_count, 0) - coalesce(g.checkins, 0) AS difference
FROM loaded_side l FULL OUTER JOIN log_counts g
  ON l.business_id = g.business_id AND l.week = g.week AND l.day = g.day
"""


def city_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses and loaded reviews per city, with city spellings folded by case and spaces."""
    venues = tables(tables_dir).read(spark, "venues")
    key = F.lower(strip_space("city"))
    pairs = (
        venues.select(key.alias("city_key"), "business_id")
        .where(F.col("city_key").isNotNull() & (F.col("city_key") != ""))
        .distinct()
    )
    per_business = _per_business_reviews(spark, tables_dir)
    joined = pairs.join(per_business, "business_id", "left")
    return joined.groupBy("city_key").agg(
        F.count("business_id").alias("businesses"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("review_rows"),
        F.try_divide(F.sum("stars_sum"), F.sum("rated")).alias("avg_stars"),
    )


CITY_REVIEW_STATS_SQL = f"""
WITH {LOADED},
pairs AS (SELECT DISTINCT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city_key, business_id
          FROM venues WHERE city IS NOT NULL),
keyed AS (SELECT * FROM pairs WHERE city_key <> '')
SELECT k.city_key, count(DISTINCT k.business_id) AS businesses, count(r.business_id) AS review_rows,
       avg(r.star_rating) FILTER (WHERE r.star_rating BETWEEN 1 AND 5) AS avg_stars
FROM keyed k LEFT JOIN loaded_reviews r ON r.business_id = k.business_id
GROUP BY k.city_key
"""


def member_friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per member and friend id of the comma-separated friend lists."""
    members = tables(tables_dir).read(spark, "members")
    edges = (
        members.where(
            F.col("user_id").isNotNull() & F.col("friends").isNotNull() & (F.col("friends") != "None")
        )
        .select("user_id", F.explode(split_items("friends", ",")).alias("friend_id"))
        .distinct()
    )
    known = (
        members.where(F.col("user_id").isNotNull())
        .select(F.col("user_id").alias("friend_id"))
        .distinct()
        .withColumn("friend_known", F.lit(True))
    )
    return edges.join(known, "friend_id", "left").select(
        "user_id", "friend_id", F.coalesce("friend_known", F.lit(False)).alias("friend_known")
    )


MEMBER_FRIEND_EDGES_SQL = """
WITH edges AS (
  SELECT DISTINCT user_id, friend_id FROM (
    SELECT user_id, trim(unnest(string_split(friends, ','))) AS friend_id FROM members
    WHERE user_id IS NOT NULL AND friends IS NOT NULL AND friends <> 'None')
  WHERE friend_id <> ''),
known AS (SELECT DISTINCT user_id AS friend_id FROM members WHERE user_id IS NOT NULL)
SELECT e.user_id, e.friend_id, k.friend_id IS NOT NULL AS friend_known
FROM edges e LEFT JOIN known k ON e.friend_id = k.friend_id
"""


def member_elite_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per member and year of the comma-separated elite years."""
    members = tables(tables_dir).read(spark, "members")
    return (
        members.where(F.col("user_id").isNotNull() & F.col("elite").isNotNull())
        .select("user_id", F.explode(split_items("elite", ",")).alias("item"))
        .where(F.col("item").rlike(r"^\d{4}\z"))
        .select("user_id", F.col("item").cast("int").alias("year"))
        .distinct()
    )


MEMBER_ELITE_YEARS_SQL = """
SELECT DISTINCT user_id, CAST(item AS INTEGER) AS year FROM (
  SELECT user_id, trim(unnest(string_split(elite, ','))) AS item FROM members
  WHERE user_id IS NOT NULL AND elite IS NOT NULL)
WHERE regexp_full_match(item, '\\d{4}')
"""


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member id seen in loaded reviews or tips: loaded reviews and tips, first and last
    valid review time and mean rating (1 to 5), as the activity columns of the member dimension.

    Reviews and tips are each aggregated per user before the full outer join, so the join
    sees one row per user and side, whatever a single prolific member contributes.
    """
    reviews = (
        loaded(spark, tables_dir, "reviews")
        .where(F.col("user_id").isNotNull())
        .withColumn("ts", strict_timestamp("review_date"))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.min("ts").alias("first_review"),
            F.max("ts").alias("last_review"),
            F.avg(F.when(_rated(), F.col("star_rating"))).alias("avg_stars"),
        )
    )
    tips_ = (
        loaded(spark, tables_dir, "tips")
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("tips"))
    )
    joined = reviews.join(tips_, "user_id", "full")
    return joined.select(
        "user_id",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce("tips", F.lit(0)).cast("bigint").alias("tips"),
        "first_review",
        "last_review",
        "avg_stars",
    )


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {LOADED},
r AS (SELECT user_id, count(*) AS reviews, min({strict_ts('review_date')}) AS first_review,
             max({strict_ts('review_date')}) AS last_review,
             avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS avg_stars
      FROM loaded_reviews WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT user_id, count(*) AS tips FROM loaded_tips WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(r.user_id, t.user_id) AS user_id, coalesce(r.reviews, 0) AS reviews, coalesce(t.tips, 0) AS tips,
       r.first_review, r.last_review, r.avg_stars
FROM r FULL OUTER JOIN t ON r.user_id = t.user_id
"""
