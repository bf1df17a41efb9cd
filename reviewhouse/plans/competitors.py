"""The nearest competitors of every open business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.nearest import nearest_in_groups
from reviewhouse.plans.analytics import BUSINESS_CATEGORIES_SQL, BUSINESS_REVIEW_SUMMARY_SQL, business_categories, business_review_summary
from reviewhouse.sinks.intermediate import stored
from reviewhouse.sources.tables import tables

_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def _degrees(name: str, limit: int):
    value = F.when(F.col(name).rlike(_NUMBER), F.col(name).try_cast("double"))
    return F.when(F.abs(value) <= limit, value).alias(name)


def nearest_competitors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest open businesses that share a category with each open business, with both mean ratings.

    Businesses without a valid position take no part; of several positions the southernmost counts, then the westernmost.
    """
    venues = tables(tables_dir).read(spark, "venues").where(F.col("business_id").isNotNull() & (F.col("is_open") == "1"))
    placed = venues.select("business_id", F.struct(_degrees("latitude", 90), _degrees("longitude", 180)).alias("at"))
    placed = placed.where("at.latitude is not null and at.longitude is not null")
    places = placed.groupBy(F.col("business_id").alias("id")).agg(F.min("at").alias("at")).select("id", "at.*")
    nearest = nearest_in_groups(places, business_categories(spark, tables_dir).toDF("id", "group"), k)
    ratings = stored(business_review_summary(spark, tables_dir).select("business_id", "avg_stars"), "business-ratings")
    nearest = nearest.join(ratings.toDF("id", "avg_stars"), "id", "left")
    nearest = nearest.join(ratings.toDF("other", "competitor_avg_stars"), "other", "left")
    return nearest.select(
        F.col("id").alias("business_id"),
        F.col("rank").alias("competitor_rank"),
        F.col("other").alias("competitor_id"),
        F.col("km").alias("distance_km"),
        "avg_stars",
        "competitor_avg_stars",
    )


NEAREST_COMPETITORS_SQL = f"""
WITH categories_of AS ({BUSINESS_CATEGORIES_SQL}),
ratings AS ({BUSINESS_REVIEW_SUMMARY_SQL}),
positions AS (SELECT business_id AS id, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon FROM venues
              WHERE business_id IS NOT NULL AND is_open = '1' AND regexp_full_match(latitude, '-?[0-9]+(\\.[0-9]+)?')
                AND regexp_full_match(longitude, '-?[0-9]+(\\.[0-9]+)?')),
places AS (SELECT * FROM positions WHERE abs(lat) <= 90 AND abs(lon) <= 180
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY lat, lon) = 1),
pairs AS (SELECT DISTINCT a.business_id AS a, b.business_id AS b FROM categories_of a
          JOIN categories_of b ON a.category = b.category AND a.business_id <> b.business_id),
met AS (SELECT a, b, round(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(q.lat - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin(radians(q.lon - p.lon) / 2), 2)))), 3) AS km
        FROM pairs JOIN places p ON p.id = a JOIN places q ON q.id = b),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY a ORDER BY km, b))::INT AS nth FROM met)
SELECT a AS business_id, nth AS competitor_rank, b AS competitor_id, km AS distance_km,
       r.avg_stars, s.avg_stars AS competitor_avg_stars
FROM ranked LEFT JOIN ratings r ON r.business_id = a LEFT JOIN ratings s ON s.business_id = b WHERE nth <= 5
"""
