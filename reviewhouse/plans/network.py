"""Reports on how members are connected: as friends, and by reviewing the same businesses together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions.timefmt import epoch_seconds, strict_timestamp
from reviewhouse.operators.components import components
from reviewhouse.operators.influence import influence
from reviewhouse.plans.analytics import member_friend_edges
from reviewhouse.plans.duck import LOADED, strict_ts
from reviewhouse.plans.loads import loaded
from reviewhouse.sinks.intermediate import stored
from reviewhouse.sources.tables import tables


def member_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member's influence in the friend network, within 0.1%; the mean is 1.

    A link leads from a member to each different friend who is a member too.
    """
    members = tables(tables_dir).read(spark, "members").where(F.col("user_id").isNotNull()).select("user_id").distinct()
    edges = member_friend_edges(spark, tables_dir).where(F.col("friend_known") & (F.col("friend_id") != F.col("user_id")))
    return influence(members, edges.select("user_id", "friend_id"))


DAY = 86400


def _nearby(visits: DataFrame) -> DataFrame:
    """The visits once for each day in which a visit at most 24 hours away can lie."""
    return visits.withColumn("day", F.explode(F.sequence(F.col("day") - 1, F.col("day") + 1)))


def _linked_reviewers(visits: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of members who met at two businesses or more.

    Of two businesses where a pair met, one is visited less than the other.  So at each business only those
    members look for others who also went to a busier one; at the busiest of all, nobody does.  The pairs
    found there are then compared at all businesses.
    """
    sizes = visits.groupBy("business_id").agg(F.count("*").alias("size"))
    sized = visits.join(sizes, "business_id").withColumn("rank", F.struct("size", "business_id"))
    busiest = sized.groupBy("user_id").agg(F.max("rank").alias("busiest"))
    looking = stored(sized.join(busiest, "user_id").where("rank < busiest").select(*visits.columns), "reviewers")
    first = looking.select("business_id", "day", F.col("user_id").alias("a"), F.col("second").alias("at"))
    other = _nearby(looking).select("business_id", "day", F.col("user_id").alias("b"), "second")
    close = F.abs(F.col("at") - F.col("second")) <= DAY
    pairs = first.join(other, ["business_id", "day"]).where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()
    first = pairs.join(visits.withColumnsRenamed({"user_id": "a", "second": "at"}), "a")
    met = first.join(_nearby(visits).withColumnRenamed("user_id", "b"), ["b", "business_id", "day"]).where(close)
    return met.select("a", "b", "business_id").distinct().groupBy("a", "b").count().where("count >= 2").select("a", "b")


def coordinated_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members who reviewed two or more businesses within 24 hours of the same other member.

    ``group_id`` is the smallest id among all members connected this way, ``links`` the number of
    members connected directly.
    """
    reviews = loaded(spark, tables_dir, "reviews")
    visits = reviews.select("user_id", "business_id", epoch_seconds(strict_timestamp("review_date")).alias("second"))
    visits = visits.dropna().distinct().withColumn("day", F.floor(F.col("second") / DAY))
    links = stored(_linked_reviewers(stored(visits, "review-times")), "reviewer-links")
    degrees = links.select("a").union(links.select("b")).toDF("node").groupBy("node").agg(F.count("*").alias("links"))
    groups = components(links).join(degrees, "node")
    return groups.select(F.col("component").alias("group_id"), F.col("node").alias("user_id"), "links")


COORDINATED_REVIEWERS_SQL = f"""
WITH RECURSIVE {LOADED},
visits AS (SELECT DISTINCT user_id, business_id, {strict_ts('review_date')} AS ts FROM loaded_reviews
           WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND {strict_ts('review_date')} IS NOT NULL),
links AS (SELECT a.user_id AS a, b.user_id AS b FROM visits a JOIN visits b
          ON a.business_id = b.business_id AND a.user_id <> b.user_id
             AND b.ts BETWEEN a.ts - INTERVAL 24 HOUR AND a.ts + INTERVAL 24 HOUR
          GROUP BY 1, 2 HAVING count(DISTINCT a.business_id) >= 2),
reached AS (SELECT a AS member, b AS other FROM links
            UNION SELECT r.member, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT least(min(other), member) AS group_id, member AS user_id,
       (SELECT count(*) FROM links WHERE a = member) AS links
FROM reached GROUP BY member
"""
