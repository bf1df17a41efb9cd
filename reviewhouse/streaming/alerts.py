"""Alerts when a business collects several bad reviews in short succession.

Complaints are reviews with one or two stars.  A cluster is a run of a business's complaints in which each
comes less than a week after the one before.  Records may be months late and join two clusters, so every
micro-batch adds its complaints to a stored log (ids and times only) and looks again at the businesses it
touched.  Each batch writes its own folders, so repeating one after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewhouse.functions.text import fits_length
from reviewhouse.functions.timefmt import strict_timestamp
from reviewhouse.session import path_exists
from reviewhouse.streaming.counts import BATCH_COLUMN
from reviewhouse.streaming.loads import StreamSource

#: Different reviews that make a cluster worth an alert.
ENOUGH = 3


def _clusters(complaints: DataFrame) -> DataFrame:
    """Clusters of at least ``ENOUGH`` different reviews.

    Complaints of one day always belong together.  So only days are put in order, and a business with very
    many complaints is no burden.
    """
    dated = complaints.withColumn("day", F.to_date("at"))
    days = dated.groupBy("business_id", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy("business_id").orderBy("day")
    days = days.withColumn("before", F.lag("last").over(order))
    starts = F.expr("int(before is null or first - before >= interval 7 days)")
    days = days.select("business_id", "day", F.sum(starts).over(order).alias("cluster"))
    found = dated.join(days, ["business_id", "day"]).groupBy("business_id", "cluster").agg(
        F.min("at").alias("first_complaint"),
        F.max("at").alias("last_complaint"),
        F.count_distinct("review_id").cast("bigint").alias("complaints"),
    )
    return found.where(F.col("complaints") >= ENOUGH).drop("cluster")


def complaint_clusters(spark: SparkSession, output_dir: str) -> DataFrame:
    """All clusters of the complaints that have arrived so far."""
    return _clusters(spark.read.parquet(f"{output_dir}/complaints"))


def complaint_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The alerts raised so far, each with its cluster as it was then and the ``batch_id`` that raised it."""
    return spark.read.parquet(f"{output_dir}/alerts")


def _alert_writer(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{BATCH_COLUMN}={batch_id}"
        batch.distinct().write.mode("overwrite").parquet(f"{output_dir}/complaints/{folder}")
        log = spark.read.parquet(f"{output_dir}/complaints").where(F.col(BATCH_COLUMN) <= batch_id)
        touched = log.where(F.col(BATCH_COLUMN) == batch_id).select("business_id").distinct()
        raised = _clusters(log.join(touched, "business_id", "left_semi"))
        if batch_id and path_exists(spark, f"{output_dir}/alerts"):
            # A cluster that holds an earlier alert has only grown.
            earlier = complaint_alerts(spark, output_dir).where(F.col(BATCH_COLUMN) < batch_id)
            earlier = earlier.select("business_id", F.col("first_complaint").alias("alerted"))
            within = F.col("alerted").between(F.col("first_complaint"), F.col("last_complaint"))
            raised = raised.join(earlier, (raised.business_id == earlier.business_id) & within, "left_anti")
        raised.write.mode("overwrite").parquet(f"{output_dir}/alerts/{folder}")

    return write


def stream_complaint_alerts(
    spark: SparkSession, reviews: StreamSource, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Raise an alert once a cluster's third different review arrives; read them with :func:`complaint_alerts`.

    Reviews count when the review load keeps them and they have ids and a valid time.
    """
    rows = reviews.read(spark).where(fits_length("text", 2048) & F.col("stars").isin(1, 2))
    complaints = rows.select("business_id", "review_id", strict_timestamp("date").alias("at")).dropna()
    writer = complaints.writeStream.foreachBatch(_alert_writer(output_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Reference SQL (DuckDB) for the clusters that the stream converges to.
COMPLAINT_CLUSTERS_SQL = """
WITH c AS (
  SELECT business_id, review_id, CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
         THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM reviews WHERE length(text) <= 2048 AND stars IN (1, 2) AND business_id IS NOT NULL AND review_id IS NOT NULL),
s AS (SELECT *, ts - lag(ts) OVER (PARTITION BY business_id ORDER BY ts) < INTERVAL 7 DAY AS near FROM c WHERE ts IS NOT NULL),
n AS (SELECT *, count(*) FILTER (WHERE near IS NOT TRUE)
                OVER (PARTITION BY business_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS cluster FROM s)
SELECT business_id, min(ts) AS first_complaint, max(ts) AS last_complaint, count(DISTINCT review_id) AS complaints
FROM n GROUP BY business_id, cluster HAVING count(DISTINCT review_id) >= 3
"""
