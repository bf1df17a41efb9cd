"""Running counts over streams, late records included.

No watermark is set: records months or years late still count, so the state keeps
every key.  Use the RocksDB state store provider for large key counts
(``spark.sql.streaming.stateStore.providerClass``).  Each micro-batch writes the keys
it changed, with their new totals, to ``<output>/batch_id=<n>``; rewriting a batch
after a restart replaces that folder, so the changelog holds every batch once.
:func:`snapshot_counts` folds the changelog into a snapshot so later reads only scan
the batches that came after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewhouse.functions.text import fits_length
from reviewhouse.functions.timefmt import day_abbrev, iso_week, strict_timestamp
from reviewhouse.operators.checkins import checkin_times
from reviewhouse.streaming.loads import StreamSource

BATCH_COLUMN = "batch_id"


def _changelog_writer(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/{BATCH_COLUMN}={batch_id}")

    return write


def _start_counts(agg: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_counts(
    spark: SparkSession, output_dir: str, keys: Sequence[str], snapshot_dir: str | None = None, up_to: int | None = None
) -> DataFrame:
    """The latest totals per key from a changelog folder.

    With ``snapshot_dir`` (written by :func:`snapshot_counts`), only micro-batches newer
    than the snapshot are read (partition pruning on ``batch_id``) and combined with it,
    so the read does not grow with the age of the stream.  ``up_to`` leaves out newer batches.
    """
    log = spark.read.parquet(output_dir)
    if up_to is not None:
        log = log.where(F.col(BATCH_COLUMN) <= F.lit(up_to))
    if snapshot_dir is not None:
        snapshot = spark.read.parquet(snapshot_dir)
        through = snapshot.agg(F.max(BATCH_COLUMN)).first()[0]
        if through is not None:
            log = log.where(F.col(BATCH_COLUMN) > F.lit(through)).unionByName(snapshot)
    values = [c for c in log.columns if c not in (*keys, BATCH_COLUMN)]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def snapshot_counts(
    spark: SparkSession, output_dir: str, keys: Sequence[str], snapshot_dir: str, previous: str | None = None
) -> str:
    """Write the current totals, tagged with the last batch they include, to ``snapshot_dir``.

    ``previous`` is the snapshot the fold starts from, if any; each snapshot goes to a new
    folder so a reader of the previous one is never disturbed.
    """
    # Batches that land from here on are left to the next snapshot.
    through = spark.read.parquet(output_dir).agg(F.max(BATCH_COLUMN)).first()[0]
    totals = current_counts(spark, output_dir, keys, previous, through)
    totals.withColumn(BATCH_COLUMN, F.lit(through).cast("int")).write.mode("errorifexists").parquet(snapshot_dir)
    return snapshot_dir


def stream_daily_review_counts(
    spark: SparkSession, reviews: StreamSource, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Per business and day: loaded review rows and the sum of ratings 1 to 5, as records arrive.

    Records count when the review load keeps them and their time is a valid
    ``yyyy-MM-dd HH:mm:ss``; late records update their day whenever they arrive.
    """
    rows = reviews.read(spark)
    ts = strict_timestamp("date")
    kept = rows.where(fits_length("text", 2048) & F.col("business_id").isNotNull() & ts.isNotNull())
    agg = kept.groupBy("business_id", F.to_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.coalesce(F.sum(F.when(F.col("stars").between(1, 5), F.col("stars"))), F.lit(0)).cast("bigint").alias(
            "stars_sum"
        ),
    )
    return _start_counts(agg, output_dir, checkpoint_dir, available_now)


def stream_checkin_counts(
    spark: SparkSession, log: StreamSource, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Check-ins per business, ISO week and day name, maintained as raw check-in lists arrive."""
    times = checkin_times(log.read(spark))
    agg = times.groupBy("business_id", iso_week("ts").alias("week"), day_abbrev("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("checkins")
    )
    return _start_counts(agg, output_dir, checkpoint_dir, available_now)


def _strict_ts_sql(column: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END)"
    )


# Reference SQL (DuckDB) for the totals the daily review count stream converges to.
DAILY_REVIEW_COUNTS_SQL = f"""
SELECT business_id, CAST(ts AS DATE) AS day, count(*) AS review_rows,
       coalesce(sum(stars) FILTER (WHERE stars BETWEEN 1 AND 5), 0) AS stars_sum
FROM (SELECT *, {_strict_ts_sql('date')} AS ts FROM reviews WHERE length(text) <= 2048 AND business_id IS NOT NULL)
WHERE ts IS NOT NULL GROUP BY 1, 2
"""
