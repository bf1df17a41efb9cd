"""Check-in times held as one comma-separated text value per business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.timefmt import day_abbrev, iso_week, strict_timestamp


def checkin_times(log: DataFrame) -> DataFrame:
    """One row ``(business_id, ts)`` per valid check-in time of the raw log.

    Items are split on commas and trimmed; only exact ``yyyy-MM-dd HH:mm:ss`` times
    that name a real time count.  Repeated log rows count again.
    """
    items = log.where(F.col("business_id").isNotNull() & F.col("date").isNotNull()).select(
        "business_id", F.explode(F.split("date", ",")).alias("item")
    )
    return items.select("business_id", strict_timestamp(F.trim("item")).alias("ts")).where(
        F.col("ts").isNotNull()
    )


def count_checkins(log: DataFrame) -> DataFrame:
    """Check-ins per business, ISO week and English day name, summed over all years."""
    times = checkin_times(log)
    return times.groupBy(
        "business_id", iso_week("ts").alias("week"), day_abbrev("ts").alias("day")
    ).agg(F.count(F.lit(1)).alias("checkins"))
