"""Monthly check-in forecasts for every business.

A forecast is the business's level times the season.  The level is its mean number of monthly check-ins,
in which a month counts half as much as one ``half_life`` months later.  The half-life is the one that would
have forecast the year before best, over all businesses.  The season compares each calendar month with the
average over all businesses, drawn towards 1 as far as chance explains the differences.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.checkins import checkin_times
from reviewhouse.sinks.intermediate import stored
from reviewhouse.sources.tables import tables

log = logging.getLogger("reviewhouse.forecast")

#: Half-lives in months to choose from; the last one stands for "all months count alike".
HALF_LIVES = (3, 6, 12, 24, 48, 1200)
YEAR = 12


def _season(totals: dict[int, int], until: int) -> list[float]:
    """A factor for each month of the year (number modulo 12), from up to five whole years before ``until``."""
    years = min(5, (until - min(totals, default=until)) // YEAR)
    sums = [sum(totals.get(until - YEAR * y + (m - until) % YEAR, 0) for y in range(1, years + 1)) for m in range(YEAR)]
    mean = sum(sums) / YEAR
    if not mean:
        return [1.0] * YEAR
    spread = sum((s / mean - 1) ** 2 for s in sums) / (YEAR - 1)
    real = max(0.0, 1 - 1 / (mean * spread)) if spread else 0.0
    return [1 + (s / mean - 1) * real for s in sums]


def _levels(monthly: DataFrame, until: int, half_lives: tuple[int, ...]) -> DataFrame:
    """Per business with check-ins before ``until`` its level for every half-life (columns level_<n>).

    Months count from the first check-in on, and one month of the average business is added, so a new
    business isn't judged by a single check-in.
    """
    before = monthly.where(F.col("number") < until)
    span = F.lit(until) - F.min("number")
    sums, levels = [F.sum("checkins").alias("sum"), span.alias("months")], []
    for n in half_lives:
        fade = 0.5 ** (1 / n)
        sums.append(F.sum(F.col("checkins") * F.pow(F.lit(fade), until - 1 - F.col("number"))).alias(f"sum_{n}"))
        weight = (1 - F.pow(F.lit(fade), F.col("months"))) / (1 - fade)
        levels.append(((F.col(f"sum_{n}") + F.col("average")) / (weight + 1)).alias(f"level_{n}"))
    businesses = before.groupBy("business_id").agg(*sums)
    average = businesses.agg((F.sum("sum") / F.sum("months")).alias("average")).first()[0] or 0.0
    return businesses.withColumn("average", F.lit(average)).select("business_id", *levels)


def _best_half_life(monthly: DataFrame, totals: dict[int, int], until: int) -> int:
    """The half-life whose forecasts of the year before ``until`` have the smallest squared error."""
    season = _season(totals, until - YEAR)
    factor = F.element_at(F.array(*map(F.lit, season)), (F.col("number") % YEAR + 1).cast("int"))
    year = monthly.where(F.col("number").between(until - YEAR, until - 1)).groupBy("business_id")
    year = year.agg(F.sum(F.col("checkins") * factor).alias("seasonal"))
    levels = _levels(monthly, until - YEAR, HALF_LIVES).join(year, "business_id", "left")

    def error(n: int) -> Column:  # without the squares of the counts, which all half-lives share
        level = F.col(f"level_{n}")
        return F.sum(level * level * sum(s * s for s in season) - 2 * level * F.coalesce("seasonal", F.lit(0.0)))

    errors = levels.agg(*map(error, HALF_LIVES)).first()
    return HALF_LIVES[-1] if errors[0] is None else min(zip(errors, HALF_LIVES))[1]


def _year_ahead(monthly: DataFrame, totals: dict[int, int], until: int) -> DataFrame:
    """Forecasts for the twelve months from ``until`` on, from earlier months only."""
    half_life = _best_half_life(monthly, totals, until)
    log.info("half-life of %d months for forecasts from month %d on", half_life, until)
    season = F.array(*map(F.lit, _season(totals, until)))
    rows = _levels(monthly, until, (half_life,)).withColumn("number", F.explode(F.sequence(F.lit(until), F.lit(until + YEAR - 1))))
    factor = F.element_at(season, (F.col("number") % YEAR + 1).cast("int"))
    return rows.select("business_id", "number", (F.col(f"level_{half_life}") * factor).alias("forecast"))


def _errors(forecasts: DataFrame, monthly: DataFrame) -> DataFrame:
    """Root mean square errors of forecasts and of repeating the month a year earlier, months without check-ins included."""
    actual = monthly.withColumnRenamed("checkins", "actual")
    earlier = monthly.select("business_id", (F.col("number") + YEAR).alias("number"), F.col("checkins").alias("repeated"))
    known = forecasts.join(actual, ["business_id", "number"], "left").join(earlier, ["business_id", "number"], "left")
    known = known.fillna(0, ["actual", "repeated"])

    def error(name: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(name) - F.col("actual"), 2)))

    return known.agg(
        F.sum("actual").alias("checkins"), error("forecast").alias("forecast_error"), error("repeated").alias("repeat_error")
    )


def _forecasts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Forecasts for the last twelve full months and the next twelve, and the errors of the former."""
    times = checkin_times(tables(tables_dir).read(spark, "checkin_log"))
    number = F.year("ts") * YEAR + F.month("ts") - 1
    monthly = stored(times.groupBy("business_id", number.alias("number")).agg(F.count("*").alias("checkins")), "monthly-checkins")
    totals = dict(monthly.groupBy("number").agg(F.sum("checkins")).collect())  # one row per calendar month
    # The latest month isn't over, so it is left out.
    end = max(totals, default=0)
    monthly = monthly.where(F.col("number") < end)
    totals.pop(end, None)
    past = stored(_year_ahead(monthly, totals, end - YEAR), "past-forecasts")
    # Businesses that opened within the last year have no year to be judged by.
    coming = _year_ahead(monthly, totals, end).join(past.select("business_id").distinct(), "business_id", "left_semi")
    return past.unionByName(coming), _errors(past, monthly)


def forecast_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected check-ins per business for each of the last twelve full months and the next twelve.

    Forecasts for past months use only what came before all of them; their error is logged beside that of
    repeating the counts of a year earlier.  Businesses without an earlier check-in have no rows.
    """
    forecasts, errors = _forecasts(spark, tables_dir)
    log.info("last twelve full months: %s", errors.first().asDict())
    month = F.format_string("%04d-%02d", F.floor(F.col("number") / YEAR), F.col("number") % YEAR + 1)
    return forecasts.select("business_id", month.alias("month"), "forecast")


def forecast_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The errors for the last twelve full months: ``checkins, forecast_error, repeat_error``."""
    return _forecasts(spark, tables_dir)[1]
