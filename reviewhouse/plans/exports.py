"""Exports of the review table: month folders, bulk-load staging, save modes and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reviewhouse.functions.timefmt import month_key, strict_timestamp
from reviewhouse.operators.merge import merge_batch, read_keyed_table, write_keyed_table
from reviewhouse.plans.duck import LOADED, strict_ts
from reviewhouse.plans.loads import default_destination, loaded, run_load
from reviewhouse.session import new_run_dir
from reviewhouse.settings import Destination
from reviewhouse.sinks.staging import read_staged_csv, stage_csv_gzip
from reviewhouse.sinks.writers import read_table

MONTH = "review_month"
#: Fewest files of a bulk-load staging folder, for the loader to copy side by side.
LEAST_PARTS = 8


def with_review_month(reviews: DataFrame) -> DataFrame:
    """Add ``review_month`` (yyyy-MM of a valid review time, else NULL)."""
    return reviews.withColumn(MONTH, month_key(strict_timestamp("review_date")))


def write_reviews_by_month(reviews: DataFrame, folder: str) -> str:
    """Replace ``folder`` with one sub-folder per review month (and one for NULL).

    The rebalance hint lets adaptive execution size the write tasks per month, splitting
    a busy month over several tasks and merging quiet ones, instead of one file per
    task per month.
    """
    (
        with_review_month(reviews)
        .hint("rebalance", MONTH)
        .write.mode("overwrite")
        .partitionBy(MONTH)
        .parquet(folder)
    )
    return folder


def read_reviews_by_month(
    spark: SparkSession, folder: str, schema: StructType, month: str | None = None
) -> DataFrame:
    """Read the export back, or one month of it (only that month's folder is scanned).

    ``schema`` is the exported schema including ``review_month`` as text, so folder
    names are never re-typed by partition inference.
    """
    df = spark.read.schema(schema).option("basePath", folder).parquet(folder)
    if month is not None:
        df = df.where(F.col(MONTH) == F.lit(month))
    return df


def partitioned_review_export(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the loaded reviews into one folder per review month and read them back."""
    folder = folder or new_run_dir(spark, "reviews-by-month")
    reviews = loaded(spark, tables_dir, "reviews")
    write_reviews_by_month(reviews, folder)
    return read_reviews_by_month(spark, folder, export_schema(reviews))


def export_schema(reviews: DataFrame) -> StructType:
    """Schema of the month export: the review columns plus ``review_month`` text."""
    return StructType(reviews.schema.fields + [StructField(MONTH, StringType(), True)])


PARTITIONED_REVIEW_EXPORT_SQL = f"""
WITH {LOADED}
SELECT *, strftime({strict_ts('review_date')}, '%Y-%m') AS review_month FROM loaded_reviews
"""


def stage_reviews_gzip_csv(
    spark: SparkSession, tables_dir: str, folder: str | None = None, parts: int | None = None
) -> DataFrame:
    """Stage the loaded reviews as gzip CSV parts for a bulk loader; return them read back.

    The parts follow the splits of the scan, so a large table is not shuffled.  One with fewer than
    ``LEAST_PARTS`` splits is spread over that many files; ``parts`` sets another number.
    """
    folder = folder or new_run_dir(spark, "review-staging")
    reviews = loaded(spark, tables_dir, "reviews")
    if parts is None and reviews.rdd.getNumPartitions() < LEAST_PARTS:
        parts = LEAST_PARTS
    stage_csv_gzip(reviews, folder, parts=parts)
    return read_staged_csv(spark, folder, reviews.schema)


STAGE_REVIEWS_GZIP_CSV_SQL = f"WITH {LOADED} SELECT * FROM loaded_reviews"


def load_reviews_with_mode(spark: SparkSession, tables_dir: str, dest: Destination, mode: str) -> DataFrame:
    """Run the review load with a save mode and return the destination table read back.

    ``append`` adds the load's rows to the existing table, ``ignore`` leaves an existing
    table untouched without error, ``errorifexists`` fails without writing when the
    table exists, and ``overwrite`` replaces it.
    """
    run_load(spark, "reviews", tables_dir, dest, mode)
    return read_table(spark, "reviews", dest)


def append_load_reviews(spark: SparkSession, tables_dir: str, dest: Destination) -> DataFrame:
    """Append the review load onto the existing review table at ``dest``."""
    return load_reviews_with_mode(spark, tables_dir, dest, "append")


def create_if_absent_load(spark: SparkSession, tables_dir: str, dest: Destination | None = None) -> DataFrame:
    """Load reviews only if the review table does not exist yet; an existing table is left as is."""
    return load_reviews_with_mode(spark, tables_dir, dest or default_destination(spark), "ignore")


def fail_if_exists_load(spark: SparkSession, tables_dir: str, dest: Destination | None = None) -> DataFrame:
    """Load reviews into a new table; raise, writing nothing, if the table exists."""
    return load_reviews_with_mode(spark, tables_dir, dest or default_destination(spark), "errorifexists")


def merge_reviews(
    spark: SparkSession, table_path: str, batch: DataFrame, batch_name: str
) -> DataFrame:
    """Upsert a batch of loaded reviews into the keyed review table by review_id."""
    merge_batch(spark, table_path, batch, batch_name)
    return read_keyed_table(spark, table_path, "review_id")


def create_review_table(reviews: DataFrame, table_path: str) -> None:
    """Create the keyed review table that :func:`merge_reviews` updates."""
    write_keyed_table(reviews, table_path)


def warehouse_load(spark: SparkSession, tables_dir: str, dest: Destination, table: str = "reviews") -> DataFrame:
    """Replace ``table`` in a warehouse or database destination and read it back.

    Settings are validated before any data is read.  For ``redshift`` the connector
    stages rows as gzip CSV under ``tempdir`` and bulk-copies them into
    ``schema.table``, forwarding storage credentials; for ``snowflake`` the table is
    written in the configured database, schema and compute warehouse; for ``jdbc``
    width tags become declared ``VARCHAR(n)`` columns.
    """
    dest.validate()
    run_load(spark, table, tables_dir, dest, "overwrite")
    return read_table(spark, table, dest)


def sized_column_load(spark: SparkSession, tables_dir: str, dest: Destination) -> DataFrame:
    """Write the tip table to a JDBC database with ``tip_text`` declared ``VARCHAR(1024)``."""
    return warehouse_load(spark, tables_dir, dest, "tips")
