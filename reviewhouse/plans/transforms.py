"""Schema-driven and SQL-driven reshaping jobs.

* ``declared_schema_scan`` reads member records with a stored schema instead of
  inferring one: only the declared columns are read, and the join date is typed as a
  date by the strict text rule.
* ``schema_transform_*`` read a job description record naming an input and an output
  schema, read the raw input with the first and reshape it to the second by column
  name, converting types leniently (bad values become NULL).
* ``sql_transform_reviews`` shapes the raw reviews with a caller-supplied SQL query and
  names the result columns by position, then loads the result as the review table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from reviewhouse.operators.transforms import schema_transform, sql_transform
from reviewhouse.operators.widths import tag_width
from reviewhouse.plans.loads import default_destination
from reviewhouse.schemas import packaged_job, packaged_schema
from reviewhouse.sinks.writers import read_table, write_table
from reviewhouse.sources.readers import Source, read_source
from reviewhouse.sources.tables import TableSet, tables


def reading_schema(declared: StructType) -> StructType:
    """The declared schema with date and time fields read as text, for strict parsing after."""
    temporal = (DateType, TimestampType, TimestampNTZType)
    return StructType(
        [
            StructField(f.name, StringType(), f.nullable, f.metadata) if isinstance(f.dataType, temporal) else f
            for f in declared.fields
        ]
    )


def declared_scan(spark: SparkSession, source: Source, declared: StructType) -> DataFrame:
    """Read ``source`` with a declared schema (no inference pass) and type its dates strictly."""
    raw = read_source(spark, Source(source.path, source.format, source.header, reading_schema(declared), source.options))
    return schema_transform(raw, declared)


def declared_schema_scan(spark: SparkSession, tables_dir: str | TableSet, schema: StructType | None = None) -> DataFrame:
    """Member records read with the stored member schema; ``member_since`` becomes a date."""
    declared = schema or packaged_schema("members_declared.json")
    return declared_scan(spark, tables(tables_dir).source("members"), declared)


def transform_by_job(
    spark: SparkSession, source: Source, job: tuple[StructType, StructType], strict: bool = False
) -> DataFrame:
    """Read ``source`` with the job's input schema and reshape it to its output schema."""
    input_schema, output_schema = job
    raw = read_source(spark, Source(source.path, source.format, source.header, input_schema, source.options))
    return schema_transform(raw, output_schema, strict=strict)


def schema_transform_reviews(spark: SparkSession, tables_dir: str | TableSet) -> DataFrame:
    """Raw reviews reshaped to the packaged review output schema (lenient conversion)."""
    return transform_by_job(spark, tables(tables_dir).source("reviews"), packaged_job("reviews_job.json"))


def schema_transform_businesses(spark: SparkSession, tables_dir: str | TableSet) -> DataFrame:
    """The all-text business rows turned into a typed business table (lenient conversion)."""
    return transform_by_job(spark, tables(tables_dir).source("venues"), packaged_job("venues_job.json"))


# The review load written as a query over the raw reviews, with positional names.
REVIEW_LOAD_QUERY = """
SELECT business_id, user_id, review_id, date, text, stars
FROM raw_reviews WHERE char_length(text) <= 2048
"""
REVIEW_LOAD_NAMES = ("business_id", "user_id", "review_id", "review_date", "review_text", "star_rating")


def sql_transform_reviews(
    spark: SparkSession,
    tables_dir: str | TableSet,
    query: str = REVIEW_LOAD_QUERY,
    names: Sequence[str] | None = REVIEW_LOAD_NAMES,
    view: str = "raw_reviews",
) -> DataFrame:
    """Shape the raw reviews with ``query`` over view ``view``, name the columns, load and read back."""
    shaped = sql_transform(tables(tables_dir).read(spark, "reviews"), view, query, names)
    if "review_text" in shaped.columns:
        shaped = tag_width(shaped, "review_text", 2048)
    dest = default_destination(spark)
    write_table(shaped, "reviews", dest)
    return read_table(spark, "reviews", dest)


DECLARED_SCHEMA_SCAN_SQL = """
SELECT user_id, name, average_stars, review_count,
       CASE WHEN regexp_full_match(member_since, '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?')
            THEN try_strptime(substr(member_since, 1, 10), '%Y-%m-%d')::DATE END AS member_since
FROM members
"""
SCHEMA_TRANSFORM_REVIEWS_SQL = """
SELECT review_id, business_id, user_id, CAST(stars AS INTEGER) AS stars,
       CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS date,
       text, NULL::VARCHAR AS lang
FROM reviews
"""


def _num(column: str, kind: str) -> str:
    pattern = "[+-]?[0-9]+" if kind == "BIGINT" else "[+-]?[0-9]+(\\.[0-9]+)?"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST({column} AS {kind}) END"


SCHEMA_TRANSFORM_BUSINESSES_SQL = f"""
SELECT business_id, name, city, state, {_num('stars', 'DOUBLE')} AS stars,
       {_num('review_count', 'BIGINT')} AS review_count,
       CASE is_open WHEN '1' THEN true WHEN '0' THEN false END AS is_open,
       {_num('latitude', 'DOUBLE')} AS latitude, {_num('longitude', 'DOUBLE')} AS longitude, categories
FROM venues
"""
SQL_TRANSFORM_SQL = """
SELECT business_id, user_id, review_id, date AS review_date, text AS review_text, stars AS star_rating
FROM reviews WHERE length(text) <= 2048
"""
