"""The seven warehouse loads.

Each load is described as data (:class:`LoadSpec`): which raw input it reads, which
columns it renames, which length rule drops rows, which width tags it sets and which
columns it keeps.  :func:`shape` turns a raw DataFrame into the table to write; the
plan is a single scan -> filter -> project stage with no shuffle.  The sentiment load
is the one join: the line index is joined to the external scores on the line text.

:func:`run_load` writes one table and counts rows read, dropped and written with
``DataFrame.observe`` while the write runs, so reporting costs no second pass.
"""

from __future__ import annotations

import math
import time
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions.text import fits_length
from reviewhouse.operators.columns import rename_columns, select_columns
from reviewhouse.operators.joins import inner_join_using
from reviewhouse.operators.widths import tag_width
from reviewhouse.session import new_run_dir, stored_bytes
from reviewhouse.settings import PARQUET, Destination, parquet_destination
from reviewhouse.sinks.writers import read_table, write_table
from reviewhouse.sources.tables import TableSet, tables


@dataclass(frozen=True)
class LoadSpec:
    """One single-source load."""

    table: str
    source: str
    renames: tuple[tuple[str, str], ...] = ()
    length_rule: tuple[str, int] | None = None
    widths: tuple[tuple[str, int], ...] = ()
    columns: tuple[str, ...] | None = None


USERS = LoadSpec(
    table="users",
    source="members",
    renames=(("name", "user_name"),),
    columns=("user_id", "user_name", "average_stars", "review_count", "member_since"),
)
TIPS = LoadSpec(
    table="tips",
    source="tips",
    renames=(("text", "tip_text"), ("date", "tip_date"), ("likes", "likes_count")),
    length_rule=("tip_text", 1024),
    widths=(("tip_text", 1024),),
    columns=("business_id", "user_id", "tip_text", "tip_date", "likes_count"),
)
# The business CSV passes through whole (open column list); categories is tagged only.
BUSINESSES = LoadSpec(table="businesses", source="venues", widths=(("categories", 600),))
CHECKINS = LoadSpec(
    table="checkins",
    source="checkins",
    renames=(("week", "week_number"), ("day", "day_name"), ("checkins", "checkin_count")),
    columns=("business_id", "week_number", "day_name", "checkin_count"),
)
REVIEWS = LoadSpec(
    table="reviews",
    source="reviews",
    renames=(("date", "review_date"), ("text", "review_text"), ("stars", "star_rating")),
    length_rule=("review_text", 2048),
    widths=(("review_text", 2048),),
    columns=("business_id", "user_id", "review_id", "review_date", "review_text", "star_rating"),
)
# Headerless CSV: positional columns are named; further columns pass through untagged.
REVIEW_WORDS = LoadSpec(
    table="review_words",
    source="review_words",
    renames=(("_c0", "review_id"), ("_c1", "word")),
    length_rule=("word", 15),
)
REVIEW_SENTIMENT_TABLE = "review_sentiment"
REVIEW_INDEX_SOURCE = "review_lines"
REVIEW_SCORES_SOURCE = "review_scores"

SPECS = {s.table: s for s in (USERS, TIPS, BUSINESSES, CHECKINS, REVIEWS, REVIEW_WORDS)}
# The fixed order of a full refresh.
LOAD_ORDER = ("users", "tips", "businesses", "checkins", "reviews", "review_words", "review_sentiment")


def shape(df: DataFrame, spec: LoadSpec, length_unit: str = "chars") -> DataFrame:
    """Rename, apply the length rule, keep the listed columns, then tag widths.

    ``length_unit="bytes"`` counts the length rule in UTF-8 bytes, for destinations
    that size text columns in bytes; the default counts code points.
    """
    out = rename_columns(df, dict(spec.renames))
    if spec.length_rule is not None:
        column, limit = spec.length_rule
        out = out.where(fits_length(column, limit, length_unit))
    if spec.columns is not None:
        out = select_columns(out, spec.columns)
    for column, width in spec.widths:
        out = tag_width(out, column, width)
    return out


def shape_review_sentiment(index: DataFrame, scores: DataFrame) -> DataFrame:
    """Attach scored rows to review ids through the line index, then drop the line.

    The line values compare as text, exactly; NULL lines never match and repeated
    lines on either side multiply rows.
    """
    named = rename_columns(index, {"_c0": "review_id", "_c1": "line"})
    return inner_join_using(named, scores, "line").drop("line")


def loaded(spark: SparkSession, root: str | TableSet, table: str) -> DataFrame:
    """The rows a load would write for ``table``, as a lazy DataFrame (nothing is written)."""
    ts = tables(root)
    if table == REVIEW_SENTIMENT_TABLE:
        return shape_review_sentiment(
            ts.read(spark, REVIEW_INDEX_SOURCE), ts.read(spark, REVIEW_SCORES_SOURCE)
        )
    spec = SPECS[table]
    return shape(ts.read(spark, spec.source), spec)


#: Most words on average that one task handles when they are dealt out by review.
WORDS_PER_TASK = 2_000_000


def words_by_review(spark: SparkSession, root: str | TableSet, weight: int = 1) -> DataFrame:
    """The loaded words, those of a review together, in as many partitions as their number asks for.

    Words are so short that partitions made by stored size alone would hold tens of millions.  Where a
    task holds words several times over, a higher ``weight`` gives it fewer.
    """
    rows = tables(root).read(spark, SPECS["review_words"].source).count()
    places = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows * weight / WORDS_PER_TASK))
    return loaded(spark, root, "review_words").select("review_id", "word").repartition(places, "review_id")


@dataclass
class LoadMetrics:
    """What one load read, dropped and wrote, how long it took and what it stored."""

    table_name: str
    rows_read: int
    rows_dropped: int
    rows_written: int
    seconds: float
    bytes: int | None


def _observed_single(df: DataFrame, spec: LoadSpec, length_unit: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"load_{spec.table}")
    renamed = rename_columns(df, dict(spec.renames))
    if spec.length_rule is not None:
        column, limit = spec.length_rule
        keep = F.coalesce(fits_length(column, limit, length_unit), F.lit(False))
        renamed = renamed.observe(obs, F.count(F.lit(1)).alias("read"), F.count_if(~keep).alias("dropped"))
    else:
        renamed = renamed.observe(obs, F.count(F.lit(1)).alias("read"), F.lit(0).cast("bigint").alias("dropped"))
    unrenamed = LoadSpec(spec.table, spec.source, (), spec.length_rule, spec.widths, spec.columns)
    return shape(renamed, unrenamed, length_unit), obs


def _observed_sentiment(index: DataFrame, scores: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    read_obs = Observation("load_review_sentiment_read")
    join_obs = Observation("load_review_sentiment_join")
    named = rename_columns(index, {"_c0": "review_id", "_c1": "line"}).observe(
        read_obs, F.count(F.lit(1)).alias("read")
    )
    marked = scores.withColumn("__scored", F.lit(True))
    joined = named.join(marked, on="line", how="left").observe(
        join_obs,
        F.count_if(F.col("__scored").isNotNull()).alias("written"),
        F.count_if(F.col("__scored").isNull()).alias("dropped"),
    )
    out = joined.where(F.col("__scored").isNotNull()).drop("__scored", "line")
    return out, read_obs, join_obs


def run_load(
    spark: SparkSession,
    table: str,
    root: str | TableSet,
    dest: Destination,
    mode: str = "overwrite",
    length_unit: str = "chars",
) -> LoadMetrics:
    """Read, shape and write one table; count rows during the write."""
    ts = tables(root)
    start = time.perf_counter()
    if table == REVIEW_SENTIMENT_TABLE:
        out, read_obs, join_obs = _observed_sentiment(
            ts.read(spark, REVIEW_INDEX_SOURCE), ts.read(spark, REVIEW_SCORES_SOURCE)
        )
        location = write_table(out, table, dest, mode)
        read = read_obs.get["read"]
        written, dropped = join_obs.get["written"], join_obs.get["dropped"]
    else:
        spec = SPECS[table]
        out, obs = _observed_single(ts.read(spark, spec.source), spec, length_unit)
        location = write_table(out, table, dest, mode)
        read, dropped = obs.get["read"], obs.get["dropped"]
        written = read - dropped
    seconds = time.perf_counter() - start
    size = stored_bytes(spark, location) if dest.type == PARQUET else None
    return LoadMetrics(table, int(read), int(dropped), int(written), seconds, size)


def load_all(
    spark: SparkSession,
    root: str | TableSet,
    dest: Destination,
    order: tuple[str, ...] = LOAD_ORDER,
    length_unit: str = "chars",
) -> list[LoadMetrics]:
    """Refresh every table in ``order``, replacing each whole; stop at the first failure.

    Settings are validated before any data is read.  There is no transaction across
    tables: after a failure, earlier tables hold new rows and later ones keep old rows.
    Rerunning after a stopped or failed run replaces every table again, so the end
    state equals one clean run (the refresh is idempotent).
    """
    dest.validate()
    return [run_load(spark, table, root, dest, "overwrite", length_unit) for table in order]


REPORT_SCHEMA = (
    "table_name string, rows_read bigint, rows_dropped bigint, rows_written bigint, "
    "seconds double, bytes bigint"
)


def metrics_frame(spark: SparkSession, metrics: list[LoadMetrics]) -> DataFrame:
    """The per-table report as a small DataFrame (one row per table loaded)."""
    return spark.createDataFrame([tuple(asdict(m).values()) for m in metrics], REPORT_SCHEMA)


def default_destination(spark: SparkSession) -> Destination:
    """A fresh Parquet destination under the session's shared folder."""
    return parquet_destination(new_run_dir(spark, "warehouse"))


def _load_and_read_back(spark: SparkSession, root: str, table: str) -> DataFrame:
    dest = default_destination(spark)
    run_load(spark, table, root, dest)
    return read_table(spark, table, dest)


def load_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load member records into ``users`` (one rename, five columns); return the table."""
    return _load_and_read_back(spark, tables_dir, "users")


def load_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load tips into ``tips`` (text of at most 1024 characters, width-tagged); return the table."""
    return _load_and_read_back(spark, tables_dir, "tips")


def load_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the business CSV unchanged into ``businesses``, tagging categories 600 wide."""
    return _load_and_read_back(spark, tables_dir, "businesses")


def load_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load weekly check-in counts into ``checkins`` (three renames, four columns)."""
    return _load_and_read_back(spark, tables_dir, "checkins")


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load reviews into ``reviews`` (text of at most 2048 characters, width-tagged)."""
    return _load_and_read_back(spark, tables_dir, "reviews")


def load_review_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load pre-tokenized words into ``review_words`` (words of at most 15 characters)."""
    return _load_and_read_back(spark, tables_dir, "review_words")


def load_review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join external sentiment scores to review ids by line into ``review_sentiment``."""
    return _load_and_read_back(spark, tables_dir, REVIEW_SENTIMENT_TABLE)


def load_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the seven tables in order; one row per table with rows written."""
    metrics = load_all(spark, tables_dir, default_destination(spark))
    return metrics_frame(spark, metrics).select("table_name", "rows_written")


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh reporting rows read, dropped and written, seconds and stored bytes."""
    return metrics_frame(spark, load_all(spark, tables_dir, default_destination(spark)))


def resume_load_all(spark: SparkSession, tables_dir: str, dest: Destination) -> DataFrame:
    """Rerun the full refresh into ``dest`` after a stopped or failed run.

    Every table is replaced whole (never appended), so rows of the stopped run cannot
    remain or appear twice, and a half-written table is replaced by a complete one.
    """
    return metrics_frame(spark, load_all(spark, tables_dir, dest)).select("table_name", "rows_written")


# Reference SQL (DuckDB, over the raw inputs registered as views under their names)
# stating what each load writes.  Tests compare the loads with these.
LOAD_USERS_SQL = """
SELECT user_id, name AS user_name, average_stars, review_count, member_since FROM members
"""
LOAD_TIPS_SQL = """
SELECT business_id, user_id, text AS tip_text, date AS tip_date, likes AS likes_count
FROM tips WHERE length(text) <= 1024
"""
LOAD_BUSINESSES_SQL = """
SELECT * FROM venues
"""
LOAD_CHECKINS_SQL = """
SELECT business_id, week AS week_number, day AS day_name, checkins AS checkin_count FROM checkins
"""
LOAD_REVIEWS_SQL = """
SELECT business_id, user_id, review_id, date AS review_date, text AS review_text, stars AS star_rating
FROM reviews WHERE length(text) <= 2048
"""
LOAD_REVIEW_WORDS_SQL = """
SELECT _c0 AS review_id, _c1 AS word FROM review_words WHERE length(_c1) <= 15
"""
LOAD_REVIEW_SENTIMENT_SQL = """
SELECT i._c0 AS review_id, s.sentiment, s.positive, s.negative, s.neutral, s.mixed
FROM review_lines i JOIN review_scores s ON i._c1 = s.line
"""
LOAD_ALL_SQL = f"""
SELECT 'users' AS table_name, count(*) AS rows_written FROM ({LOAD_USERS_SQL})
UNION ALL SELECT 'tips', count(*) FROM ({LOAD_TIPS_SQL})
UNION ALL SELECT 'businesses', count(*) FROM ({LOAD_BUSINESSES_SQL})
UNION ALL SELECT 'checkins', count(*) FROM ({LOAD_CHECKINS_SQL})
UNION ALL SELECT 'reviews', count(*) FROM ({LOAD_REVIEWS_SQL})
UNION ALL SELECT 'review_words', count(*) FROM ({LOAD_REVIEW_WORDS_SQL})
UNION ALL SELECT 'review_sentiment', count(*) FROM ({LOAD_REVIEW_SENTIMENT_SQL})
"""
