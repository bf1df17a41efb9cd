"""Audits of the raw inputs and the loaded tables.

They explain what the loads drop or keep (quarantine, width and referential audits,
the sentiment join), check records against basic rules before loading, and profile
every input for repeated and malformed rows.  Jobs that produce a quarantine table
write it beside the loaded tables and return it read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions.rows import row_hashes
from reviewhouse.functions.text import byte_length, char_length, fits_length
from reviewhouse.functions.timefmt import strict_date, strict_timestamp
from reviewhouse.operators.validation import broken_rules, clean_rows, violations
from reviewhouse.plans.duck import LOADED, strict_ts
from reviewhouse.plans.loads import REVIEWS, default_destination, loaded, shape
from reviewhouse.settings import Destination
from reviewhouse.sinks.writers import read_table, write_table
from reviewhouse.sources.tables import RAW_TABLES, tables

JSON_SOURCES = ("members", "tips", "checkins", "checkin_log", "reviews")

def _null_str():
    return F.lit(None).cast("string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _write_and_read(spark: SparkSession, df: DataFrame, table: str, dest: Destination | None) -> DataFrame:
    dest = dest or default_destination(spark)
    write_table(df, table, dest, "overwrite")
    return read_table(spark, table, dest)


# ---------------------------------------------------------------- quarantine


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row the three length-filtered loads drop, with ids, measured length and reason."""
    ts = tables(tables_dir)

    def dropped(df: DataFrame, source: str, tested: str, limit: int, review_id, business_id, user_id):
        keep = F.coalesce(fits_length(tested, limit), F.lit(False))
        return df.where(~keep).select(
            F.lit(source).alias("source"),
            review_id.alias("review_id"),
            business_id.alias("business_id"),
            user_id.alias("user_id"),
            char_length(tested).alias("text_length"),
            F.when(F.col(tested).isNull(), F.lit("null")).otherwise(F.lit("too_long")).alias("reason"),
        )

    return _union(
        [
            dropped(ts.read(spark, "tips"), "tips", "text", 1024, _null_str(), F.col("business_id"), F.col("user_id")),
            dropped(
                ts.read(spark, "reviews"), "reviews", "text", 2048,
                F.col("review_id"), F.col("business_id"), F.col("user_id"),
            ),
            dropped(ts.read(spark, "review_words"), "review_words", "_c1", 15, F.col("_c0"), _null_str(), _null_str()),
        ]
    )


def quarantine_overlong_text(spark: SparkSession, tables_dir: str, dest: Destination | None = None) -> DataFrame:
    """Write the rows the length rules drop to a ``quarantine`` table; return it read back."""
    return _write_and_read(spark, quarantined_rows(spark, tables_dir), "quarantine", dest)


QUARANTINE_OVERLONG_TEXT_SQL = """
SELECT 'tips' AS source, NULL::VARCHAR AS review_id, business_id, user_id, length(text) AS text_length,
       CASE WHEN text IS NULL THEN 'null' ELSE 'too_long' END AS reason
FROM tips WHERE NOT coalesce(length(text) <= 1024, false)
UNION ALL
SELECT 'reviews', review_id, business_id, user_id, length(text),
       CASE WHEN text IS NULL THEN 'null' ELSE 'too_long' END
FROM reviews WHERE NOT coalesce(length(text) <= 2048, false)
UNION ALL
SELECT 'review_words', _c0, NULL, NULL, length(_c1), CASE WHEN _c1 IS NULL THEN 'null' ELSE 'too_long' END
FROM review_words WHERE NOT coalesce(length(_c1) <= 15, false)
"""


def width_bytes_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded tips and reviews whose text fits the character limit but not in UTF-8 bytes."""

    def over(df: DataFrame, source: str, text: str, limit: int, review_id) -> DataFrame:
        return df.where(byte_length(text) > limit).select(
            F.lit(source).alias("source"),
            review_id.alias("review_id"),
            "business_id",
            "user_id",
            char_length(text).alias("char_length"),
            byte_length(text).alias("byte_length"),
            F.lit(limit).cast("int").alias("width_limit"),
        )

    return _union(
        [
            over(loaded(spark, tables_dir, "tips"), "tips", "tip_text", 1024, _null_str()),
            over(loaded(spark, tables_dir, "reviews"), "reviews", "review_text", 2048, F.col("review_id")),
        ]
    )


WIDTH_BYTES_AUDIT_SQL = f"""
WITH {LOADED}
SELECT 'tips' AS source, NULL::VARCHAR AS review_id, business_id, user_id, length(tip_text) AS char_length,
       octet_length(encode(tip_text)) AS byte_length, 1024 AS width_limit
FROM loaded_tips WHERE octet_length(encode(tip_text)) > 1024
UNION ALL
SELECT 'reviews', review_id, business_id, user_id, length(review_text), octet_length(encode(review_text)), 2048
FROM loaded_reviews WHERE octet_length(encode(review_text)) > 2048
"""


def categories_width_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business rows whose categories exceed the tagged width of 600 and reach the table anyway."""
    venues = tables(tables_dir).read(spark, "venues")
    return venues.where(char_length("categories") > 600).select(
        "business_id",
        char_length("categories").alias("categories_length"),
        byte_length("categories").alias("categories_bytes"),
    )


CATEGORIES_WIDTH_AUDIT_SQL = """
SELECT business_id, length(categories) AS categories_length, octet_length(encode(categories)) AS categories_bytes
FROM venues WHERE length(categories) > 600
"""


# ---------------------------------------------------------------- record rules


def _review_rules(df: DataFrame) -> dict[str, Column]:
    return {
        "missing_id": F.col("review_id").isNull(),
        "bad_stars": F.coalesce(~F.col("stars").between(1, 5), F.lit(True)),
        "bad_date": strict_timestamp("date").isNull(),
        "bad_text": F.coalesce(~fits_length("text", 2048), F.lit(True)),
    }


def checked_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews with the array of rules each breaks."""
    raw = tables(tables_dir).read(spark, "reviews")
    return broken_rules(raw, _review_rules(raw), key="review_id")


def review_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw review and broken rule."""
    return violations(checked_reviews(spark, tables_dir), "review_id", "business_id", "user_id")


def validate_reviews(
    spark: SparkSession, tables_dir: str, dest: Destination | None = None, load_clean: bool = False
) -> DataFrame:
    """Quarantine broken reviews with their rules; optionally load only clean reviews.

    The rule rows go to the ``review_quarantine`` table.  With ``load_clean``, the
    reviews breaking no rule are written through the review load's shape as ``reviews``.
    """
    dest = dest or default_destination(spark)
    checked = checked_reviews(spark, tables_dir)
    out = _write_and_read(spark, violations(checked, "review_id", "business_id", "user_id"), "review_quarantine", dest)
    if load_clean:
        write_table(shape(clean_rows(checked), REVIEWS), "reviews", dest, "overwrite")
    return out


_REVIEW_ROW = "review_id, user_id, business_id, stars, useful, funny, cool, text, date"
VALIDATE_REVIEWS_SQL = f"""
WITH conflicts AS (
  SELECT review_id FROM (SELECT DISTINCT {_REVIEW_ROW} FROM reviews WHERE review_id IS NOT NULL)
  GROUP BY review_id HAVING count(*) > 1),
flagged AS (
  SELECT r.*, c.review_id IS NOT NULL AS conflicting FROM reviews r
  LEFT JOIN conflicts c ON r.review_id = c.review_id),
rules AS (
  SELECT review_id, business_id, user_id, unnest(list_filter([
    CASE WHEN review_id IS NULL THEN 'missing_id' END,
    CASE WHEN stars IS NULL OR stars NOT BETWEEN 1 AND 5 THEN 'bad_stars' END,
    CASE WHEN {strict_ts('date')} IS NULL THEN 'bad_date' END,
    CASE WHEN text IS NULL OR length(text) > 2048 THEN 'bad_text' END,
    CASE WHEN conflicting THEN 'conflicting_id' END], lambda x: x IS NOT NULL)) AS rule
  FROM flagged)
SELECT review_id, business_id, user_id, rule FROM rules
"""


def checked_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw member records with the array of rules each breaks."""
    raw = tables(tables_dir).read(spark, "members")
    rules = {
        "missing_id": F.col("user_id").isNull(),
        "bad_rating": F.coalesce(~F.col("average_stars").between(1.0, 5.0), F.lit(True)),
        "bad_since": strict_date("member_since").isNull(),
    }
    return broken_rules(raw, rules, key="user_id")


def validate_members(spark: SparkSession, tables_dir: str, dest: Destination | None = None) -> DataFrame:
    """Quarantine broken member records with their rules in ``member_quarantine``."""
    out = violations(checked_members(spark, tables_dir), "user_id", "name")
    return _write_and_read(spark, out, "member_quarantine", dest)


_MEMBER_ROW = "user_id, name, average_stars, review_count, member_since, fans, elite, friends"
VALIDATE_MEMBERS_SQL = f"""
WITH conflicts AS (
  SELECT user_id FROM (SELECT DISTINCT {_MEMBER_ROW} FROM members WHERE user_id IS NOT NULL)
  GROUP BY user_id HAVING count(*) > 1),
flagged AS (
  SELECT m.*, c.user_id IS NOT NULL AS conflicting FROM members m LEFT JOIN conflicts c ON m.user_id = c.user_id),
rules AS (
  SELECT user_id, name, unnest(list_filter([
    CASE WHEN user_id IS NULL THEN 'missing_id' END,
    CASE WHEN average_stars IS NULL OR average_stars NOT BETWEEN 1.0 AND 5.0 THEN 'bad_rating' END,
    CASE WHEN NOT coalesce(regexp_full_match(member_since, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
                  AND try_strptime(substr(member_since, 1, 10), '%Y-%m-%d') IS NOT NULL, false)
         THEN 'bad_since' END,
    CASE WHEN conflicting THEN 'conflicting_id' END], lambda x: x IS NOT NULL)) AS rule
  FROM flagged)
SELECT user_id, name, rule FROM rules
"""


# ---------------------------------------------------------------- references and joins


def review_referential_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded reviews and tips pointing to a business or member the loaded tables lack."""
    ts = tables(tables_dir)
    known_b = (
        ts.read(spark, "venues").where(F.col("business_id").isNotNull())
        .select(F.col("business_id").alias("__b")).distinct().withColumn("__b_ok", F.lit(True))
    )
    known_u = (
        ts.read(spark, "members").where(F.col("user_id").isNotNull())
        .select(F.col("user_id").alias("__u")).distinct().withColumn("__u_ok", F.lit(True))
    )
    reviews = loaded(spark, tables_dir, "reviews").select(
        F.lit("reviews").alias("source"), "review_id", "business_id", "user_id"
    )
    tips_ = loaded(spark, tables_dir, "tips").select(
        F.lit("tips").alias("source"), _null_str().alias("review_id"), "business_id", "user_id"
    )
    facts = reviews.unionByName(tips_)
    checked = facts.join(known_b, facts["business_id"] == known_b["__b"], "left").join(
        known_u, facts["user_id"] == known_u["__u"], "left"
    )
    missing = F.array_compact(
        F.array(
            F.when(F.col("__b_ok").isNull(), F.lit("business")),
            F.when(F.col("__u_ok").isNull(), F.lit("user")),
        )
    )
    return checked.select("source", "review_id", "business_id", "user_id", F.explode(missing).alias("missing"))


REVIEW_REFERENTIAL_AUDIT_SQL = f"""
WITH {LOADED},
facts AS (
  SELECT 'reviews' AS source, review_id, business_id, user_id FROM loaded_reviews
  UNION ALL SELECT 'tips', NULL, business_id, user_id FROM loaded_tips),
kb AS (SELECT DISTINCT business_id FROM venues WHERE business_id IS NOT NULL),
ku AS (SELECT DISTINCT user_id FROM members WHERE user_id IS NOT NULL)
SELECT source, review_id, business_id, user_id, 'business' AS missing FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM kb WHERE kb.business_id = f.business_id)
UNION ALL
SELECT source, review_id, business_id, user_id, 'user' FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM ku WHERE ku.user_id = f.user_id)
"""


def sentiment_join_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line value: index rows, score rows, the rows the sentiment join yields, and a status.

    Both sides are counted in one aggregation over their union (one shuffle, partial
    counts map-side), plus one row for NULL lines, which never join.
    """
    ts = tables(tables_dir)
    index = ts.read(spark, "review_lines").select(
        F.col("_c1").alias("line"), F.lit(1).alias("i"), F.lit(0).alias("s")
    )
    scores = ts.read(spark, "review_scores").select("line", F.lit(0).alias("i"), F.lit(1).alias("s"))
    null_row = spark.range(1).select(_null_str().alias("line"), F.lit(0).alias("i"), F.lit(0).alias("s"))
    counts = index.unionByName(scores).unionByName(null_row).groupBy("line").agg(
        F.sum("i").cast("bigint").alias("index_rows"), F.sum("s").cast("bigint").alias("score_rows")
    )
    joined = F.when(F.col("line").isNull(), F.lit(0)).otherwise(F.col("index_rows") * F.col("score_rows"))
    status = (
        F.when(F.col("line").isNull(), F.lit("null"))
        .when((F.col("index_rows") > 0) & (F.col("score_rows") > 0), F.lit("matched"))
        .when(F.col("index_rows") > 0, F.lit("index_only"))
        .otherwise(F.lit("score_only"))
    )
    return counts.select("line", "index_rows", "score_rows", joined.cast("bigint").alias("joined_rows"), status.alias("status"))


SENTIMENT_JOIN_AUDIT_SQL = """
WITH u AS (
  SELECT _c1 AS line, 1 AS i, 0 AS s FROM review_lines
  UNION ALL SELECT line, 0, 1 FROM review_scores
  UNION ALL SELECT NULL, 0, 0),
c AS (SELECT line, sum(i)::BIGINT AS index_rows, sum(s)::BIGINT AS score_rows FROM u GROUP BY line)
SELECT line, index_rows, score_rows,
       CASE WHEN line IS NULL THEN 0 ELSE index_rows * score_rows END AS joined_rows,
       CASE WHEN line IS NULL THEN 'null' WHEN index_rows > 0 AND score_rows > 0 THEN 'matched'
            WHEN index_rows > 0 THEN 'index_only' ELSE 'score_only' END AS status
FROM c
"""


def words_of_dropped_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded words whose review exists in the raw reviews but was dropped by the length rule."""
    raw = tables(tables_dir).read(spark, "reviews").where(F.col("review_id").isNotNull())
    kept = F.coalesce(fits_length("text", 2048), F.lit(False))
    dropped_ids = (
        raw.groupBy("review_id")
        .agg(F.max(kept.cast("int")).alias("any_kept"))
        .where(F.col("any_kept") == 0)
        .select("review_id")
        .hint("shuffle_hash")  # the few ids are held in memory, so the many words need no sorting
    )
    return loaded(spark, tables_dir, "review_words").join(dropped_ids, "review_id", "left_semi")


WORDS_OF_DROPPED_REVIEWS_SQL = f"""
WITH {LOADED},
dropped AS (SELECT DISTINCT review_id FROM reviews WHERE review_id IS NOT NULL
            EXCEPT SELECT review_id FROM loaded_reviews)
SELECT w.review_id, w.word FROM loaded_words w WHERE w.review_id IN (SELECT review_id FROM dropped)
"""


# ---------------------------------------------------------------- input profiles


def duplicate_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw input: rows, distinct rows, exact repeats and distinct first-column values.

    Rows are grouped on their first column and two 64-bit hashes of all columns (NULL
    equals NULL), so no long text is shuffled; the totals then come from the grouped rows.
    """
    ts = tables(tables_dir)
    frames = []
    for name in RAW_TABLES:
        df = ts.read(spark, name)
        first = df.columns[0]
        one, two = row_hashes(df)
        keys = F.col(f"`{first}`").alias("__first"), one.alias("__one"), two.alias("__two")
        grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(
            grouped.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.countDistinct("__first").alias("first_column_distinct"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                "first_column_distinct",
            )
        )
    return _union(frames)


def _duplicate_sql(name: str, first: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
        f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows, "
        f"(SELECT count(DISTINCT {first}) FROM {name}) AS first_column_distinct"
    )


_FIRST_COLUMNS = {
    "members": "user_id", "venues": "business_id", "tips": "business_id", "checkins": "business_id",
    "checkin_log": "business_id", "reviews": "review_id", "review_words": "_c0", "review_lines": "_c0",
    "review_scores": "line",
}
DUPLICATE_ROW_AUDIT_SQL = "\nUNION ALL\n".join(_duplicate_sql(n, _FIRST_COLUMNS[n]) for n in RAW_TABLES)


def malformed_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON-lines input: rows, rows of all NULLs (malformed lines) and their share."""
    ts = tables(tables_dir)
    frames = []
    for name in JSON_SOURCES:
        df = ts.read(spark, name)
        all_null = reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNull() for c in df.columns])
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(all_null).alias("null_rows")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "null_rows",
                F.coalesce(F.try_divide(F.col("null_rows").cast("double"), F.col("row_count")), F.lit(0.0)).alias(
                    "null_share"
                ),
            )
        )
    return _union(frames)


_JSON_COLUMNS = {
    "members": _MEMBER_ROW.split(", "),
    "tips": ["business_id", "user_id", "text", "date", "likes", "compliment_count"],
    "checkins": ["business_id", "week", "day", "checkins"],
    "checkin_log": ["business_id", "date"],
    "reviews": _REVIEW_ROW.split(", "),
}
MALFORMED_RECORD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {' AND '.join(c + ' IS NULL' for c in cols)}) AS null_rows, "
    f"coalesce((count(*) FILTER (WHERE {' AND '.join(c + ' IS NULL' for c in cols)}))::DOUBLE / nullif(count(*), 0), 0.0) AS null_share "
    f"FROM {n}"
    for n, cols in _JSON_COLUMNS.items()
)
