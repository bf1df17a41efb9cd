"""Destinations, save modes, staging, the full refresh and its failure behaviour."""

from __future__ import annotations

import gzip
import os
import shutil

import pytest
from pyspark.errors import AnalysisException

from reviewhouse.operators.widths import tag_width
from reviewhouse.plans.exports import create_if_absent_load, fail_if_exists_load, load_reviews_with_mode
from reviewhouse.plans.loads import LOAD_ORDER, load_all, loaded, resume_load_all, run_load
from reviewhouse.settings import Destination, SettingsError, parquet_destination
from reviewhouse.sinks import TableExistsError, jdbc_column_types, read_staged_csv, stage_csv_gzip, write_table

# Made-up credentials for option tests; nothing connects.
SECRET = "not-a-real-password"


def test_unknown_destination_type_is_rejected_case_sensitively():
    with pytest.raises(SettingsError):
        Destination(type="Redshift", url="u").validate()


def test_required_settings_per_type():
    with pytest.raises(SettingsError, match="warehouse"):
        Destination(type="snowflake", url="u", user="x", password=SECRET, name="db", schema="s").validate()
    with pytest.raises(SettingsError, match="schema"):
        Destination(type="redshift", url="u", user="x", password=SECRET, name="db", tempdir="t").validate()


def test_password_never_printed():
    dest = Destination(type="redshift", url="jdbc:redshift://h:5439", user="x", password=SECRET, name="db",
                       schema="s", tempdir="s3://bucket/tmp")
    assert SECRET not in repr(dest) and SECRET not in str(dest)
    try:
        Destination(type="snowflake", url="u", user="x", password=SECRET, name="db", schema="s").validate()
    except SettingsError as e:
        assert SECRET not in str(e)


def test_connector_options():
    rs = Destination(type="redshift", url="jdbc:redshift://h:5439", user="x", password=SECRET, name="db",
                     schema="s", tempdir="s3://bucket/tmp").validate()
    opts = rs.connector_options("reviews")
    assert opts["url"] == "jdbc:redshift://h:5439/db" and opts["dbtable"] == "s.reviews"
    assert opts["tempformat"] == "CSV GZIP" and opts["forward_spark_s3_credentials"] == "true"
    sf = Destination(type="snowflake", url="acct.example", user="x", password=SECRET, name="db", schema="s",
                     warehouse="wh").validate()
    o = sf.connector_options("reviews")
    assert (o["sfDatabase"], o["sfSchema"], o["sfWarehouse"], o["dbtable"]) == ("db", "s", "wh", "reviews")


def test_settings_from_spark_conf(spark):
    spark.conf.set("spark.custom.db.type", "parquet")
    spark.conf.set("spark.custom.db.url", "/somewhere")
    try:
        dest = Destination.from_conf(spark)
        assert dest.type == "parquet" and dest.url == "/somewhere"
    finally:
        spark.conf.unset("spark.custom.db.type")
        spark.conf.unset("spark.custom.db.url")
    assert Destination.from_conf(spark).type == "redshift"


def test_settings_are_checked_before_reading(spark):
    bad = Destination(type="snowflake", url="u", user="x", password=SECRET, name="db", schema="s")
    with pytest.raises(SettingsError):
        load_all(spark, "/nonexistent/folder", bad)


def test_missing_connector_is_reported(spark):
    dest = Destination(type="snowflake", url="u", user="x", password=SECRET, name="db", schema="s", warehouse="w")
    df = spark.createDataFrame([("a",)], "x string")
    with pytest.raises(Exception) as err:
        write_table(df, "t", dest)
    assert SECRET not in str(err.value)


def test_width_tags_become_declared_jdbc_types(spark):
    df = tag_width(spark.createDataFrame([("a", "b", 1)], "tip_text string, other string, n bigint"), "tip_text", 1024)
    assert jdbc_column_types(df) == "tip_text VARCHAR(1024)"
    odd = tag_width(spark.createDataFrame([("a",)], "`tip text` string"), "tip text", 80)
    assert jdbc_column_types(odd) == "`tip text` VARCHAR(80)"


def test_save_modes(spark, sf001, scratch):
    dest = parquet_destination(scratch)
    n = loaded(spark, sf001, "reviews").count()
    assert create_if_absent_load(spark, sf001, dest).count() == n
    assert create_if_absent_load(spark, sf001, dest).count() == n
    assert load_reviews_with_mode(spark, sf001, dest, "append").count() == 2 * n
    with pytest.raises(TableExistsError, match="reviews"):
        fail_if_exists_load(spark, sf001, dest)
    assert spark.read.parquet(dest.table_location("reviews")).count() == 2 * n
    other = parquet_destination(os.path.join(scratch, "other"))
    assert fail_if_exists_load(spark, sf001, other).count() == n
    with pytest.raises(ValueError):
        write_table(loaded(spark, sf001, "reviews"), "reviews", dest, "merge")


def test_staging_round_trip_is_exact(spark, scratch):
    # Made-up review text with every awkward character class.
    rows = [
        ("a", None, 1), ("", "x", None), ("line\nbreak\r\nand\rcr", "tab\there", 2),
        ('quote " and "" doubled', "back\\slash \\N", 3), ("  lead and trail  ", "comma, inside", 4),
        ("é👍​ ", '"', 5), ("\\N", "\\", 6), (None, "", None), ("", "", 8),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c bigint")
    folder = stage_csv_gzip(df, os.path.join(scratch, "stage"), parts=3)
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) > 1 and all(f.endswith(".csv.gz") for f in parts)
    with gzip.open(os.path.join(folder, parts[0])) as f:
        f.read()
    back = read_staged_csv(spark, folder, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def _counts(spark, dest):
    return {t: spark.read.parquet(dest.table_location(t)).count() for t in LOAD_ORDER}


def test_failure_keeps_earlier_tables_new_and_later_ones_old(spark, sf001, sf01, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)  # copying contents only: the source may be read-only
    for name in os.listdir(sf001):
        shutil.copyfile(os.path.join(sf001, name), os.path.join(src, name))
    dest = parquet_destination(os.path.join(scratch, "dw"))
    first = {m.table_name: m.rows_written for m in load_all(spark, src, dest)}
    # New member and tip exports arrive, and the business file goes missing.
    for name in ("members", "tips", "checkins"):
        shutil.copyfile(os.path.join(sf01, f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))
    os.remove(os.path.join(src, "venues.parquet"))
    with pytest.raises(AnalysisException):
        load_all(spark, src, dest)
    after = _counts(spark, dest)
    assert after["users"] == loaded(spark, sf01, "users").count() != first["users"]
    assert after["tips"] == loaded(spark, sf01, "tips").count() != first["tips"]
    for table in ("businesses", "checkins", "reviews", "review_words", "review_sentiment"):
        assert after[table] == first[table]


def test_resume_after_stop_equals_one_clean_run(spark, sf001, scratch):
    clean = parquet_destination(os.path.join(scratch, "clean"))
    expected = {m.table_name: m.rows_written for m in load_all(spark, sf001, clean)}
    dest = parquet_destination(os.path.join(scratch, "dw"))
    run_load(spark, "users", sf001, dest)
    half = loaded(spark, sf001, "reviews").limit(5)
    write_table(half, "reviews", dest)
    words = loaded(spark, sf001, "review_words")
    write_table(words.unionByName(words), "review_words", dest)
    for _ in range(2):
        got = {r.table_name: r.rows_written for r in resume_load_all(spark, sf001, dest).collect()}
        assert got == expected
        for table in LOAD_ORDER:
            a = spark.read.parquet(dest.table_location(table))
            b = spark.read.parquet(clean.table_location(table))
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_table_naming_per_destination_type():
    assert parquet_destination("/dw").table_location("reviews") == "/dw/reviews"
    assert parquet_destination("/dw", schema="public").table_location("reviews") == "/dw/public/reviews"
    jdbc = Destination(type="jdbc", url="jdbc:postgresql://h/db", schema="public").validate()
    assert jdbc.table_location("tips") == "public.tips"
    rs = Destination(type="redshift", url="u", user="x", password=SECRET, name="db", schema="s", tempdir="t")
    assert rs.validate().table_location("reviews") == "s.reviews"
    sf = Destination(type="snowflake", url="u", user="x", password=SECRET, name="db", schema="s", warehouse="w")
    assert sf.validate().table_location("reviews") == "reviews"


def test_warehouse_loads_check_settings_before_reading(spark):
    from reviewhouse.plans.exports import sized_column_load, warehouse_load

    missing_warehouse = Destination(type="snowflake", url="u", user="x", password=SECRET, name="db", schema="s")
    with pytest.raises(SettingsError, match="warehouse"):
        warehouse_load(spark, "/nonexistent/folder", missing_warehouse)
    with pytest.raises(SettingsError):
        sized_column_load(spark, "/nonexistent/folder", Destination(type="jdbc"))
