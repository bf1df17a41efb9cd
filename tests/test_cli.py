"""The command-line refresh reads its destination from Spark settings."""

from __future__ import annotations

import os

import pytest

from reviewhouse import cli
from reviewhouse.settings import SettingsError


def test_cli_refreshes_selected_tables(spark, sf001, scratch, capsys):
    spark.conf.set("spark.custom.db.type", "parquet")
    spark.conf.set("spark.custom.db.url", scratch)
    try:
        assert cli.main(["load-all", "--tables", sf001, "--layout", "parquet", "--only", "users", "reviews"], spark) == 0
    finally:
        spark.conf.unset("spark.custom.db.type")
        spark.conf.unset("spark.custom.db.url")
    out = capsys.readouterr().out
    assert out.startswith("users: read") and "reviews: read" in out and "tips" not in out
    assert sorted(os.listdir(scratch)) == ["reviews", "users"]


def test_cli_rejects_incomplete_settings_before_reading(spark):
    spark.conf.set("spark.custom.db.type", "snowflake")
    try:
        with pytest.raises(SettingsError):
            cli.main(["load-all", "--tables", "/nonexistent"], spark)
    finally:
        spark.conf.unset("spark.custom.db.type")
