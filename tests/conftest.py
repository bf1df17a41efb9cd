"""Shared fixtures: one local Spark session, the test data folder and row comparison."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "members", "venues", "tips", "checkins", "checkin_log",
    "reviews", "review_words", "review_lines", "review_scores",
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("reviewhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "sf0.001")
    return path


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_query(folder: str, sql: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB over the raw inputs of ``folder`` registered as views."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return (0, "")
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return (1, str(pd.Timestamp(v)))
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 9))
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return (1, int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 9))
    return (1, v if isinstance(v, (int, bool)) else str(v))


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def assert_same_rows(actual: DataFrame, expected: pd.DataFrame, columns: list[str] | None = None):
    """Multiset equality of a Spark result and a pandas frame, by column position."""
    got = actual.toPandas()
    if columns is not None:
        assert list(got.columns) == columns
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = rows_of(got), rows_of(expected)
    for x, y in zip(a, b, strict=True):
        assert x == y, (x, y)
