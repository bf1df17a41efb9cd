"""Writing a table to its destination with a save mode.

Save modes: ``overwrite`` replaces the table whole, ``append`` adds rows,
``ignore`` skips the write silently when the table exists, and ``errorifexists``
fails, writing nothing, when it exists.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from reviewhouse.operators.widths import MAX_LENGTH_KEY
from reviewhouse.session import path_exists
from reviewhouse.settings import (
    JDBC,
    PARQUET,
    REDSHIFT,
    REDSHIFT_FORMAT,
    SNOWFLAKE,
    SNOWFLAKE_FORMAT,
    Destination,
)

SAVE_MODES = ("overwrite", "append", "ignore", "errorifexists")


class TableExistsError(RuntimeError):
    """The destination table exists and the save mode forbids touching it."""


def _check_mode(mode: str) -> str:
    mode = "errorifexists" if mode == "error" else mode
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    return mode


def jdbc_column_types(df: DataFrame) -> str | None:
    """Turn width tags into a ``createTableColumnTypes`` value, e.g. ``tip_text VARCHAR(1024)``.

    Spark's JDBC writer ignores column metadata; this option makes the database declare
    tagged text columns with their width.  Untagged columns keep the default type.
    """
    def name(n: str) -> str:
        return n if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", n) else "`" + n.replace("`", "``") + "`"

    sized = [
        f"{name(f.name)} VARCHAR({int(f.metadata[MAX_LENGTH_KEY])})"
        for f in df.schema.fields
        if isinstance(f.dataType, StringType) and MAX_LENGTH_KEY in f.metadata
    ]
    return ", ".join(sized) or None


def write_table(df: DataFrame, table: str, dest: Destination, mode: str = "overwrite") -> str:
    """Write ``df`` as ``table`` at ``dest``; returns the table's location."""
    mode = _check_mode(mode)
    dest.validate()
    location = dest.table_location(table)
    spark = df.sparkSession
    if dest.type == PARQUET:
        if mode == "errorifexists" and path_exists(spark, location):
            raise TableExistsError(f"destination table {table!r} already exists")
        df.write.mode(mode).parquet(location)
    elif dest.type == JDBC:
        props = {}
        if dest.user:
            props["user"] = dest.user
        if dest.password:
            props["password"] = dest.password.value
        column_types = jdbc_column_types(df)
        if column_types:
            props["createTableColumnTypes"] = column_types
        df.write.jdbc(dest.url, location, mode=mode, properties=props)
    else:
        fmt = REDSHIFT_FORMAT if dest.type == REDSHIFT else SNOWFLAKE_FORMAT
        assert dest.type in (REDSHIFT, SNOWFLAKE)
        df.write.format(fmt).options(**dest.connector_options(table)).mode(mode).save()
    return location


def read_table(spark: SparkSession, table: str, dest: Destination) -> DataFrame:
    """Read a destination table back."""
    dest.validate()
    location = dest.table_location(table)
    if dest.type == PARQUET:
        return spark.read.parquet(location)
    if dest.type == JDBC:
        props = {"user": dest.user} if dest.user else {}
        if dest.password:
            props["password"] = dest.password.value
        return spark.read.jdbc(dest.url, location, properties=props)
    fmt = REDSHIFT_FORMAT if dest.type == REDSHIFT else SNOWFLAKE_FORMAT
    return spark.read.format(fmt).options(**dest.connector_options(table)).load()
