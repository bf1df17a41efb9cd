"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from reviewhouse.session import new_run_dir, remove_own_dir

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str, *by: str) -> DataFrame:
    """Write a table to the shared folder and read it back: computed once, and safe when executors go.

    Rows that differ in the columns ``by`` are stored apart, so that a filter on these reads its own rows only.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.partitionBy(*by).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote in this run and that no later result reads."""
    for table in tables:
        remove_own_dir(table.sparkSession, _FOLDERS.pop(table))
