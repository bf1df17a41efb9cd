"""Schemas kept in files, and the job description record that points at them.

A stored schema is either Spark's JSON form of a ``StructType`` (what
``StructType.json()`` writes) or a DDL string such as ``user_id STRING, since DATE``.
Reading it touches only the small schema file, never the data.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def schema_from_text(text: str) -> StructType:
    """Parse a stored schema description, JSON or DDL."""
    stripped = text.strip()
    if stripped.startswith("{"):
        return StructType.fromJson(json.loads(stripped))
    parsed = StructType.fromDDL(stripped)
    if not isinstance(parsed, StructType):
        raise ValueError("a stored schema must describe a struct of named fields")
    return parsed


def _read_small_text(spark: SparkSession, path: str) -> str:
    rows = spark.read.text(path, wholetext=True).collect()
    if not rows:
        raise FileNotFoundError(f"no schema description found at {path}")
    return "\n".join(r[0] for r in rows)


def load_schema(spark: SparkSession, path: str) -> StructType:
    """Read a stored schema description from any file system Spark can reach."""
    return schema_from_text(_read_small_text(spark, path))


def read_job_description(spark: SparkSession, path: str) -> tuple[StructType, StructType]:
    """Read a one-record JSON job description and the two schemas it names.

    The record carries ``input_schema`` and ``output_schema``, each a path to a stored
    schema description.  Returns ``(input_schema, output_schema)``.
    """
    record = json.loads(_read_small_text(spark, path).strip().splitlines()[0])
    missing = [k for k in ("input_schema", "output_schema") if not record.get(k)]
    if missing:
        raise ValueError(f"job description at {path} lacks {', '.join(missing)}")
    return load_schema(spark, record["input_schema"]), load_schema(spark, record["output_schema"])
