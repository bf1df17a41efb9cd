"""Readers for the raw exports: JSON lines, CSV with or without header, Parquet."""

from reviewhouse.sources.readers import Source, read_csv, read_json, read_source
from reviewhouse.sources.schemas import load_schema, read_job_description, schema_from_text
from reviewhouse.sources.tables import RAW_TABLES, TableSet

__all__ = [
    "RAW_TABLES",
    "Source",
    "TableSet",
    "load_schema",
    "read_csv",
    "read_job_description",
    "read_json",
    "read_source",
    "schema_from_text",
]
