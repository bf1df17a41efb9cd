"""Writers for loaded tables: Parquet folders, JDBC, warehouse connectors, CSV staging."""

from reviewhouse.sinks.staging import read_staged_csv, stage_csv_gzip
from reviewhouse.sinks.writers import (
    SAVE_MODES,
    TableExistsError,
    jdbc_column_types,
    read_table,
    write_table,
)

__all__ = [
    "SAVE_MODES",
    "TableExistsError",
    "jdbc_column_types",
    "read_staged_csv",
    "read_table",
    "stage_csv_gzip",
    "write_table",
]
