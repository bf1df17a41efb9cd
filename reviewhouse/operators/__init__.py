"""DataFrame -> DataFrame operators used by the loads, audits and reports."""

from reviewhouse.operators.columns import drop_columns, rename_columns, select_columns
from reviewhouse.operators.filters import max_length_filter, split_by_length
from reviewhouse.operators.joins import inner_join_using
from reviewhouse.operators.transforms import schema_transform, sql_transform
from reviewhouse.operators.widths import MAX_LENGTH_KEY, column_width, tag_width

__all__ = [
    "MAX_LENGTH_KEY",
    "column_width",
    "drop_columns",
    "inner_join_using",
    "max_length_filter",
    "rename_columns",
    "schema_transform",
    "select_columns",
    "split_by_length",
    "sql_transform",
    "tag_width",
]
