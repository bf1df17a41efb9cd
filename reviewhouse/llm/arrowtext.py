"""Helpers for Arrow batches of text: byte views, bounded slices and added columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Text bytes worked on at once inside a task; numpy temporaries are a few dozen times this.
SLICE_BYTES = 2 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and its row offsets; null counts as empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], raw[offsets[0] : offsets[-1]]


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` text bytes, or one longer row."""
    ends = text_bytes(batch.column(column))[0]
    row, rows = 0, batch.num_rows
    while row < rows:
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield batch.slice(row, to - row)
        row = to


def binary_rows(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def add_columns(
    df: DataFrame,
    source: str,
    fields: list[StructField],
    compute: Callable[[pa.Array], list[pa.Array]],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed from ``source`` in Arrow batches; columns of those names are replaced.

    ``compute`` gets a string, binary or list column of any length and returns one array per field.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    places = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in new]
    schema = StructType([*kept, *fields])
    names = [f.name for f in schema.fields]
    at = [f.name.lower() for f in df.schema.fields].index(source.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.types.is_string(batch.column(at).type) or pa.types.is_large_string(batch.column(at).type)
            for part in slices(batch, at, limit) if texts else [batch]:
                added = compute(part.column(at))
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in places), *added], names=names)

    return df.mapInArrow(run, schema)
