"""Pack tokenized documents into fixed-length training sequences without padding.

All documents form one long stream of tokens that is cut every ``width`` tokens, so only
the last sequence can be short.  The first pass tokenizes each document once and writes
the ids, packed as integers, to the shared folder, with each document's offset inside its
partition.  Prefix sums over the partitions' totals (one number per partition) turn these
into offsets in the stream.  The second pass reads the ids, cuts them at the window
boundaries and returns one record per piece.  No document is shuffled, and a document of
any length may span many sequences.

A null or empty text still contributes its end token.  An empty table gives no pieces.
Other columns of the input are not carried; the output has the columns named below.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from reviewhouse.llm import bpe
from reviewhouse.llm.arrowtext import slices
from reviewhouse.session import new_run_dir


class FastCoder:
    """Compiled encoder of a vocabulary whose ids follow its merge order."""

    def __init__(self, spec: str):
        self.slow = bpe.coder(spec)
        special = set(self.slow.special.values())
        ranks = {data: i for i, data in self.slow.bytes_of.items() if i not in special}
        ordered = self.slow.made == sorted(self.slow.made)
        self.fast = (
            tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens=self.slow.special)
            if ordered
            else None
        )
        self.type = np.dtype("<u2" if max(self.slow.bytes_of) < 1 << 16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all").astype(self.type)
            except ValueError:  # the compiled pattern gives up on very long runs of white space
                pass
        return np.frombuffer(self.slow.encode(text), np.int32).astype(self.type)


@functools.lru_cache(maxsize=2)
def fast_coder(spec: str) -> FastCoder:
    return FastCoder(spec)


def tokenize(df: DataFrame, spec: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write each document's ids with its partition and its offset there; return the written table."""
    source = df.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    schema = StructType(
        [
            StructField("doc", source.schema["doc"].dataType),
            StructField("part", IntegerType()),
            StructField("before", LongType()),
            StructField("tokens", LongType()),
            StructField("ids", BinaryType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, before = fast_coder(spec), TaskContext.get().partitionId(), 0
        end = np.array([end_id], coder.type).tobytes()
        for batch in batches:
            for rows in slices(batch, 1):
                ids = [(coder.encode(t).tobytes() if t else b"") + end for t in rows.column(1).to_pylist()]
                tokens = np.array([len(x) // coder.type.itemsize for x in ids], np.int64)
                ends = before + np.cumsum(tokens)
                before = int(ends[-1])
                parts = pa.array(np.full(len(ids), part, np.int32))
                arrays = [rows.column(0), parts, pa.array(ends - tokens), pa.array(tokens), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    path = new_run_dir(df.sparkSession, "tokens")
    source.mapInArrow(run, schema).write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def pack(
    df: DataFrame, spec: str, end_id: int = 1, width: int = 2048, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of documents with their place in the sequences.

    Columns: the document's id, ``start`` (its ids before the piece), ``length``, ``ids``
    (packed little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    written = tokenize(df, spec, end_id, doc_id, text)
    totals = sorted((r.part, r.total) for r in written.groupBy("part").agg(F.sum("tokens").alias("total")).collect())
    parts = np.array([p for p, _ in totals], np.int64)
    bases = np.cumsum([0, *(t for _, t in totals)], dtype=np.int64)
    schema = StructType(
        [
            StructField(doc_id, written.schema["doc"].dataType),
            *(StructField(name, LongType()) for name in ("start", "length")),
            StructField("ids", BinaryType()),
            *(StructField(name, LongType()) for name in ("doc_tokens", "sequence_id", "offset")),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = fast_coder(spec).type
        for batch in batches:
            if not batch.num_rows:
                continue
            part, before, tokens = (batch.column(i).to_numpy() for i in (1, 2, 3))
            begin = bases[np.searchsorted(parts, part)] + before
            first, last = begin // width, (begin + tokens - 1) // width
            doc = np.repeat(np.arange(len(begin)), last - first + 1)
            places = np.cumsum(last - first + 1)
            sequence = np.arange(len(doc)) - (places - (last - first + 1))[doc] + first[doc]
            start = np.maximum(begin[doc], sequence * width)
            length = np.minimum((begin + tokens)[doc], (sequence + 1) * width) - start
            ids = np.frombuffer(b"".join(batch.column(4).to_pylist()), stored).astype("<u4")
            ends = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            numbers = [start - begin[doc], length, tokens[doc], sequence, start - sequence * width]
            a, b, c, d, e = map(pa.array, numbers)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), a, b, packed, c, d, e], names=schema.names)

    return written.mapInArrow(run, schema)
