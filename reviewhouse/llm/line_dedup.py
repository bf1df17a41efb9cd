"""Remove lines that many documents share, by sorted hashes and one small bitmap per document.

Each line that is not blank becomes a row of its key's 128-bit hash, its document and its
position.  The rows are written once and range-partitioned by hash, in order of document and
position within a key, so that one pass over each key sees its first occurrence and counts its
documents.  The result is, for each document that loses lines, a bitmap of its lines in
run-length form; text is neither sorted nor compared.

A key may hold a third of all lines.  Keys with more than one line in ``SHARE`` are told apart
first, by a sketch that tracks at most ``TRACKED`` of them.  Their documents are counted by
partial sums, which no single task has to hold.  Both ways count exactly.

A key is the line without white space at its ends and with A-Z in lower case; blank lines are
always kept.  Rows with the same id and text are one document and get the same bitmap.  Null
and empty texts are one blank line.  Everything is DataFrame operations.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm.stored import stored

#: A key with more than one in so many lines is counted by partial sums.
SHARE = 2000
#: Keys that the sketch of frequent keys tracks, and so the most that are ever broadcast.
TRACKED = 20_000
_BLANK = " \t\n\x0b\x0c\r"
_KEY = ["key", "key2"]
_DOC = ["doc", "same"]


def _lowered(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` does the same, and faster, where all is ASCII."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _line_rows(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    lines = F.split(_lowered(F.col(text)), "\n", -1)
    rows = df.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("same"), F.posexplode(lines).alias("line", "raw"))
    rows = rows.select(*_DOC, "line", F.trim("raw", F.lit(_BLANK)).alias("raw")).filter("raw != ''")
    return rows.select(F.xxhash64("raw").alias("key"), F.xxhash64(F.lit(1), "raw").alias("key2"), *_DOC, "line")


def _frequent(rows: DataFrame) -> DataFrame:
    """Keys that may hold more than one in ``SHARE`` lines."""
    total = rows.count()
    top = rows.agg(F.expr(f"approx_top_k(key, {SHARE}, {TRACKED})").alias("top")).select(F.explode("top").alias("t"))
    return top.filter(F.col("t.count") * SHARE > total).select(F.col("t.item").alias("key"))


def shared_lines(
    df: DataFrame, min_documents: int = 10, spare_first: bool = False, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Bitmaps of the lines that at least ``min_documents`` documents have in common.

    Returns ``doc``, ``same`` (a hash of the text) and ``dropped``, the runs of lines to drop as
    (first, last), in order.  Documents that keep all lines are left out.  With ``spare_first``
    the first occurrence of each line, by document id and position, is kept.
    """
    rows = stored(_line_rows(df, doc_id, text), "line_keys")
    frequent = F.broadcast(stored(_frequent(rows), "frequent_keys"))

    sorted_rows = rows.join(frequent, "key", "left_anti").repartitionByRange(*_KEY)
    sorted_rows = sorted_rows.sortWithinPartitions(*_KEY, *_DOC, "line")
    key = Window.partitionBy(*_KEY)
    seen = sorted_rows.select(
        *_KEY, *_DOC, "line",
        F.dense_rank().over(key.orderBy(*_DOC)).alias("nth"),
        F.rank().over(key.orderBy(*_DOC, "line")).alias("copy"),
    )
    light = seen.withColumn("documents", F.max("nth").over(key))
    light = light.filter((F.col("documents") >= min_documents) & ((F.col("copy") > 1) | F.lit(not spare_first)))

    heavy = rows.join(frequent, "key")
    per_document = heavy.groupBy(*_KEY, *_DOC).agg(F.min("line").alias("line"))
    tally = per_document.groupBy(*_KEY).agg(F.count("*").alias("documents"), F.min(F.struct(*_DOC, "line")).alias("first"))
    heavy = heavy.join(F.broadcast(tally.filter(F.col("documents") >= min_documents)), _KEY)
    heavy = heavy.filter((F.struct(*_DOC, "line") != F.col("first")) | F.lit(not spare_first))

    dropped = light.select(*_DOC, "line").union(heavy.select(*_DOC, "line"))
    stretch = F.col("line") - F.dense_rank().over(Window.partitionBy(*_DOC).orderBy("line"))
    runs = dropped.withColumn("stretch", stretch).groupBy(*_DOC, "stretch")
    runs = runs.agg(F.min("line").alias("first"), F.max("line").alias("last"))
    return runs.groupBy(*_DOC).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("dropped"))


def drop_lines(df: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept`` (the text without the dropped lines) to the documents.

    Columns that already have one of these names are replaced.
    """
    new = ("n_lines", "n_dropped", "kept")
    own = df.select(F.struct(*(c for c in df.columns if c.lower() not in new)).alias("row"), F.col(doc_id).alias("id"),
                    F.coalesce(text, F.lit("")).alias("text"), F.xxhash64(text).alias("hash"))
    found = own.join(bitmaps, F.col("id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("same")), "left")
    lines = F.split("text", "\n", -1)
    runs = F.col("dropped")

    def stays(i: Column) -> Column:
        """The lines between one dropped run and the next."""
        after = F.when(i == 0, F.lit(0)).otherwise(F.get(runs, i - 1)["last"] + 1)
        before = F.when(i == F.size(runs), F.size("lines")).otherwise(F.get(runs, i)["first"])
        return F.slice("lines", after + 1, before - after)

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), stays)), "\n")
    gone = F.aggregate(runs, F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.withColumn("lines", lines).select(
        "row.*",
        F.size("lines").cast("long").alias("n_lines"),
        F.when(runs.isNull(), 0).otherwise(gone).cast("long").alias("n_dropped"),
        F.when(runs.isNull(), F.col("text")).otherwise(kept).alias("kept"),
    )
