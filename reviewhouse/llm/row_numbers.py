"""Tell rows apart that share an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.stored import stored


def numbered(df: DataFrame, doc_id: str, number: str) -> DataFrame:
    """Add a number that differs among the rows of one id; it is 0 where the id is unique.

    Rows that share an id are stored with their numbers, so every later read sees the same ones.
    """
    shared = stored(df.groupBy(doc_id).agg(F.count("*").alias("rows")).filter("rows > 1").select(doc_id), "shared_ids")
    none = F.lit(0).cast("long").alias(number)
    if shared.isEmpty():
        return df.select("*", none)
    single = df.join(shared, doc_id, "left_anti").select(*df.columns, none)
    several = df.join(shared, doc_id, "left_semi").select(*df.columns, (F.monotonically_increasing_id() + 1).alias(number))
    return single.union(stored(several, "shared_id_rows"))
