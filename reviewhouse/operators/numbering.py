"""Dense consecutive numbering of a DataFrame's rows without a global sort.

``monotonically_increasing_id`` puts the partition index in the upper bits and the
row's position within its partition in the lower 33 bits.  After the rows are
checkpointed (so partitions are fixed), one small aggregation gives each partition's
row count; prefix sums of those counts (one row per partition, so bounded by the
partition count) give every partition its first number.  No row moves between tasks.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_POSITION_BITS = 33


def number_rows(df: DataFrame, column: str = "n") -> DataFrame:
    """Add ``column`` holding 1..count, each number once (which row gets which is open)."""
    stable = df.checkpoint(eager=True)
    counts = (
        stable.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("rows")).collect()
    )
    ordered = sorted((r["pid"], r["rows"]) for r in counts)
    starts = [0, *accumulate(rows for _, rows in ordered)][:-1]
    spark = df.sparkSession
    offsets = spark.createDataFrame(
        [(pid, start) for (pid, _), start in zip(ordered, starts, strict=True)], "pid int, start bigint"
    )
    mid = F.monotonically_increasing_id()
    local = mid - F.shiftleft(F.shiftright(mid, _POSITION_BITS), _POSITION_BITS)
    with_pos = stable.withColumn("__pid", F.spark_partition_id()).withColumn("__local", local)
    numbered = with_pos.join(F.broadcast(offsets), with_pos["__pid"] == offsets["pid"])
    return numbered.withColumn(column, F.col("start") + F.col("__local") + 1).drop(
        "__pid", "__local", "pid", "start"
    )
