"""Append-only streaming loads and the stream-static sentiment join."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reviewhouse.plans.loads import SPECS, shape, shape_review_sentiment


@dataclass(frozen=True)
class StreamSource:
    """A folder or glob that files of one raw input arrive in.

    File streams need the schema up front; ``max_files_per_trigger`` bounds the size of
    each micro-batch.  Files count however old they are when they arrive, unless ``options``
    sets another ``maxFileAge``.
    """

    path: str
    schema: StructType
    format: str = "json"
    header: bool = False
    max_files_per_trigger: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        # By default Spark skips files that are a week older than the newest one seen.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d").options(**self.options)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        if self.format == "csv":
            reader = reader.option("header", self.header)
        return reader.format(self.format).load(self.path)


def _start(
    df: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool, interval: str = "30 seconds"
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_load(
    spark: SparkSession,
    table: str,
    source: StreamSource,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Run the load of ``table`` (reviews, tips, review_words, ...) over arriving records.

    Each record gets the load's rules (length rule, renames, columns, width tags) and is
    appended to ``output_dir`` exactly once across stops and restarts.  With
    ``available_now`` the query processes what has arrived and stops; otherwise it runs
    until stopped, starting a micro-batch every ``interval``.
    """
    shaped = shape(source.read(spark), SPECS[table])
    return _start(shaped, output_dir, checkpoint_dir, available_now, interval)


def stream_review_sentiment(
    spark: SparkSession,
    index: StreamSource,
    scores: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Join arriving line-index records to the fixed score table and append the matches.

    The score table is the static side: it is read once per micro-batch, and Catalyst
    broadcasts it only when its size is under the broadcast threshold.
    """
    joined = shape_review_sentiment(index.read(spark), scores)
    return _start(joined, output_dir, checkpoint_dir, available_now)
