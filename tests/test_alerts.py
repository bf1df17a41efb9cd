"""Complaint alerts over a stream with late records and restarts."""

from __future__ import annotations

import datetime

from reviewhouse.streaming import StreamSource, complaint_alerts, complaint_clusters, stream_complaint_alerts
from reviewhouse.streaming.alerts import COMPLAINT_CLUSTERS_SQL
from tests.conftest import assert_same_rows, duck_query

SCHEMA = "review_id string, business_id string, stars long, text string, date string"


def test_third_review_raises_one_alert(spark, scratch):
    def arrive(name: str, rows: list[tuple[str, int, str]]) -> None:
        rows = [(r, "b", stars, "text", f"2024-{day} 12:00:00") for r, stars, day in rows]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/in/{name}")
        source = StreamSource(f"{scratch}/in/*/*.parquet", spark.createDataFrame([], SCHEMA).schema, "parquet")
        stream_complaint_alerts(spark, source, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()

    def alerts() -> list[tuple[int, int]]:
        return sorted((r.batch_id, r.complaints) for r in complaint_alerts(spark, f"{scratch}/out").collect())

    arrive("1", [("r1", 1, "03-01"), ("r2", 2, "03-05"), ("r2", 2, "03-05"), ("good", 5, "03-06")])
    assert alerts() == []
    arrive("2", [("r1", 1, "03-01"), ("r3", 1, "03-12")])  # a repeat, and one exactly a week later
    assert alerts() == []
    arrive("3", [("r4", 1, "03-09")])  # late: joins all
    assert alerts() == [(2, 4)]
    arrive("4", [("r5", 1, "03-13")])  # the cluster grows without another alert
    assert alerts() == [(2, 4)]
    found = [tuple(r) for r in complaint_clusters(spark, f"{scratch}/out").collect()]
    assert found == [("b", datetime.datetime(2024, 3, 1, 12), datetime.datetime(2024, 3, 13, 12), 5)]


def test_clusters_match_sql(spark, odd, scratch):
    reviews = spark.read.parquet(f"{odd}/reviews.parquet")
    for k, part in enumerate(reviews.randomSplit([1.0, 1.0], seed=1)):
        part.write.parquet(f"{scratch}/in/{k}")
        source = StreamSource(f"{scratch}/in/*/*.parquet", reviews.schema, "parquet")
        stream_complaint_alerts(spark, source, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert_same_rows(complaint_clusters(spark, f"{scratch}/out"), duck_query(odd, COMPLAINT_CLUSTERS_SQL))
