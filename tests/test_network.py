"""Members who review together are grouped, whatever the order and number of rows."""

from __future__ import annotations

from reviewhouse.plans.network import coordinated_reviewers

COLUMNS = "review_id string, user_id string, business_id string, stars long, text string, date string"


def test_groups_need_two_shared_businesses_within_a_day(spark, scratch):
    visits = [  # made up for the test
        ("a", "x", "2024-01-01 10:00:00"), ("b", "x", "2024-01-02 10:00:00"),  # exactly 24 hours
        ("a", "y", "2024-02-01 10:00:00"), ("b", "y", "2024-01-31 23:00:00"),
        ("b", "z", "2024-03-01 00:00:00"), ("c", "z", "2024-03-01 00:00:00"), ("c", "x", "2024-01-02 09:00:00"),
        ("d", "x", "2024-01-01 10:00:00"), ("d", "y", "2024-02-02 10:00:01"),  # one second too late for a
        ("e", "x", "2024-01-01 10:00:00"), ("e", "x", "2024-01-01 11:00:00"),  # one business only
        ("f", "y", "2024-02-30 10:00:00"), (None, "y", "2024-02-01 10:00:00"), ("g", None, "2024-02-01 10:00:00"),
    ]
    rows = [(str(i), u, b, 5, "text", t) for i, (u, b, t) in enumerate(visits * 2)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/reviews.parquet")
    found = {tuple(r) for r in coordinated_reviewers(spark, scratch).collect()}
    assert found == {("a", "a", 1), ("a", "b", 2), ("a", "c", 1)}
