"""Forgetting members and compacting tables: right rows, also after a stop at each step."""

from __future__ import annotations

import os

import pytest

from reviewhouse.operators.widths import MAX_LENGTH_KEY
from reviewhouse.plans import loads, upkeep
from reviewhouse.settings import parquet_destination
from reviewhouse.sinks import rewrite
from reviewhouse.sinks.writers import write_table
from tests.conftest import assert_same_rows, duck_query


def stop_at(step: str, spark, table, path: str) -> None:
    """Leave the folders as a rewrite of ``path`` to the rows ``table`` does when it stops at a step."""
    copy = rewrite.copy_path(path)
    if step == "not started":
        return
    table.write.parquet(copy)
    if step == "copying":
        os.remove(f"{copy}/_SUCCESS")
        os.remove(next(f"{copy}/{f}" for f in sorted(os.listdir(copy)) if f.startswith("part-")))
    elif step == "overwriting":
        for name in os.listdir(path):
            if name.startswith(("part-", "_")):
                os.remove(f"{path}/{name}")
        spark.read.parquet(copy).limit(5).write.mode("append").parquet(path)
    elif step == "removing the copy":
        spark.read.parquet(copy).write.mode("overwrite").parquet(path)


STEPS = ["not started", "copying", "overwriting", "removing the copy"]


@pytest.mark.parametrize("step", STEPS)
def test_compaction_keeps_rows_after_any_stop(spark, odd, scratch, step):
    dest = parquet_destination(scratch)
    reviews = loads.loaded(spark, odd, "reviews")
    for part in reviews.randomSplit([1.0] * 6, seed=1):
        write_table(part, "reviews", dest, "append")
    path = dest.table_location("reviews")
    before = upkeep.data_files(spark, path)
    stop_at(step, spark, spark.read.parquet(path).coalesce(2), path)
    for _ in range(2):  # compacting a compacted table changes nothing
        compacted = upkeep.compact_review_table(spark, dest)
        assert_same_rows(compacted, duck_query(odd, loads.LOAD_REVIEWS_SQL))
        assert upkeep.data_files(spark, path) == 1 < before
        assert compacted.schema["review_text"].metadata[MAX_LENGTH_KEY] == 2048
        assert not os.path.exists(rewrite.copy_path(path))


@pytest.mark.parametrize("step", STEPS)
def test_forgetting_members_after_any_stop(spark, scratch, step, monkeypatch):
    raw = {
        "members": [("gone", "A", 4.0, 1, "2020", None), ("stays", "B", 3.0, 1, "2020", ""), (None, "C", None, None, None, None)],
        "tips": [("b", "gone", "t", "d", 1), ("b", "stays", "t", "d", 1), ("b", None, "t", "d", 1)],
        "venues": [("b", "x")],
        "checkins": [("b", 1, "Mon", 2)],
        # The second review is too long to be loaded, but its words are erased too.
        "reviews": [("r1", "gone", "b", 5, "good", "d"), ("r2", "gone", "b", 5, "x" * 3000, "d"), ("r3", "stays", "b", 5, "ok", "d")],
        "review_words": [("r1", "good"), ("r2", "x"), ("r3", "ok"), ("r3", "ok"), (None, "y")],
        "review_lines": [("r1", "1"), ("r3", "2")],
        "review_scores": [("1", "POSITIVE"), ("2", "POSITIVE")],
    }
    columns = {
        "members": "user_id string, name string, average_stars double, review_count long, member_since string, elite string",
        "tips": "business_id string, user_id string, text string, date string, likes long",
        "venues": "business_id string, categories string",
        "checkins": "business_id string, week long, day string, checkins long",
        "reviews": "review_id string, user_id string, business_id string, stars long, text string, date string",
        "review_words": "_c0 string, _c1 string",
        "review_lines": "_c0 string, _c1 string",
        "review_scores": "line string, sentiment string",
    }
    for name, rows in raw.items():
        spark.createDataFrame(rows, columns[name]).write.parquet(f"{scratch}/raw/{name}.parquet")
    dest = parquet_destination(f"{scratch}/warehouse")
    written = {m.table_name: m.rows_written for m in loads.load_all(spark, f"{scratch}/raw", dest)}
    path = dest.table_location("reviews")
    stop_at(step, spark, spark.read.parquet(path).where("user_id != 'gone'"), path)
    requests = spark.createDataFrame([("gone",), ("gone",), (None,), ("unknown",)], "user_id string")
    done = 1 if step in ("overwriting", "removing the copy") else 0  # rows that the stopped run has deleted
    expected = {"users": 1, "tips": 1, "businesses": 0, "checkins": 0, "reviews": 1 - done, "review_words": 2, "review_sentiment": 1}
    report = {r.table_name: (r.rows_deleted, r.rows_kept) for r in upkeep.forget_members(spark, f"{scratch}/raw", dest, requests).collect()}
    kept = {t: written[t] - n - (done if t == "reviews" else 0) for t, n in expected.items()}
    assert report == {t: (n, kept[t]) for t, n in expected.items()}
    again = upkeep.forget_members(spark, f"{scratch}/raw", dest, requests).collect()
    assert {r.table_name: (r.rows_deleted, r.rows_kept) for r in again} == {t: (0, n) for t, n in kept.items()}
    assert {r.user_id for r in spark.read.parquet(dest.table_location("users")).collect()} == {"stays", None}
    assert not os.path.exists(rewrite.copy_path(path))


def test_rows_are_counted_before_they_are_matched(spark):
    words = spark.range(1000).selectExpr("if(id % 10 = 9, null, concat('r', id % 10)) AS review_id", "'w' AS word")
    ids = spark.createDataFrame([("r1",), ("r2",), ("r7",), (None,), ("other",)], "review_id string")
    found = upkeep.rows_by_id(words, "review_id", ids)
    assert {tuple(r) for r in found.collect()} == {("r1", 100), ("r2", 100), ("r7", 100)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("Aggregate")  # the join is above the count


@pytest.mark.parametrize("few, join", [(0, "ShuffledHashJoin"), (9, "BroadcastHashJoin")])
def test_rows_are_matched_without_sorting(spark, monkeypatch, few, join):
    monkeypatch.setattr(upkeep, "FEW", few)
    ids = upkeep._held(spark.createDataFrame([("r1",), ("r2",)], "review_id string"), "ids")
    kept = spark.range(100).selectExpr("concat('r', id % 10) AS review_id").join(ids, "review_id", "left_anti")
    assert kept.count() == 80
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert join in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("few", [0, 9])
@pytest.mark.parametrize("gone", ["r0", "r"])
def test_a_rewrite_counts_the_rows_it_writes(spark, scratch, monkeypatch, few, gone):
    monkeypatch.setattr(upkeep, "FEW", few)
    path = f"{scratch}/table"
    spark.range(100).selectExpr("concat('r', id % 5) AS review_id", "id").write.parquet(path)
    ids = upkeep._held(spark.range(5).selectExpr("concat('r', id) AS review_id").where(f"startswith(review_id, '{gone}')"), "ids")
    left = 80 if gone == "r0" else 0
    for _ in range(2):  # the second time from a table that lacks the ids, or is empty
        assert rewrite.rewrite(spark.read.parquet(path).join(ids, "review_id", "left_anti"), path) == left
        assert spark.read.parquet(path).count() == left


def test_rewritten_tables_are_not_counted_apart(spark, scratch, monkeypatch):
    ids = "'gone' AS user_id", "'r1' AS review_id"
    dest = parquet_destination(scratch)
    for name in loads.LOAD_ORDER:
        spark.range(3).selectExpr("id", *ids).write.parquet(dest.table_location(name))
    spark.range(1).selectExpr(*ids).write.parquet(f"{scratch}/raw/reviews.parquet")
    counted, kind = [], type(spark.range(1))
    count = kind.count
    monkeypatch.setattr(kind, "count", lambda table: counted.append(table.columns) or count(table))
    report = upkeep.forget_members(spark, f"{scratch}/raw", dest, spark.range(1).selectExpr("'gone' AS user_id"))
    assert sum("id" in columns for columns in counted) == 2  # businesses and check-ins, which lose nothing
    assert {tuple(r)[1:] for r in report.collect()} == {(3, 0), (0, 3)}


def test_other_destinations_are_refused(spark):
    from reviewhouse.settings import Destination

    with pytest.raises(ValueError, match="Parquet"):
        upkeep.compact_review_table(spark, Destination(type="jdbc", url="jdbc:none"))
