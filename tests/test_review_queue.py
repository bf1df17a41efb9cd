"""Reviews without sentiment get unused line numbers, and the line index keeps its lines."""

from __future__ import annotations

from reviewhouse.plans import prep


def test_new_lines_follow_all_used_numbers(spark, scratch):
    tables = {
        "reviews": ("review_id string, date string, text string",
                    [("scored", "1", "a"), ("unscored", "1", "b"), ("new", "1", "old"), ("new", "2", "edited"), ("empty", "1", None), (None, "1", "c")]),
        "review_lines": ("_c0 string, _c1 string", [("scored", "3"), ("unscored", " 040 "), ("x", None), ("y", "99x"), ("z", "1" * 19)]),
        "review_scores": ("line string, sentiment string", [("3", "POSITIVE"), (" 040 ", None), ("41", "MIXED"), ("-77", None)]),
    }
    for name, (columns, rows) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/raw/{name}.parquet")
    folder = f"{scratch}/queue"
    for first in (42, 44):  # without new scores, the same reviews wait again
        found = {r.review_id: r.line for r in prep.queue_unscored_reviews(spark, f"{scratch}/raw", folder).collect()}
        assert found.keys() == {"unscored", "new"} and sorted(found.values()) == [str(first), str(first + 1)]
        texts = dict(prep.scorer_text(spark, folder).collect())
        assert texts == {found["unscored"]: "b", found["new"]: "edited"}
        index = spark.read.csv(f"{folder}/index", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).collect()
        assert {tuple(r) for r in index} >= {*tables["review_lines"][1], *found.items()}
    assert len(index) == 9
