"""Member versions over several exports, with repeats and stops."""

from __future__ import annotations

import datetime
import os

import pytest

from reviewhouse.plans.history import apply_export, read_history

JAN, FEB, MARCH = (datetime.date(2026, m, 1) for m in (1, 2, 3))
EXPORTS = {
    JAN: [("stays", "A", 1), ("changes", "B", None), ("leaves", "C", 3), ("pauses", None, 4)],
    FEB: [("stays", "A", 1), ("changes", "B", 2), ("joins", "D", 5)],
    MARCH: [("stays", "A", 1), ("changes", "B", None), ("joins", "D", 5), ("pauses", None, 4)],
}
EXPECTED = {
    ("stays", "A", 1, JAN, None),
    ("changes", "B", None, JAN, FEB), ("changes", "B", 2, FEB, MARCH), ("changes", "B", None, MARCH, None),
    ("leaves", "C", 3, JAN, FEB),
    ("pauses", None, 4, JAN, FEB), ("pauses", None, 4, MARCH, None),
    ("joins", "D", 5, FEB, None),
}


def test_versions_survive_repeats_and_stops(spark, scratch):
    path = f"{scratch}/members"
    assert read_history(spark, path).count() == 0

    def apply(date):
        apply_export(spark.createDataFrame(EXPORTS[date], "user_id string, user_name string, review_count long"), path, date)

    for date in (JAN, FEB, FEB, MARCH):
        apply(date)
    assert sorted(map(tuple, read_history(spark, path).collect()), key=str) == sorted(EXPECTED, key=str)
    os.remove(f"{path}/current/export={MARCH}/_SUCCESS")  # as if the last run had stopped while writing
    before = {tuple(r) for r in read_history(spark, path).collect()}
    assert {r for r in before if r[4] is None} == {(*r, JAN if r[0] == "stays" else FEB, None) for r in EXPORTS[FEB]}
    apply(MARCH)
    assert {tuple(r) for r in read_history(spark, path).collect()} == EXPECTED
    with pytest.raises(ValueError, match="2026-03-01"):
        apply(FEB)
