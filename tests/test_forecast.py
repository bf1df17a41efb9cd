"""Forecasts beat last year's counts, use no later months and cover every earlier business."""

from __future__ import annotations

import math
import random

from reviewhouse.plans.forecast import forecast_checkins, forecast_quality


def visits(months: range, mean: float, draw: random.Random) -> list[str]:
    """Made-up check-in times: twice as many in summer as in winter."""
    times = []
    for n in months:
        season = 1 + math.cos((n % 12 - 6) / 6 * math.pi) / 3
        times += [f"{n // 12:04}-{n % 12 + 1:02}-{draw.randint(1, 28):02} 12:00:00" for _ in range(round(draw.gauss(mean * season, 1)))]
    return times


def test_past_year_and_coming_year(spark, scratch):
    draw, end = random.Random(3), 2024 * 12 + 5  # June 2024 isn't over
    rows = [(f"b{i}", ", ".join(visits(range(end - 60, end + 1), 4 + i, draw))) for i in range(20)]
    rows += [("new", ", ".join(visits(range(end - 5, end + 1), 9, draw))), ("odd", "soon, 2024-02-31 10:00:00"), ("b1", None), (None, "2020-01-01 00:00:00")]
    spark.createDataFrame(rows, "business_id string, date string").write.parquet(f"{scratch}/a/checkin_log.parquet")
    found = {(r.business_id, r.month): r.forecast for r in forecast_checkins(spark, f"{scratch}/a").collect()}
    months = {f"{n // 12:04}-{n % 12 + 1:02}" for n in range(end - 12, end + 12)}
    assert found.keys() == {(f"b{i}", m) for i in range(20) for m in months}
    assert found["b9", "2024-07"] > 1.5 * found["b9", "2025-01"] > 0
    quality = forecast_quality(spark, f"{scratch}/a").first()
    assert quality.forecast_error < 0.9 * quality.repeat_error
    # Other counts in the last year leave its forecasts as they are.
    changed = [(b, ", ".join(t for t in (d or "").split(", ") if t < "2023-06" or t >= "2024-06")) for b, d in rows]
    spark.createDataFrame(changed, "business_id string, date string").write.parquet(f"{scratch}/b/checkin_log.parquet")
    again = {(r.business_id, r.month): r.forecast for r in forecast_checkins(spark, f"{scratch}/b").collect()}
    past = [k for k in found if k[1] < "2024-06"]
    assert all(math.isclose(found[k], again[k]) for k in past)


def test_without_checkins(spark, scratch):
    spark.createDataFrame([("b", "never")], "business_id string, date string").write.parquet(f"{scratch}/checkin_log.parquet")
    assert forecast_checkins(spark, scratch).count() == 0
