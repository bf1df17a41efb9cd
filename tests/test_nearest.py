"""Nearest places equal a comparison of all pairs, also across the date line and at the poles."""

from __future__ import annotations

import math
import random

from reviewhouse.operators.nearest import nearest_in_groups


def kilometres(a, b):
    (p, q), (r, s) = [[math.radians(v) for v in x] for x in (a, b)]
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return round(2 * 6371 * math.asin(math.sqrt(min(half, 1.0))), 3)


def test_equals_all_pairs(spark):
    draw = random.Random(7)
    at = {f"t{i:03}": (40 + draw.random() / 9, -75 + draw.random() / 9) for i in range(60)}  # one town
    at |= {f"w{i:03}": (draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(40)}
    at |= {"east": (10.0, 179.99), "west": (10.0, -179.99), "pole": (90.0, 0.0), "near pole": (89.9, 170.0), "twin": (90.0, 0.0)}
    groups = {p: {draw.choice("abc"), draw.choice("abcd")} for p in at} | {"east": {"z"}, "west": {"z"}}
    places = spark.createDataFrame([(p, *xy) for p, xy in at.items()], "id string, latitude double, longitude double")
    shared = spark.createDataFrame([(p, g) for p in at for g in groups[p]], "id string, `group` string")
    found = {(r.id, r["rank"]): (r.km, r.other) for r in nearest_in_groups(places, shared, 3).collect()}
    expected = {}
    for p in at:
        others = sorted((kilometres(at[p], at[o]), o) for o in at if o != p and groups[o] & groups[p])
        expected |= {(p, n): other for n, other in enumerate(others[:3], 1)}
    assert found == expected


def test_without_places(spark):
    places = spark.createDataFrame([], "id string, latitude double, longitude double")
    assert nearest_in_groups(places, spark.createDataFrame([], "id string, `group` string"), 3).count() == 0
