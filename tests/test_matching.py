"""Misspelt listings find their business, and only theirs."""

from __future__ import annotations

import random

from reviewhouse.plans.matching import _keys, match_listings


def slip(text: str, draw: random.Random) -> str:
    i = draw.randrange(len(text) - 1)
    return draw.choice([text[:i] + text[i + 1 :], text[:i] + text[i + 1] + text[i] + text[i + 2 :], text[:i] + "x" + text[i:]])


def test_misspelt_listings(spark):
    draw = random.Random(5)

    def word() -> str:
        return "".join(draw.choice(["ka", "lo", "mi", "ter", "su", "ven", "ro"]) for _ in range(3)).title()

    # Made-up businesses; each name has branches at several addresses.
    known = [(f"b{i:03}", f"{n} {draw.choice(['Grill', 'Salon'])}", f"{draw.randint(100, 9999)} {word()} St", c)
             for i, (n, c) in enumerate((n, c) for n in [word() for _ in range(60)] for c in ("Quenby", "Port Amaro", "Niveau"))]
    register = [(b, slip(n, draw).upper(), slip(a, draw), c.lower()) for b, n, a, c in known]
    open_ones = [k for k in known if int(k[0][1:]) % 5]
    odd = [("none", None, None, None), ("empty", "", "", "")]
    schema = "{} string, name string, address string, city string"
    listings = spark.createDataFrame(register + odd[:1] + register[:3], schema.format("listing_id"))
    businesses = spark.createDataFrame(open_ones + open_ones[:9] + [(None, "A", "B", "C")], schema.format("business_id"))
    found = match_listings(listings, businesses).collect()
    assert sorted(r.listing_id for r in found) == sorted([k[0] for k in known] + ["none"])
    given = [r for r in found if r.business_id]
    assert len({r.business_id for r in given}) == len(given)
    right = sum(r.listing_id == r.business_id for r in given)
    assert right >= 0.95 * len(given) and right >= 0.9 * len(open_ones)


def test_unlike_businesses_of_one_kind_and_city_seldom_meet(spark):
    draw = random.Random(3)

    def word(n: int) -> str:
        return "".join(draw.choice("abcdefghijklmnoprstuvwz") for _ in range(n))

    texts = [f"{word(6)} bistro / {draw.randint(1000, 9999)} {word(6)} ave / port amaro" for _ in range(400)]
    keys = _keys(spark.createDataFrame([(t,) for t in texts], "text string"))
    met = keys.join(keys.withColumnRenamed("text", "other"), "key").where("text < other").select("text", "other").distinct()
    assert met.count() < 0.5 * len(texts) * (len(texts) - 1) / 2
