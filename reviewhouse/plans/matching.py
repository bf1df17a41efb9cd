"""Match an outside register of businesses to the loaded ones by misspelt names and addresses.

Name, address and city become one text, compared by its runs of three characters, so a slip anywhere
changes only a few of them.  Of each text the smallest hashes of its runs under ``HASHES`` hash functions are
kept (MinHash).  Candidates share one of ``BANDS`` keys, each made of ``ROWS`` of these.  So many are needed
because businesses of one kind, street and city share half their runs: with few rows per key, most
businesses would meet most others.  Candidates are compared by edit distance where they meet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from reviewhouse.operators.topk import top_k_per_group
from reviewhouse.sinks.intermediate import stored

HASHES = 64
BANDS = 150
ROWS = 7
#: Largest edit distance of a match, as a share of the longer text.
MOST_EDITS = 0.25


def _text() -> Column:
    parts = [F.trim(F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}\p{N}]+", " ")) for c in ("name", "address", "city")]
    return F.concat_ws(" / ", *parts)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@F.pandas_udf(ArrayType(LongType()))
def _band_keys(texts: pd.Series) -> pd.Series:
    padded = [t.ljust(3, "\0") for t in texts]  # every text has a run
    points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum([len(t) for t in padded])
    inside = np.ones(len(points), bool)
    inside[ends - 1] = inside[ends - 2] = False  # no run starts at a text's last two characters
    runs = (points[:-2] | points[1:-1] << np.uint64(21) | points[2:] << np.uint64(42))[inside[:-2]]
    starts = np.concatenate([[0], ends[:-1]]) - 2 * np.arange(len(ends))
    draw = np.random.default_rng(7)
    seeds = draw.integers(1, 1 << 63, HASHES, np.uint64)
    least = [np.minimum.reduceat(_mixed(_mixed(runs ^ seed) + seed), starts) for seed in seeds]
    keys = np.empty((len(texts), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(texts), band, np.uint64)
        for i in np.sort(draw.choice(HASHES, ROWS, replace=False)):
            key = _mixed(key + least[i])
        keys[:, band] = key
    return pd.Series(list(keys.view(np.int64)))


def _keys(texts: DataFrame) -> DataFrame:
    """One row per distinct text and key, dealt out by key.

    Few bytes make much work here, so the number of partitions is fixed: by size alone, one task would do all.
    """
    places = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = texts.select("text").repartition(places, "text").distinct()
    return distinct.select("text", F.explode(_band_keys("text")).alias("key")).repartition(places, "key")


def match_listings(listings: DataFrame, businesses: DataFrame) -> DataFrame:
    """The ``business_id`` of every ``listing_id``, NULL where no business matches.

    Both sides have ``name``, ``address`` and ``city``; NULL counts as empty.  A listing and a business match
    when each is the other's closest, so no business is given twice.  Ties go to the smaller id.
    """
    known = businesses.where(F.col("business_id").isNotNull()).select("business_id", _text().alias("text")).distinct()
    known = stored(known, "known-businesses")
    asked = stored(listings.select("listing_id", _text().alias("text")), "listings")
    pairs = _keys(asked).join(_keys(known).withColumnRenamed("text", "other"), "key").select("text", "other")
    longer = F.greatest(F.length("text"), F.length("other"), F.lit(1))
    pairs = pairs.where(F.abs(F.length("text") - F.length("other")) <= MOST_EDITS * longer)
    near = pairs.withColumn("edits", F.levenshtein("text", "other") / longer).where(F.col("edits") <= MOST_EDITS).distinct()
    found = near.join(asked, "text").join(known.withColumnRenamed("text", "other"), "other")
    found = stored(found.select("listing_id", "business_id", "edits"), "listing-candidates")
    closest = top_k_per_group(found, ["listing_id"], [F.col("edits"), F.col("business_id")], 1).drop("rank")
    owners = top_k_per_group(found, ["business_id"], [F.col("edits"), F.col("listing_id")], 1).drop("rank")
    matches = closest.join(owners, ["listing_id", "business_id"], "left_semi").select("listing_id", "business_id")
    return asked.select("listing_id").distinct().join(matches, "listing_id", "left")
