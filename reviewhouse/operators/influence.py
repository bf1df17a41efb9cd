"""Standing in a network where links from influential members count more.

The influence of a member m is ``0.15 + 0.85 * (S + D / N)``.  S sums, over the members who link
to m, their own influence divided by the number of links they have.  D is the influence of all
members without links and N the number of members, so the mean is 1.

D / N is the same for everybody, so influence is proportional to the solution of
``y = 1 + 0.85 * S(y)``.  Each step puts the last values into the right side: a join of the members
with their links and a sum per linked member, which is combined before the shuffle, so a member
whom everyone names is no burden.  Between steps all values are scaled to the size that the whole
solution must have, which leaves only differences between members to settle.

A step shrinks the summed error by 0.85 at least.  So the last change bounds what is still
missing, and steps go on until that is below ``tolerance`` of the smallest possible value.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.sinks.intermediate import release, stored

log = logging.getLogger("reviewhouse.influence")

DAMPING = 0.85
#: Steps between two written tables.
STEPS = 4


def _step(values: DataFrame, edges: DataFrame) -> DataFrame:
    given = values.join(edges, F.col("node") == F.col("source")).groupBy("target")
    given = given.agg(F.sum(F.col("value") / F.col("links")).alias("given"))
    after = values.join(given, F.col("node") == F.col("target"), "left")
    after = after.withColumn("next", 1 + DAMPING * F.coalesce("given", F.lit(0.0)))
    return after.select("node", "links", F.col("next").alias("value"), F.abs(F.col("next") - F.col("value")).alias("change"))


def influence(members: DataFrame, links: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Add ``influence`` to the distinct ids of ``members``, its only column.

    ``links`` has distinct pairs (source, target) of different members.
    """
    node = members.columns[0]
    edges = stored(links.toDF("source", "target"), "network-links")
    degrees = edges.groupBy("source").agg(F.count("*").alias("links"))
    values = members.toDF("node").join(degrees, F.col("node") == F.col("source"), "left")
    values = stored(values.select("node", "links", F.lit(1.0).alias("value"), F.lit(0.0).alias("change")), "influence")
    steps, missing = 0, float("inf")
    while True:
        linked = F.sum(F.when(F.col("links").isNotNull(), F.col("value")))
        count, total, passed_on, change = values.agg(F.count("*"), F.sum("value"), linked, F.sum("change")).first()
        if steps:
            missing = change * DAMPING / (1 - DAMPING)
        if not count or missing * 2 <= tolerance:  # the total may be off by as much again
            break
        scale = count / (total - DAMPING * (passed_on or 0.0))
        after = values.withColumn("value", F.col("value") * scale)
        for _ in range(STEPS):
            after = _step(after, edges)
        earlier, values = values, stored(after, "influence")
        release(earlier)
        steps += STEPS
    log.info("influence of %d members after %d steps, summed error below %.2g", count, steps, missing)
    return values.select(F.col("node").alias(node), (F.col("value") * (count / (total or 1.0))).alias("influence"))
