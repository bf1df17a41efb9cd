"""Connected components of a link table by repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.sinks.intermediate import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id (``component``) reachable from each ``node`` of the links (columns a, b).

    Every node takes the smallest label among its neighbours and then that label's own label,
    which halves the way to the smallest id; each round is written to the shared folder.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    edges = stored(both.toDF("node", "other"), "edges")
    labels = stored(edges.groupBy("node").agg(F.min(F.least("node", "other")).alias("label")), "labels")
    while True:
        seen = edges.join(labels.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        lower = labels.join(seen, "node").select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.toDF("next", "far")
        step = stored(lower.join(jump, "next").select("node", "label", F.least("next", "far").alias("next")), "labels")
        labels = step.select("node", F.col("next").alias("label"))
        if not step.filter("next != label").limit(1).count():
            return labels.select("node", F.col("label").alias("component"))
