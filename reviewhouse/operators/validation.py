"""Record rules: one output row per (input row, broken rule).

Rules are boolean column expressions; the broken ones of a row are collected into an
array and exploded, so checking costs one pass plus, for the conflicting-id rule, the
smallest and largest row hash of each id.  These combine map-side, so neither a hot id nor
long text is shuffled for them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.rows import row_hashes


def conflicting_ids(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL ``key`` values held by two or more rows that differ in some column."""
    one, two = row_hashes(df)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[f(h).alias(f"{n}{i}") for i, h in enumerate((one, two)) for n, f in (("lo", F.min), ("hi", F.max))])
        .where((F.col("lo0") != F.col("hi0")) | (F.col("lo1") != F.col("hi1")))
        .select(F.col(key).alias("__conflict_key"), F.lit(True).alias("__conflicting"))
    )


def broken_rules(
    df: DataFrame, rules: Mapping[str, Column], key: str | None = None, conflict_rule: str = "conflicting_id"
) -> DataFrame:
    """Add an array column ``rules`` naming every rule the row breaks.

    ``rules`` maps a rule name to a condition that is true when the rule is broken
    (NULL counts as not broken).  With ``key``, rows whose key is shared by differing
    rows also break ``conflict_rule``.
    """
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    # Before the join, so that columns only the rules read do not take part in it.
    checked = df.withColumn("rules", F.array_compact(names))
    if key is None:
        return checked
    flags = conflicting_ids(df, key)
    joined = checked.join(flags, F.col(key) == F.col("__conflict_key"), "left")
    conflict = F.array_compact(F.array(F.when(F.col("__conflicting"), F.lit(conflict_rule))))
    return joined.withColumn("rules", F.concat("rules", conflict)).drop("__conflict_key", "__conflicting")


def violations(checked: DataFrame, *keep: str) -> DataFrame:
    """One row per broken rule: the ``keep`` columns and ``rule``."""
    return checked.select(*keep, F.explode("rules").alias("rule"))


def clean_rows(checked: DataFrame) -> DataFrame:
    """Rows that break no rule, without the ``rules`` column."""
    return checked.where(F.size("rules") == 0).drop("rules")
