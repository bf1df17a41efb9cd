"""Even shards that keep linked documents together, by balanced label propagation.

Every document starts in a shard chosen by its id.  In each round the documents that share
a link (for example the same text) look at where most of them are, and move there as far as
the shard's quota allows.  Last, the shards are levelled: their sizes then differ by one
document at most.  Links stay whole where a shard has room for them.  Unlinked documents and
links that no shard can hold fill what is left, the latter in as few shards as there is room.

Everything is DataFrame operations.  Links of any size are tallied with partial sums, joined
through salted keys and numbered in buckets of bounded size, so no task holds a whole link.
Documents with a null link are unlinked.  Repeated ids are separate documents.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm.stored import stored

#: Copies of each link's target, so that the members of a large link meet it in many tasks.
SALTS = 32
#: Times its even share that a shard may hold while links gather; the final cut evens this out.
SLACK = 2
#: Documents numbered in one task at a time.
BUCKET_ROWS = 2000
_GRAIN = 1 << 30


def _draw(*columns: Column | str) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(_GRAIN)) / F.lit(float(_GRAIN))


def _looked_up(values: dict[int, float], key: Column) -> Column:
    """The value of a small map (one entry per shard) at ``key``."""
    return F.element_at(F.create_map(*(F.lit(x) for pair in values.items() for x in pair)), key)


def _round(nodes: DataFrame, shards: int, capacity: int, turn: int) -> DataFrame:
    """One round of moves; ``nodes`` has node, link, members, label."""
    linked = nodes.filter("members > 1")
    tally = linked.groupBy("link", "label").agg(F.count("*").alias("n"))
    # A link larger than a shard aims at as many neighbouring shards as it needs.
    wide = F.least(F.lit(shards), F.ceil(F.sum("n") / F.lit(capacity))).cast("int")
    most = F.max_by("label", F.struct("n", F.xxhash64("link", "label")))
    target = tally.groupBy("link").agg(F.least(most, F.lit(shards) - wide).alias("first"), wide.alias("wide"))
    target = target.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = nodes.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int"))
    there = (F.col("label") >= F.col("first")) & (F.col("label") < F.col("first") + F.col("wide"))
    goal = (F.col("first") + F.pmod(F.xxhash64("node", F.lit(-2)), F.col("wide"))).cast("int")
    wishes = salted.join(target, ["link", "salt"], "left").withColumn("want", F.when(there, F.col("label")).otherwise(goal))
    wishes = wishes.drop("salt", "first", "wide")
    wishes = stored(wishes, "wishes")
    flows = wishes.filter("want is not null").groupBy("label", "want").agg(F.count("*").alias("n")).collect()
    stay, leave, come = ([0] * shards for _ in range(3))
    for label, want, n in flows:
        if label == want:
            stay[label] += n
        else:
            leave[label] += n
            come[want] += n
    quota = {b: min(1.0, max(0, SLACK * capacity - stay[b]) / come[b]) if come[b] else 0.0 for b in range(shards)}
    moves = F.col("want").isNotNull() & (_draw("node", F.lit(turn)) < _looked_up(quota, F.col("want")))
    return wishes.withColumn("label", F.when(moves, F.col("want")).otherwise(F.col("label"))).drop("want")


def _numbered(rows: DataFrame, key: list[str], order: str, weight: str) -> DataFrame:
    """Add ``rank``: the sum of the weights that come before a row in order of the key, then of ``order``."""
    before = lambda window: F.coalesce(F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = rows.groupBy(*key).agg(F.sum(weight).alias(weight))
    starts = starts.select(*key, before(Window.orderBy(*key)).alias("begin"))
    within = rows.withColumn("rank", before(Window.partitionBy(*key).orderBy(order)))
    return within.join(starts, key).withColumn("rank", F.col("begin") + F.col("rank")).drop("begin")


def _homes(nodes: DataFrame, shards: int, starts: list[int]) -> tuple[DataFrame, list[int]]:
    """A shard for each link that one can hold, and how many documents that gives each shard.

    Links are lined up by label.  Each goes whole to the shard in whose share of the line it
    begins, unless that shard is full by then.
    """
    room = {b: starts[b + 1] - starts[b] for b in range(shards)}
    tally = nodes.filter(F.col("members").between(2, min(room.values()))).groupBy("link", "label").agg(F.count("*").alias("n"))
    links = tally.groupBy("link").agg(F.max_by("label", F.struct("n", "label")).alias("label"), F.sum("n").alias("members"))
    parts = max(1, starts[-1] // (shards * BUCKET_ROWS))
    links = links.withColumn("part", F.pmod(F.xxhash64("link"), F.lit(parts)).cast("int"))
    line = stored(_numbered(links, ["label", "part"], "link", "members"), "links")
    total = line.agg(F.sum("members")).first()[0] or 1
    line = line.withColumn("shard", F.expr(f"cast(rank * {shards} div {total} as int)"))
    first = dict(line.groupBy("shard").agg(F.min("rank")).collect())
    first = {b: first.get(b, 0) for b in range(shards)}
    fits = F.col("rank") - _looked_up(first, F.col("shard")) + F.col("members") <= _looked_up(room, F.col("shard"))
    line = line.filter(fits).select("link", "members", "shard")
    taken = dict(line.groupBy("shard").agg(F.sum("members")).collect())
    return line, [taken.get(b, 0) for b in range(shards)]


def _level(nodes: DataFrame, shards: int, total: int) -> DataFrame:
    """Final shards and slots: links stay whole where they fit, all others fill the room left."""
    starts = [-(-b * total // shards) for b in range(shards + 1)]
    homes, taken = _homes(nodes, shards, starts)
    salts = F.least(F.lit(SALTS), F.ceil(F.col("members") / BUCKET_ROWS)).cast("int")
    homes = homes.withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("members")
    placed = nodes.withColumn("salt", F.pmod(F.xxhash64("node", F.lit(-1)), salts).cast("int"))
    placed = stored(placed.join(homes, ["link", "salt"], "left").select("node", "link", "members", "shard"), "placed")
    # Links that are left over come first and one after the other, so that few shards share each.
    parts = max(1, total // BUCKET_ROWS)
    salts = F.greatest(F.lit(1), F.ceil(F.col("members") / BUCKET_ROWS))
    rest = placed.filter("shard is null").select(
        "node",
        F.struct("link", "node").alias("order"),
        (F.col("members") == 1).alias("single"),
        F.pmod(F.xxhash64("link"), F.lit(parts)).cast("int").alias("part"),
        F.pmod(F.xxhash64("node", F.lit(-1)), salts).cast("int").alias("salt"),
        F.lit(1).alias("one"),
    )
    ranked = _numbered(rest, ["single", "part", "salt"], "order", "one")
    filled = list(accumulate(starts[b + 1] - starts[b] - taken[b] for b in range(shards)))[:-1]
    shard = sum(((F.col("rank") >= F.lit(end)).cast("int") for end in filled), F.lit(0))
    both = placed.filter("shard is not null").select("node", "shard").union(ranked.select("node", shard.alias("shard")))
    both = both.withColumn("part", F.pmod(F.xxhash64("node", F.lit(-3)), F.lit(parts)).cast("int")).withColumn("one", F.lit(1))
    slots = _numbered(stored(both, "levelled"), ["shard", "part"], "node", "one")
    return slots.select("node", "shard", (F.col("rank") - _looked_up(dict(enumerate(starts[:-1])), F.col("shard"))).alias("slot"))


def shard_linked(df: DataFrame, shards: int, link: str, rounds: int = 3) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to the documents.

    ``link`` names a column whose equal values tie documents together.  Columns that already
    have one of the two names are replaced.
    """
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    source = df.select(F.struct(*kept).alias("row"), F.xxhash64(link).alias("link"), F.col(link).isNull().alias("alone"))
    source = stored(source.withColumn("node", F.monotonically_increasing_id()), "nodes")
    total = source.count()
    if not total:
        return df.select(*kept, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # Links of one document need no join: their members count as unlinked.
    sizes = source.filter("not alone").groupBy("link").agg(F.count("*").alias("members")).filter("members > 1")
    sizes = sizes.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    slim = source.select("node", "link", "alone", F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int").alias("salt"))
    nodes = slim.join(sizes, ["link", "salt"], "left").select(
        "node",
        F.when(F.col("alone"), F.xxhash64("node")).otherwise(F.col("link")).alias("link"),
        F.when(F.col("alone"), 1).otherwise(F.coalesce("members", F.lit(1))).alias("members"),
        F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("label"),
    )
    capacity = -(-total // shards)
    for turn in range(rounds):
        nodes = _round(nodes, shards, capacity, turn)
    placed = _level(nodes, shards, total)
    return source.select("node", "row").join(placed.select("node", "shard", "slot"), "node").select("row.*", "shard", "slot")
