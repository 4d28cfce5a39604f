"""Mixing sources to target weights, dealt over output shards.

Every source gets a share of the words by its weight, but never more than a
set number of repeats of what it holds. A source's documents stand in a random
order, repeated as often as its target needs, and are cut into blocks of about
equal size. A splitting tree hands the blocks to the output shards: at each
node the blocks below it are parted at random into two halves, so that the
number each half gets of every source follows the multivariate hypergeometric
distribution and the quotas stay exact. Each shard then takes its own blocks,
which no other shard has, and is shuffled by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.text import bundled

WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to a table of (source, source_size): the words each source should give.

    Sources by code point, null last, take ``weights`` in turn. They share the
    total size; a share above ``max_repeats`` times the source's own size is cut
    to that, and the excess goes to the others by weight. Filling the sources in
    order of size per weight finds the final level in one pass.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    weighed = weighed.withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
    fill = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(rest)
    levels = weighed.withColumn("_level", level).withColumn("_open", F.col("_cap") >= F.col("_level") * F.col("_weight"))
    final = F.first(F.when(F.col("_open"), F.col("_level")), ignorenulls=True).over(everything)
    target = F.when(F.col("_open"), final * F.col("_weight")).otherwise(F.col("_cap"))
    return levels.withColumn("target", target.cast("double")).select("source", "source_size", "target")


def split_blocks(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal the blocks of (source, blocks) to ``2 ** levels`` shards: one row per source with the shard of each block.

    A node's blocks are ranked by a hash and halved, level by level. The number
    of blocks is a parameter of the mix, not a function of the input's size.
    """
    node = quotas.select("source", F.explode(F.sequence(F.lit(1), F.col("blocks"))).alias("_block"), F.lit(0).alias("_node"))
    for level in range(levels):
        here = Window.partitionBy("_node")
        drawn = here.orderBy(F.xxhash64(F.lit(seed + level), "source", "_block"), "source", "_block")
        right = F.row_number().over(drawn) * 2 > F.count(F.lit(1)).over(here)
        node = node.withColumn("_node", F.col("_node") * 2 + right.cast("int"))
    dealt = node.groupBy("source", "_node").agg(F.count(F.lit(1)).cast("int").alias("_quota"))
    taken = F.transform(F.array_sort(F.collect_list(F.struct("_node", "_quota"))), lambda q: F.array_repeat(q["_node"], q["_quota"]))
    return dealt.groupBy("source").agg(F.flatten(taken).alias("_shards"))


def mix(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = 3,
    shard_levels: int = 5,
    blocks: int = 4096,
    buckets: int = 1024,
    seed: int = 11,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``shards`` to ``docs``; ``shards`` has one entry per copy taken.

    A document is taken as often as the middle of one of its repeats lies
    before its source's target, so a source misses its target by half a
    document at most and no document is taken more than ``max_repeats`` times.
    Positions are sums within hash buckets plus the sums of the buckets before,
    so a source with most of the rows is spread over ``buckets`` groups. The
    mix depends on the rows and the seed alone.

    A null source is a source of its own. Empty texts have size 0 and take
    part like others; a source without words gives nothing. An empty table
    gives an empty result. Equal rows are separate documents. Other columns
    are carried along.
    """
    own, back = bundled(docs, ("doc_id", "source"), ("size", "source_size", "target", "shards"))
    place = F.xxhash64(F.lit(seed), "doc_id")
    rows = docs.select(*own, size.cast("long").alias("_size")).select(
        "*", place.alias("_place"), F.pmod(F.shiftright(place, 20), F.lit(buckets)).alias("_bucket")
    )
    sums = rows.groupBy("source", "_bucket").agg(F.sum("_size").alias("_bucket_size"))
    so_far = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_start", F.coalesce(F.sum("_bucket_size").over(so_far), F.lit(0))).drop("_bucket_size")

    sources = source_targets(sums.groupBy("source").agg(F.sum("_bucket_size").alias("source_size")), weights, max_repeats)
    share = F.col("target") / F.sum("target").over(Window.partitionBy())
    quotas = sources.where("target > 0").select("source", F.ceil(share * blocks).cast("int").alias("blocks"))
    sources = _join(sources, split_blocks(quotas, shard_levels, seed), ["source"])

    local = Window.partitionBy("source", "_bucket").orderBy("_place", "_size").rowsBetween(Window.unboundedPreceding, -1)
    placed = _join(rows.withColumn("_before", F.coalesce(F.sum("_size").over(local), F.lit(0))), starts, ["source", "_bucket"])
    placed = _join(placed, sources, ["source"])
    middle = F.col("_start") + F.col("_before") + F.col("_size") / 2
    copies = F.greatest(F.ceil((F.col("target") - middle) / F.col("source_size")), F.lit(0))
    copies = F.when(F.col("source_size") > 0, copies).otherwise(0).cast("int")
    count = F.size("_shards")
    block = lambda k: F.floor((middle + k * F.col("source_size")) * count / F.col("target")).cast("int")
    shards = F.transform(
        F.sequence(F.lit(1), F.col("_copies")), lambda k: F.get("_shards", F.least(block(k - 1), count - 1))
    )
    shards = F.when(F.col("_copies") > 0, shards).otherwise(F.array().cast("array<int>"))
    return placed.withColumn("_copies", copies).select(
        *back, F.col("_size").alias("size"), "source_size", "target", shards.alias("shards")
    )


def draw(mixed: DataFrame, columns: Sequence[str], seed: int = 11) -> DataFrame:
    """The mixed corpus itself: ``columns`` of every copy taken, each shard together and shuffled."""
    copies = mixed.select(*columns, F.posexplode("shards").alias("_copy", "_shard"))
    order = F.xxhash64(F.lit(seed), "_shard", "_copy", "doc_id")
    return copies.repartitionByRange("_shard", order).sortWithinPartitions("_shard", order).select(*columns)


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which a null key meets a null key."""
    right = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    match = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(right, match, "left").drop(*[f"_r_{k}" for k in keys])
