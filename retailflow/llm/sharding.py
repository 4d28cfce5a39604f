"""Dealing documents to shards of equal count that keep linked documents together.

Documents that share a key (the same text, say) are linked; a link between two
shards is cut. All documents start in shards by hash. Labels then propagate
along the links: in each round every group moves to the shard that most of its
documents are in, of those with room for it. Larger groups go first, and no
shard takes more than its quota. A group that found no room looks for another
shard in the next round. Documents without links fill the rest, so counts
differ by one at most.

Nothing here depends on a group's size: groups too large for a shard are parted
first, and joins on keys that many documents share are broadcast, which is safe
because few keys can be that common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.sources.staging import stage, unstage

FULLEST = 0.9  # of a shard's quota that one group may take
COMMON = 1000  # a key is common if one in so many documents has it
TIERS = 64  # parts of each size class in which groups are admitted
ROWS_PER_RANGE = 1_000_000


def _join_on_key(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Inner join on ``key``; both sides know whether a key is ``common``, and at most ``COMMON`` keys per link of a document are."""
    rare = links.where("not common").join(groups.where("not common").drop("common"), "key")
    return rare.unionByName(links.where("common").join(F.broadcast(groups.where("common").drop("common")), "key"))


def _links(rows: DataFrame, total: int, quota: int, seed: int) -> DataFrame:
    """(id, key, common) for every document and key that another document has too; oversized groups are parted by hash."""
    keys = rows.select("id", F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
    groups = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = groups.withColumn("common", F.col("n") * COMMON > total)
    parts = F.ceil(F.col("n") / max(1, int(FULLEST * quota)))
    common = groups.where("common").select("key", parts.alias("parts"))
    marked = keys.join(F.broadcast(common), "key", "left")
    shared = marked.where("parts is null").join(groups.where("not common").select("key"), "key", "left_semi")
    part = F.pmod(F.xxhash64(F.lit(seed), "id"), F.col("parts"))
    return shared.select("id", F.xxhash64("key").alias("key"), F.lit(False).alias("common")).unionByName(
        marked.where("parts is not null").select("id", F.xxhash64("key", part).alias("key"), F.lit(True).alias("common"))
    )


def _admitted(wishes: DataFrame, room: Column, turn: int) -> DataFrame:
    """The groups that fit into the shard they wish for, larger ones first."""
    size_class = 63 - F.floor(F.log2("open")).cast("int")
    tier = size_class * TIERS + F.pmod(F.xxhash64(F.lit(turn), "key"), F.lit(TIERS)).cast("int")
    wishes = wishes.withColumn("tier", tier)
    # At most 64 * TIERS rows per shard.
    so_far = Window.partitionBy("target").orderBy("tier")
    asked = wishes.groupBy("target", "tier").agg(F.sum("open").alias("asked"))
    fits = asked.withColumn("all", F.sum("asked").over(so_far)).where(F.col("all") <= room).select("target", "tier")
    return wishes.join(F.broadcast(fits), ["target", "tier"], "left_semi").select("key", "common", "target", "open")


def _propagate(links: DataFrame, quotas: list[int], rounds: int, seed: int) -> DataFrame:
    """(id, shard, settled) for every linked document."""
    shards = len(quotas)
    start = F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(shards)).cast("int")
    now = stage(links.select("id").distinct().select("id", start.alias("shard"), F.lit(False).alias("settled")), "shard-labels")
    for turn in range(rounds):
        taken = {r.shard: r.n for r in now[0].where("settled").groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
        rooms = F.array(*[F.lit(q - taken.get(j, 0)).cast("long") for j, q in enumerate(quotas)])
        votes = links.join(now[0], "id").groupBy("key", "common", "shard").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(~F.col("settled")).alias("open")
        )
        groups = votes.groupBy("key", "common").agg(
            F.map_from_entries(F.collect_list(F.struct("shard", "n"))).alias("votes"), F.sum("open").alias("open")
        ).where("open > 0")
        chance = lambda j: F.xxhash64(F.lit(seed + turn), "key", j)
        offers = F.transform(
            F.sequence(F.lit(0), F.lit(shards - 1)),
            lambda j: F.when(F.get(rooms, j) >= F.col("open"), F.struct(F.coalesce(F.col("votes")[j], F.lit(0)).alias("n"), chance(j), j.alias("shard"))),
        )
        wishes = groups.select("key", "common", "open", F.array_max(offers)["shard"].alias("target")).where("target is not null")
        moves = _join_on_key(links, _admitted(wishes, F.get(rooms, F.col("target")), seed + turn))
        # A document of several groups goes with the largest.
        moves = moves.groupBy("id").agg(F.max(F.struct("open", "target"))["target"].alias("target"))
        moved = now[0].join(moves, "id", "left").select(
            "id", F.when(~F.col("settled"), F.col("target")).alias("_to"), "shard", "settled"
        ).select("id", F.coalesce("_to", "shard").alias("shard"), (F.col("settled") | F.col("_to").isNotNull()).alias("settled"))
        old, now = now, stage(moved, "shard-labels")
        before, after = (x.where("settled").count() for x in (old[0], now[0]))
        unstage(*old)
        if before == after:
            break
    return now[0]


def _filled(rows: DataFrame, quotas: list[int], ranges: int, seed: int) -> DataFrame:
    """Give every row a ``slot`` in its ``shard``, and move those beyond the quota to shards with room, unlinked ones first.

    A row's place is its number within a hash range plus the size of the ranges before, so no task sees a whole shard.
    """
    rows = rows.withColumn("range", F.pmod(F.xxhash64(F.lit(seed + 2), "id"), F.lit(ranges)).cast("int"))
    sizes = rows.groupBy("shard", "rank", "range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("rank", "range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "rank", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    local = Window.partitionBy("shard", "rank", "range").orderBy("id")
    place = F.row_number().over(local) - 1 + F.col("start")
    placed = rows.join(F.broadcast(starts), ["shard", "rank", "range"]).withColumn("slot", place.cast("long"))

    # One row per shard from here on.
    held = {r.shard: r.n for r in sizes.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    surplus, spare, given, free = [], [], 0, 0
    for j, quota in enumerate(quotas):
        n = held.get(j, 0)
        surplus.append(given - quota)
        given += max(0, n - quota)
        if n < quota:
            spare.append((free, free + quota - n, j, n))
            free += quota - n
    number = F.col("slot") + F.get(F.array(*[F.lit(s).cast("long") for s in surplus]), F.col("shard"))
    beyond = F.col("slot") >= F.get(F.array(*[F.lit(q).cast("long") for q in quotas]), F.col("shard"))
    shard, slot = F.col("shard"), F.col("slot")
    for start, end, j, n in spare:
        here = beyond & (number >= start) & (number < end)
        shard, slot = F.when(here, j).otherwise(shard), F.when(here, number - start + n).otherwise(slot)
    return placed.select("row", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def assign(docs: DataFrame, keys: Column, shards: int = 8, rounds: int = 20, seed: int = 5) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot``, its place in the shard, without gaps from 0.

    ``keys`` is an array; documents with a common key are linked and kept in one
    shard where quotas allow it. Shards differ by one document at most. Null
    keys link nothing. Repeated rows are separate documents. An empty table
    gives an empty result. Columns are carried along; present columns ``shard``
    and ``slot`` are replaced. Documents are staged once, so pass only the columns needed.
    """
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*[F.col(f"`{c}`") for c in names]) if names else F.struct(F.lit(0).alias("_"))
    rows, _ = stage(docs.select(row.alias("row"), keys.alias("keys"), F.monotonically_increasing_id().alias("id")), "sharding")
    total = rows.count()
    quotas = [total // shards + (j < total % shards) for j in range(shards)]
    links, _ = stage(_links(rows, total, quotas[0], seed), "links")
    labels = _propagate(links, quotas, rounds, seed)
    start = F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(shards)).cast("int")
    rank = F.when(F.col("settled"), 0).when(F.col("settled").isNotNull(), 1).otherwise(2)
    labelled = rows.drop("keys").join(labels, "id", "left").select("row", "id", F.coalesce("shard", start).alias("shard"), rank.alias("rank"))
    ranges = max(1, -(-total // (ROWS_PER_RANGE * shards)))
    return _filled(labelled, quotas, ranges, seed).select(*[F.col("row")[c].alias(c) for c in names], "shard", "slot")
