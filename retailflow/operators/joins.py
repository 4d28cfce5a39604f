"""Joins that keep most rows of a large table out of the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.schema import ORDER_COLUMN

SPREAD = 4096
FILTER_BITS = 1 << 28  # 32 MB when full, whatever the number of keys
MAP_BITS = 32768  # bits in one of Spark's bitmaps


def join_lookup(df: DataFrame, lookup: DataFrame, cond: Column, need: Column) -> DataFrame:
    """Left-join ``lookup`` onto the rows of ``df`` for which ``need`` holds; the others get nulls.

    Spark chooses the join from measured sizes. In a shuffle join, rows that
    need nothing have no key of their own and would all go to one reducer, so
    an extra key deals them out by line number; on the lookup it is always 0.
    """
    # A literal 0 would be folded into the condition, and the shuffle would lose this key.
    zero = F.pmod(F.xxhash64(*lookup.columns), F.lit(1)).cast("int")
    spread = F.when(F.coalesce(need, F.lit(False)), 0).otherwise(1 + F.pmod(F.xxhash64(ORDER_COLUMN), F.lit(SPREAD)).cast("int"))
    keyed = df.withColumn("_spread", spread)
    side = lookup.withColumn("_lk_spread", zero)
    return keyed.join(side, cond & (F.col("_spread") == F.col("_lk_spread")), "left").drop("_spread", "_lk_spread")


def without_keys(df: DataFrame, keys: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """The rows of ``df`` whose ``key`` does not occur in ``keys``; null keys stay.

    The hashes of ``keys`` are first gathered in a Bloom filter of one hash
    function: at most ``bits`` bits, in rows of 4 KB that are broadcast. Rows
    that it rules out are kept as they are, so only the few that it lets through
    are shuffled for the exact comparison. With 10 million keys, 4% of
    the other rows pass the filter by chance.
    """
    bit = F.pmod(F.xxhash64(F.col(key)), F.lit(bits))
    part, place = F.floor(bit / MAP_BITS).cast("int"), F.pmod(bit, F.lit(MAP_BITS))
    maps = keys.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(place).alias("_map"))
    byte = F.conv(F.hex(F.substring("_map", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    possible = F.coalesce(F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1, F.lit(False))
    marked = df.withColumn("_part", part).join(F.broadcast(maps), "_part", "left").withColumn("_possible", possible)
    ruled_out, passed = (marked.where(c).select(*df.columns) for c in (~F.col("_possible"), F.col("_possible")))
    return ruled_out.unionByName(passed.join(keys.select(key), key, "left_anti").select(*df.columns))
