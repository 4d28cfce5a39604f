"""Shards have equal counts and keep groups together, on made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from retailflow.llm import sharding

ROWS = "doc_id long, key string, id int, Shard string"


def dealt(spark, keys, **options):
    docs = spark.createDataFrame([(i, k, 1, "old") for i, k in enumerate(keys)], ROWS)
    rows = sharding.assign(docs, F.array("key"), **options).collect()
    assert sorted((r.doc_id, r.key, r.id) for r in rows) == [(i, k, 1) for i, k in enumerate(keys)]
    slots, groups = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        groups[r.key][r.shard] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[j]) for j in range(options.get("shards", 8))]
    assert max(sizes) - min(sizes) <= 1
    return groups


def test_groups_stay_whole_and_counts_equal(spark):
    keys = [None] * 40 + [f"pair {i // 2}" for i in range(200)] + ["many"] * 70 + [f"own {i}" for i in range(333)]
    groups = dealt(spark, keys)
    assert [k for k, shards in groups.items() if k and len(shards) > 1] == []


def test_a_group_of_a_third_of_all_rows_fills_few_shards(spark):
    groups = dealt(spark, ["hot"] * 1000 + [f"three {i // 3}" for i in range(600)] + [f"own {i}" for i in range(1400)])
    assert sum(n > 10 for n in groups["hot"].values()) == 3
    assert all(len(shards) == 1 for key, shards in groups.items() if key != "hot")


@pytest.mark.parametrize("keys", [[], ["a"], ["a"] * 9, [f"g{i // 4}" for i in range(64)]])
def test_small_and_fully_linked_tables(spark, keys):
    dealt(spark, keys, shards=4)


def test_chains_of_groups_are_hardly_cut(spark):
    # Ten rings of 30 documents, each linked with its two neighbours.
    docs = spark.range(300).select("id", F.array((F.col("id") / 30).cast("int") * 1000 + F.col("id") % 30, (F.col("id") / 30).cast("int") * 1000 + (F.col("id") + 1) % 30).alias("near"))
    shard = {r.id: r.shard for r in sharding.assign(docs, F.col("near"), shards=4).collect()}
    cut = sum(shard[i] != shard[i // 30 * 30 + (i + 1) % 30] for i in range(300))
    assert cut < 150 and max(Counter(shard.values()).values()) == 75
