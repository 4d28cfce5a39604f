"""Near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles. Under each random permutation
of the shingles both the smallest and the largest value are kept, so a
signature needs half the hashing. Bands of four values put similar documents
into common buckets. Documents with equal sets are one class from the start;
classes that share a bucket are compared on their full sets.

Comparing all pairs of a bucket would grow with the square of a group of
copies. Instead every class is first compared with the smallest one in its
bucket, which joins most groups. Only buckets that still hold more than one
group are worked through in full, inside a task, where a group once joined is
not compared again and at most one link per joined group comes out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from retailflow.llm.batches import in_small_batches
from retailflow.llm.graph import components
from retailflow.llm.hashing import ODD, mix, shingles
from retailflow.sources.staging import stage, unstage

BANDS, ROWS = 32, 4
SMALL = 16  # sets of fewer shingles have twice the bands
SHINGLES_AT_ONCE = 4_000_000  # most shingles that a task should compare at a time
_random = np.random.default_rng(7)
_draws = [[_random.integers(low, 2**63, BANDS * ROWS // 2, dtype=np.uint64) for low in (1, 0)] for _ in range(2)]
FACTORS, OFFSETS = np.concatenate(_draws, axis=1)
FACTORS = FACTORS * np.uint64(2) + np.uint64(1)


def signature(own: np.ndarray) -> np.ndarray:
    """One key per band of a non-empty set: the least and the greatest value under two permutations."""
    bands = 2 * BANDS if len(own) < SMALL else BANDS
    factors, offsets = (x[: bands * ROWS // 2] for x in (FACTORS, OFFSETS))
    least, greatest = np.full(len(factors), 2**64 - 1, dtype=np.uint64), np.zeros(len(factors), dtype=np.uint64)
    for i in range(0, len(own), 4096):
        values = own[i : i + 4096] * factors[:, None] + offsets[:, None]
        least, greatest = np.minimum(least, values.min(axis=1)), np.maximum(greatest, values.max(axis=1))
    keys = np.arange(bands, dtype=np.uint64)
    for column in np.concatenate([least.reshape(bands, -1), greatest.reshape(bands, -1)], axis=1).T:
        keys = mix(keys * ODD + column)
    return keys.view(np.int64)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        names = [np.frombuffer(xxh3_128_digest(s.tobytes()), dtype=np.int64) for s in sets]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
            "s1": [n[0] for n in names], "s2": [n[1] for n in names],
            "bands": [signature(s) if len(s) else None for s in sets],
        })


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"rep": batch["doc_id"], "own": [shingles(t).view(np.int64) for t in batch["text"]]})


def spanning_links(groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join everything similar: pairs of positions whose sets overlap by ``percent`` or more.

    ``groups`` numbers what is joined already. An index from shingle to
    positions gives the overlap of one set with all others at once.
    """
    groups, links = groups.copy(), []
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    counts = np.bincount(codes)
    starts = np.cumsum(counts) - counts
    ends = np.cumsum(sizes)
    for i in range(len(sets)):
        if (groups == groups[0]).all():
            break
        own = codes[ends[i] - sizes[i] : ends[i]]
        n = counts[own]
        at = np.repeat(starts[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        near = np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & (groups != groups[i]))
        for j in near[np.unique(groups[near], return_index=True)[1]]:
            links.append((i, int(j)))
            groups[groups == groups[j]] = groups[i]
    return links


def _stars(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the classes of each bucket and its smallest class, confirmed on full sets."""
    pivots = members.groupBy("key").agg(F.min(F.struct("rep", "n")).alias("pivot"))
    close = F.least("n", "pivot.n") * 100 >= F.greatest("n", "pivot.n") * percent
    pairs = members.join(pivots, "key").where(close & (F.col("rep") != F.col("pivot.rep")))
    pairs = pairs.select(F.col("rep").alias("a"), F.col("pivot.rep").alias("b")).distinct()
    pairs = pairs.join(sets.select(F.col("rep").alias("a"), F.col("own").alias("_a")), "a")
    pairs = pairs.join(sets.select(F.col("rep").alias("b"), F.col("own").alias("_b")), "b")
    common = F.size(F.array_intersect("_a", "_b"))
    return pairs.where(common * 100 >= (F.size("_a") + F.size("_b") - common) * percent).select("a", "b")


def _rest(members: DataFrame, joined: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups that still share a bucket after the first comparison.

    Buckets with the same members count once. A bucket with very many shingles
    is cut into blocks, and every two blocks are compared in a task of their own.
    """
    members = members.join(joined.withColumnRenamed("node", "rep"), "rep", "left")
    members = members.withColumn("group", F.coalesce("component", "rep")).drop("component")
    kind = members.groupBy("key").agg(
        F.min("group").alias("_low"), F.max("group").alias("_high"), F.sum("n").alias("_size"),
        F.count(F.lit(1)).alias("_count"), F.bit_xor(F.xxhash64("rep")).alias("_same"),
    )
    opened = kind.where("_low != _high").groupBy("_count", "_same", "_size").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("_size") / SHINGLES_AT_ONCE).cast("int")
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    rows = members.join(opened.select("key", blocks.alias("blocks")), "key").withColumn("own_block", own)
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = rows.select("key", "rep", "group", "own_block", others).select(
        "key", "rep", "group", F.least("own_block", "other").alias("x"), F.greatest("own_block", "other").alias("y")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        reps = group["rep"].to_numpy()
        links = spanning_links(pd.factorize(group["group"])[0], list(group["own"]), percent)
        return pd.DataFrame([(reps[i], reps[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    return rows.join(sets, "rep").groupBy("key", "x", "y").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of documents linked by similar shingle sets.

    Two documents are linked when their sets have at least ``percent`` of their
    union in common. ``component_id`` is the smallest id that links lead to and
    ``kept`` marks that document. With 32 bands of 4 values, two large sets
    exactly at 75% miss each other in every bucket about once in 200,000 times,
    and sets of about 16 shingles once in 100,000. Smaller sets would miss up to
    once in 10,000 times; with 64 bands they do so once in 100 million at most.

    A document with fewer than five words is its whole word sequence; one
    without words (null, empty, blank) stands alone. Equal rows all come back
    and share a component. A row without id stands alone too. An empty table
    gives an empty result; other columns are ignored.
    """
    docs = in_small_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    signed = stage(docs.mapInPandas(_signatures, "doc_id long, n_shingles long, s1 long, s2 long, bands array<long>"), "near-signatures")
    known = signed[0].where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy("s1", "s2").agg(F.min("doc_id").alias("rep"))
    keys = known.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("rep"), F.col("n_shingles").alias("n"), F.explode("bands").alias("key")
    )
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("_count")).where("_count > 1").select("key")
    members = stage(keys.join(shared, "key", "left_semi").distinct(), "near-buckets")
    wanted = members[0].select(F.col("rep").alias("doc_id")).distinct()
    sets = stage(docs.join(wanted, "doc_id", "left_semi").mapInPandas(_sets, "rep long, own array<long>").dropDuplicates(["rep"]), "near-sets")
    links = stage(_stars(members[0], sets[0], percent), "near-links")
    rest = stage(_rest(members[0], components(links[0]), sets[0], percent), "near-links")
    joined = components(links[0].unionByName(rest[0])).withColumnRenamed("node", "rep")
    for part in (members, sets):
        unstage(*part)
    named = classes.join(joined, "rep", "left").select("s1", "s2", F.coalesce("component", "rep").alias("component_id"))
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    out = signed[0].drop("bands").join(named, ["s1", "s2"], "left").select("doc_id", "n_shingles", own.alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
