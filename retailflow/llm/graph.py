"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.sources.staging import stage, unstage


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    In turn, every node's larger neighbours and its smaller neighbours are tied
    to the smallest node around it. The number of edges never grows, and the
    graph becomes one star per component in about as many rounds as the
    logarithm of its size. Each round is staged under the shared checkpoint folder.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stage(edges.where("a != b").select(a, b).distinct(), "components")
    mark = _mark(now[0])
    while True:
        both = now[0].unionByName(now[0].select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _tie(both, both.where("b > a"))
        smaller = _tie(larger, larger)
        old, now = now, stage(smaller, "components")
        unstage(*old)
        before, mark = mark, _mark(now[0])
        if mark == before:
            stars = now[0]
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )


def _tie(around: DataFrame, moved: DataFrame) -> DataFrame:
    """Tie the neighbours in ``moved``, and each node itself, to the smallest node in its neighbourhood ``around``."""
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("_least"))
    tied = moved.join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    own = least.select("a", F.col("_least").alias("b"))
    return tied.unionByName(own).where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum("b")).first())
