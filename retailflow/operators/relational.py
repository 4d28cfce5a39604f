"""Grouped measures, shares, growth and top-k over a sales table.

Every sale row is one order. Money is summed as integer cents and rounded
exactly (see :mod:`retailflow.functions.money`). Shares divide by a grand total
taken in a scalar subquery, never by an unpartitioned window over many groups,
so no single task sees a large input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.money import cents, from_cents, ratio_2dp

CENTS = "_cents"
ROWS = "_rows"
UNITS = "_units"


def sales_measures(df: DataFrame, keys: Sequence[str], *extra: Column) -> DataFrame:
    """Group on ``keys`` with exact revenue cents, row count and units sold (partial aggregation)."""
    return df.groupBy(*keys).agg(
        F.sum(cents(F.col("total_spent"))).alias(CENTS),
        F.count(F.lit(1)).alias(ROWS),
        F.sum("quantity").cast("long").alias(UNITS),
        *extra,
    )


def revenue(c: str = CENTS) -> Column:
    """Summed cents as money: the sum rounded half away from zero to 2 places."""
    return from_cents(F.col(c))


def mean_order_value(c: str = CENTS, n: str = ROWS) -> Column:
    """Mean total per row, rounded half away from zero to 2 places."""
    return ratio_2dp(F.col(c), F.col(n) * F.lit(100))


def grand_total(df: DataFrame, col: str) -> Column:
    """Sum of ``col`` over all rows of ``df`` as a scalar subquery (computed once, broadcast as a value)."""
    return df.agg(F.sum(col)).scalar()


def total_of_groups(col: str) -> Column:
    """Sum of ``col`` over all rows of a small aggregate, such as one row per category, without reading its input again."""
    return F.sum(col).over(Window.partitionBy())


def share_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to 2 places; null when whole is 0."""
    return ratio_2dp(part, whole, 100)


def total_and_segments(df: DataFrame, key: str, measures: Sequence[Column], label: str, out_key: str = "segment") -> DataFrame:
    """One labelled row over all rows, then one row per ``key`` value, as a union.

    Unlike a rollup, an empty input still gives the labelled row (with empty
    measures), and the overall row comes first.
    """
    overall = df.agg(*measures).select(F.lit(label).alias(out_key), "*")
    per = df.groupBy(F.col(key).alias(out_key)).agg(*measures)
    return overall.unionByName(per)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``: a bounded top-k, no full sort."""
    return df.orderBy(*order).limit(k)


def previous_value(col: str, order_col: str) -> Column:
    """The value of ``col`` on the previous row by ``order_col``.

    The window has no partition key, so use it only on small aggregates (one
    row per year or month).
    """
    return F.lag(col).over(Window.orderBy(order_col))


def growth_pct(cur: Column, prev: Column) -> Column:
    """100 * (cur - prev) / prev for cents, rounded half away from zero; null when prev is null or 0."""
    return ratio_2dp(cur - prev, prev, 100)


def with_value_buckets(df: DataFrame, key: str, buckets: int, out_col: str = "_bucket") -> DataFrame:
    """Add ``out_col``: the bucket 0..buckets-1 of numeric ``key`` by approximate quantile boundaries.

    The boundaries (at most ``buckets - 1`` numbers) are computed once and
    fixed, and the bucket is a binary search over them in the JVM, so it is a
    pure function of the value: equal keys share a bucket and a lower bucket
    only holds lower keys, however the rows are partitioned or how often the
    plan runs.
    """
    from pyspark.ml.feature import Bucketizer

    bounds: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = sorted(set(df.approxQuantile(key, probs, 1.0 / (10 * buckets))))
    if not bounds:
        return df.withColumn(out_col, F.lit(0))
    splits = [float("-inf"), *bounds, float("inf")]
    keyed = df.withColumn("_bucket_key", F.col(key).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_bucket_key", outputCol=out_col, handleInvalid="keep").transform(keyed)
    return out.withColumn(out_col, F.col(out_col).cast("int")).drop("_bucket_key")


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    return buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_global_positions(
    df: DataFrame,
    key: str,
    descending: bool = True,
    tiebreak: Sequence[Column] = (),
    rank_col: str | None = "rank",
    position_col: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add a global rank on numeric ``key`` (ties share, next skips) and/or a row position.

    Positions order by ``key`` and then ``tiebreak``. No single task sees all
    rows: rows are bucketed into contiguous value ranges, each range is
    numbered locally and shifted by the number of rows in all lower ranges,
    from a table with one row per range.
    """
    n = _bucket_count(df, buckets)
    sort = -F.col(key) if descending else F.col(key)
    tagged = with_value_buckets(df.withColumn("_sort", sort), "_sort", n)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_bucket").orderBy(F.col("_sort"), *tiebreak)
    out = tagged.join(F.broadcast(offsets), "_bucket")
    if rank_col:
        out = out.withColumn(rank_col, (F.rank().over(local) + F.col("_offset")).cast("long"))
    if position_col:
        out = out.withColumn(position_col, (F.row_number().over(local) + F.col("_offset")).cast("long"))
    return out.drop("_bucket", "_offset", "_sort")


def with_running_max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, buckets: int | None = None
) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over all rows with a lower ``order_col`` (nulls ignored).

    A prefix scan without one big task: rows are bucketed into contiguous
    ranges of ``order_col``; each range's own maximum is computed, the maxima
    of all lower ranges are combined on a table with one row per range, and
    each range then runs its local running maximum and takes the larger of
    the two.
    """
    n = _bucket_count(df, buckets)
    tagged = with_value_buckets(df, order_col, n)
    tops = tagged.groupBy("_bucket").agg(F.max(value_col).alias("_top"))
    earlier = tops.select(
        "_bucket", F.max("_top").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier")
    )
    local = F.max(value_col).over(
        Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    out = tagged.join(F.broadcast(earlier), "_bucket").withColumn(out_col, F.greatest(F.col("_earlier"), local))
    return out.drop("_bucket", "_earlier")
