"""Keep-first deduplication in file order.

"First" always means the lowest ``line_no``. Both operators reduce rows
map-side before the shuffle: a key that holds a third of all rows (null ids, a
hot id, a block of identical copies) is cut to one row per map task before it
reaches a reducer, and no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.schema import DATA_COLUMNS, ORDER_COLUMN


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = ORDER_COLUMN) -> DataFrame:
    """The earliest row (lowest ``order_col``) per key; null keys form one group.

    ``row_number() = 1`` over the key: Spark plans it as a group limit that
    keeps one row per key in each map task, one shuffle on ``keys``, and the
    same limit after it, so no full group is ever sorted in one task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col))
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos")


def first_copy_lines(df: DataFrame, cols: Sequence[str] = DATA_COLUMNS, order_col: str = ORDER_COLUMN) -> DataFrame:
    """``order_col`` of the first row of every set of rows equal in ``cols`` (nulls equal)."""
    return df.groupBy(*cols).agg(F.min(order_col).alias(order_col)).select(order_col)


def drop_exact_repeats(df: DataFrame, cols: Sequence[str] = DATA_COLUMNS, order_col: str = ORDER_COLUMN) -> DataFrame:
    """Rows that no earlier row equals in all of ``cols`` (nulls equal): the first of each set of copies."""
    return keep_first(df, list(cols), order_col)


def dedup_transactions(raw: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Drop exact repeats, then keep the earliest row per untrimmed id.

    Exact repeats share their id, so removing them first cannot change which row
    is earliest for an id: one keep-first pass on the raw id gives the same rows
    as the two steps, with one shuffle instead of two.
    """
    return keep_first(raw, [id_col])
