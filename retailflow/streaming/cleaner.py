"""Cleaning one micro-batch of the export against what earlier batches left behind.

The rules are those of the batch cleaning job with two differences that make
the result independent of how the stream is cut into batches:

* a lookup answer for a row comes only from rows with a lower line number
  (each key keeps its earliest row, so a key first seen later is a miss);
* nothing fails: rows that break a table rule go to a quarantine table, and
  an id repeated after trimming keeps its earliest emitted row.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.operators.dedup import dedup_transactions
from retailflow.operators.joins import join_lookup
from retailflow.operators.quality import clean_row_rules
from retailflow.operators.repair import PRICE_KEY, derive_from_identity
from retailflow.operators.standardize import standardize_fields
from retailflow.plans.cleaning import finish_rows, ingest_raw_export
from retailflow.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, ORDER_COLUMN
from retailflow.streaming.state import BatchStore

DEDUP = "deduplicated"
STANDARDIZED = "standardized"
ITEM_PRICES = "item_prices"
CATEGORY_ITEMS = "category_items"
REPEATED_IDS = "repeated_ids"
CHECKED = "checked_rows"
QUARANTINE = "quarantine"

ITEM_PRICE_SCHEMA = T.StructType(
    [T.StructField("item", T.StringType()), T.StructField("price_per_unit", T.DoubleType()), T.StructField("first_line", T.LongType())]
)
CATEGORY_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("price_key", T.DecimalType(18, 6)),
        T.StructField("item", T.StringType()),
        T.StructField("first_line", T.LongType()),
    ]
)
SEEN_SCHEMA = T.StructType([T.StructField("raw_id", T.StringType())])
EMITTED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField(ORDER_COLUMN, T.LongType())])
CHECKED_SCHEMA = T.StructType([*EMITTED_SCHEMA.fields, T.StructField("broken_rules", T.ArrayType(T.StringType()))])


def first_rows(store: BatchStore, name: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """The earliest row per raw transaction id (nulls are one id), for ids that no earlier batch had.

    Batches follow each other in line order. The ids of earlier batches are the
    column ``raw_id`` of their table ``name``; no other column of it is read, and
    nothing is held in memory between batches.
    """
    firsts = dedup_transactions(ingest_raw_export(batch)).withColumn("raw_id", F.col("transaction_id"))
    if not store.has_earlier(name, batch_id):
        return firsts
    seen = store.read(name, SEEN_SCHEMA, before=batch_id).select(F.col("raw_id").alias("_seen"))
    return firsts.join(seen, F.col("raw_id").eqNullSafe(F.col("_seen")), "left_anti")


def dedup_batch(store: BatchStore, batch: DataFrame, batch_id: int) -> DataFrame:
    """Keep the :func:`first_rows` of this batch as exported."""
    return store.write(DEDUP, batch_id, first_rows(store, DEDUP, batch, batch_id))


def _first_per_key(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min_by(F.col(value), F.col("first_line")).alias(value), F.min("first_line").alias("first_line")
    )


def _prefix_fill(df: DataFrame, lookup: DataFrame, cond: Column, want: Column, target: str, value: str) -> DataFrame:
    """Fill ``target`` from ``lookup.value`` where ``want`` holds and the lookup row is earlier than the row."""
    joined = join_lookup(df, lookup, cond & (F.col("_lk_first") < F.col(ORDER_COLUMN)), want)
    return joined.withColumn(target, F.coalesce(F.col(target), F.col(value))).drop(*lookup.columns)


def recover_with_earlier_rows(std: DataFrame, item_prices: DataFrame, category_items: DataFrame) -> DataFrame:
    """Recovery in the fixed order, each lookup answer taken only from rows earlier in the file."""
    ip = item_prices.select(
        F.col("item").alias("_lk_item"), F.col("price_per_unit").alias("_lk_price"), F.col("first_line").alias("_lk_first")
    )
    out = _prefix_fill(
        std,
        ip,
        F.col("item") == F.col("_lk_item"),
        F.col("price_per_unit").isNull() & F.col("item").isNotNull(),
        "price_per_unit",
        "_lk_price",
    )
    out = derive_from_identity(out)
    ci = category_items.select(
        F.col("category").alias("_lk_cat"),
        F.col("price_key").alias("_lk_pkey"),
        F.col("item").alias("_lk_item"),
        F.col("first_line").alias("_lk_first"),
    )
    cond = F.col("category").eqNullSafe(F.col("_lk_cat")) & (F.col("price_per_unit").try_cast(PRICE_KEY) == F.col("_lk_pkey"))
    return _prefix_fill(
        out, ci, cond, F.col("item").isNull() & F.col("price_per_unit").isNotNull(), "item", "_lk_item"
    )


def _learn(std: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both lookups of these rows, from one pass: rows are first combined per category, item and price."""
    known = std.where(F.col("item").isNotNull() & F.col("price_per_unit").isNotNull())
    known = known.groupBy("category", "item", "price_per_unit").agg(F.min(ORDER_COLUMN).alias("first_line"))
    ip = _first_per_key(known, ["item"], "price_per_unit")
    ci = _first_per_key(
        known.withColumn("price_key", F.col("price_per_unit").try_cast(PRICE_KEY)), ["category", "price_key"], "item"
    )
    return ip.select(*ITEM_PRICE_SCHEMA.names), ci.select(*CATEGORY_ITEM_SCHEMA.names)


def check_rules(finished: DataFrame) -> DataFrame:
    """Cleaned rows with ``broken_rules``: the row rules each breaks, empty for rows to emit."""
    rules = clean_row_rules()
    names = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()]))
    passes = ~reduce(or_, rules.values())
    return finished.withColumn("broken_rules", F.when(passes, F.array().cast("array<string>")).otherwise(names))


def passing(checked: DataFrame) -> DataFrame:
    """The rows to emit: those that break no rule."""
    return checked.where(F.size("broken_rules") == 0).select(*EMITTED_SCHEMA.names)


def _repeats_rule(checked: DataFrame, repeats: Column) -> DataFrame:
    """Let rows that ``repeats`` marks break ``unique_id``, if they break no other rule."""
    broken = F.when((F.size("broken_rules") == 0) & repeats, F.array(F.lit("unique_id"))).otherwise(F.col("broken_rules"))
    return checked.withColumn("broken_rules", broken)


def keep_first_passing(checked: DataFrame) -> DataFrame:
    """Of the rows with one trimmed id that pass the other rules, all but the earliest break ``unique_id``."""
    w = Window.partitionBy("transaction_id").orderBy(F.size("broken_rules") > 0, F.col(ORDER_COLUMN))
    return _repeats_rule(checked.withColumn("_pos", F.row_number().over(w)), F.col("_pos") > 1).drop("_pos")


def not_emitted_before(checked: DataFrame, earlier: DataFrame) -> DataFrame:
    """Rows whose trimmed id is among the ``earlier`` rows break ``unique_id``."""
    seen = earlier.select(F.col("transaction_id").alias("_seen_id"), F.lit(True).alias("_seen")).distinct()
    joined = checked.join(seen, F.col("transaction_id").eqNullSafe(F.col("_seen_id")), "left")
    return _repeats_rule(joined, F.col("_seen").isNotNull()).drop("_seen_id", "_seen")


def _merged_lookup(store: BatchStore, name: str, schema: T.StructType, batch_id: int, learned: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The lookup of the batch before with what this batch adds: one row per key, written as this batch's snapshot."""
    known = store.latest(name, schema, before=batch_id).unionByName(learned)
    return store.write(name, batch_id, _first_per_key(known, keys, value).select(*schema.names))


def clean_batch(store: BatchStore, batch: DataFrame, batch_id: int) -> DataFrame:
    """Clean one micro-batch of the export; returns its :func:`passing` rows, read from the table of checked rows."""
    new = standardize_fields(first_rows(store, STANDARDIZED, batch, batch_id), raw_discount=True)
    std = store.write(STANDARDIZED, batch_id, new).drop("raw_id")
    batch_ip, batch_ci = _learn(std)
    ip = _merged_lookup(store, ITEM_PRICES, ITEM_PRICE_SCHEMA, batch_id, batch_ip, ["item"], "price_per_unit")
    ci = _merged_lookup(store, CATEGORY_ITEMS, CATEGORY_ITEM_SCHEMA, batch_id, batch_ci, ["category", "price_key"], "item")
    # Raw ids are unique by now. Few ids are equal after trimming, and only their rows are shuffled to be compared.
    ids = std.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    repeated = store.write(REPEATED_IDS, batch_id, ids.select(F.col("transaction_id").alias("_repeated")))

    def checked_rows(how: str) -> DataFrame:
        rows = std.join(repeated, F.col("transaction_id").eqNullSafe(F.col("_repeated")), how)
        return check_rules(finish_rows(recover_with_earlier_rows(rows, ip, ci)))

    checked = checked_rows("left_anti").unionByName(keep_first_passing(checked_rows("left_semi")))
    if store.has_earlier(CHECKED, batch_id):
        checked = not_emitted_before(checked, passing(store.read(CHECKED, CHECKED_SCHEMA, before=batch_id)))
    checked = store.write(CHECKED, batch_id, checked.select(*CHECKED_SCHEMA.names))
    store.write(QUARANTINE, batch_id, checked.where(F.size("broken_rules") > 0))
    return passing(checked)
