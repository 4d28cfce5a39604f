"""Recovery of missing prices, items, quantities and totals.

Two lookups are learned once from the deduplicated, standardised rows, before
any value is filled, and recovered values never feed back into them:

* item -> price: the price on the item's earliest row that has both;
* (category, price) -> item: the item on the earliest row with that pair, the
  price compared at 6 decimals and a null category matching a null category.

The fill order is fixed: price from item, then the arithmetic of
``total = price * quantity`` where exactly one of the three is missing, then item
from (category, price).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import join_lookup
from retailflow.schema import ORDER_COLUMN

PRICE_KEY = "decimal(18,6)"


def learn_lookup(df: DataFrame, keys: list[str], value: str, order_col: str = ORDER_COLUMN) -> DataFrame:
    """One row per key: the ``value`` of the earliest row (lowest ``order_col``) with that key.

    Only rows with ``value`` and every non-category key present count. The
    aggregation is partial, so a hot key costs no more than a rare one.
    """
    return df.groupBy(*keys).agg(F.min_by(F.col(value), F.col(order_col)).alias(value))


def item_price_lookup(std: DataFrame) -> DataFrame:
    """item -> price of its earliest row that has both item and price."""
    rows = std.where(F.col("item").isNotNull() & F.col("price_per_unit").isNotNull())
    return learn_lookup(rows.select("item", "price_per_unit", ORDER_COLUMN), ["item"], "price_per_unit")


def category_price_item_lookup(std: DataFrame) -> DataFrame:
    """(category, price at 6 decimals) -> item of the earliest row with that pair.

    Prices of a trillion or more do not fit the key and teach nothing.
    """
    known = std.where(F.col("item").isNotNull() & F.col("price_per_unit").isNotNull())
    # Combined per item first: Spark sorts all rows to find the earliest text, but hashes them for a minimum.
    known = known.groupBy("category", "price_per_unit", "item").agg(F.min(ORDER_COLUMN).alias(ORDER_COLUMN))
    rows = known.withColumn("price_per_unit", F.col("price_per_unit").try_cast(PRICE_KEY))
    return learn_lookup(rows.where(F.col("price_per_unit").isNotNull()), ["category", "price_per_unit"], "item")


def fill_price_from_item(df: DataFrame, item_prices: DataFrame) -> DataFrame:
    """A null price with an item present takes the item's learned price; a miss stays null."""
    lookup = item_prices.select(F.col("item").alias("_lk_item"), F.col("price_per_unit").alias("_lk_price"))
    wanted = F.when(F.col("price_per_unit").isNull(), F.col("item"))
    joined = join_lookup(
        df.withColumn("_want_item", wanted), lookup, F.col("_want_item") == F.col("_lk_item"), F.col("_want_item").isNotNull()
    )
    return joined.withColumn("price_per_unit", F.coalesce("price_per_unit", "_lk_price")).drop(
        "_want_item", "_lk_item", "_lk_price"
    )


def derive_from_identity(df: DataFrame) -> DataFrame:
    """Where exactly one of price, quantity and total is null, compute it from the other two.

    total = price * quantity, quantity = total / price, price = total / quantity;
    a division by zero leaves the value null.
    """
    p, q, t = F.col("price_per_unit"), F.col("quantity"), F.col("total_spent")
    return df.select(
        *[
            F.coalesce(p, F.try_divide(t, q)).alias(c)
            if c == "price_per_unit"
            else F.coalesce(q, F.try_divide(t, p)).alias(c)
            if c == "quantity"
            else F.coalesce(t, p * q).alias(c)
            if c == "total_spent"
            else F.col(c)
            for c in df.columns
        ]
    )


def fill_item_from_price(df: DataFrame, category_items: DataFrame) -> DataFrame:
    """A null item with a price takes the item learned for (category, price); a miss stays null."""
    lookup = category_items.select(
        F.col("category").alias("_lk_cat"),
        F.col("price_per_unit").alias("_lk_price"),
        F.col("item").alias("_lk_item"),
    )
    want = F.col("item").isNull() & F.col("price_per_unit").isNotNull()
    keyed = df.withColumn("_want", want).withColumn(
        "_want_price", F.when(F.col("_want"), F.col("price_per_unit").try_cast(PRICE_KEY))
    )
    cond = (F.col("_want_price") == F.col("_lk_price")) & F.col("category").eqNullSafe(F.col("_lk_cat"))
    joined = join_lookup(keyed, lookup, cond, F.col("_want"))
    return joined.withColumn("item", F.coalesce("item", "_lk_item")).drop(
        "_want", "_want_price", "_lk_cat", "_lk_price", "_lk_item"
    )


def recover_missing_values(
    std: DataFrame, item_prices: DataFrame | None = None, category_items: DataFrame | None = None
) -> DataFrame:
    """Fill prices, totals, quantities and items in the fixed order; no row is dropped.

    The lookups default to those learned from ``std`` itself.
    """
    item_prices = item_price_lookup(std) if item_prices is None else item_prices
    category_items = category_price_item_lookup(std) if category_items is None else category_items
    out = fill_price_from_item(std, item_prices)
    out = derive_from_identity(out)
    return fill_item_from_price(out, category_items)
