"""How far a new export, and the values recovered in it, can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.money import ratio_2dp
from retailflow.operators.relational import share_pct
from retailflow.operators.repair import PRICE_KEY
from retailflow.schema import ORDER_COLUMN
from retailflow.sources.staging import stage

DRIFT_COLUMNS = ("category", "item", "payment_method", "location", "discount_applied")
MEASURES = ("price_per_unit", "quantity", "total_spent")
CLOSE = 0.005  # numbers that differ by less are the same


def _value_counts(rows: DataFrame, side: str) -> DataFrame:
    """One row per watched column and value, with its rows counted as ``side``."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DRIFT_COLUMNS])
    return rows.select(F.inline(values)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(side))


def export_drift(cleaned: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per column and value: its rows and share in the ledger and in the cleaned export, and the change in points.

    A null is a value of its own. Shares of an empty input are null. The counts
    are staged, so both inputs are read once.
    """
    both = _value_counts(ledger, "ledger_rows").unionByName(_value_counts(cleaned, "export_rows"), allowMissingColumns=True)
    counts = both.groupBy("column_name", "value").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("ledger_rows", "export_rows")]
    )
    counts, _ = stage(counts, "value-counts")
    one_column = counts.where(F.col("column_name") == DRIFT_COLUMNS[0])
    in_ledger, in_export = (one_column.agg(F.sum(c).cast("decimal(19,0)")).scalar() for c in ("ledger_rows", "export_rows"))
    more = F.col("export_rows").cast("decimal(19,0)") * in_ledger - F.col("ledger_rows").cast("decimal(19,0)") * in_export
    return counts.select(
        "column_name",
        "value",
        "ledger_rows",
        "export_rows",
        share_pct(F.col("ledger_rows"), in_ledger).alias("ledger_pct"),
        share_pct(F.col("export_rows"), in_export).alias("export_pct"),
        ratio_2dp(more, in_ledger * in_export, 100).alias("change_pts"),
    )


def _two_earliest(rows: DataFrame, keys: list[str], value: str, prefix: str) -> DataFrame:
    """Per key the earliest row's line and ``value``, and the next row's ``value``; columns start with ``prefix``."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(ORDER_COLUMN))
    few = rows.select(*keys, value, ORDER_COLUMN).withColumn("_place", place).where("_place <= 2")
    at = lambda n, c: F.max(F.when(F.col("_place") == n, F.col(c)))
    found = few.groupBy(*[F.col(k).alias(prefix + k) for k in keys])
    return found.agg(at(1, ORDER_COLUMN).alias(prefix + "line"), at(1, value).alias(prefix + "first"), at(2, value).alias(prefix + "second"))


def _from_others(prefix: str) -> Column:
    """The looked-up value that the row itself did not teach."""
    own = F.col(prefix + "line") == F.col(ORDER_COLUMN)
    return F.when(own, F.col(prefix + "second")).otherwise(F.col(prefix + "first"))


def recovery_backtest(std: DataFrame) -> DataFrame:
    """Hide known values, recover them as cleaning does, and count how many come back right.

    Every row of ``std`` (deduplicated and standardised) with item, price,
    quantity and total is tested in five cases. Lookups keep the two earliest
    rows per key, so that a row can be answered by the others alone. Always
    five rows, one per case.
    """
    known = std.where(F.col("item").isNotNull() & F.col("price_per_unit").isNotNull())
    known = known.withColumn("_price", F.col("price_per_unit").try_cast(PRICE_KEY))
    prices = _two_earliest(known, ["item"], "price_per_unit", "_p_")
    items = _two_earliest(known.where(F.col("_price").isNotNull()), ["category", "_price"], "item", "_i_")
    # The same lookup again, for the price that follows from total and quantity.
    derived = items.select(*[F.col(c).alias(c.replace("_i_", "_d_", 1)) for c in items.columns])

    price, quantity, total = (F.col(c) for c in MEASURES)
    tested = known.where(quantity.isNotNull() & total.isNotNull()).withColumn("_derived", F.try_divide(total, quantity))
    tested = tested.withColumn("_derived_key", F.col("_derived").try_cast(PRICE_KEY))
    for lookup, prefix, key in ((items, "_i_", "_price"), (derived, "_d_", "_derived_key")):
        same = F.col("category").eqNullSafe(F.col(prefix + "category")) & (F.col(key) == F.col(prefix + "_price"))
        tested = tested.join(lookup, same, "left")
    tested = tested.join(prices, F.col("item") == F.col("_p_item"), "left")

    near = lambda got, truth: F.abs(got - truth) < CLOSE
    learned_price = F.coalesce(_from_others("_p_"), F.col("_derived"))
    by_price, by_derived = _from_others("_i_"), _from_others("_d_")
    cases = {
        "item": (by_price.isNotNull(), by_price == F.col("item")),
        "price_per_unit": (learned_price.isNotNull(), near(learned_price, price)),
        "quantity": (F.try_divide(total, price).isNotNull(), near(F.try_divide(total, price), quantity)),
        "total_spent": ((price * quantity).isNotNull(), near(price * quantity, total)),
        "item+price_per_unit": (
            by_derived.isNotNull() & F.col("_derived").isNotNull(),
            (by_derived == F.col("item")) & near(F.col("_derived"), price),
        ),
    }
    sums = [F.count(F.lit(1)).alias("tested")]
    for i, (back, right) in enumerate(cases.values()):
        sums += [F.count_if(back).alias(f"_back{i}"), F.count_if(back & right).alias(f"_right{i}")]
    rows = [
        F.struct(F.lit(case).alias("hidden"), F.col("tested"), F.col(f"_back{i}").alias("recovered"), F.col(f"_right{i}").alias("correct"))
        for i, case in enumerate(cases)
    ]
    counted = tested.agg(*sums).select(F.inline(F.array(*rows)))
    return counted.withColumn("accuracy_pct", share_pct(F.col("correct"), F.col("tested")))
