"""Table rules, null profiles and dependency checks, as aggregate queries.

Every rule counts violations instead of failing, so the same code serves a
report and a strict gate (:func:`assert_no_violations`). Row rules are fused
into one aggregate; only uniqueness needs a shuffle, on the id column alone,
with map-side combining.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.schema import CLEAN_COLUMNS, DISCOUNT_LABELS, IDENTITY_TOLERANCE


class RuleViolation(RuntimeError):
    """Raised when a strict check finds rows that break a table rule."""


def _not_positive(c: str) -> Column:
    return ~F.coalesce(F.col(c) > 0, F.lit(False))


def identity_broken(tolerance: float = IDENTITY_TOLERANCE) -> Column:
    """|price * quantity - total| is not below ``tolerance``, or one of the three is null."""
    gap = F.abs(F.col("price_per_unit") * F.col("quantity") - F.col("total_spent"))
    return ~F.coalesce(gap < F.lit(tolerance), F.lit(False))


def discount_not_allowed(values: Sequence[str] = DISCOUNT_LABELS) -> Column:
    return ~F.coalesce(F.col("discount_applied").isin(list(values)), F.lit(False))


def any_null(cols: Sequence[str] = CLEAN_COLUMNS) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def calendar_mismatch() -> Column:
    """year, month or year_month disagree with transaction_date, or any of them is null."""
    d = F.col("transaction_date")
    ok = (
        (F.col("year") == F.year(d))
        & (F.col("month") == F.month(d))
        & (F.col("year_month") == F.date_format(d, "yyyy-MM"))
    )
    return ~F.coalesce(ok, F.lit(False))


def clean_row_rules() -> dict[str, Column]:
    """Row rules of the published table, each a predicate true on a violating row."""
    return {
        "positive_price": _not_positive("price_per_unit"),
        "positive_quantity": _not_positive("quantity"),
        "positive_total": _not_positive("total_spent"),
        "identity": identity_broken(),
        "date_present": F.col("transaction_date").isNull(),
        "not_null": any_null(),
        "discount_allowed": discount_not_allowed(),
    }


LEDGER_RULE_ORDER = (
    "unique_id",
    "positive_price",
    "positive_quantity",
    "positive_total",
    "identity",
    "date_present",
    "not_null",
    "discount_allowed",
    "calendar",
)


def ledger_rule_violations(ledger: DataFrame) -> DataFrame:
    """(rule, violations) of a stored ledger: the table rules plus calendar columns that match the date."""
    rules = {**clean_row_rules(), "calendar": calendar_mismatch()}
    return rule_violations(ledger, rules, "transaction_id", LEDGER_RULE_ORDER)


def rule_violations(
    df: DataFrame,
    row_rules: Mapping[str, Column],
    unique_key: str | None = "transaction_id",
    order: Sequence[str] | None = None,
) -> DataFrame:
    """(rule, violations) for ``unique_id`` (rows minus distinct keys, null one value) and each row rule.

    Rows are first combined per key (one shuffle of the key and a few flags),
    then summed into a single row, then unpivoted: every rule appears, 0 when
    none is broken.
    """
    flags = [F.count_if(pred).alias(name) for name, pred in row_rules.items()]
    if unique_key is not None:
        per_key = df.groupBy(unique_key).agg(F.count(F.lit(1)).alias("_rows"), *flags)
        sums = [F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias("unique_id")]
        sums += [F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in row_rules]
        totals = per_key.agg(*sums)
    else:
        totals = df.agg(*[f.cast("long") for f in flags])
    names = list(totals.columns)
    out = totals.unpivot([], names, "rule", "violations")
    if order is not None:
        pos = F.create_map(*[x for i, n in enumerate(order) for x in (F.lit(n), F.lit(i))])
        out = out.orderBy(pos[F.col("rule")])
    return out


def assert_no_violations(violations: DataFrame, what: str) -> None:
    """Raise :class:`RuleViolation` when any rule count is above 0 (brings back one row per rule)."""
    broken = {r["rule"]: r["violations"] for r in violations.collect() if r["violations"]}
    if broken:
        raise RuleViolation(f"{what}: rule violations {broken}")


def null_counts(df: DataFrame, cols: Sequence[str], stage: str) -> DataFrame:
    """(stage, column_name, null_count) per column plus a ``__total__`` row; one aggregate pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    counts = counts.withColumn("__total__", sum((F.col(c) for c in cols), F.lit(0)).cast("long"))
    long = counts.unpivot([], [*cols, "__total__"], "column_name", "null_count")
    return long.select(F.lit(stage).alias("stage"), "column_name", "null_count")


def missing_patterns(
    df: DataFrame,
    cols: Sequence[str] = ("item", "price_per_unit", "quantity", "total_spent", "discount_applied"),
    flag_col: str = "discount_applied",
    flag_label: str = "discount",
) -> DataFrame:
    """Rows and percent per combination of missing ``cols``, plus ``__any__`` and ``__any_but_<flag>__`` rows.

    The pattern is the comma-joined names of the null columns, '' when none.
    Percentages are of all rows, rounded half away from zero to 2 places.
    """
    from retailflow.functions.money import ratio_2dp

    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    others = [c for c in cols if c != flag_col]
    per_row = df.select(
        F.array_join(names, ",").alias("pattern"),
        any_null(cols).alias("_any"),
        any_null(others).alias("_any_other"),
    )
    counts = per_row.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_any").alias("_any"),
        F.count_if("_any_other").alias("_any_other"),
    )
    total = F.sum("rows").over(_whole())
    pat = counts.select("pattern", "rows", total.alias("_all"), "_any", "_any_other")
    summary = pat.groupBy().agg(
        F.sum("_any").alias("any"), F.sum("_any_other").alias("other"), F.sum("rows").alias("all")
    )
    extra = summary.select(
        F.inline(
            F.array(
                F.struct(F.lit("__any__").alias("pattern"), F.col("any").cast("long").alias("rows")),
                F.struct(F.lit(f"__any_but_{flag_label}__").alias("pattern"), F.col("other").cast("long").alias("rows")),
            )
        ),
        F.col("all"),
    )
    rows = pat.select("pattern", "rows", F.col("_all").alias("all")).unionByName(extra)
    return rows.select("pattern", F.col("rows").cast("long").alias("rows"), ratio_2dp(F.col("rows"), F.col("all"), 100).alias("pct_rows"))


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()


def dependency_violations(std: DataFrame) -> DataFrame:
    """Keys that break the two lookups the repair relies on, as (rule, key, distinct_values).

    ``item_price``: items with more than one distinct price. ``category_price_item``:
    (category, price at 6 decimals) pairs with more than one distinct item; the key
    is the category ('' when null), `` | `` and the price with two decimals.
    Only rows with both item and price count. Empty when both dependencies hold.
    """
    rows = std.where(F.col("item").isNotNull() & F.col("price_per_unit").isNotNull())
    items = (
        rows.groupBy("item")
        .agg(F.count_distinct("price_per_unit").alias("distinct_values"))
        .where(F.col("distinct_values") > 1)
        .select(F.lit("item_price").alias("rule"), F.col("item").alias("key"), "distinct_values")
    )
    price = F.col("price_per_unit").try_cast("decimal(38,6)")
    pairs = (
        rows.groupBy("category", price.alias("price"))
        .agg(F.count_distinct("item").alias("distinct_values"))
        .where(F.col("distinct_values") > 1)
        .select(
            F.lit("category_price_item").alias("rule"),
            F.concat(
                F.coalesce(F.col("category"), F.lit("")), F.lit(" | "), F.col("price").cast("decimal(38,2)").cast("string")
            ).alias("key"),
            "distinct_values",
        )
    )
    return items.unionByName(pairs).withColumn("distinct_values", F.col("distinct_values").cast("long"))


def duplicate_id_report(raw: DataFrame, data_cols: Sequence[str]) -> DataFrame:
    """Ids (trimmed, case-sensitive, nulls left out) found on two or more raw rows.

    copies counts rows, versions distinct row contents as exported (nulls equal),
    raw_ids distinct untrimmed spellings; first and last line numbers are given.
    """
    from retailflow.functions.text import strip_space

    lines = [F.min("first_line_no").alias("first_line_no"), F.max("last_line_no").alias("last_line_no")]
    # Each step combines rows before it shuffles: equal rows, then rows of one spelling, then spellings of one id.
    contents = (
        raw.where(F.col("transaction_id").isNotNull())
        .groupBy(*data_cols)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"))
    )
    spellings = contents.groupBy("transaction_id").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"), *lines)
    ids = spellings.groupBy(strip_space(F.col("transaction_id")).alias("transaction_id")).agg(
        F.sum("copies").alias("copies"), F.sum("versions").alias("versions"), F.count(F.lit(1)).alias("raw_ids"), *lines
    )
    return ids.where(F.col("copies") >= 2)
