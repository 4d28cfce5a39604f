"""Analyses behind the headline findings: KPIs, price premium, seasonality, concentration, lifts.

All take the published ledger. Measures on money are exact where they are
ratios of whole cents or counts; means of per-product unit prices are doubles
rounded half away from zero. Several use a ``before_month`` cut-off that
defaults to the month of the latest sale, dropping a partial final month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.calendar import before_period, month_start
from retailflow.functions.money import cents, from_cents, ratio_2dp
from retailflow.operators.relational import (
    CENTS,
    ROWS,
    UNITS,
    grand_total,
    mean_order_value,
    revenue,
    sales_measures,
    share_pct,
    top_k,
    total_of_groups,
)
from retailflow.schema import UNKNOWN_ITEM


def _round2(c: Column) -> Column:
    return F.round(c, 2)


def latest_month(sales: DataFrame) -> Column:
    """year_month of the latest sale, as a scalar subquery."""
    return sales.agg(F.date_format(F.max("transaction_date"), "yyyy-MM")).scalar()


def _month_cutoff(sales: DataFrame, before_month: str | None) -> Column:
    return F.lit(before_month) if before_month is not None else latest_month(sales)


def _monthly_cents(sales: DataFrame, before_month: str | None) -> DataFrame:
    cutoff = _month_cutoff(sales, before_month)
    return sales_measures(sales.where(before_period(F.col("year_month"), cutoff)), ["year_month"])


def kpi_summary(sales: DataFrame) -> DataFrame:
    """Orders, revenue, mean order value, distinct customers, products and categories, first and last date."""
    m = sales.agg(
        F.count(F.lit(1)).alias(ROWS),
        F.sum(cents(F.col("total_spent"))).alias(CENTS),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(F.when(F.col("item") != UNKNOWN_ITEM, F.col("item"))).alias("products"),
        F.count_distinct("category").alias("categories"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    return m.select(
        F.col(ROWS).alias("orders"),
        from_cents(F.coalesce(F.col(CENTS), F.lit(0))).alias("revenue"),
        mean_order_value().alias("avg_order_value"),
        F.col("customers").cast("long"),
        F.col("products").cast("long"),
        F.col("categories").cast("long"),
        "first_date",
        "last_date",
    )


def _product_prices(sales: DataFrame) -> DataFrame:
    p = sales_measures(sales, ["item", "category"])
    return p.withColumn("unit_price", F.try_divide(F.col(CENTS).cast("double"), F.col(UNITS) * F.lit(100.0)))


def top_product_price_premium(sales: DataFrame, k: int = 10) -> DataFrame:
    """Mean unit price of the top k revenue products against all products, with the premium in percent."""
    p = _product_prices(sales)
    top = top_k(p, [F.col(CENTS).desc(), F.col("item"), F.col("category")], k).agg(F.avg("unit_price").alias("t"))
    everything = p.agg(F.avg("unit_price")).scalar()
    return top.select(
        _round2(F.col("t")).alias("top_avg_price"),
        _round2(everything).alias("all_avg_price"),
        _round2(F.try_divide(F.lit(100.0) * (F.col("t") - everything), everything)).alias("premium_pct"),
    )


def priciest_item_per_category(sales: DataFrame) -> DataFrame:
    """Per category, every item whose highest unit price equals the category's highest, with its revenue."""
    items = sales_measures(
        sales.where(F.col("item") != UNKNOWN_ITEM), ["category", "item"], F.max("price_per_unit").alias("price_per_unit")
    )
    top = F.max("price_per_unit").over(Window.partitionBy("category"))
    return (
        items.withColumn("_top", top)
        .where(F.col("price_per_unit") == F.col("_top"))
        .select("category", "item", "price_per_unit", revenue().alias("revenue"))
    )


def _pearson(x: str, y: str) -> Column:
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    ok = (F.count(F.lit(1)) >= 2) & (sx > 0) & (sy > 0)
    return F.when(ok, F.covar_pop(x, y) / (sx * sy))


def price_correlations(sales: DataFrame) -> DataFrame:
    """Pearson correlation across products of unit price with revenue and with orders."""
    p = _product_prices(sales.where(F.col("item") != UNKNOWN_ITEM)).select(
        "unit_price", from_cents(F.col(CENTS)).alias("rev"), F.col(ROWS).cast("double").alias("orders")
    )
    return p.agg(
        F.count(F.lit(1)).alias("products"),
        _pearson("unit_price", "rev").alias("corr_price_revenue"),
        _pearson("unit_price", "orders").alias("corr_price_orders"),
    )


def seasonal_lift(sales: DataFrame, before_month: str | None = None, highlight_month: int = 1) -> DataFrame:
    """Mean monthly revenue of one calendar month against all other months, and the lift in percent."""
    m = _monthly_cents(sales, before_month).withColumn(
        "_hit", F.substring("year_month", 6, 2).cast("int") == F.lit(highlight_month)
    )
    s = m.agg(
        F.count_if("_hit").cast("long").alias("nh"),
        F.count_if(~F.col("_hit")).cast("long").alias("no"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col(CENTS))), F.lit(0)).alias("sh"),
        F.coalesce(F.sum(F.when(~F.col("_hit"), F.col(CENTS))), F.lit(0)).alias("so"),
    )
    nh, no, sh, so = (F.col(c) for c in ("nh", "no", "sh", "so"))
    return s.select(
        nh.alias("months_highlight"),
        no.alias("months_other"),
        ratio_2dp(sh, nh * 100).alias("highlight_avg"),
        ratio_2dp(so, no * 100).alias("other_avg"),
        F.when((nh > 0) & (no > 0), ratio_2dp(sh * no - so * nh, so * nh, 100)).alias("lift_pct"),
    )


def peak_months(sales: DataFrame, before_month: str | None = None) -> DataFrame:
    """Every complete month with its revenue rank within its year and overall (ties share)."""
    m = _monthly_cents(sales, before_month).withColumn("year", F.substring("year_month", 1, 4).cast("int"))
    return m.select(
        "year_month",
        "year",
        revenue().alias("revenue"),
        F.rank().over(Window.partitionBy("year").orderBy(F.col(CENTS).desc())).cast("int").alias("rank_in_year"),
        F.rank().over(Window.orderBy(F.col(CENTS).desc())).cast("int").alias("rank_overall"),
    )


def customer_concentration(sales: DataFrame, k: int = 5) -> DataFrame:
    """Revenue share of the top k customers against an even split."""
    c = sales_measures(sales, ["customer_id"])
    top = top_k(c, [F.col(CENTS).desc(), F.col("customer_id")], k).agg(F.sum(CENTS).alias("tc"))
    customers = c.agg(F.count(F.lit(1))).scalar()
    whole = grand_total(c, CENTS)
    return top.select(
        customers.alias("customers"),
        from_cents(F.coalesce(F.col("tc"), F.lit(0))).alias("top_revenue"),
        share_pct(F.col("tc"), whole).alias("top_share_pct"),
        share_pct(F.least(F.lit(k).cast("long"), customers), customers).alias("even_share_pct"),
    )


def discount_lift(sales: DataFrame) -> DataFrame:
    """Mean order value and quantity of discounted against undiscounted orders, with lifts in percent."""
    is_yes = F.col("discount_applied") == "Yes"
    is_no = F.col("discount_applied") == "No"
    t = cents(F.col("total_spent"))
    s = sales.agg(
        F.count_if(is_yes).cast("long").alias("ny"),
        F.count_if(is_no).cast("long").alias("nn"),
        F.coalesce(F.sum(F.when(is_yes, t)), F.lit(0)).alias("cy"),
        F.coalesce(F.sum(F.when(is_no, t)), F.lit(0)).alias("cn"),
        F.coalesce(F.sum(F.when(is_yes, F.col("quantity"))), F.lit(0)).alias("qy"),
        F.coalesce(F.sum(F.when(is_no, F.col("quantity"))), F.lit(0)).alias("qn"),
    )
    ny, nn, cy, cn, qy, qn = (F.col(c) for c in ("ny", "nn", "cy", "cn", "qy", "qn"))
    both = (ny > 0) & (nn > 0)
    return s.select(
        ratio_2dp(cy, ny * 100).alias("aov_yes"),
        ratio_2dp(cn, nn * 100).alias("aov_no"),
        F.when(both, ratio_2dp(cy * nn - cn * ny, cn * ny, 100)).alias("aov_lift_pct"),
        ratio_2dp(qy, ny).alias("qty_yes"),
        ratio_2dp(qn, nn).alias("qty_no"),
        F.when(both, ratio_2dp(qy * nn - qn * ny, qn * ny, 100)).alias("qty_lift_pct"),
    )


def channel_share(sales: DataFrame) -> DataFrame:
    """Revenue, orders and share of total revenue per sales channel."""
    m = sales_measures(sales, ["location"])
    whole = total_of_groups(CENTS)
    return m.select(
        "location", revenue().alias("revenue"), F.col(ROWS).alias("orders"), share_pct(F.col(CENTS), whole).alias("revenue_share_pct")
    )


def product_tail(sales: DataFrame, k: int = 10) -> DataFrame:
    """Mean orders of the k weakest products against all products, and their share of revenue."""
    p = sales_measures(sales, ["item", "category"])
    tail = top_k(p, [F.col(CENTS), F.col("item"), F.col("category")], k).agg(
        F.count(F.lit(1)).alias("n"), F.sum(ROWS).alias("o"), F.sum(CENTS).alias("c")
    )
    products = p.agg(F.count(F.lit(1))).scalar()
    rows = grand_total(p, ROWS)
    whole = grand_total(p, CENTS)
    return tail.select(
        F.col("n").cast("long").alias("tail_products"),
        ratio_2dp(F.col("o"), F.col("n")).alias("tail_avg_orders"),
        ratio_2dp(rows, products).alias("all_avg_orders"),
        share_pct(F.col("c"), whole).alias("tail_revenue_share_pct"),
    )


def monthly_baseline(sales: DataFrame, before_month: str | None = None, highlight_month: int = 1) -> DataFrame:
    """Complete months with month start, a highlight flag and the plain mean of their revenue."""
    m = _monthly_cents(sales, before_month)
    mean = F.avg(F.col(CENTS).cast("double")).over(Window.partitionBy()) / F.lit(100.0)
    return m.select(
        "year_month",
        month_start(F.col("year_month")).alias("month_start"),
        revenue().alias("revenue"),
        F.col(ROWS).alias("orders"),
        F.col(UNITS).alias("units_sold"),
        (F.substring("year_month", 6, 2).cast("int") == F.lit(highlight_month)).alias("is_highlight"),
        mean.alias("baseline_revenue"),
    ).orderBy("year_month")


def segment_comparison(sales: DataFrame) -> DataFrame:
    """Mean order value per sales channel and for discounted against undiscounted orders."""
    channels = sales_measures(sales, ["location"]).select(
        F.lit("channel").alias("dimension"), F.col("location").alias("segment"), mean_order_value().alias("avg_order_value")
    )
    discounts = sales_measures(sales.where(F.col("discount_applied").isin("Yes", "No")), ["discount_applied"]).select(
        F.lit("discount").alias("dimension"), F.col("discount_applied").alias("segment"), mean_order_value().alias("avg_order_value")
    )
    return channels.unionByName(discounts)


# DuckDB statements of the same analyses over a view named ``txn_ledger``.
# Cents are CAST(round(total_spent * 100) AS HUGEINT); a ratio n / d rounded half
# away from zero to hundredths is sign(n * d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) / 100.

KPI_SUMMARY_SQL = """
WITH s AS (SELECT *, CAST(round(total_spent * 100) AS HUGEINT) AS c FROM txn_ledger)
SELECT COUNT(*) AS orders,
       CAST(COALESCE(SUM(c), 0) AS DOUBLE) / 100 AS revenue,
       CAST(sign(SUM(c)) * ((2 * abs(SUM(c)) + COUNT(*)) // (2 * NULLIF(COUNT(*), 0))) AS DOUBLE) / 100 AS avg_order_value,
       COUNT(DISTINCT customer_id) AS customers,
       COUNT(DISTINCT CASE WHEN item <> 'Unknown Item' THEN item END) AS products,
       COUNT(DISTINCT category) AS categories,
       MIN(transaction_date) AS first_date, MAX(transaction_date) AS last_date
FROM s
"""

CHANNEL_SHARE_SQL = """
WITH g AS (SELECT location, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c, COUNT(*) AS n
           FROM txn_ledger GROUP BY location),
t AS (SELECT SUM(c) AS tc FROM g)
SELECT location, CAST(c AS DOUBLE) / 100 AS revenue, n AS orders,
       CAST(sign(c) * ((2 * abs(c * 10000) + tc) // (2 * tc)) AS DOUBLE) / 100 AS revenue_share_pct
FROM g, t
"""

SEGMENT_COMPARISON_SQL = """
WITH s AS (SELECT *, CAST(round(total_spent * 100) AS HUGEINT) AS c FROM txn_ledger),
g AS (SELECT 'channel' AS dimension, location AS segment, SUM(c) AS c, COUNT(*) AS n FROM s GROUP BY location
      UNION ALL
      SELECT 'discount', discount_applied, SUM(c), COUNT(*) FROM s
      WHERE discount_applied IN ('Yes', 'No') GROUP BY discount_applied)
SELECT dimension, segment, CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_order_value FROM g
"""

DISCOUNT_LIFT_SQL = """
WITH s AS (SELECT *, CAST(round(total_spent * 100) AS HUGEINT) AS c FROM txn_ledger),
a AS (SELECT COUNT(*) FILTER (WHERE discount_applied = 'Yes') AS ny,
             COUNT(*) FILTER (WHERE discount_applied = 'No') AS nn,
             COALESCE(SUM(c) FILTER (WHERE discount_applied = 'Yes'), 0) AS cy,
             COALESCE(SUM(c) FILTER (WHERE discount_applied = 'No'), 0) AS cn,
             CAST(COALESCE(SUM(quantity) FILTER (WHERE discount_applied = 'Yes'), 0) AS HUGEINT) AS qy,
             CAST(COALESCE(SUM(quantity) FILTER (WHERE discount_applied = 'No'), 0) AS HUGEINT) AS qn
      FROM s)
SELECT CAST(sign(cy) * ((2 * abs(cy) + ny) // (2 * NULLIF(ny, 0))) AS DOUBLE) / 100 AS aov_yes,
       CAST(sign(cn) * ((2 * abs(cn) + nn) // (2 * NULLIF(nn, 0))) AS DOUBLE) / 100 AS aov_no,
       CASE WHEN ny > 0 AND nn > 0 THEN CAST(sign((cy * nn - cn * ny) * cn) * ((2 * abs((cy * nn - cn * ny) * 10000) + abs(cn * ny))
            // (2 * abs(NULLIF(cn * ny, 0)))) AS DOUBLE) / 100 END AS aov_lift_pct,
       CAST(sign(qy) * ((2 * abs(qy * 100) + ny) // (2 * NULLIF(ny, 0))) AS DOUBLE) / 100 AS qty_yes,
       CAST(sign(qn) * ((2 * abs(qn * 100) + nn) // (2 * NULLIF(nn, 0))) AS DOUBLE) / 100 AS qty_no,
       CASE WHEN ny > 0 AND nn > 0 THEN CAST(sign((qy * nn - qn * ny) * qn) * ((2 * abs((qy * nn - qn * ny) * 10000) + abs(qn * ny))
            // (2 * abs(NULLIF(qn * ny, 0)))) AS DOUBLE) / 100 END AS qty_lift_pct
FROM a
"""

CUSTOMER_CONCENTRATION_SQL = """
WITH g AS (SELECT customer_id, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c FROM txn_ledger GROUP BY customer_id),
t AS (SELECT SUM(c) AS tc, COUNT(*) AS nc FROM g),
k AS (SELECT SUM(c) AS kc FROM (SELECT c FROM g ORDER BY c DESC, customer_id LIMIT 5))
SELECT nc AS customers, CAST(kc AS DOUBLE) / 100 AS top_revenue,
       CAST(sign(kc) * ((2 * abs(kc * 10000) + tc) // (2 * tc)) AS DOUBLE) / 100 AS top_share_pct,
       CAST((2 * least(5, nc) * 10000 + nc) // (2 * nc) AS DOUBLE) / 100 AS even_share_pct
FROM t, k
"""

PRODUCT_TAIL_SQL = """
WITH g AS (SELECT item, category, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c, COUNT(*) AS n
           FROM txn_ledger GROUP BY item, category),
t AS (SELECT SUM(c) AS tc, SUM(n) AS tn, COUNT(*) AS np FROM g),
k AS (SELECT COUNT(*) AS kp, SUM(n) AS kn, SUM(c) AS kc
      FROM (SELECT c, n FROM g ORDER BY c, item, category LIMIT 10))
SELECT kp AS tail_products,
       CAST((2 * kn * 100 + kp) // (2 * kp) AS DOUBLE) / 100 AS tail_avg_orders,
       CAST((2 * tn * 100 + np) // (2 * np) AS DOUBLE) / 100 AS all_avg_orders,
       CAST(sign(kc) * ((2 * abs(kc * 10000) + tc) // (2 * tc)) AS DOUBLE) / 100 AS tail_revenue_share_pct
FROM k, t
"""

SEASONAL_LIFT_SQL = """
WITH m AS (SELECT year_month, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c FROM txn_ledger
           WHERE year_month < (SELECT strftime(max(transaction_date), '%Y-%m') FROM txn_ledger)
           GROUP BY year_month),
a AS (SELECT COUNT(*) FILTER (WHERE CAST(substr(year_month, 6, 2) AS INT) = 1) AS nh,
             COUNT(*) FILTER (WHERE CAST(substr(year_month, 6, 2) AS INT) <> 1) AS no,
             COALESCE(SUM(c) FILTER (WHERE CAST(substr(year_month, 6, 2) AS INT) = 1), 0) AS sh,
             COALESCE(SUM(c) FILTER (WHERE CAST(substr(year_month, 6, 2) AS INT) <> 1), 0) AS so
      FROM m)
SELECT nh AS months_highlight, no AS months_other,
       CAST(sign(sh) * ((2 * abs(sh) + nh) // (2 * NULLIF(nh, 0))) AS DOUBLE) / 100 AS highlight_avg,
       CAST(sign(so) * ((2 * abs(so) + no) // (2 * NULLIF(no, 0))) AS DOUBLE) / 100 AS other_avg,
       CASE WHEN nh > 0 AND no > 0 THEN CAST(sign((sh * no - so * nh) * so) * ((2 * abs((sh * no - so * nh) * 10000) + abs(so * nh))
            // (2 * abs(NULLIF(so * nh, 0)))) AS DOUBLE) / 100 END AS lift_pct
FROM a
"""

PEAK_MONTHS_SQL = """
WITH m AS (SELECT year_month, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c FROM txn_ledger
           WHERE year_month < (SELECT strftime(max(transaction_date), '%Y-%m') FROM txn_ledger)
           GROUP BY year_month)
SELECT year_month, CAST(substr(year_month, 1, 4) AS INTEGER) AS year, CAST(c AS DOUBLE) / 100 AS revenue,
       CAST(rank() OVER (PARTITION BY substr(year_month, 1, 4) ORDER BY c DESC) AS INTEGER) AS rank_in_year,
       CAST(rank() OVER (ORDER BY c DESC) AS INTEGER) AS rank_overall
FROM m
"""

MONTHLY_BASELINE_SQL = """
WITH m AS (SELECT year_month, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c, COUNT(*) AS orders,
                  CAST(SUM(quantity) AS BIGINT) AS units_sold
           FROM txn_ledger
           WHERE year_month < (SELECT strftime(max(transaction_date), '%Y-%m') FROM txn_ledger)
           GROUP BY year_month)
SELECT year_month, CAST(year_month || '-01' AS DATE) AS month_start, CAST(c AS DOUBLE) / 100 AS revenue,
       orders, units_sold, CAST(substr(year_month, 6, 2) AS INT) = 1 AS is_highlight,
       AVG(CAST(c AS DOUBLE)) OVER () / 100 AS baseline_revenue
FROM m ORDER BY year_month
"""

PRICIEST_ITEM_PER_CATEGORY_SQL = """
WITH g AS (SELECT category, item, MAX(price_per_unit) AS price_per_unit,
                  SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c
           FROM txn_ledger WHERE item <> 'Unknown Item' GROUP BY category, item)
SELECT category, item, price_per_unit, CAST(c AS DOUBLE) / 100 AS revenue
FROM g QUALIFY price_per_unit = MAX(price_per_unit) OVER (PARTITION BY category)
"""

TOP_PRODUCT_PRICE_PREMIUM_SQL = """
WITH g AS (SELECT item, category, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c, SUM(quantity) AS u
           FROM txn_ledger GROUP BY item, category),
p AS (SELECT item, category, c, CAST(c AS DOUBLE) / (u * 100.0) AS unit_price FROM g),
t AS (SELECT AVG(unit_price) AS t FROM (SELECT unit_price FROM p ORDER BY c DESC, item, category LIMIT 10)),
a AS (SELECT AVG(unit_price) AS a FROM p)
SELECT round(t, 2) AS top_avg_price, round(a, 2) AS all_avg_price, round(100.0 * (t - a) / NULLIF(a, 0), 2) AS premium_pct
FROM t, a
"""

PRICE_CORRELATIONS_SQL = """
WITH g AS (SELECT item, category, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c, SUM(quantity) AS u, COUNT(*) AS n
           FROM txn_ledger WHERE item <> 'Unknown Item' GROUP BY item, category),
p AS (SELECT CAST(c AS DOUBLE) / (u * 100.0) AS unit_price, CAST(c AS DOUBLE) / 100 AS rev, CAST(n AS DOUBLE) AS orders FROM g)
SELECT COUNT(*) AS products,
       CASE WHEN COUNT(*) >= 2 AND stddev_pop(unit_price) > 0 AND stddev_pop(rev) > 0 THEN corr(unit_price, rev) END AS corr_price_revenue,
       CASE WHEN COUNT(*) >= 2 AND stddev_pop(unit_price) > 0 AND stddev_pop(orders) > 0 THEN corr(unit_price, orders) END AS corr_price_orders
FROM p
"""
