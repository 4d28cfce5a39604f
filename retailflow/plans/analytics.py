"""Customer, product, channel and calendar analyses over the published ledger.

Customer-level work pre-aggregates to one row per (customer, month) before any
window or join on the customer, so the guest account, which holds a tenth of
all rows or more, reaches later stages as a few dozen rows. Global ranks over
customers or products use range-partitioned positions rather than an
unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.money import ratio_2dp
from retailflow.operators.relational import (
    CENTS,
    ROWS,
    UNITS,
    grand_total,
    growth_pct,
    mean_order_value,
    previous_value,
    revenue,
    sales_measures,
    share_pct,
    total_of_groups,
    with_global_positions,
)
from retailflow.schema import UNKNOWN_ITEM


def _month_index(ym: Column) -> Column:
    """yyyy-MM as a whole number of months, for month arithmetic."""
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")


def customer_lifetime_summary(sales: DataFrame) -> DataFrame:
    """Every customer's spend, orders, mean order value, first and last purchase and spend rank."""
    c = sales_measures(
        sales,
        ["customer_id"],
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    )
    ranked = with_global_positions(c, CENTS, descending=True, rank_col="spend_rank")
    return ranked.select(
        "customer_id",
        revenue().alias("lifetime_spend"),
        F.col(ROWS).alias("orders"),
        mean_order_value().alias("avg_order_value"),
        "first_purchase",
        "last_purchase",
        "spend_rank",
    )


def customer_spend_deciles(sales: DataFrame) -> DataFrame:
    """Every customer's spend decile, 1 for the top tenth (spend descending, then id)."""
    c = sales_measures(sales, ["customer_id"])
    n = c.agg(F.count(F.lit(1))).scalar()
    pos = with_global_positions(c, CENTS, True, [F.col("customer_id")], rank_col=None, position_col="_p")
    decile = (F.lit(1) + F.floor(F.lit(10) * (F.col("_p") - 1) / n)).cast("int")
    return pos.select("customer_id", revenue().alias("lifetime_spend"), decile.alias("decile"))


def product_performance(sales: DataFrame) -> DataFrame:
    """Every product's revenue, units, orders, mean unit price, revenue share and revenue rank."""
    p = sales_measures(sales, ["item", "category"])
    whole = grand_total(p, CENTS)
    ranked = with_global_positions(p, CENTS, descending=True, rank_col="revenue_rank")
    return ranked.select(
        "item",
        "category",
        revenue().alias("revenue"),
        F.col(UNITS).alias("units_sold"),
        F.col(ROWS).alias("orders"),
        ratio_2dp(F.col(CENTS), F.col(UNITS) * 100).alias("avg_unit_price"),
        share_pct(F.col(CENTS), whole).alias("revenue_share_pct"),
        "revenue_rank",
    )


def top_products_per_category(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the most revenue within each category, with their position."""
    p = sales_measures(sales, ["category", "item"])
    pos = F.row_number().over(Window.partitionBy("category").orderBy(F.col(CENTS).desc(), F.col("item")))
    return (
        p.withColumn("category_rank", pos.cast("int"))
        .where(F.col("category_rank") <= k)
        .select(
            "category",
            "item",
            revenue().alias("revenue"),
            F.col(UNITS).alias("units_sold"),
            F.col(ROWS).alias("orders"),
            "category_rank",
        )
    )


def payment_by_channel(sales: DataFrame) -> DataFrame:
    """Orders, share of the channel's orders and revenue per (location, payment method)."""
    m = sales_measures(sales, ["location", "payment_method"])
    per_channel = F.sum(ROWS).over(Window.partitionBy("location"))
    return m.select(
        "location",
        "payment_method",
        F.col(ROWS).alias("orders"),
        share_pct(F.col(ROWS), per_channel).alias("channel_share_pct"),
        revenue().alias("revenue"),
    )


def _customer_months(sales: DataFrame) -> DataFrame:
    """One row per (customer, month) with revenue cents and orders, plus the customer's first month."""
    cm = sales_measures(sales, ["customer_id", "year_month"])
    return cm.withColumn("cohort_month", F.min("year_month").over(Window.partitionBy("customer_id")))


def customer_cohort_revenue(sales: DataFrame) -> DataFrame:
    """Active customers, orders and revenue by first-purchase month and calendar month."""
    cm = _customer_months(sales)
    g = cm.groupBy("cohort_month", "year_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum(ROWS).alias(ROWS), F.sum(CENTS).alias(CENTS)
    )
    return g.select(
        "cohort_month",
        "year_month",
        (_month_index(F.col("year_month")) - _month_index(F.col("cohort_month"))).cast("int").alias("months_since"),
        F.col("active_customers").cast("long"),
        F.col(ROWS).cast("long").alias("orders"),
        revenue().alias("revenue"),
    )


def new_vs_returning_customers(sales: DataFrame) -> DataFrame:
    """Per month, new and returning buying customers and the revenue of each group."""
    cm = _customer_months(sales).withColumn("_new", F.col("year_month") == F.col("cohort_month"))
    g = cm.groupBy("year_month").agg(
        F.count_if("_new").cast("long").alias("new_customers"),
        F.count_if(~F.col("_new")).cast("long").alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col(CENTS))), F.lit(0)).alias("_nc"),
        F.coalesce(F.sum(F.when(~F.col("_new"), F.col(CENTS))), F.lit(0)).alias("_rc"),
    )
    return g.select(
        "year_month",
        "new_customers",
        "returning_customers",
        revenue("_nc").alias("new_revenue"),
        revenue("_rc").alias("returning_revenue"),
    )


def discount_rate_by_category(sales: DataFrame) -> DataFrame:
    """How often a category's orders carry a discount, and how often the flag is unknown."""
    d = F.col("discount_applied")
    g = sales.groupBy("category").agg(
        F.count(F.lit(1)).alias(ROWS),
        F.count_if(d == "Yes").alias("_yes"),
        F.count_if(d == "No").alias("_no"),
        F.count_if(d == "Unknown").alias("_unknown"),
    )
    return g.select(
        "category",
        F.col(ROWS).alias("orders"),
        share_pct(F.col("_yes"), F.col("_yes") + F.col("_no")).alias("discounted_pct"),
        share_pct(F.col("_unknown"), F.col(ROWS)).alias("unknown_pct"),
    )


def monthly_category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, orders and units per (month, category) with the category's share of the month."""
    m = sales_measures(sales, ["year_month", "category"])
    month_total = F.sum(CENTS).over(Window.partitionBy("year_month"))
    return m.select(
        "year_month",
        "category",
        revenue().alias("revenue"),
        F.col(ROWS).alias("orders"),
        F.col(UNITS).alias("units_sold"),
        share_pct(F.col(CENTS), month_total).alias("month_share_pct"),
    )


def monthly_channel_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, orders and mean order value per (month, location)."""
    m = sales_measures(sales, ["year_month", "location"])
    return m.select(
        "year_month", "location", revenue().alias("revenue"), F.col(ROWS).alias("orders"), mean_order_value().alias("avg_order_value")
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, orders, units and exact distinct customers per sale date."""
    m = sales_measures(sales, ["transaction_date"], F.count_distinct("customer_id").alias("customers"))
    return m.select(
        "transaction_date",
        revenue().alias("revenue"),
        F.col(ROWS).alias("orders"),
        F.col(UNITS).alias("units_sold"),
        F.col("customers").cast("long"),
    )


def month_over_month_growth(sales: DataFrame) -> DataFrame:
    """Each month's revenue against the nearest earlier month present."""
    m = sales_measures(sales, ["year_month"]).withColumn("_prev", previous_value(CENTS, "year_month"))
    return m.select(
        "year_month",
        revenue().alias("revenue"),
        revenue("_prev").alias("prev_revenue"),
        growth_pct(F.col(CENTS), F.col("_prev")).alias("growth_pct"),
    )


def same_month_yoy_growth(sales: DataFrame) -> DataFrame:
    """Each month's revenue against the same calendar month twelve months earlier."""
    m = sales_measures(sales, ["year_month"]).select("year_month", CENTS)
    earlier = m.select(
        F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), 12), "yyyy-MM").alias("year_month"),
        F.col(CENTS).alias("_ly"),
    )
    j = m.join(earlier, "year_month", "left")
    return j.select(
        "year_month",
        revenue().alias("revenue"),
        revenue("_ly").alias("last_year_revenue"),
        growth_pct(F.col(CENTS), F.col("_ly")).alias("growth_pct"),
    )


def cumulative_revenue_by_year(sales: DataFrame) -> DataFrame:
    """Monthly revenue with the running year-to-date total of each year."""
    m = sales_measures(sales, ["year", "year_month"])
    ytd = F.sum(CENTS).over(
        Window.partitionBy("year").orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return m.withColumn("_ytd", ytd).select(
        F.col("year").cast("int"), "year_month", revenue().alias("revenue"), revenue("_ytd").alias("ytd_revenue")
    )


def item_price_changes(sales: DataFrame) -> DataFrame:
    """Items sold at more than one unit price: each price with its first and last date and orders."""
    price6 = F.col("price_per_unit").try_cast("decimal(38,6)")
    g = sales.where(F.col("item") != UNKNOWN_ITEM).groupBy("item", price6.alias("_p6")).agg(
        F.min("price_per_unit").alias("price_per_unit"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count(F.lit(1)).alias("orders"),
    )
    prices = F.count(F.lit(1)).over(Window.partitionBy("item"))
    return g.withColumn("_n", prices).where(F.col("_n") > 1).select(
        "item", "price_per_unit", "first_date", "last_date", F.col("orders").cast("long")
    )


def weekday_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, orders and mean order value per day of the week (1 = Monday), for staffing and promotions."""
    dow = ((F.dayofweek("transaction_date") + 5) % 7 + 1).alias("weekday")
    m = sales_measures(sales.select(dow, "total_spent", "quantity"), ["weekday"])
    whole = total_of_groups(CENTS)
    return m.select(
        F.col("weekday").cast("int"),
        F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), F.col("weekday") - 1), "EEEE").alias("day_name"),
        revenue().alias("revenue"),
        F.col(ROWS).alias("orders"),
        mean_order_value().alias("avg_order_value"),
        share_pct(F.col(CENTS), whole).alias("revenue_share_pct"),
    )


def customer_repeat_rate(sales: DataFrame) -> DataFrame:
    """Per month, buying customers and the share of them who had bought in an earlier month."""
    cm = _customer_months(sales).withColumn("_returning", F.col("year_month") > F.col("cohort_month"))
    g = cm.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("_returning").alias("_r")
    )
    return g.select(
        "year_month", F.col("customers").cast("long"), share_pct(F.col("_r"), F.col("customers")).alias("repeat_pct")
    )


# DuckDB statements of the same analyses over a view named ``txn_ledger``.
# Cents are CAST(round(total_spent * 100) AS HUGEINT); a ratio n / d rounded half
# away from zero to hundredths is sign(n * d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) / 100.


def sales_cube(sales: DataFrame) -> DataFrame:
    """Totals for every combination of year, category, channel, payment method and discount; null means all.

    Rows are reduced to one per full combination first, so only those few are
    repeated for the 32 kinds of subtotal.
    """
    dimensions = ["year", "category", "location", "payment_method", "discount_applied"]
    totals = sales_measures(sales, dimensions).cube(*dimensions).agg(*[F.sum(c).alias(c) for c in (CENTS, ROWS, UNITS)])
    return totals.select(
        *dimensions,
        F.col(ROWS).alias("orders"),
        revenue().alias("revenue"),
        F.col(UNITS).alias("units_sold"),
        mean_order_value().alias("avg_order_value"),
    )


def unusual_sales_days(sales: DataFrame, days: int = 28, limit: float = 3.0) -> DataFrame:
    """Days whose revenue lies more than ``limit`` standard deviations off the mean of the ``days`` before.

    Days without sales count as 0 and can be unusual themselves. The windows
    run over one row per calendar day.
    """
    sold = sales_measures(sales, ["transaction_date"])
    following = F.lead("transaction_date").over(Window.orderBy("transaction_date"))
    sold = sold.withColumn("_until", F.coalesce(F.date_sub(following, 1), F.col("transaction_date")))
    every = F.sequence("transaction_date", "_until")
    calendar = sold.select(F.col("transaction_date").alias("_sold"), CENTS, F.explode(every).alias("transaction_date"))
    calendar = calendar.withColumn(CENTS, F.when(F.col("_sold") == F.col("transaction_date"), F.col(CENTS)).otherwise(0))
    before = Window.orderBy("transaction_date").rowsBetween(-days, -1)
    seen = calendar.select(
        "transaction_date",
        CENTS,
        F.count(CENTS).over(before).alias("_n"),
        F.avg(CENTS).over(before).alias("_mean"),
        F.stddev_samp(CENTS).over(before).alias("_spread"),
        (F.min(CENTS).over(before) < F.max(CENTS).over(before)).alias("_varied"),
    )
    # Days that were all alike have no spread to measure by.
    deviation = F.when(F.col("_varied"), F.try_divide(F.col(CENTS) - F.col("_mean"), F.col("_spread")))
    return (
        seen.where(F.col("_n") == days)
        .select("transaction_date", revenue().alias("revenue"), (F.col("_mean") / 100).alias("expected_revenue"), deviation.alias("deviation"))
        .where(F.abs("deviation") > limit)
    )


def overdue_customers(sales: DataFrame, factor: float = 3.0) -> DataFrame:
    """Customers away for more than ``factor`` times their median gap between visits, with what they have spent.

    Sales on one day are one visit, so a customer has at most one row per
    calendar day when the gaps are taken.
    """
    visits = sales_measures(sales, ["customer_id", "transaction_date"])
    previous = F.lag("transaction_date").over(Window.partitionBy("customer_id").orderBy("transaction_date"))
    habits = visits.withColumn("_gap", F.datediff("transaction_date", previous)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.max("transaction_date").alias("last_purchase"),
        F.percentile("_gap", 0.5).alias("typical_gap_days"),
        F.sum(CENTS).alias(CENTS),
    )
    latest = sales.agg(F.max("transaction_date")).scalar()
    away = habits.withColumn("days_since_last", F.datediff(latest, F.col("last_purchase")))
    return away.where(F.col("days_since_last") > F.col("typical_gap_days") * factor).select(
        "customer_id", "visits", "last_purchase", "typical_gap_days", "days_since_last", revenue().alias("lifetime_spend")
    )


CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH g AS (SELECT customer_id, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c, COUNT(*) AS n,
                  MIN(transaction_date) AS first_purchase, MAX(transaction_date) AS last_purchase
           FROM txn_ledger GROUP BY customer_id)
SELECT customer_id, CAST(c AS DOUBLE) / 100 AS lifetime_spend, n AS orders,
       CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_order_value,
       first_purchase, last_purchase, rank() OVER (ORDER BY c DESC) AS spend_rank
FROM g
"""

CUSTOMER_SPEND_DECILES_SQL = """
WITH g AS (SELECT customer_id, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c FROM txn_ledger GROUP BY customer_id),
p AS (SELECT customer_id, c, row_number() OVER (ORDER BY c DESC, customer_id) AS p, COUNT(*) OVER () AS n FROM g)
SELECT customer_id, CAST(c AS DOUBLE) / 100 AS lifetime_spend, CAST(1 + (10 * (p - 1)) // n AS INTEGER) AS decile FROM p
"""

PRODUCT_PERFORMANCE_SQL = """
WITH g AS (SELECT item, category, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c,
                  CAST(SUM(quantity) AS HUGEINT) AS u, COUNT(*) AS n
           FROM txn_ledger GROUP BY item, category),
t AS (SELECT SUM(c) AS tc FROM g)
SELECT item, category, CAST(c AS DOUBLE) / 100 AS revenue, CAST(u AS BIGINT) AS units_sold, n AS orders,
       CAST(sign(c * u) * ((2 * abs(c) + abs(u)) // (2 * abs(NULLIF(u, 0)))) AS DOUBLE) / 100 AS avg_unit_price,
       CAST(sign(c) * ((2 * abs(c * 10000) + tc) // (2 * tc)) AS DOUBLE) / 100 AS revenue_share_pct,
       rank() OVER (ORDER BY c DESC) AS revenue_rank
FROM g, t
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH g AS (SELECT category, item, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c,
                  CAST(SUM(quantity) AS BIGINT) AS units_sold, COUNT(*) AS orders
           FROM txn_ledger GROUP BY category, item),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY c DESC, item) AS category_rank FROM g)
SELECT category, item, CAST(c AS DOUBLE) / 100 AS revenue, units_sold, orders, CAST(category_rank AS INTEGER) AS category_rank
FROM r WHERE category_rank <= 3
"""

PAYMENT_BY_CHANNEL_SQL = """
WITH g AS (SELECT location, payment_method, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c, COUNT(*) AS n
           FROM txn_ledger GROUP BY location, payment_method),
w AS (SELECT *, SUM(n) OVER (PARTITION BY location) AS ln FROM g)
SELECT location, payment_method, n AS orders,
       CAST((2 * n * 10000 + ln) // (2 * ln) AS DOUBLE) / 100 AS channel_share_pct,
       CAST(c AS DOUBLE) / 100 AS revenue
FROM w
"""

CUSTOMER_COHORT_REVENUE_SQL = """
WITH f AS (SELECT customer_id, strftime(MIN(transaction_date), '%Y-%m') AS cohort_month FROM txn_ledger GROUP BY customer_id),
s AS (SELECT l.*, f.cohort_month, CAST(round(total_spent * 100) AS HUGEINT) AS c
      FROM txn_ledger l JOIN f USING (customer_id))
SELECT cohort_month, year_month,
       CAST((CAST(substr(year_month, 1, 4) AS INT) * 12 + CAST(substr(year_month, 6, 2) AS INT))
          - (CAST(substr(cohort_month, 1, 4) AS INT) * 12 + CAST(substr(cohort_month, 6, 2) AS INT)) AS INTEGER) AS months_since,
       COUNT(DISTINCT customer_id) AS active_customers, COUNT(*) AS orders, CAST(SUM(c) AS DOUBLE) / 100 AS revenue
FROM s GROUP BY cohort_month, year_month
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = """
WITH f AS (SELECT customer_id, strftime(MIN(transaction_date), '%Y-%m') AS cohort_month FROM txn_ledger GROUP BY customer_id),
s AS (SELECT l.*, l.year_month = f.cohort_month AS is_new, CAST(round(total_spent * 100) AS HUGEINT) AS c
      FROM txn_ledger l JOIN f USING (customer_id))
SELECT year_month,
       COUNT(DISTINCT customer_id) FILTER (WHERE is_new) AS new_customers,
       COUNT(DISTINCT customer_id) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(COALESCE(SUM(c) FILTER (WHERE is_new), 0) AS DOUBLE) / 100 AS new_revenue,
       CAST(COALESCE(SUM(c) FILTER (WHERE NOT is_new), 0) AS DOUBLE) / 100 AS returning_revenue
FROM s GROUP BY year_month
"""

DISCOUNT_RATE_BY_CATEGORY_SQL = """
WITH g AS (SELECT category, COUNT(*) AS n,
                  COUNT(*) FILTER (WHERE discount_applied = 'Yes') AS y,
                  COUNT(*) FILTER (WHERE discount_applied = 'No') AS o,
                  COUNT(*) FILTER (WHERE discount_applied = 'Unknown') AS u
           FROM txn_ledger GROUP BY category)
SELECT category, n AS orders,
       CAST((2 * y * 10000 + (y + o)) // (2 * NULLIF(y + o, 0)) AS DOUBLE) / 100 AS discounted_pct,
       CAST((2 * u * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS unknown_pct
FROM g
"""

MONTHLY_CATEGORY_REVENUE_SQL = """
WITH g AS (SELECT year_month, category, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c, COUNT(*) AS orders,
                  CAST(SUM(quantity) AS BIGINT) AS units_sold
           FROM txn_ledger GROUP BY year_month, category),
w AS (SELECT *, SUM(c) OVER (PARTITION BY year_month) AS mc FROM g)
SELECT year_month, category, CAST(c AS DOUBLE) / 100 AS revenue, orders, units_sold,
       CAST(sign(c * mc) * ((2 * abs(c * 10000) + abs(mc)) // (2 * abs(NULLIF(mc, 0)))) AS DOUBLE) / 100 AS month_share_pct
FROM w
"""

MONTHLY_CHANNEL_REVENUE_SQL = """
WITH g AS (SELECT year_month, location, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c, COUNT(*) AS n
           FROM txn_ledger GROUP BY year_month, location)
SELECT year_month, location, CAST(c AS DOUBLE) / 100 AS revenue, n AS orders,
       CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_order_value
FROM g
"""

DAILY_REVENUE_SQL = """
SELECT transaction_date, CAST(SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS DOUBLE) / 100 AS revenue,
       COUNT(*) AS orders, CAST(SUM(quantity) AS BIGINT) AS units_sold, COUNT(DISTINCT customer_id) AS customers
FROM txn_ledger GROUP BY transaction_date
"""

MONTH_OVER_MONTH_GROWTH_SQL = """
WITH m AS (SELECT year_month, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c FROM txn_ledger GROUP BY year_month),
l AS (SELECT year_month, c, LAG(c) OVER (ORDER BY year_month) AS p FROM m)
SELECT year_month, CAST(c AS DOUBLE) / 100 AS revenue, CAST(p AS DOUBLE) / 100 AS prev_revenue,
       CAST(sign((c - p) * p) * ((2 * abs((c - p) * 10000) + abs(p)) // (2 * abs(NULLIF(p, 0)))) AS DOUBLE) / 100 AS growth_pct
FROM l
"""

SAME_MONTH_YOY_GROWTH_SQL = """
WITH m AS (SELECT year_month, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c FROM txn_ledger GROUP BY year_month),
l AS (SELECT a.year_month, a.c, b.c AS p FROM m a
      LEFT JOIN m b ON b.year_month = strftime(CAST(a.year_month || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m'))
SELECT year_month, CAST(c AS DOUBLE) / 100 AS revenue, CAST(p AS DOUBLE) / 100 AS last_year_revenue,
       CAST(sign((c - p) * p) * ((2 * abs((c - p) * 10000) + abs(p)) // (2 * abs(NULLIF(p, 0)))) AS DOUBLE) / 100 AS growth_pct
FROM l
"""

CUMULATIVE_REVENUE_BY_YEAR_SQL = """
WITH m AS (SELECT year, year_month, SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c FROM txn_ledger GROUP BY year, year_month)
SELECT CAST(year AS INTEGER) AS year, year_month, CAST(c AS DOUBLE) / 100 AS revenue,
       CAST(SUM(c) OVER (PARTITION BY year ORDER BY year_month) AS DOUBLE) / 100 AS ytd_revenue
FROM m
"""

ITEM_PRICE_CHANGES_SQL = """
WITH g AS (SELECT item, CAST(price_per_unit AS DECIMAL(18,6)) AS p6, MIN(price_per_unit) AS price_per_unit,
                  MIN(transaction_date) AS first_date, MAX(transaction_date) AS last_date, COUNT(*) AS orders
           FROM txn_ledger WHERE item <> 'Unknown Item' GROUP BY item, p6)
SELECT item, price_per_unit, first_date, last_date, orders FROM g
QUALIFY COUNT(*) OVER (PARTITION BY item) > 1
"""

WEEKDAY_REVENUE_SQL = """
WITH g AS (SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday,
                  SUM(CAST(round(total_spent * 100) AS HUGEINT)) AS c, COUNT(*) AS n
           FROM txn_ledger GROUP BY 1),
t AS (SELECT SUM(c) AS tc FROM g)
SELECT weekday, dayname(DATE '2024-01-01' + (weekday - 1)) AS day_name, CAST(c AS DOUBLE) / 100 AS revenue, n AS orders,
       CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_order_value,
       CAST(sign(c) * ((2 * abs(c * 10000) + tc) // (2 * tc)) AS DOUBLE) / 100 AS revenue_share_pct
FROM g, t
"""

CUSTOMER_REPEAT_RATE_SQL = """
WITH f AS (SELECT customer_id, MIN(year_month) AS cohort_month FROM txn_ledger GROUP BY customer_id),
cm AS (SELECT DISTINCT l.customer_id, l.year_month, f.cohort_month FROM txn_ledger l JOIN f USING (customer_id))
SELECT year_month, COUNT(*) AS customers,
       CAST((2 * COUNT(*) FILTER (WHERE year_month > cohort_month) * 10000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS repeat_pct
FROM cm GROUP BY year_month
"""
