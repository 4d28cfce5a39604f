"""Insight and analytics queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from retailflow import jobs
from retailflow.plans import analytics, insights
from tests.conftest import assert_same_rows, duck

CASES = [
    (insights, n)
    for n in (
        "kpi_summary",
        "channel_share",
        "segment_comparison",
        "discount_lift",
        "customer_concentration",
        "product_tail",
        "seasonal_lift",
        "peak_months",
        "monthly_baseline",
        "priciest_item_per_category",
        "top_product_price_premium",
        "price_correlations",
    )
] + [
    (analytics, n)
    for n in (
        "customer_lifetime_summary",
        "customer_spend_deciles",
        "product_performance",
        "top_products_per_category",
        "payment_by_channel",
        "customer_cohort_revenue",
        "new_vs_returning_customers",
        "discount_rate_by_category",
        "monthly_category_revenue",
        "monthly_channel_revenue",
        "daily_revenue",
        "month_over_month_growth",
        "same_month_yoy_growth",
        "cumulative_revenue_by_year",
        "item_price_changes",
        "weekday_revenue",
        "customer_repeat_rate",
    )
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, sf001, module, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    expected = duck(sf001).execute(getattr(module, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, expected, tol=1e-9)


def test_ranks_do_not_depend_on_bucket_count(spark, sf001):
    from retailflow.operators.relational import with_global_positions
    from pyspark.sql import functions as F

    ledger = jobs._ledger(spark, sf001)
    per = ledger.groupBy("customer_id").agg(F.sum("quantity").alias("u"))
    a = with_global_positions(per, "u", True, [F.col("customer_id")], "r", "p", buckets=3)
    b = with_global_positions(per, "u", True, [F.col("customer_id")], "r", "p", buckets=17)
    ra = {r.customer_id: (r.r, r.u) for r in a.collect()}
    rb = {r.customer_id: (r.r, r.u) for r in b.collect()}
    assert ra == rb
    pos = sorted(r.p for r in a.collect())
    assert pos == list(range(1, len(pos) + 1))


def test_running_max_matches_a_single_window_and_is_stable(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from retailflow.operators.relational import with_running_max_before
    from retailflow.operators.standardize import standardize_fields

    std = standardize_fields(jobs._raw(spark, sf001)).select("line_no", "transaction_id", "transaction_date")
    w = Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    expected = {r.line_no: r.hw for r in std.select("line_no", F.max("transaction_date").over(w).alias("hw")).collect()}
    for buckets in (1, 5, 8):
        got = with_running_max_before(std, "line_no", "transaction_date", "hw", buckets)
        assert {r.line_no: r.hw for r in got.collect()} == expected
        assert {r.line_no: r.hw for r in got.select("line_no", "hw").collect()} == expected
