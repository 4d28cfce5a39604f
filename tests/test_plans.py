"""Physical plans: JVM-only expressions, bounded top-k, pruning at the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from retailflow import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


LEDGER_JOBS = [
    "top_products",
    "monthly_trend",
    "category_share",
    "top_customers",
    "order_value_by_channel",
    "bottom_products",
    "yearly_growth",
    "discount_impact",
    "payment_mix",
    "kpi_summary",
    "customer_lifetime_summary",
    "product_performance",
    "customer_cohort_revenue",
    "daily_revenue",
    "approx_order_value_quantiles",
]
EXPORT_JOBS = ["dedup_transactions", "standardize_fields", "late_rows_report", "duplicate_id_report", "missing_patterns"]


@pytest.mark.parametrize("name", LEDGER_JOBS + EXPORT_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, node


@pytest.mark.parametrize("name", ["top_products", "bottom_products", "top_customers"])
def test_top_k_is_bounded_not_a_full_sort(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "TakeOrderedAndProject" in text


def test_monthly_trend_reads_only_the_columns_it_needs(spark, sf0001):
    text = plan_text(jobs.monthly_trend(spark, sf0001))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("customer_id" not in line and "item" not in line for line in read)


def test_lookups_are_broadcast_after_their_size_is_measured(spark, sf0001):
    from retailflow.plans import cleaning

    run = cleaning.prepare_cleaning(jobs._raw(spark, sf0001))
    text = plan_text(run.recovered)
    assert text.count("BroadcastHashJoin") >= 2
    run.release()


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(map(tuple, jobs.category_share(spark, sf0001).collect()))
        b = sorted(map(tuple, jobs.clean_transactions(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == sorted(map(tuple, jobs.category_share(spark, sf0001).collect()))
    assert b == sorted(map(tuple, jobs.clean_transactions(spark, sf0001).collect()))


def test_every_cell_is_parsed_once(spark, sf0001):
    """No step of parsing is repeated within the plan, however often the next step uses its result."""
    text = plan_text(jobs.standardize_fields(spark, sf0001))
    assert text.count("translate(") == 3  # one for each measure
    assert text.count("trim(") == 9  # six texts and three measures
