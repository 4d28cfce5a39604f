"""Approximate and model-based queries: error bounds against exact answers and held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from retailflow import jobs
from retailflow.plans import estimates


@pytest.fixture(scope="module")
def ledger_pdf(sf001):
    return pd.read_parquet(os.path.join(sf001, "txn_ledger.parquet"))


def test_distinct_customer_estimates_within_5_percent(spark, sf001, ledger_pdf):
    exact = ledger_pdf.groupby("year_month").customer_id.nunique()
    got = {r.year_month: r.customers_est for r in jobs.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    for ym, n in exact.items():
        assert abs(got[ym] - n) <= 0.05 * n


def test_quantile_estimates_within_rank_error(spark, sf001, ledger_pdf):
    got = jobs.approx_order_value_quantiles(spark, sf001).collect()
    assert len(got) == 5 * ledger_pdf.category.nunique()
    for r in got:
        values = np.sort(ledger_pdf.loc[ledger_pdf.category == r.category, "total_spent"].values)
        n = len(values)
        lo, hi = np.searchsorted(values, r.value_est, "left"), np.searchsorted(values, r.value_est, "right")
        assert lo <= r.q * n + 0.01 * n and hi >= r.q * n - 0.01 * n


def test_heavy_hitters_are_complete_and_exact(spark, sf001, ledger_pdf):
    counts = ledger_pdf.customer_id.value_counts()
    threshold = 0.005 * len(ledger_pdf)
    got = {r.customer_id: r.orders_est for r in jobs.heavy_hitter_customers(spark, sf001).collect()}
    assert got == {c: float(n) for c, n in counts.items() if n >= threshold}
    assert "CUST_GUEST" in got


def test_full_sample_is_exact_and_partial_sample_is_close(spark, sf001, ledger_pdf):
    ledger = jobs._ledger(spark, sf001)
    exact = ledger_pdf.groupby("category").total_spent.agg(["sum", "count"])
    full = {r.category: r for r in estimates.sampled_category_estimate(ledger, fraction=1.0).collect()}
    for cat, row in exact.iterrows():
        assert full[cat].est_orders == row["count"]
        assert abs(full[cat].est_revenue - row["sum"]) < 0.01
    part = estimates.sampled_category_estimate(ledger, fraction=0.2, seed=3).collect()
    for r in part:
        assert abs(r.est_revenue - exact.loc[r.category, "sum"]) <= 5 * r.est_revenue_se


def test_segments_label_every_customer_and_rank_by_spend(spark, sf001, ledger_pdf):
    seg = jobs.customer_value_segments(spark, sf001).toPandas()
    assert seg.customer_id.is_unique and len(seg) == ledger_pdf.customer_id.nunique()
    means = seg.groupby("segment").spend.apply(lambda s: np.log1p(s).mean())
    assert list(means.sort_values(ascending=False).index) == sorted(means.index)
    again = jobs.customer_value_segments(spark, sf001).toPandas()
    assert (seg.sort_values("customer_id").segment.values == again.sort_values("customer_id").segment.values).all()


@pytest.mark.parametrize("cut", ["2022-07", "2022-10", "2023-01", "2023-03"])
def test_forecast_beats_last_month_on_held_out_months(spark, sf001, ledger_pdf, cut):
    ledger = jobs._ledger(spark, sf001)
    fc = estimates.monthly_revenue_forecast(ledger, horizon=3, before_month=cut).toPandas()
    actual = ledger_pdf.groupby(["category", "year_month"]).total_spent.sum().rename("actual").reset_index()
    m = fc.merge(actual, on=["category", "year_month"])
    assert len(m) == 3 * ledger_pdf.category.nunique()
    mape = (abs(m.forecast_revenue - m.actual) / m.actual).mean()
    prev = (pd.Period(cut) - 1).strftime("%Y-%m")
    naive = actual[actual.year_month == prev][["category", "actual"]].rename(columns={"actual": "naive"})
    m2 = m.merge(naive, on="category")
    naive_mape = (abs(m2.naive - m2.actual) / m2.actual).mean()
    assert mape < naive_mape
    assert mape < 0.25


def test_bootstrap_interval_agrees_with_a_row_level_bootstrap(spark, sf001, ledger_pdf):
    got = jobs.discount_effect_interval(spark, sf001).first()
    yn = ledger_pdf[ledger_pdf.discount_applied.isin(["Yes", "No"])]
    y = yn.loc[yn.discount_applied == "Yes", "total_spent"].values
    n = yn.loc[yn.discount_applied == "No", "total_spent"].values
    assert abs(got.diff - (y.mean() - n.mean())) < 1e-3
    rng = np.random.default_rng(0)
    diffs = [rng.choice(y, len(y)).mean() - rng.choice(n, len(n)).mean() for _ in range(2000)]
    lo, hi = np.percentile(diffs, [2.5, 97.5])
    width = hi - lo
    assert abs(got.ci_low - lo) < 0.15 * width and abs(got.ci_high - hi) < 0.15 * width
    assert got.ci_low < got.diff < got.ci_high
