"""Baskets, overdue customers, unusual days, subtotals and backtests, against plain pandas or hand-made rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from retailflow import jobs
from retailflow.plans import analytics, baskets, cleaning, estimates, export_checks


@pytest.fixture(scope="module")
def ledger_pdf(sf001):
    return pd.read_parquet(os.path.join(sf001, "txn_ledger.parquet"))


def test_cube_has_every_subtotal(spark, sf001, ledger_pdf):
    dims = ["year", "category", "location", "payment_method", "discount_applied"]
    expected = {}
    for n in range(6):
        for keys in combinations(dims, n):
            groups = ledger_pdf.groupby(list(keys)) if keys else [((), ledger_pdf)]
            for values, g in groups:
                at = dict(zip(keys, values))
                expected[tuple(at.get(d) for d in dims)] = (len(g), g.quantity.sum(), round(g.total_spent.sum(), 2))
    got = {tuple(r[d] for d in dims): (r.orders, r.units_sold, r.revenue) for r in jobs.sales_cube(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][:2] == v[:2] and abs(got[k][2] - v[2]) < 0.011 for k, v in expected.items())


def test_unusual_days_match_a_rolling_window(spark, sf001, ledger_pdf):
    gap = pd.Timestamp("2021-05-05").date()
    ledger = jobs._ledger(spark, sf001).where(f"transaction_date != '{gap}'")
    sold = ledger_pdf[ledger_pdf.transaction_date != gap].groupby("transaction_date").total_spent.sum()
    sold.index = pd.to_datetime(sold.index)
    sold = sold.asfreq("D", fill_value=0.0)
    before = sold.shift(1).rolling(28)
    off = (sold - before.mean()) / before.std()
    for limit in (1.5, 3.0):
        got = {pd.Timestamp(r.transaction_date): r.deviation for r in analytics.unusual_sales_days(ledger, limit=limit).collect()}
        expected = off[off.abs() > limit]
        assert set(got) == set(expected.index)
        assert all(got[d] == pytest.approx(v, rel=1e-6) for d, v in expected.items())


def test_overdue_customers_match_their_own_habit(spark, sf001, ledger_pdf):
    latest = pd.Timestamp(ledger_pdf.transaction_date.max())
    expected = {}
    for customer, g in ledger_pdf.groupby("customer_id"):
        days = pd.to_datetime(pd.Series(sorted(g.transaction_date.unique())))
        away = (latest - days.iloc[-1]).days
        if len(days) > 1 and away > 3 * np.median(days.diff().dropna().dt.days):
            expected[customer] = (len(days), away, round(g.total_spent.sum(), 2))
    got = {r.customer_id: (r.visits, r.days_since_last, r.lifetime_spend) for r in jobs.overdue_customers(spark, sf001).collect()}
    assert got.keys() == expected.keys() and expected
    assert all(got[c] == pytest.approx(v) for c, v in expected.items())


def test_affinity_counts_customers_once(spark):
    rows = [("a", "x"), ("a", "y"), ("a", "y"), ("b", "y"), ("b", "x"), ("b", "z"), ("c", "x"), ("d", "Unknown Item")]
    sales = spark.createDataFrame([(c, i, "toys") for c, i in rows], "customer_id string, item string, category string")
    got = {(r.item_a, r.item_b): (r.customers_a, r.customers_b, r.customers_both, r.lift) for r in baskets.product_affinity(sales).collect()}
    assert got == {("x", "y"): (3, 2, 2, 2 * 4 / 6), ("x", "z"): (3, 1, 1, 4 / 3), ("y", "z"): (2, 1, 1, 2.0)}


def test_affinity_pairs_every_product_of_a_long_list(spark):
    names = [f"p{i:03d}" for i in range(2 * baskets.PART + 7)]
    bought = {"a": names, "b": names[::3], "c": names[baskets.PART - 1 : baskets.PART + 1]}
    rows = [(c, i, "toys") for c, items in bought.items() for i in items]
    sales = spark.createDataFrame(rows, "customer_id string, item string, category string")
    both = Counter(pair for items in bought.values() for pair in combinations(items, 2))
    assert {(r.item_a, r.item_b): r.customers_both for r in baskets.product_affinity(sales).collect()} == both


def test_recommendations_equal_a_search_of_the_whole_catalogue(spark):
    draw = random.Random(5)
    products = {f"p{i}": "abc"[i % 3] for i in range(30)} | {"only": "d"}
    rows = [(f"c{draw.randrange(12)}", draw.choice(list(products))) for _ in range(300)]
    rows += [("owns all", i) for i in products] + [("owns none", "Unknown Item")]
    rows = [(c, i, products.get(i, "a")) for c, i in rows]
    sales = spark.createDataFrame(rows, "customer_id string, item string, category string")
    sold = Counter(i for _, i, _ in rows if i in products)
    in_category = Counter(products[i] for _, i, _ in rows if i in products)
    expected = set()
    for customer in {c for c, _, _ in rows}:
        own = [(i, category) for c, i, category in rows if c == customer]
        orders = Counter(category for _, category in own)
        scores = []
        for item in products.keys() - {i for i, _ in own}:
            c = products[item]
            weight = (orders[c] + 10 * in_category[c] / sum(sold.values())) / (len(own) + 10)
            scores.append((-round(sold[item] / in_category[c] * weight, 9), item))
        expected |= {(customer, n, item, -score) for n, (score, item) in enumerate(sorted(scores)[:4], 1)}
    got = baskets.recommend_products(sales, k=4).collect()
    assert {(r.customer_id, r.place, r.item, round(r.score, 9)) for r in got} == expected


def test_recommendations_are_new_and_beat_chance(spark, ledger_pdf, sf001):
    known = ledger_pdf[ledger_pdf.item != "Unknown Item"]
    items, owned = set(known.item), known.groupby("customer_id").item.agg(set)
    got = jobs.recommend_products(spark, sf001).toPandas().sort_values(["customer_id", "place"])
    lists = got.groupby("customer_id")
    for customer in ledger_pdf.customer_id.unique():
        missing = items - owned.get(customer, set())
        rows = lists.get_group(customer) if customer in lists.groups else got.iloc[:0]
        assert list(rows.place) == list(range(1, min(5, len(missing)) + 1))
        assert set(rows.item) <= missing and rows.item.is_unique and rows.score.is_monotonic_decreasing

    cut = "2023-04"
    past, later = known[known.year_month < cut], known[known.year_month >= cut]
    before = past.groupby("customer_id").item.agg(set)
    bought = later.groupby("customer_id").item.agg(set)
    learned = baskets.recommend_products(jobs._ledger(spark, sf001).where(f"year_month < '{cut}'")).toPandas()
    hits = sum(i in bought.get(c, ()) for c, i in zip(learned.customer_id, learned.item))
    catalogue = set(past.item)
    chance = 0.0
    for customer, rows in learned.groupby("customer_id"):
        fresh = catalogue - before.get(customer, set())
        chance += len(rows) * len(bought.get(customer, set()) & fresh) / len(fresh)
    assert hits > chance


def test_backtest_equals_the_forecast_of_its_time(spark, sf001):
    ledger = jobs._ledger(spark, sf001)
    got = {(r.category, r.year_month): r for r in jobs.forecast_backtest(spark, sf001).collect()}
    months = sorted({m for _, m in got})
    assert len(months) == 12 and months[-1] == "2023-05"
    for month in (months[0], months[7]):
        for r in estimates.monthly_revenue_forecast(ledger, horizon=1, before_month=month).collect():
            assert got[r.category, month].forecast_revenue == pytest.approx(r.forecast_revenue, abs=0.011)


def test_hidden_values_are_never_answered_by_their_own_row(spark):
    rows = [
        (1, "food", "a", 2.0, 3.0, 6.0),
        (2, "food", "a", 2.5, 2.0, 5.0),
        (3, "food", "b", 4.0, 1.0, 4.0),
        (4, None, "c", 4.0, 1.0, None),
        (5, None, "c", 4.0, 2.0, 8.0),
    ]
    std = spark.createDataFrame(rows, "line_no long, category string, item string, price_per_unit double, quantity double, total_spent double")
    got = {r.hidden: (r.tested, r.recovered, r.correct, r.accuracy_pct) for r in export_checks.recovery_backtest(std).collect()}
    assert got == {
        "item": (4, 1, 1, 25.0),
        # Item a has another price on the other row; b falls back on total and quantity.
        "price_per_unit": (4, 4, 2, 50.0),
        "quantity": (4, 4, 4, 100.0),
        "total_spent": (4, 4, 4, 100.0),
        "item+price_per_unit": (4, 1, 1, 25.0),
    }
    empty = export_checks.recovery_backtest(std.limit(0)).collect()
    assert len(empty) == 5 and all((r.tested, r.accuracy_pct) == (0, None) for r in empty)


def test_drift_counts_every_row_once_per_column(spark, sf0001):
    rows = jobs.export_drift_check(spark, sf0001).toPandas()
    ledger = jobs._ledger(spark, sf0001).count()
    exported = cleaning.prepare_cleaning(jobs._raw(spark, sf0001)).finished.count()
    sums = rows.groupby("column_name")[["ledger_rows", "export_rows"]].sum()
    assert len(sums) == 5 and set(sums.ledger_rows) == {ledger} and set(sums.export_rows) == {exported}
    shift = 100 * rows.export_rows / exported - 100 * rows.ledger_rows / ledger
    assert (shift - rows.change_pts).abs().max() <= 0.0051
