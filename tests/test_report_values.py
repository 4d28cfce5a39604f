"""Reports and insights over eight made-up sales, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from retailflow.operators.dedup import drop_exact_repeats
from retailflow.plans import insights
from retailflow.schema import CLEAN_SCHEMA

day = dt.date.fromisoformat

SALES = [
    # customer, category, item, price, quantity, total, payment, channel, date, discount
    ("C1", "Food", "F1", 10.0, 1, 10.0, "Cash", "Online", "2023-01-05", "Yes"),
    ("C1", "Food", "F1", 10.0, 3, 30.0, "Cash", "Online", "2023-01-20", "No"),
    ("C2", "Food", "F2", 20.0, 2, 40.0, "Card", "In-Store", "2023-02-10", "No"),
    ("C2", "Toys", "T1", 5.0, 4, 20.0, "Card", "Online", "2023-02-11", "Yes"),
    ("C3", "Toys", "T1", 5.0, 2, 10.0, "Cash", "In-Store", "2023-03-01", "Unknown"),
    ("C3", "Toys", "T2", 50.0, 1, 50.0, "Card", "In-Store", "2024-01-15", "Yes"),
    ("C1", "Food", "F2", 20.0, 1, 20.0, "Card", "Online", "2024-01-31", "No"),
    ("C4", "Toys", "T1", 5.0, 4, 20.0, "Cash", "Online", "2024-02-02", "Unknown"),
]


@pytest.fixture(scope="module")
def sales(spark):
    rows = []
    for i, (*start, date, discount) in enumerate(SALES):
        on = day(date)
        rows.append((f"T{i}", *start, on, discount, on.year, on.month, date[:7]))
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_only_the_first_of_equal_rows_stays(spark):
    rows = [(3, "a", None), (1, "a", None), (2, "a", "x"), (4, None, None), (5, None, None)]
    kept = drop_exact_repeats(spark.createDataFrame(rows, "line_no long, a string, b string"), ["a", "b"])
    assert sorted(r.line_no for r in kept.collect()) == [1, 2, 4]
