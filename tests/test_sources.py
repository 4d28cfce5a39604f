"""Readers and writers: raw CSV in file order, clean CSV round trip, ledger layout."""

from __future__ import annotations

import csv
import os
import random

import pytest

from retailflow import jobs
from retailflow.schema import CLEAN_COLUMNS

RAW_HEADERS = {
    "transaction_id": "Transaction ID",
    "customer_id": "Customer ID",
    "category": "Category",
    "item": "Item",
    "price_per_unit": "Price Per Unit",
    "quantity": "Quantity",
    "total_spent": "Total Spent",
    "payment_method": "Payment Method",
    "location": "Location",
    "transaction_date": "Transaction Date",
    "discount_applied": "Discount Applied",
}


def test_column_names_are_normalised_and_collisions_rejected(spark):
    import pytest

    from retailflow.operators.standardize import normalize_column_names

    df = spark.createDataFrame([(1, 2)], "`Price Per Unit ` int, `Total Spent` int")
    assert normalize_column_names(df).columns == ["price_per_unit", "total_spent"]
    clash = spark.createDataFrame([(1, 2)], "`A B` int, `a b` int")
    with pytest.raises(ValueError):
        normalize_column_names(clash)


def test_a_question_in_sql_is_answered_from_the_ledger(spark, sf0001):
    asked = jobs.query_ledger_sql(spark, sf0001, "SELECT COUNT(*) AS n, MIN(year) AS first FROM txn_ledger").first()
    ledger = jobs._ledger(spark, sf0001).collect()
    assert (asked["n"], asked["first"]) == (len(ledger), min(r.year for r in ledger))
