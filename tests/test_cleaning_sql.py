"""Cleaning queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from retailflow import jobs
from retailflow.plans import cleaning
from tests.conftest import assert_same_rows, duck

NAMES = [
    "ingest_raw_export",
    "dedup_transactions",
    "standardize_fields",
    "item_price_lookup",
    "category_price_item_lookup",
    "recover_missing_values",
    "clean_transactions",
    "missing_patterns",
    "duplicate_id_report",
    "late_rows_report",
    "validate_clean_rules",
    "ledger_rule_check",
    "cleaning_audit",
    "dependency_violations",
    "legacy_rule_violations",
    "legacy_valid_rows",
    "legacy_ledger_backfill",
    "export_month_reconciliation",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    expected = duck(sf001).execute(getattr(cleaning, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, expected, tol=1e-12)


def _odd_dir():
    import os

    from tests.conftest import data_root

    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name", ["dedup_transactions", "missing_patterns", "recover_missing_values", "validate_clean_rules"])
def test_odd_tables_match_sql(spark, name):
    odd = _odd_dir()
    got = getattr(jobs, name)(spark, odd).collect()
    expected = duck(odd).execute(getattr(cleaning, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, expected, tol=1e-12)


def test_odd_tables_fail_the_clean_rules_and_nothing_is_returned(spark):
    from retailflow.operators.quality import RuleViolation

    with pytest.raises(RuleViolation):
        jobs.clean_transactions(spark, _odd_dir())
    run = cleaning.prepare_cleaning(jobs._raw(spark, _odd_dir()))
    unchecked = run.finished.select(*cleaning.CLEAN_COLUMNS).collect()
    expected = duck(_odd_dir()).execute(cleaning.CLEAN_TRANSACTIONS_SQL).fetchall()
    assert_same_rows(unchecked, expected, tol=1e-12)
