"""Legacy export rules, restatements and null profiles against the row-by-row statement of the rules."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from retailflow import jobs
from retailflow.schema import CLEAN_COLUMNS
from tests import row_rules as ref


@pytest.fixture(scope="module")
def legacy_clean(sf001):
    return ref.clean(pd.read_parquet(os.path.join(sf001, "legacy_export.parquet")), day_first=True)


def _breaks(row, counts):
    out = []
    tid = row["transaction_id"]
    if tid is None or counts[tid] > 1:
        out.append("unique_id")
    p, q, t = row["price_per_unit"], row["quantity"], row["total_spent"]
    if not p > 0:
        out.append("positive_price")
    if not q > 0:
        out.append("positive_quantity")
    if not t > 0:
        out.append("positive_total")
    if not abs(p * q - t) < 0.01:
        out.append("identity")
    if row["transaction_date"] is None:
        out.append("date_present")
    return out


def test_legacy_rule_counts(spark, sf001, legacy_clean):
    rows = legacy_clean.to_dict("records")
    ids = [r["transaction_id"] for r in rows]
    distinct = len({i for i in ids if i is not None}) + (1 if any(i is None for i in ids) else 0)
    expected = {
        "unique_id": len(ids) - distinct,
        "null_id": sum(i is None for i in ids),
        "positive_price": sum(not r["price_per_unit"] > 0 for r in rows),
        "positive_quantity": sum(not r["quantity"] > 0 for r in rows),
        "positive_total": sum(not r["total_spent"] > 0 for r in rows),
        "identity": sum(not abs(r["price_per_unit"] * r["quantity"] - r["total_spent"]) < 0.01 for r in rows),
        "date_present": sum(r["transaction_date"] is None for r in rows),
        "discount_allowed": 0,
    }
    got = {r.rule: r.violations for r in jobs.legacy_rule_violations(spark, sf001).collect()}
    assert got == expected


def test_legacy_valid_rows_pass_every_rule(spark, sf001, legacy_clean, scratch_dir):
    rows = legacy_clean.to_dict("records")
    counts = Counter(r["transaction_id"] for r in rows if r["transaction_id"] is not None)
    valid = [r for r in rows if not _breaks(r, counts)]
    got = jobs.legacy_valid_rows(spark, sf001, os.path.join(scratch_dir, "quarantine")).collect()
    assert sorted(r.transaction_id for r in got) == sorted(r["transaction_id"] for r in valid)
    rejected = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert rejected.count() + len(got) == len(rows)
    assert [f.name for f in jobs.legacy_valid_rows(spark, sf001, os.path.join(scratch_dir, "q2")).schema.fields] == list(CLEAN_COLUMNS)


def test_restatement_diff_lists_changed_columns(spark, sf001):
    clean = ref.clean(pd.read_parquet(os.path.join(sf001, "retail_export.parquet"))).set_index("transaction_id")
    ledger = pd.read_parquet(os.path.join(sf001, "txn_ledger.parquet")).set_index("transaction_id")
    both = ledger.index.intersection(clean.index)
    expected = {}
    for tid in both:
        a, b = ledger.loc[tid], clean.loc[tid]
        changed = []
        for c in CLEAN_COLUMNS[1:]:
            x, y = a[c], b[c]
            if isinstance(x, float) or isinstance(y, float):
                if abs(float(x) - float(y)) >= 0.005:
                    changed.append(c)
            elif str(x) != str(y):
                changed.append(c)
        expected[tid] = (",".join(changed), float(a["total_spent"]), float(b["total_spent"]))
    got = {r.transaction_id: (r.changed_columns, r.ledger_total, r.export_total) for r in jobs.restatement_diff(spark, sf001).collect()}
    assert got == expected
    assert len(got) > 0


def test_null_profile_counts_exactly(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "retail_export.parquet"))
    std = ref.standardize(ref.dedup(ref.ingest(raw)), label=False)
    expected = {c: int(sum(ref._v(v) is None for v in std[c])) for c in ref.DATA}
    got = {r.column_name: r.null_count for r in jobs.null_profile(spark, sf001).collect() if r.stage == "coerced"}
    assert got.pop("__total__") == sum(expected.values())
    assert got == expected


def test_legacy_null_profile_counts_exactly(spark, sf001, legacy_clean):
    raw = pd.read_parquet(os.path.join(sf001, "legacy_export.parquet"))
    std = ref.standardize(ref.dedup(ref.ingest(raw)), label=False, day_first=True)
    expected = {c: int(sum(ref._v(v) is None for v in std[c])) for c in ref.DATA}
    rows = jobs.legacy_null_profile(spark, sf001).collect()
    got = {r.column_name: r.null_count for r in rows if r.stage == "coerced"}
    assert got.pop("__total__") == sum(expected.values())
    assert got == expected
    cleaned = {r.column_name: r.null_count for r in rows if r.stage == "cleaned"}
    assert cleaned["transaction_date"] == sum(ref._v(d) is None for d in legacy_clean["transaction_date"])
