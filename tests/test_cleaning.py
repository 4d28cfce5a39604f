"""Cleaning against a row-by-row Python statement of the rules, plus one case per tricky rule."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retailflow import jobs
from retailflow.functions import label_flag, parse_date, parse_number, round_half_even, strip_space, title_case
from retailflow.operators import quality
from retailflow.operators.dedup import keep_first
from retailflow.operators.quality import RuleViolation
from retailflow.plans import cleaning
from retailflow.schema import CLEAN_COLUMNS, DATA_COLUMNS, RAW_SCHEMA
from tests import row_rules as ref


@pytest.fixture(scope="module")
def raw_pdf(sf001):
    return pd.read_parquet(os.path.join(sf001, "retail_export.parquet"))


@pytest.fixture(scope="module")
def expected_clean(raw_pdf):
    return ref.clean(raw_pdf)


def _rows(pdf, cols):
    out = []
    for r in pdf[cols].itertuples(index=False):
        out.append(tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in r))
    return out


def test_clean_transactions_matches_row_by_row_rules(spark, sf001, expected_clean):
    got = jobs.clean_transactions(spark, sf001).collect()
    exp = expected_clean.sort_values(["transaction_date", "transaction_id"])
    exp_rows = _rows(exp, list(CLEAN_COLUMNS))
    assert len(got) == len(exp_rows)
    for g, e in zip(got, exp_rows):
        assert tuple(g) == e


def test_clean_output_is_sorted_by_date_then_id(spark, sf001):
    rows = [(r.transaction_date, r.transaction_id) for r in jobs.clean_transactions(spark, sf001).collect()]
    assert rows == sorted(rows)


def test_recovery_keeps_every_row_and_never_changes_present_values(spark, sf001, raw_pdf):
    rec = jobs.recover_missing_values(spark, sf001).toPandas().set_index("line_no").sort_index()
    std = ref.standardize(ref.dedup(ref.ingest(raw_pdf)), label=False).set_index("line_no").sort_index()
    assert list(rec.index) == list(std.index)
    for c in ("price_per_unit", "quantity", "total_spent", "item"):
        present = std[c].notna()
        assert (rec.loc[present, c] == std.loc[present, c]).all(), c
    expected = ref.recover(std.reset_index()).set_index("line_no").sort_index()
    for c in ("price_per_unit", "quantity", "total_spent", "item"):
        a, b = rec[c], expected[c]
        both_null = a.isna() & b.isna()
        assert (both_null | (a == b)).all(), c


def test_lookups_take_the_earliest_row(spark, sf001, raw_pdf):
    std = ref.standardize(ref.dedup(ref.ingest(raw_pdf)), label=False)
    item_price, cat_item = ref.lookups(std)
    got = {r.item: r.price_per_unit for r in jobs.item_price_lookup(spark, sf001).collect()}
    assert got == item_price
    got2 = {(r.category, float(r.price_per_unit)): r.item for r in jobs.category_price_item_lookup(spark, sf001).collect()}
    assert got2 == {(k[0], k[1]): v for k, v in cat_item.items()}


def test_dedup_keeps_earliest_row_per_raw_id(spark, sf001, raw_pdf):
    got = sorted(r.line_no for r in jobs.dedup_transactions(spark, sf001).collect())
    assert got == sorted(ref.dedup(ref.ingest(raw_pdf))["line_no"])


def test_every_raw_row_is_kept_or_quarantined_once(spark, sf001, expected_clean, raw_pdf):
    q = jobs.quarantine_rejected_rows(spark, sf001).toPandas()
    assert q["line_no"].is_unique
    kept = set(expected_clean["line_no"])
    assert kept.isdisjoint(set(q["line_no"]))
    assert len(q) + len(kept) == len(raw_pdf)
    audit = jobs.cleaning_audit(spark, sf001).first()
    assert audit.raw_rows == len(raw_pdf)
    assert audit.clean_rows == len(expected_clean)
    assert audit.raw_rows == audit.duplicates_removed + audit.rows_dropped + audit.clean_rows
    assert audit.duplicates_removed == (q["reason"] != "unrecoverable").sum()


def test_quarantine_reasons(spark, sf001, raw_pdf):
    rows = ref.ingest(raw_pdf)
    seen_rows, seen_ids, expected = set(), set(), {}
    for r in rows.itertuples(index=False):
        content = tuple(getattr(r, c) for c in ref.DATA)
        key = ("null",) if r.transaction_id is None else ("id", r.transaction_id)
        if content in seen_rows:
            expected[r.line_no] = "duplicate_row"
        elif key in seen_ids:
            expected[r.line_no] = "duplicate_id"
        seen_rows.add(content)
        if expected.get(r.line_no) != "duplicate_row":
            seen_ids.add(key)
    got = {r.line_no: r.reason for r in jobs.quarantine_rejected_rows(spark, sf001).collect()}
    dup = {k: v for k, v in got.items() if v != "unrecoverable"}
    assert dup == expected


def test_null_profile_totals(spark, sf001):
    prof = {(r.stage, r.column_name): r.null_count for r in jobs.null_profile(spark, sf001).collect()}
    coerced = [v for (s, c), v in prof.items() if s == "coerced" and c != "__total__"]
    assert prof[("coerced", "__total__")] == sum(coerced)
    assert len(coerced) == 11
    assert prof[("cleaned", "__total__")] == 0


def test_missing_patterns_add_up(spark, sf001):
    rows = {r.pattern: (r.rows, r.pct_rows) for r in jobs.missing_patterns(spark, sf001).collect()}
    total = sum(v[0] for k, v in rows.items() if not k.startswith("__"))
    incomplete = sum(v[0] for k, v in rows.items() if not k.startswith("__") and k != "")
    assert rows["__any__"][0] == incomplete
    assert rows["__any_but_discount__"][0] == sum(
        v[0] for k, v in rows.items() if not k.startswith("__") and k not in ("", "discount_applied")
    )
    assert total > 0


# ---- one case per rule ----------------------------------------------------------------


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_tabs_and_no_break_spaces(spark):
    assert _one(spark, ["\t a  ", "   ", None, " x　"], strip_space) == ["a", "", None, "x"]


def test_title_case_capitalises_after_any_non_letter(spark):
    got = _one(spark, ["in-store", "MILK AND honey", "3d tv", "and more", None, "o'neil's"], title_case)
    assert got == ["In-Store", "Milk and Honey", "3D Tv", "and More", None, "O'Neil'S"]


def test_dates_parse_strictly(spark):
    got = _one(spark, ["2024-1-7", "2024-02-30", "2024", "2024-03-07", "07/03/2024"], parse_date)
    assert got == [dt.date(2024, 1, 7), None, None, dt.date(2024, 3, 7), None]


def test_numbers_accept_only_plain_decimals(spark):
    got = _one(spark, ["1e2", "1,000", "5d", "inf", "nan", " 3.0 ", "03", "-2.5", "$4.50", "4.50 EUR", ".5"], parse_number)
    assert got == [100.0, None, None, None, None, 3.0, 3.0, -2.5, None, None, 0.5]


def test_flags_are_labelled(spark):
    assert _one(spark, ["True", "false", "yes", None, "TRUE", "1"], label_flag) == ["Yes", "No", "Unknown", "Unknown", "Yes", "Unknown"]


def test_cleaning_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "v double")
    assert [r[0] for r in df.select(round_half_even(F.col("v"))).collect()] == [0.0, 2.0, 2.0]
    df = spark.createDataFrame([(0.125,)], "v double")
    assert df.select(round_half_even(F.col("v"), 2)).first()[0] == 0.12


def _raw(spark, rows):
    # Made-up export lines for the test.
    return spark.createDataFrame([(i + 2, *r) for i, r in enumerate(rows)], RAW_SCHEMA)


def test_keep_first_uses_line_order_not_partitioning(spark):
    df = spark.createDataFrame([(5, "a", "late"), (1, "a", "early"), (3, None, "n1"), (2, None, "n0")], "line_no long, k string, v string")
    got = {(r.k, r.v) for r in keep_first(df.repartition(4), ["k"]).collect()}
    assert got == {("a", "early"), (None, "n0")}


def test_ids_differing_by_space_survive_dedup_and_fail_the_rules(spark):
    row = ("x", "C", "Hardware", "SKU-1", "2.0", "1", "2.0", "Cash", "Online", "2024-01-01", "True")
    raw = _raw(spark, [("T1", *row[1:]), ("T1 ", *row[1:])])
    with pytest.raises(RuleViolation):
        cleaning.clean_transactions(cleaning.ingest_raw_export(raw)).collect()


def test_price_recovered_through_category_lookup_with_inexact_float(spark):
    # 0.3 / 3 is not exactly 0.1 in binary; the 6-decimal key still matches.
    raw = _raw(
        spark,
        [
            ("T1", "C", "Toys", "SKU-A", "0.1", "2", "0.2", "Cash", "Online", "2024-01-01", "True"),
            ("T2", "C", "Toys", None, None, "3", "0.3", "Cash", "Online", "2024-01-02", "False"),
        ],
    )
    got = {r.transaction_id: r.item for r in cleaning.clean_transactions(cleaning.ingest_raw_export(raw)).collect()}
    assert got["T2"] == "SKU-A"


def test_zero_price_with_missing_quantity_is_dropped_and_counted(spark):
    raw = _raw(
        spark,
        [
            ("T1", "C", "Toys", "SKU-A", "1.0", "2", "2.0", "Cash", "Online", "2024-01-01", "True"),
            ("T2", "C", "Toys", "SKU-B", "0", None, "5", "Cash", "Online", "2024-01-02", "False"),
        ],
    )
    run = cleaning.prepare_cleaning(cleaning.ingest_raw_export(raw))
    audit = cleaning.cleaning_audit(run).first()
    assert (audit.clean_rows, audit.rows_dropped) == (1, 1)


def test_null_counts_are_gathered_while_cleaning(spark, sf001):
    run = cleaning.prepare_cleaning(jobs._raw(spark, sf001))
    cleaning.clean_transactions(None, run=run)
    profile = {(r.stage, r.column_name): r.null_count for r in cleaning.cleaning_null_profile(run).collect()}
    assert run.null_counts["coerced"] == {c: profile[("coerced", c)] for c in run.null_counts["coerced"]}
    assert run.null_counts["cleaned"] == {c: 0 for c in CLEAN_COLUMNS}
    run.release()


def test_large_lookups_take_the_shuffle_join_with_the_same_result(spark, sf0001):
    from tests.test_plans import plan_text

    expected = sorted(map(tuple, jobs.recover_missing_values(spark, sf0001).collect()), key=repr)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.recover_missing_values(spark, sf0001)
        assert "SortMergeJoin" in plan_text(df)
        got = sorted(map(tuple, df.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert got == expected


def test_outsized_numbers_are_counted_by_the_rules(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/retail_export.parquet").limit(200)
    # Made-up numbers far outside what a till writes.
    for column, value, rule in (("quantity", "1e19", "positive_quantity"), ("price_per_unit", "1e13", "identity")):
        raw = table.withColumn(column, F.when(F.col("line_no") % 50 == 0, value).otherwise(F.col(column)))
        run = cleaning.prepare_cleaning(cleaning.ingest_raw_export(raw))
        counts = {r.rule: r.violations for r in cleaning.clean_rule_violations(run.finished).collect()}
        assert counts[rule] > 0
        run.release()


def test_duplicate_ids_are_counted_without_multiplying_the_rows(spark):
    from tests.test_plans import plan_text

    sale = ("C", "Toys", "SKU-A", "1.0", "2", "2.0", "Cash", None, "2024-01-01", "True")
    other = (*sale[:-1], None)
    raw = _raw(spark, [("T1", *sale), ("T1", *sale), (" T1", *sale), ("T1", *other), ("T2", *sale), (None, *sale), (None, *sale)])
    report = quality.duplicate_id_report(raw, DATA_COLUMNS)
    assert "Expand" not in plan_text(report)
    first = raw.agg(F.min("line_no")).first()[0]
    assert [tuple(r) for r in report.collect()] == [("T1", 4, 3, 2, first, first + 3)]
