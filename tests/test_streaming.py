"""Streaming jobs: the same final state for every batching, across restarts, and equal to the batch rules."""

from __future__ import annotations

import os
import tempfile
import time

import pandas as pd
import pytest

from retailflow import jobs
from retailflow.streaming import jobs as streaming
from tests import row_rules as ref
from tests.conftest import assert_same_rows


def _arrive(folder: str, raw: pd.DataFrame, cuts: list[int], start: int = 0) -> None:
    """Write the export as consecutive line ranges, one file each, oldest first."""
    rows = raw.sort_values("line_no")
    bounds = [0, *cuts, len(rows)]
    now = time.time() - 1000
    for i in range(start, len(bounds) - 1):
        path = os.path.join(folder, f"chunk-{i:04d}.parquet")
        rows.iloc[bounds[i] : bounds[i + 1]].to_parquet(path, index=False)
        os.utime(path, (now + i, now + i))


@pytest.fixture(scope="module")
def raw_pdf(sf0001):
    return pd.read_parquet(os.path.join(sf0001, "retail_export.parquet"))


@pytest.fixture(scope="module")
def arrived(raw_pdf):
    folder = tempfile.mkdtemp(prefix="retailflow-arrivals-")
    _arrive(folder, raw_pdf, [900, 1000, 2500])
    return folder


def _source(spark, folder):
    return streaming.export_stream(spark, folder, "chunk-*.parquet", max_files_per_trigger=1)


def _work():
    return tempfile.mkdtemp(prefix="retailflow-stream-")


def test_stream_dedup_equals_batch_dedup(spark, sf0001, arrived):
    got = streaming.stream_dedup_transactions(_source(spark, arrived), _work()).collect()
    expected = jobs.dedup_transactions(spark, sf0001).collect()
    assert_same_rows(got, expected)


def test_ids_of_earlier_batches_are_not_held_in_memory(spark, sf0001, arrived):
    work = _work()
    got = streaming.stream_dedup_transactions(_source(spark, arrived), work)
    assert got.count() == jobs.dedup_transactions(spark, sf0001).count()
    assert not os.path.exists(os.path.join(work, "checkpoint", "state"))  # Spark's state store, in executor memory by default


def test_stream_dedup_survives_a_restart(spark, sf0001, raw_pdf):
    folder, work = tempfile.mkdtemp(prefix="retailflow-arrivals-"), _work()
    cuts = [700, 2000, 3100]
    rows = raw_pdf.sort_values("line_no")
    rows.iloc[:700].to_parquet(os.path.join(folder, "chunk-0000.parquet"), index=False)
    rows.iloc[700:2000].to_parquet(os.path.join(folder, "chunk-0001.parquet"), index=False)
    first = streaming.stream_dedup_transactions(_source(spark, folder), work).count()
    _arrive(folder, raw_pdf, cuts, start=2)
    got = streaming.stream_dedup_transactions(_source(spark, folder), work).collect()
    assert first < len(got)
    assert_same_rows(got, jobs.dedup_transactions(spark, sf0001).collect())


def test_stream_late_rows_equal_batch_report(spark, sf0001, arrived):
    got = streaming.stream_late_rows(_source(spark, arrived), _work()).collect()
    assert_same_rows(got, jobs.late_rows_report(spark, sf0001).collect())


def test_stream_clean_uses_only_earlier_lines(spark, arrived, raw_pdf):
    got = streaming.stream_clean_transactions(_source(spark, arrived), _work()).toPandas()
    expected = ref.clean_in_arrival_order(raw_pdf).drop(columns=["line_no"])
    key = ["transaction_id"]
    g = got.sort_values(key).reset_index(drop=True)
    e = expected.sort_values(key).reset_index(drop=True)
    assert list(g["transaction_id"]) == list(e["transaction_id"])
    for c in e.columns:
        assert list(g[c]) == list(e[c]), c


def test_stream_clean_is_the_same_for_one_batch(spark, arrived, raw_pdf):
    one = tempfile.mkdtemp(prefix="retailflow-arrivals-")
    _arrive(one, raw_pdf, [])
    a = streaming.stream_clean_transactions(_source(spark, one), _work()).collect()
    b = streaming.stream_clean_transactions(_source(spark, arrived), _work()).collect()
    assert_same_rows(a, b)


def test_only_rows_with_equal_trimmed_ids_are_compared_and_clean_rows_are_written_once(spark, scratch_dir):
    # Made-up export lines for the test: T1 is exported with padding as well, and its first line has no valid quantity.
    sale = ("C1", "Toys", "SKU-TOY-001", "2.5", "2", "5.0", "Cash", "Online", "2024-01-05", "True")
    broken = (*sale[:4], "-2", "-5.0", *sale[6:])
    lines = [("T1", broken), (" T1", sale), ("T1 ", sale), ("T2", sale), ("T3", sale), (" T2", sale)]
    raw = pd.DataFrame([(i + 2, key, *rest) for i, (key, rest) in enumerate(lines)], columns=["line_no", *ref.DATA])
    _arrive(scratch_dir, raw, [5])
    work = _work()
    got = streaming.stream_clean_transactions(_source(spark, scratch_dir), work)
    assert sorted(r.transaction_id for r in got.collect()) == ["T1", "T2", "T3"]
    state = os.path.join(work, "state")
    rejected = spark.read.parquet(os.path.join(state, "quarantine")).select("line_no", "broken_rules").collect()
    assert {r.line_no: r.broken_rules[-1] for r in rejected} == {2: "positive_total", 4: "unique_id", 7: "unique_id"}
    compared = spark.read.parquet(os.path.join(state, "repeated_ids")).collect()
    assert [r[0] for r in compared] == ["T1"]
    copies = [name for name in os.listdir(state) if "year_month" in spark.read.parquet(os.path.join(state, name)).columns]
    assert sorted(copies) == ["checked_rows", "quarantine"]


def test_stream_monthly_revenue_survives_a_restart(spark, raw_pdf, arrived):
    folder, work = tempfile.mkdtemp(prefix="retailflow-arrivals-"), _work()
    rows = raw_pdf.sort_values("line_no")
    rows.iloc[:1500].to_parquet(os.path.join(folder, "chunk-0000.parquet"), index=False)
    first = streaming.stream_monthly_revenue(_source(spark, folder), work).collect()
    _arrive(folder, raw_pdf, [1500, 2600], start=1)
    resumed = streaming.stream_monthly_revenue(_source(spark, folder), work).collect()
    one_go = streaming.stream_monthly_revenue(_source(spark, arrived), _work()).collect()
    assert sum(r.orders for r in first) < sum(r.orders for r in resumed)
    assert_same_rows(resumed, one_go)


def test_totals_are_empty_until_something_arrives(spark, scratch_dir, raw_pdf):
    work = _work()
    assert streaming.stream_customer_spend(_source(spark, scratch_dir), work).count() == 0
    _arrive(scratch_dir, raw_pdf.head(300), [])
    assert streaming.stream_customer_spend(_source(spark, scratch_dir), work).count() > 0


def test_a_table_of_several_files_streams_like_a_single_file(spark, sf0001, scratch_dir):
    table = spark.read.parquet(os.path.join(sf0001, "retail_export.parquet"))
    table.repartitionByRange(3, "line_no").write.parquet(os.path.join(scratch_dir, "retail_export.parquet"))
    one = jobs.stream_dedup_transactions(spark, sf0001)
    many = jobs.stream_dedup_transactions(spark, scratch_dir)
    assert many.count() > 0
    assert_same_rows(many.collect(), one.collect(), tol=0)
