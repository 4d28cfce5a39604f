"""Hot keys: a third of the rows share a null id, another third are copies of one line."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retailflow.operators.dedup import dedup_transactions
from retailflow.operators.joins import join_lookup, without_keys
from retailflow.plans import cleaning
from retailflow.schema import RAW_SCHEMA
from tests import row_rules as ref
from tests.conftest import assert_same_rows
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def skewed_rows():
    # Made-up export lines for the test.
    rnd = random.Random(5)
    rows = []
    base = ("T-COPY", "CUST_GUEST", "toys", "SKU-TOY-001", "2.5", "2", "5.0", "cash", "online", "2024-01-05", "True")
    for i in range(900):
        rows.append(base)
    for i in range(900):
        rows.append((None, f"C{i % 7}", "Toys", rnd.choice(["SKU-TOY-001", None]), rnd.choice(["2.5", None, "abc"]),
                     str(rnd.randint(1, 5)), None, "Cash", "In-Store", f"2024-02-{rnd.randint(1, 28)}", None))
    for i in range(900):
        rows.append((f"T{i}", f"C{i % 11}", "Toys", f"SKU-TOY-{i % 3:03d}", None if i % 5 == 0 else "2.5",
                     "2", "5.0", "Cash", "Online", f"2024-03-{1 + i % 28}", "false"))
    rnd.shuffle(rows)
    return [(i + 2, *r) for i, r in enumerate(rows)]


def test_hot_keys_keep_the_earliest_rows(spark, skewed_rows):
    df = spark.createDataFrame(skewed_rows, RAW_SCHEMA).repartition(6)
    got = sorted(r.line_no for r in dedup_transactions(cleaning.ingest_raw_export(df)).collect())
    pdf = pd.DataFrame(skewed_rows, columns=["line_no", *ref.DATA])
    assert got == sorted(ref.dedup(ref.ingest(pdf))["line_no"])
    assert len(got) == 902


def test_hot_keys_are_cut_before_the_shuffle(spark, skewed_rows):
    df = spark.createDataFrame(skewed_rows, RAW_SCHEMA)
    text = plan_text(dedup_transactions(df))
    partial = text.index("WindowGroupLimit")
    assert "Partial" in text and partial < text.rindex("Exchange")


def test_hot_keys_fates_and_recovery_match_the_rules(spark, skewed_rows):
    df = cleaning.ingest_raw_export(spark.createDataFrame(skewed_rows, RAW_SCHEMA).repartition(6))
    run = cleaning.prepare_cleaning(df)
    fates = {r.line_no: r.fate for r in cleaning.row_fates(run).collect()}
    pdf = pd.DataFrame(skewed_rows, columns=["line_no", *ref.DATA])
    expected_clean = ref.clean(pdf)
    kept = {ln for ln, f in fates.items() if f == "kept"}
    assert kept == set(expected_clean["line_no"])
    seen, copies = set(), 0
    for r in ref.ingest(pdf).itertuples(index=False):
        content = tuple(getattr(r, c) for c in ref.DATA)
        copies += content in seen
        seen.add(content)
    assert sum(f == "duplicate_row" for f in fates.values()) == copies >= 899
    got = [tuple(r) for r in run.finished.drop("line_no").collect()]
    exp = [tuple(ref._v(v) for v in r) for r in expected_clean.drop(columns=["line_no"]).itertuples(index=False)]
    assert_same_rows(got, exp, tol=0)
    run.release()


def test_rows_without_a_key_in_the_other_table(spark):
    rows = spark.range(5000).selectExpr("if(id = 7, null, concat('t', id)) AS id", "id AS n")
    keys = spark.range(4000, 9000, 3).selectExpr("concat('t', id) AS id", "1 AS n").union(spark.sql("SELECT null, 1"))
    expected = {n for n in range(5000) if n < 4000 or (n - 4000) % 3}
    for bits in (1 << 28, 1 << 10):  # almost no and almost only chance hits
        got = [r.n for r in without_keys(rows, keys, "id", bits).collect()]
        assert len(got) == len(expected) and set(got) == expected
    assert without_keys(rows, keys.limit(0), "id").count() == 5000


def test_rows_that_need_no_lookup_are_dealt_out_in_a_shuffle_join(spark):
    rows = spark.range(4000).selectExpr("id AS line_no", "if(id % 40 = 0, 'a', null) AS want")
    lookup = spark.createDataFrame([("a", 1), ("b", 2)], "key string, value int")
    off = ("spark.sql.autoBroadcastJoinThreshold", "-1"), ("spark.sql.adaptive.enabled", "false")
    for key, value in off:
        spark.conf.set(key, value)
    try:
        joined = join_lookup(rows, lookup, F.col("want") == F.col("key"), F.col("want").isNotNull())
        assert joined.where("value = 1").count() == 100
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, _ in off:
            spark.conf.unset(key)
    assert sum(sizes) == 4000 and max(sizes) < 1000


def test_small_lookups_are_known_before_the_rows_are_shuffled(spark):
    # Made-up export lines for the test.
    fields = {"transaction_id": "concat('T', id)", "category": "'Toys'", "item": "if(id % 9 = 0, null, concat('SKU-', id % 3))",
              "price_per_unit": "if(id % 7 = 0, null, '2.5')", "quantity": "'2'", "total_spent": "'5.0'", "transaction_date": "'2024-01-05'"}
    raw = spark.range(2, 20002).selectExpr("id AS line_no", *[f"{fields.get(c, 'string(hash(id))')} AS {c}" for c in ref.DATA])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        run = cleaning.prepare_cleaning(cleaning.ingest_raw_export(raw))
        text = plan_text(run.recovered)
        run.release()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in text
