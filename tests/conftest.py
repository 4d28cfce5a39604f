"""Shared Spark session and table folders for the tests.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="retailflow-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("retailflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="retailflow-case-")


def duck(data_dir: str, tables=("retail_export", "legacy_export", "txn_ledger")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t + '.parquet')}'")
    return con


def as_sorted(rows):
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    return sorted((tuple(r) for r in rows), key=key)


def assert_same_rows(got, expected, tol=1e-9):
    got, expected = as_sorted(got), as_sorted(expected)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, e)
            else:
                assert a == b, (g, e)
