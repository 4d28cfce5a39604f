"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.schema import CLEAN_SCHEMA, DATA_COLUMNS, ORDER_COLUMN

EXPORT = "retail_export"
LEGACY_EXPORT = "legacy_export"
LEDGER = "txn_ledger"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_export_table(spark: SparkSession, path: str) -> DataFrame:
    """A raw export stored as Parquet, projected onto ``line_no`` and the eleven text columns."""
    df = spark.read.parquet(path)
    cols = [F.col(ORDER_COLUMN).cast("long").alias(ORDER_COLUMN)]
    cols += [F.col(c).cast("string").alias(c) for c in DATA_COLUMNS]
    return df.select(*cols)


def as_clean(df: DataFrame) -> DataFrame:
    """The columns of the clean schema, in its order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA.fields])


def read_ledger_table(spark: SparkSession, path: str) -> DataFrame:
    """The published ledger, columns in table order and cast to the clean schema."""
    return as_clean(spark.read.parquet(path))


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export_table(spark, table_path(data_dir, EXPORT))


def legacy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export_table(spark, table_path(data_dir, LEGACY_EXPORT))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ledger_table(spark, table_path(data_dir, LEDGER))
