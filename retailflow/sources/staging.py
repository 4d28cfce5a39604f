"""Durable intermediate results under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retailflow.session import remove_scratch, scratch_path


def stage(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to a new folder under the checkpoint root; return it read back, and the path.

    Later steps read the Parquet copy: the work before it runs once, the
    lineage is cut, and a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path


def unstage(df: DataFrame, path: str) -> None:
    """Remove a folder written by :func:`stage`."""
    remove_scratch(df.sparkSession, path)
