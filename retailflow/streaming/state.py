"""Per-micro-batch state folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchStore:
    """Tables of rows written per micro-batch under ``root/<name>/batch=<id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def batches(self, name: str) -> list[int]:
        """Ids of the batches that wrote rows of ``name``, in order."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))

    def has_earlier(self, name: str, batch_id: int) -> bool:
        """Whether a batch before ``batch_id`` wrote rows of ``name``."""
        return any(b < batch_id for b in self.batches(name))

    def write(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Overwrite this batch's rows of ``name`` and return them read back (durable, no lineage)."""
        target = os.path.join(self.path(name), f"batch={batch_id}")
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def read(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Rows of ``name`` from all batches (or those before ``before``), with a ``batch`` column."""
        full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        if not self.batches(name):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).option("basePath", self.path(name)).parquet(self.path(name))
        return df if before is None else df.where(F.col("batch") < before)

    def latest(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """The rows of the most recent batch of ``name`` (before ``before``): a snapshot table. No other batch is read."""
        earlier = [b for b in self.batches(name) if before is None or b < before]
        if not earlier:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(os.path.join(self.path(name), f"batch={earlier[-1]}"))
