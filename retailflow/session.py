"""Session settings the jobs rely on, and the shared folder for staged data."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings the jobs rely on: adaptive execution re-plans joins from measured sizes
# and splits skewed shuffle partitions. Both are on by default in Spark 4.
EXPECTED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Warn when a setting the jobs rely on has been switched off; the session is not changed."""
    for key, value in EXPECTED_CONF.items():
        current = spark.conf.get(key, value)
        if str(current).lower() != value:
            log.warning("%s is %s; the jobs are planned for %s", key, current, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs stage data only below it.

    When the setting is missing, a session in local mode (one machine) gets a
    fresh temporary folder, recorded in the setting so later jobs share it; on
    a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="retailflow-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for data staged by one run."""
    return os.path.join(checkpoint_root(spark), f"retailflow-{purpose}-{uuid.uuid4().hex}")


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created under the checkpoint root (nothing else)."""
    root = checkpoint_root(spark)
    if not os.path.basename(path.rstrip("/")).startswith("retailflow-") or not path.startswith(root):
        raise ValueError(f"refusing to remove {path}: not a scratch folder of this library")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
