"""How many texts go to a Python worker at a time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
SPARK_DEFAULT = "10000"
TEXT_ROWS = "1000"


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts`` as it is; its session hands rows to Python in batches that suit whole documents.

    Spark's default of 10,000 rows is made for short rows: with documents, one
    batch and its copies can take hundreds of megabytes in each worker. A value
    that the user has set stays.

    Workers on this machine also learn where this package lies, if PYTHONPATH does not say so.
    """
    home = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    told = texts.sparkSession.sparkContext.environment
    paths = [p for p in (told.get("PYTHONPATH"), os.environ.get("PYTHONPATH")) if p]
    if home not in os.pathsep.join(paths).split(os.pathsep):
        told["PYTHONPATH"] = os.pathsep.join([home, *paths[:1]])
    conf = texts.sparkSession.conf
    if conf.get(ROWS_CONF, SPARK_DEFAULT) == SPARK_DEFAULT:
        conf.set(ROWS_CONF, TEXT_ROWS)
    return texts
