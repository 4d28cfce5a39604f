"""Streaming jobs: the export read as a file stream, one handler per micro-batch.

Each ``stream_*`` function starts the stream with an ``availableNow`` trigger
(process everything that has arrived, in micro-batches, then stop), waits for
it and returns the job's result table. Run again on the same ``work_dir`` it
resumes from its checkpoint and processes only files that arrived since.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.money import cents, from_cents
from retailflow.operators.relational import with_running_max_before
from retailflow.operators.standardize import standardize_fields
from retailflow.plans.cleaning import ingest_raw_export
from retailflow.plans.publishing import merge_rows
from retailflow.schema import CLEAN_COLUMNS, DATA_COLUMNS, ORDER_COLUMN, RAW_SCHEMA
from retailflow.sources import files, versions
from retailflow.streaming.cleaner import CHECKED, CHECKED_SCHEMA, DEDUP, EMITTED_SCHEMA, clean_batch, dedup_batch, passing
from retailflow.streaming.state import BatchStore

Handler = Callable[[BatchStore, DataFrame, int], object]


def export_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The export files in ``folder`` matching ``file_glob`` as a stream, under the declared raw schema.

    Files are taken oldest first; each holds consecutive lines that follow
    those of earlier files.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_stream(source: DataFrame, work_dir: str, handler: Handler) -> BatchStore:
    """Run ``handler`` on every micro-batch of ``source`` that has arrived, then stop."""
    spark = source.sparkSession
    store = BatchStore(spark, os.path.join(work_dir, "state"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        handler(store, batch, batch_id)

    query = (
        source.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


# ---- handlers -------------------------------------------------------------------------------


LATE = "late_rows"
HIGH_WATER = "high_water"
TOTALS = "totals"


def _running_totals(source: DataFrame, work_dir: str, keys: list[str], **totals: Column) -> DataFrame:
    """``totals`` per ``keys`` over the clean rows of ``source``, kept up to date by a streaming aggregate.

    One stream cleans, a second one reads the rows that it has appended and
    adds them to the totals in Spark's state store. The result table is written
    anew after each of its micro-batches. The second stream starts when the
    first has committed all its batches, so it never sees rows that a replay rewrites.
    """
    store = run_stream(source, work_dir, clean_batch)
    adding = [total.alias(name) for name, total in totals.items()]
    if not store.batches(CHECKED):  # nothing has arrived yet
        return source.sparkSession.createDataFrame([], EMITTED_SCHEMA).groupBy(*keys).agg(*adding)
    checked = source.sparkSession.readStream.schema(CHECKED_SCHEMA).option("recursiveFileLookup", True).parquet(store.path(CHECKED))
    result = passing(checked).groupBy(*keys).agg(*adding)
    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(lambda table, batch_id: store.write(TOTALS, batch_id, table) and None)
        .option("checkpointLocation", os.path.join(work_dir, "totals-checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.latest(TOTALS, result.schema)


def _revenue() -> Column:
    return from_cents(F.sum(cents(F.col("total_spent"))))


def _orders() -> Column:
    return F.count(F.lit(1))


def _late_handler(days: int) -> Handler:
    hw_schema = T.StructType([T.StructField("high_water", T.DateType())])

    def handle(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
        std = standardize_fields(ingest_raw_export(batch)).select(ORDER_COLUMN, "transaction_id", "transaction_date")
        earlier = store.latest(HIGH_WATER, hw_schema, before=batch_id).agg(F.max("high_water")).first()[0]
        marked = with_running_max_before(std, ORDER_COLUMN, "transaction_date", "_hw")
        hw = F.greatest(F.col("_hw"), F.lit(earlier).cast("date"))
        gap = F.datediff(hw, F.col("transaction_date"))
        late = marked.where(gap > days).select(
            ORDER_COLUMN, "transaction_id", "transaction_date", hw.alias("high_water"), gap.cast("int").alias("days_late")
        )
        store.write(LATE, batch_id, late)
        top = std.agg(F.max("transaction_date").alias("m")).select(
            F.greatest(F.col("m"), F.lit(earlier).cast("date")).alias("high_water")
        )
        store.write(HIGH_WATER, batch_id, top)

    return handle


# ---- jobs ----------------------------------------------------------------------------------


def stream_dedup_transactions(source: DataFrame, work_dir: str) -> DataFrame:
    """Repeat rows and repeated raw ids dropped as the export streams in; ids remembered across batches."""
    store = run_stream(source, work_dir, dedup_batch)
    return store.read(DEDUP, RAW_SCHEMA).select(ORDER_COLUMN, *DATA_COLUMNS)


def stream_clean_transactions(source: DataFrame, work_dir: str) -> DataFrame:
    """Cleaned rows appended as the export streams in (lookups from earlier lines only)."""
    store = run_stream(source, work_dir, clean_batch)
    return passing(store.read(CHECKED, CHECKED_SCHEMA)).select(*CLEAN_COLUMNS)


def stream_monthly_revenue(source: DataFrame, work_dir: str) -> DataFrame:
    """Revenue, orders and units per month kept up to date as cleaned rows stream in."""
    return _running_totals(source, work_dir, ["year_month"], revenue=_revenue(), orders=_orders(), units_sold=F.sum("quantity"))


def stream_daily_channel_revenue(source: DataFrame, work_dir: str) -> DataFrame:
    """Revenue and orders per day and channel, late rows counted in their own day."""
    return _running_totals(source, work_dir, ["transaction_date", "location"], revenue=_revenue(), orders=_orders())


def stream_customer_spend(source: DataFrame, work_dir: str) -> DataFrame:
    """Running orders, spend and last purchase per customer, the guest account included."""
    return _running_totals(source, work_dir, ["customer_id"], orders=_orders(), spend=_revenue(), last_purchase=F.max("transaction_date"))


def stream_late_rows(source: DataFrame, work_dir: str, days: int = 7) -> DataFrame:
    """Rows dated more than ``days`` before the latest date seen on any earlier line of the stream."""
    store = run_stream(source, work_dir, _late_handler(days))
    schema = _schema(("line_no", "long"), ("transaction_id", "string"), ("transaction_date", "date"), ("high_water", "date"), ("days_late", "int"))
    return store.read(LATE, schema).drop("batch")


def stream_ledger_upsert(source: DataFrame, ledger: DataFrame, work_dir: str) -> DataFrame:
    """The ledger with every streamed clean row merged in by transaction id.

    The table lies at ``work_dir/ledger``, starts as a copy of ``ledger`` and is
    current after each micro-batch, which writes only the years it changes. A
    replayed batch merges the same rows again and changes nothing.
    """
    spark, table = source.sparkSession, os.path.join(work_dir, "ledger")
    if not versions.current(spark, table).number:
        files.write_ledger(ledger, table)

    def merge(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
        merge_rows(spark, table, clean_batch(store, batch, batch_id))

    run_stream(source, work_dir, merge)
    return files.read_ledger(spark, table)


_TYPES = {"string": T.StringType(), "long": T.LongType(), "int": T.IntegerType(), "date": T.DateType()}


def _schema(*cols: tuple[str, str]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t]) for n, t in cols])
