"""Structured Streaming versions of the counting jobs.

Every job reads a folder of Parquet files as a stream (new files are new
rows), keeps its running state in Spark's state store under
``checkpoint_dir`` and writes each micro-batch's rows to a ``batch_id=N``
folder of its table in ``output_dir``.  The folder is overwritten when a batch
is replayed after a failure, so stopping and restarting with the same
checkpoint neither loses nor double-counts a row.

* Word counts: the words whose count changed; :func:`current_table` folds them.
* Product popularity: the whole table after each batch; :func:`latest_table`.
* Popularity by day: each day once, when it can no longer change.
* Clean sales lines: each line once, in the batch that first brings it.

On a cluster, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider so state larger than memory spills to local disk and is
snapshotted to the checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodestar.functions.text import token_array

# Lines as loaded into a sales table: two rows with equal values here are
# the same invoice line (nulls equal to nulls).
LINE_COLUMNS = ("invoice_id", "product_id", "description", "quantity", "invoice_ts",
                "unit_price", "customer_id", "country")
# A day's window stays open this long after it ends (measured on loaded_at).
LATENESS_DAYS = 2


def _stream(spark: SparkSession, source_dir: str, schema: StructType,
            max_files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def _run(result: DataFrame, mode: str, table: str, checkpoint_dir: str, output_dir: str,
         every: str | None = None):
    """Runs ``result`` and writes its batches to ``table`` in ``output_dir``.

    Without ``every`` the query processes the input available now and
    returns when done (a scheduled run); with ``every`` (e.g. ``"1 minute"``)
    it keeps running on that trigger and the running query is returned.
    """
    path = os.path.join(output_dir, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    writer = (result.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write))
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


def current_table(spark: SparkSession, output_dir: str, keys: Sequence[str]) -> DataFrame:
    """The latest written row of every key in an update log."""
    log = spark.read.parquet(os.path.join(output_dir, "updates"))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(
        F.max(F.struct("batch_id", *values)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def latest_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The table that the last batch of a popularity stream wrote."""
    tables = spark.read.parquet(os.path.join(output_dir, "table"))
    last = tables.agg(F.max("batch_id")).first()[0]
    return tables.where(F.col("batch_id") == last).drop("batch_id")


def word_count_stream(spark: SparkSession, source_dir: str, schema: StructType,
                      checkpoint_dir: str, output_dir: str,
                      max_files_per_trigger: int = 1, every: str | None = None):
    """Running corpus word counts over a stream of ``(doc_id, text, ...)`` rows."""
    docs = _stream(spark, source_dir, schema, max_files_per_trigger)
    counts = (docs.select(F.explode(token_array("text")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return _run(counts, "update", "updates", checkpoint_dir, output_dir, every)


def popularity_stream(spark: SparkSession, source_dir: str, schema: StructType,
                      checkpoint_dir: str, output_dir: str,
                      max_files_per_trigger: int = 1, every: str | None = None):
    """Running distinct buyers per product over a stream of sales rows.

    The distinct (product, customer) pairs are the state, so repeated and
    re-sent rows never add a buyer twice, and late rows count fully.
    """
    sales = _stream(spark, source_dir, schema, max_files_per_trigger)
    popularity = (sales.where((F.col("quantity") > 0) & F.col("customer_id").isNotNull())
                  .select("product_id", "customer_id")
                  .dropDuplicates(["product_id", "customer_id"])
                  .groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity")))
    return _run(popularity, "complete", "table", checkpoint_dir, output_dir, every)


def windowed_popularity_stream(spark: SparkSession, source_dir: str, schema: StructType,
                               checkpoint_dir: str, output_dir: str,
                               max_files_per_trigger: int = 1,
                               lateness_days: int = LATENESS_DAYS, every: str | None = None):
    """Distinct buyers per product per invoice day, with a lateness cut-off.

    A row counts only if it was loaded before its day's end plus
    ``lateness_days``, the day's deadline.  The stream's clock is ``loaded_at``, in whose order
    it must arrive: a day is written once, and its state dropped, when a row loaded after its
    deadline has come.  So a line that is dated far ahead closes no other day.
    """
    close = lateness_days + 1
    sales = (_stream(spark, source_dir, schema, max_files_per_trigger)
             .withColumn("loaded", F.col("loaded_at").cast("timestamp")).withWatermark("loaded", "0 seconds"))
    deadline = F.date_trunc("day", "invoice_ts").cast("timestamp") + F.expr(f"INTERVAL {close} DAYS")
    # Marked as an event time, the deadline is held against the clock of ``loaded``.
    counted = (sales.where((F.col("quantity") > 0) & F.col("customer_id").isNotNull() & (F.col("loaded") < deadline))
               .select(deadline.alias("deadline", metadata={"spark.watermarkDelayMs": 0}), "product_id", "customer_id"))
    popularity = (counted.dropDuplicates(["deadline", "product_id", "customer_id"])
                  .groupBy("deadline", "product_id")
                  .agg(F.count(F.lit(1)).alias("popularity")))
    return _run(popularity, "append", "days", checkpoint_dir, output_dir, every)


def read_windowed_popularity(spark: SparkSession, output_dir: str,
                             checkpoint_dir: str | None = None,
                             lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """``window_start, product_id, popularity`` of all closed days.

    With the ``checkpoint_dir`` of a stopped stream, the days still open are
    added from its state, as they stand.
    """
    columns = ["deadline", "product_id", "popularity"]
    days = spark.read.parquet(os.path.join(output_dir, "days")).select(*columns)
    if checkpoint_dir:
        state = spark.read.format("statestore").load(checkpoint_dir)
        days = days.union(state.select("key.deadline", "key.product_id", "value.count"))
    start = F.col("deadline") - F.expr(f"INTERVAL {lateness_days + 1} DAYS")
    return days.select(start.cast("timestamp_ntz").alias("window_start"),
                       "product_id", "popularity")


def dedup_stream(spark: SparkSession, source_dir: str, schema: StructType,
                 checkpoint_dir: str, output_dir: str,
                 max_files_per_trigger: int = 1, every: str | None = None):
    """Sales lines with double loads and re-sent copies removed.

    A line is appended in the batch that first brings it, as its copy with the
    earliest ``loaded_at`` there (the stream arrives in that order).  All rows
    of a batch carry the batch's start time, which a replay repeats; a line
    whose first and last times are equal is new.
    """
    sales = _stream(spark, source_dir, schema, max_files_per_trigger)
    seen = (sales.withColumn("seen", F.current_timestamp()).groupBy(*LINE_COLUMNS)
            .agg(F.min(F.struct("loaded_at", "batch")).alias("first"),
                 F.min("seen").alias("since"), F.max("seen").alias("last")))
    new = seen.where("since = last").select(*LINE_COLUMNS, "first.loaded_at", "first.batch")
    return _run(new, "update", "lines", checkpoint_dir, output_dir, every)


def read_clean_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """The clean sales table: one row per distinct line, its earliest copy."""
    return spark.read.parquet(os.path.join(output_dir, "lines")).drop("batch_id")
