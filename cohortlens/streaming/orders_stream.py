"""Structured Streaming jobs over the payment event feed.

Events arrive in ingest order, possibly redelivered (exact repeats) and
possibly days after they happened.  The clean feed is a table partitioned by
the event's date; each micro-batch is merged into the dates that it touches, so
a copy is recognised however late it comes, and no state grows in memory.

Both jobs keep their progress in a checkpoint folder: a stopped job resumes
from its last committed micro-batch, and the sinks are idempotent (merging a
batch again changes nothing; the sales table is rewritten whole by each batch
from the aggregation state), so a restart never double counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.orders import EVENT_KEY, PAID, REFUNDED, distinct_events
from cohortlens.sources.partitions import read_partitions, write_partitions
from cohortlens.sources.tables import COHORT, SEGMENT
from cohortlens.stages import StageWriter

EVENT_DAY = "event_day"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A file-stream source watches a folder.  A table stored as one file is
    watched through a glob that matches exactly that file."""
    if _is_dir(spark, path):
        return path
    head, name = os.path.split(path.rstrip("/"))
    return os.path.join(head, f"{name[:-1]}[{name[-1]}]")


def event_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, path))


def merge_events(batch: DataFrame, path: str) -> None:
    """Add the events of ``batch`` to the clean feed in ``path``: each once, with its first arrival.

    Copies of an event share its time, so they meet in its date's partition; only the dates in the batch are rewritten.
    """
    spark = batch.sparkSession
    stages = StageWriter(spark)
    new = stages.cut(distinct_events(batch).withColumn(EVENT_DAY, F.date_format("event_ts", "yyyyMMdd")), "events")
    days = [r[0] for r in new.select(EVENT_DAY).distinct().collect()]
    if days:
        before = read_partitions(spark, path, EVENT_DAY, days, new.drop(EVENT_DAY).schema)
        merged = before.unionByName(new).groupBy(EVENT_DAY, *EVENT_KEY).agg(
            *[F.min(c).alias(c) for c in new.columns if c not in (EVENT_DAY, *EVENT_KEY)])
        write_partitions(merged, path, EVENT_DAY)
    stages.drop()


def run_order_dedup(spark: SparkSession, source_path: str, schema, sink_path: str,
                    checkpoint_path: str) -> DataFrame:
    """Write the clean event feed (each event once) and return it as a table.

    Runs all available input, then stops; running it again resumes from the
    checkpoint and merges only events not yet read.
    """
    query = (
        event_stream(spark, source_path, schema).writeStream
        .foreachBatch(lambda batch, batch_id: merge_events(batch, sink_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    clean = distinct_events(spark.createDataFrame([], schema)).schema
    return read_partitions(spark, sink_path, EVENT_DAY, schema=clean).drop(EVENT_DAY)


def _order_state(events: DataFrame) -> DataFrame:
    """Per order: its camp and its paid and refunded amounts.

    An order's events may name its camp on only one of them, so the camp is
    taken over all of the order's events.  An order has at most one event of
    each type and repeats are equal, so max/min over repeats is exact and
    needs no deduplication.
    """
    is_paid = F.col("event_type") == F.lit(PAID)
    is_ref = F.col("event_type") == F.lit(REFUNDED)
    return events.groupBy("order_id").agg(
        F.min("camp_id").alias("camp_id"),
        F.coalesce(F.max(F.when(is_paid, F.col("amount"))), F.lit(0.0)).alias("paid"),
        F.coalesce(-F.min(F.when(is_ref, F.col("amount"))), F.lit(0.0)).alias("refunded"),
        F.max(is_ref).alias("is_refunded"),
        F.max(is_paid).alias("has_paid"),
    )


def _sales_by_cohort(orders: DataFrame, schedule: DataFrame) -> DataFrame:
    camps = schedule.select("camp_id", *SEGMENT, COHORT)
    return (
        orders.where(F.col("camp_id").isNotNull())
        .join(camps, "camp_id")
        .groupBy(*SEGMENT, COHORT)
        .agg(
            F.sum(F.col("has_paid").cast("long")).alias("orders"),
            F.sum("paid").alias("gross"),
            F.sum("refunded").alias("refunds"),
            F.sum(F.col("is_refunded").cast("long")).alias("refunded_orders"),
        )
        .select(
            *SEGMENT, COHORT, "orders", "gross", "refunds",
            (F.col("gross") - F.col("refunds")).alias("net"), "refunded_orders",
        )
    )


def run_net_sales(spark: SparkSession, source_path: str, schema, schedule: DataFrame,
                  table_path: str, checkpoint_path: str) -> DataFrame:
    """Maintain net sales per camp cohort from the event stream.

    The per-order state (camp, paid, refunded) lives in the streaming
    aggregation's state store, keyed by order_id and so spread over the
    shuffle partitions.  Each micro-batch receives that state and rolls it up
    per cohort against the small camp schedule, rewriting the (one row per
    cohort) result table, so a rerun of a batch after a failure is harmless.
    """
    orders = _order_state(event_stream(spark, source_path, schema))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _sales_by_cohort(batch, schedule).write.mode("overwrite").parquet(table_path)

    query = (
        orders.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table_path)


def stream_paths(root: str, name: str) -> tuple[str, str]:
    """Sink and checkpoint folders of a streaming job below ``root``."""
    return os.path.join(root, name, "data"), os.path.join(root, name, "checkpoint")
