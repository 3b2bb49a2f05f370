"""Current bookings and feedback maintained from the feeds read as streams.

Records may arrive in any order and more than once. The stream keeps, per
``(property_id, month)``, the winning version as a streaming aggregation (the
same ``max`` over ``struct(received_at, record_id, ...)`` as the batch job), so
a late record still wins when it is the latest and no record is dropped for
lateness. Re-delivered records are removed first by a streaming deduplication
on ``(property_id, month, record_id)``, which makes the version count exact.
Each micro-batch's updated keys replace their rows in the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_close.operators.current import KEY, keyed_rows
from rental_close.operators.feedback import normalize_feedbacks
from rental_close.plans.feeds import LATEST_BOOKINGS, LATEST_FEEDBACKS
from rental_close.schemas import FEED_MEASURES
from rental_close.session import configure, output_root
from rental_close.streaming.runtime import KeyedTable, feed_stream, run_to_end


def _winners(stream: DataFrame, measures, versions: bool) -> DataFrame:
    rows = keyed_rows(stream)
    if versions:
        rows = rows.dropDuplicates([*KEY, "record_id"])
    value = F.struct(F.col("received_at"), F.col("record_id"), *[F.col(m) for m in measures])
    aggs = [F.max(value).alias("v"), F.min("received_at").alias("created_at")]
    if versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    grouped = rows.groupBy(*KEY).agg(*aggs)
    extra = ["created_at", F.col("v.received_at").alias("updated_at")]
    if versions:
        extra.append("versions")
    return grouped.select(*KEY, *[F.col(f"v.{m}").alias(m) for m in measures], *extra)


def current_bookings_stream(stream: DataFrame) -> DataFrame:
    """Streaming current bookings with creation, update time and versions."""
    return _winners(stream, FEED_MEASURES["bookings"], versions=True)


def current_feedbacks_stream(stream: DataFrame) -> DataFrame:
    """Streaming current feedback, normalized for loading."""
    return normalize_feedbacks(_winners(stream, FEED_MEASURES["feedbacks"], versions=False))


def _run(spark: SparkSession, updates: DataFrame, table: KeyedTable, checkpoint: str) -> DataFrame:
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.replace_rows(batch)
    run_to_end(updates.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return table.read()


def stream_latest_bookings(spark: SparkSession, root: str, output: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the streamed booking feed to the current bookings table; return the table."""
    configure(spark)
    out = output or output_root(spark, "stream_latest_bookings", root)
    stream = feed_stream(spark, root, "booking_feed", max_files_per_trigger)
    table = KeyedTable(spark, os.path.join(out, "table"), LATEST_BOOKINGS, KEY)
    return _run(spark, current_bookings_stream(stream).select(*LATEST_BOOKINGS.fieldNames()),
                table, os.path.join(out, "checkpoint"))


def stream_latest_feedbacks(spark: SparkSession, root: str, output: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the streamed feedback feed to the normalized current feedback table."""
    configure(spark)
    out = output or output_root(spark, "stream_latest_feedbacks", root)
    stream = feed_stream(spark, root, "feedback_feed", max_files_per_trigger)
    table = KeyedTable(spark, os.path.join(out, "table"), LATEST_FEEDBACKS, KEY)
    return _run(spark, current_feedbacks_stream(stream).select(*LATEST_FEEDBACKS.fieldNames()),
                table, os.path.join(out, "checkpoint"))
