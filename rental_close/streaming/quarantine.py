"""Streaming quarantine: fact records that can never load are routed aside on arrival.

The three feeds are read as one tagged stream, re-deliveries are dropped by a
streaming deduplication on ``(feed, record_id)``, and each record meets the
property master (a stream-static join). Records failing a check go to the
quarantine table with the first failing check, under their micro-batch's id, so a
replayed batch replaces its own output. The rest go on to the current table of their feed,
where a record replaces only an older one, so a replay changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_close.operators.current import KEY
from rental_close.plans.quality import QUARANTINE_SCHEMA
from rental_close.schemas import FEED_MEASURES, FEED_TABLES, INPUTS
from rental_close.session import configure, output_root
from rental_close.sources.fs import has_data_files, remove_own
from rental_close.sources.tables import Inputs, read_table, write_table
from rental_close.streaming.runtime import KeyedTable, feed_stream, run_to_end


def current_table(spark: SparkSession, output: str, feed: str) -> KeyedTable:
    """The current records of ``feed`` that ``stream_quarantine`` keeps under ``output``."""
    return KeyedTable(spark, os.path.join(output, feed, "table"), INPUTS[FEED_TABLES[feed]], KEY)


def _keep_latest(table: KeyedTable, records: DataFrame, measures) -> None:
    """Merge ``records`` into ``table``: the latest record of each key stays."""
    columns = ["received_at", "record_id", *measures]
    months = [row["month"] for row in records.select("month").distinct().collect()]  # calendar-bounded
    if not months:
        return
    rivals = table.read().where(F.col("month").isin(months)).join(records.select(*KEY), KEY, "left_semi")
    latest = (records.select(*KEY, *columns).unionByName(rivals.select(*KEY, *columns))
              .groupBy(*KEY).agg(F.max(F.struct(*columns)).alias("v")))
    table.replace_rows(latest.select(*KEY, "v.*"))


def stream_quarantine(spark: SparkSession, root: str, output: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Route streamed records to the quarantine or the current tables; return the quarantine."""
    configure(spark)
    out = output or output_root(spark, "stream_quarantine", root)
    properties = Inputs(spark, root).rental_properties
    parts = [feed_stream(spark, root, table, max_files_per_trigger)
             .withColumn("feed", F.lit(feed))
             for feed, table in FEED_TABLES.items()]
    records = parts[0]
    for part in parts[1:]:
        records = records.unionByName(part, allowMissingColumns=True)
    records = records.dropDuplicates(["feed", "record_id"])
    known = properties.select("property_id", F.lit(True).alias("_known"))
    checked = records.join(known, "property_id", "left")
    reason = (F.when(F.col("property_id").isNull(), "null_property")
               .when(F.col("month").isNull(), "null_month")
               .when(F.col("_known").isNull(), "unknown_property"))
    routed = checked.withColumn("reason", reason).drop("_known")
    quarantine_path = os.path.join(out, "quarantine")

    def apply(batch: DataFrame, batch_id: int) -> None:
        staging = os.path.join(out, "_staging", f"batch-{batch_id}")
        write_table(batch, staging, partition_by=())
        tagged = spark.read.parquet(staging).withColumn("batch_id", F.lit(batch_id))
        write_table(tagged.where(F.col("reason").isNotNull())
                    .select("feed", "record_id", "property_id", "month", "reason", "batch_id"),
                    quarantine_path, partition_by=("batch_id",), dynamic=True)
        for feed, measures in FEED_MEASURES.items():
            loadable = tagged.where(F.col("reason").isNull() & (F.col("feed") == feed))
            _keep_latest(current_table(spark, out, feed), loadable, measures)
        remove_own(spark, staging)

    run_to_end(routed.writeStream.foreachBatch(apply), os.path.join(out, "checkpoint"))
    if not has_data_files(spark, quarantine_path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return read_table(spark, quarantine_path, QUARANTINE_SCHEMA)
