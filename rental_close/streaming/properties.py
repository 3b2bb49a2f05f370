"""Property updates applied to the property master as they stream in.

The master table keeps, beside each property's attributes, the ``received_at``
of the update that set them. A micro-batch first reduces its own updates to one
per property, then competes with the stored winner: the later ``received_at``
wins, ties go to the record first on its attributes (ascending, NULL first),
and a stored row that never saw an update loses to any update. So an update
that arrives after a later one for the same id never overwrites it, and
replaying a micro-batch leaves the same master. The master is dealt into buckets
by the hash of the id; a micro-batch reads and rewrites only those of its ids.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rental_close import schemas
from rental_close.functions.months import local_instant
from rental_close.operators.upsert import first_property_records
from rental_close.schemas import PROPERTY_ATTRS, TS
from rental_close.session import configure, output_root
from rental_close.sources.fs import remove_own
from rental_close.sources.tables import Inputs
from rental_close.streaming.runtime import KeyedTable, feed_stream, run_to_end

LOADED_AT = dt.datetime(2026, 1, 6)
#: Properties per bucket of the master.
BUCKET_ROWS = 250_000
MASTER_STATE = T.StructType(schemas.PROPERTIES.fields + [T.StructField("updated_from", TS)])


def merge_property_updates(stored: DataFrame, updates: DataFrame,
                           loaded_at: dt.datetime) -> DataFrame:
    """New master rows for the ids in ``updates`` given their stored rows."""
    batch = first_property_records(updates, by_latest="received_at")
    ids = batch.select("property_id")
    current = stored.join(ids, "property_id", "left_semi")
    candidates = current.select("property_id", *PROPERTY_ATTRS,
                                F.col("updated_from").alias("received_at")).unionByName(
        batch.select("property_id", *PROPERTY_ATTRS, "received_at"))
    winners = first_property_records(candidates, by_latest="received_at")
    created = current.select("property_id", "created_at")
    return (winners.join(created, "property_id", "left")
            .select("property_id", *PROPERTY_ATTRS,
                    F.coalesce(F.col("created_at"), local_instant(loaded_at)).alias("created_at"),
                    F.col("received_at").alias("updated_from")))


def stream_property_upserts(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT,
                            output: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the streamed property updates to the master; return the master."""
    configure(spark)
    out = output or output_root(spark, "stream_property_upserts", root)
    master = Inputs(spark, root).rental_properties
    table = KeyedTable(spark, os.path.join(out, "table"), MASTER_STATE, ("property_id",),
                       buckets=max(1, math.ceil(master.count() / BUCKET_ROWS)))
    if not table.exists():
        table.replace_rows(master.withColumn("updated_from", F.lit(None).cast(TS)))

    def apply(batch: DataFrame, batch_id: int) -> None:
        staged, staging = table.stage(batch.select(*schemas.PROPERTY_UPDATES.fieldNames())
                                      .withColumnRenamed("received_at", "updated_from")
                                      .withColumn("created_at", F.lit(None).cast(TS)))
        updates = staged.withColumnRenamed("updated_from", "received_at")
        table.replace_rows(merge_property_updates(table.read_touched(staged), updates, loaded_at))
        remove_own(spark, staging)

    stream = feed_stream(spark, root, "property_updates", max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(apply), os.path.join(out, "checkpoint"))
    return table.read().select(*schemas.PROPERTIES.fieldNames())
