"""The close's monthly KPIs kept current while booking and financial records stream in.

Both feeds are read as one tagged stream. A streaming aggregation keeps, per
``(property_id, month)``, the winning booking version and the winning financial
version side by side. The KPIs are running totals: each micro-batch compares the
touched keys' new records with the ones before and stores, per month, by how much
the totals change. A late correction so costs the records of its own keys; its
month is never added up again. The changes of a micro-batch are stored once, before
its records replace the old ones, so a replay after a stop counts nothing twice.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rental_close.functions.money import mean_of_total, occupancy_pct, reconciled_gross
from rental_close.functions.months import month_label
from rental_close.operators.current import KEY, keyed_rows
from rental_close.schemas import MONEY, PCT
from rental_close.session import configure, output_root
from rental_close.sources.fs import has_data_files, path_exists, remove_own
from rental_close.sources.tables import Inputs, read_table, write_table
from rental_close.streaming.runtime import KeyedTable, feed_stream, run_to_end

CURRENT = T.StructType([
    T.StructField("property_id", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("has_booking", T.BooleanType()),
    T.StructField("num_reservations", T.IntegerType()),
    T.StructField("occupied_days", T.IntegerType()),
    T.StructField("gross_booking_revenue", MONEY),
    T.StructField("has_financial", T.BooleanType()),
    T.StructField("gross_financial_revenue", MONEY), T.StructField("net_revenue", MONEY),
])
KPIS = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("properties", T.LongType()),
    T.StructField("total_gross", MONEY), T.StructField("total_net", MONEY),
    T.StructField("mean_occupancy", PCT),
])
#: By how much a month's totals change: its bookings, money, and the sum and number of occupancies.
TOTAL = T.DecimalType(38, 2)
CHANGES = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("properties", T.LongType()),
    T.StructField("total_gross", TOTAL), T.StructField("total_net", TOTAL),
    T.StructField("occupancy", TOTAL), T.StructField("occupancies", T.LongType()),
])
#: Current records per bucket of their table, and the months that a property has records for.
BUCKET_ROWS, PROPERTY_MONTHS = 2_000_000, 100


def tagged_facts(bookings: DataFrame, financials: DataFrame) -> DataFrame:
    """Booking and financial rows in one shape, tagged by feed."""
    b = bookings.select(F.lit("b").alias("feed"), *KEY, "record_id", "received_at",
                        "num_reservations", "occupied_days",
                        F.col("gross_revenue").alias("gross_b"),
                        F.lit(None).cast(MONEY).alias("gross_f"),
                        F.lit(None).cast(MONEY).alias("net_revenue"))
    f = financials.select(F.lit("f").alias("feed"), *KEY, "record_id", "received_at",
                          F.lit(None).cast("int").alias("num_reservations"),
                          F.lit(None).cast("int").alias("occupied_days"),
                          F.lit(None).cast(MONEY).alias("gross_b"),
                          F.col("gross_revenue").alias("gross_f"), "net_revenue")
    return b.unionByName(f)


def current_facts(tagged: DataFrame) -> DataFrame:
    """Per key, the winning booking and financial versions (batch or streaming)."""
    version = F.struct("received_at", "record_id", "num_reservations", "occupied_days",
                       "gross_b", "gross_f", "net_revenue")
    grouped = keyed_rows(tagged).groupBy(*KEY).agg(
        F.max(F.when(F.col("feed") == "b", version)).alias("b"),
        F.max(F.when(F.col("feed") == "f", version)).alias("f"))
    return grouped.select(
        *KEY, F.col("b").isNotNull().alias("has_booking"),
        F.col("b.num_reservations").alias("num_reservations"),
        F.col("b.occupied_days").alias("occupied_days"),
        F.col("b.gross_b").alias("gross_booking_revenue"),
        F.col("f").isNotNull().alias("has_financial"),
        F.col("f.gross_f").alias("gross_financial_revenue"),
        F.col("f.net_revenue").alias("net_revenue"))


def month_totals(current: DataFrame, sign: int = 1) -> DataFrame:
    """What current bookings add to their months' totals, times ``sign``."""
    rows = current.where(F.col("has_booking")).select(
        "month", F.lit(1).alias("properties"),
        reconciled_gross("gross_financial_revenue", "gross_booking_revenue").alias("total_gross"),
        F.col("net_revenue").alias("total_net"), occupancy_pct("occupied_days").alias("occupancy"))
    rows = rows.withColumn("occupancies", F.col("occupancy").isNotNull().cast("int"))
    return rows.select("month", *[(F.lit(sign) * F.coalesce(F.col(f.name), F.lit(0))).cast(f.dataType).alias(f.name)
                                  for f in CHANGES.fields[1:]])


def kpis_of(changes: DataFrame) -> DataFrame:
    """The KPIs of every month from all changes of its totals."""
    total = {name: F.sum(name) for name in CHANGES.fieldNames()[1:]}
    return changes.groupBy("month").agg(
        total["properties"].alias("properties"), total["total_gross"].cast(MONEY).alias("total_gross"),
        total["total_net"].cast(MONEY).alias("total_net"),
        mean_of_total(total["occupancy"], total["occupancies"]).alias("mean_occupancy"),
    ).where("properties > 0").withColumn("month", month_label("month"))


def stream_month_kpis(spark: SparkSession, root: str, output: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the monthly KPIs current from the streamed feeds; return the KPI table."""
    configure(spark)
    out = output or output_root(spark, "stream_month_kpis", root)
    properties = Inputs(spark, root).rental_properties.select("property_id")
    buckets = max(1, math.ceil(properties.count() * PROPERTY_MONTHS / BUCKET_ROWS))
    current = KeyedTable(spark, os.path.join(out, "current"), CURRENT, KEY, buckets=buckets)
    changes = os.path.join(out, "changes")

    def apply(batch: DataFrame, batch_id: int) -> None:
        new, staging = current.stage(batch.join(properties, "property_id", "left_semi"))
        stored = os.path.join(changes, f"batch_id={batch_id}")
        if not path_exists(spark, os.path.join(stored, "_SUCCESS")):
            old = current.read_touched(new).join(new.select(*KEY), KEY, "left_semi")
            change = month_totals(new).unionByName(month_totals(old, sign=-1))
            summed = change.groupBy("month").agg(*[F.sum(f.name).cast(f.dataType).alias(f.name)
                                                   for f in CHANGES.fields[1:]])
            write_table(summed.coalesce(1), stored, partition_by=())
        current.replace_rows(new)
        remove_own(spark, staging)

    tagged = tagged_facts(feed_stream(spark, root, "booking_feed", max_files_per_trigger),
                          feed_stream(spark, root, "financial_feed", max_files_per_trigger))
    updates = current_facts(tagged)
    run_to_end(updates.writeStream.outputMode("update").foreachBatch(apply),
               os.path.join(out, "checkpoint"))
    if not has_data_files(spark, changes):
        return spark.createDataFrame([], KPIS)
    return kpis_of(read_table(spark, changes, CHANGES))
