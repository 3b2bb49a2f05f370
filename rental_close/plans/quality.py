"""Data-quality jobs: key checks, foreign keys, lateness, city rules and status."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rental_close.functions.months import month_label
from rental_close.functions.regions import derived_region, platform_fee
from rental_close.operators.checks import (key_problems, orphans, quarantine_reason,
                                           tagged_records, without_copies)
from rental_close.operators.current import KEY, current_bookings, current_financials
from rental_close.schemas import FEE
from rental_close.session import configure, output_root, work_dir
from rental_close.sources.tables import Inputs, read_table, write_table


def _inputs(spark: SparkSession, root: str) -> Inputs:
    configure(spark)
    return Inputs(spark, root)


def _feeds(inputs: Inputs) -> dict[str, DataFrame]:
    return {"bookings": inputs.booking_feed, "financials": inputs.financial_feed,
            "feedbacks": inputs.feedback_feed}


def duplicate_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys with a NULL part or with records tied on the latest instant, per feed."""
    inputs = _inputs(spark, root)
    parts = [key_problems(df).select(F.lit(name).alias("feed"), "*")
             for name, df in _feeds(inputs).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    """Records of any feed, all versions, whose property id is unknown to the master."""
    inputs = _inputs(spark, root)
    work_dir(spark)
    records = tagged_records(_feeds(inputs))
    return without_copies(orphans(records, inputs.rental_properties)).select(
        "feed", "record_id", "property_id", "month", "received_at")


def quarantine_of(inputs: Inputs) -> DataFrame:
    """Records that can never load, with the first failing check."""
    records = tagged_records(_feeds(inputs), ("record_id", "property_id", "month"))
    return without_copies(quarantine_reason(records, inputs.rental_properties)).select(
        "feed", "record_id", "property_id", "month", "reason")


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("record_id", T.LongType()),
    T.StructField("property_id", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("reason", T.StringType()),
])


def quarantine_feed_records(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write unloadable records to their own quarantine table, and return it.

    The quarantine is partitioned by feed; loadable records stay in the current
    tables built by the ``latest_*`` jobs.
    """
    inputs = _inputs(spark, root)
    path = os.path.join(output or output_root(spark, "quarantine_feed_records", root),
                        "quarantine")
    write_table(quarantine_of(inputs), path, partition_by=("feed",))
    return read_table(spark, path, QUARANTINE_SCHEMA)


def late_records(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Records received at least ``days`` days after their month ended."""
    inputs = _inputs(spark, root)
    records = tagged_records(_feeds(inputs)).where(F.col("month").isNotNull())
    end = F.add_months(F.trunc("month", "MM"), 1)
    late = F.datediff(F.to_date("received_at"), end)
    return (without_copies(records.withColumn("days_late", late.cast("int"))
                           .where(F.col("days_late") >= days))
            .select("feed", "record_id", "property_id", "month", "received_at", "days_late"))


def missing_booking_months(spark: SparkSession, root: str) -> DataFrame:
    """Runs of months without any booking record between two months of a property that have one."""
    inputs = _inputs(spark, root)
    # A property has at most one row per calendar month left, so its window stays small.
    booked = (inputs.booking_feed.where("month is not null")
              .select("property_id", F.trunc("month", "MM").alias("month")).distinct()
              .join(inputs.rental_properties.select("property_id"), "property_id", "left_semi"))
    before = F.lag("month").over(Window.partitionBy("property_id").orderBy("month"))
    gaps = booked.withColumn("before", before).withColumn(
        "months", (F.months_between("month", "before") - 1).cast("bigint")).where("months > 0")
    return gaps.select("property_id", month_label(F.add_months("before", 1)).alias("first_missing"),
                       month_label(F.add_months("month", -1)).alias("last_missing"), "months")


def inactive_with_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Current bookings with reservations whose property is not exactly 'active'."""
    inputs = _inputs(spark, root)
    b = current_bookings(inputs.booking_feed).where(F.col("num_reservations") > 0)
    props = inputs.rental_properties.where(
        F.coalesce(F.col("status") != "active", F.lit(True))).select("property_id", "status")
    return b.join(props, "property_id", "inner").select(
        "property_id", "status", "month", "num_reservations")


def never_booked_properties(spark: SparkSession, root: str) -> DataFrame:
    """Master properties with no booking record of a known month, ids compared exactly."""
    inputs = _inputs(spark, root)
    # Distinct ids first: each task collapses its own rows, so a property with a
    # flood of booking rows sends one row per task to the anti join.
    booked = (inputs.booking_feed.where(F.col("month").isNotNull())
              .select("property_id").distinct())
    return inputs.rental_properties.join(booked, "property_id", "left_anti").select(
        "property_id", "owner_name", "city", "status", "created_at")


def assign_region(spark: SparkSession, root: str) -> DataFrame:
    """Each property's region as its city implies, beside the stored one."""
    props = _inputs(spark, root).rental_properties
    return props.select("property_id", "city", F.col("region").alias("stored_region"),
                        derived_region("city").alias("derived_region"))


def region_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Properties whose stored region differs from the one their city implies."""
    regions = assign_region(spark, root)
    return regions.where(F.col("derived_region").isNotNull()
                         & ~F.col("stored_region").eqNullSafe(F.col("derived_region")))


def platform_fee_job(spark: SparkSession, root: str) -> DataFrame:
    """The platform fee rate of each property by its city."""
    props = _inputs(spark, root).rental_properties
    return props.select("property_id", "city", platform_fee("city").alias("fee_pct"))


def fee_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Current financial records of known properties whose fee breaks the city rule."""
    inputs = _inputs(spark, root)
    f = current_financials(inputs.financial_feed).select(*KEY, "platform_fee_pct")
    props = inputs.rental_properties.select("property_id", "city")
    joined = f.join(props, "property_id", "inner").withColumn("rule_fee", platform_fee("city"))
    return (joined.where(~F.col("platform_fee_pct").eqNullSafe(F.col("rule_fee")))
            .select(*KEY, "city", F.col("platform_fee_pct").cast(FEE).alias("recorded_fee"),
                    "rule_fee"))
