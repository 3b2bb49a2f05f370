"""Jobs over the current records of the fact feeds.

``latest_*`` apply a feed as successive upserts and write the resulting table,
partitioned by month; the other jobs derive one figure or check per current
record. Current records come from ``operators.current``: per exact
``(property_id, month)``, the latest ``received_at``, ties to the highest
``record_id``, each re-delivered record counted once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rental_close.functions.complaints import (CATEGORIES, category_count, complaints_json,
                                               complaints_or_empty, other_categories,
                                               other_total, pack_complaints, parse_complaints)
from rental_close.functions.money import margin_pct, net_revenue, occupancy_pct, reconciled_gross
from rental_close.functions.months import days_in_month, month_label
from rental_close.operators.current import (KEY, current_bookings, current_feedbacks,
                                            current_financials, distinct_records)
from rental_close.operators.feedback import normalize_feedbacks
from rental_close.schemas import MONEY, TS
from rental_close.session import configure, output_root
from rental_close.sources.tables import Inputs, read_table, write_table

LATEST_BOOKINGS = T.StructType([
    T.StructField("property_id", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("num_reservations", T.IntegerType()),
    T.StructField("occupied_days", T.IntegerType()), T.StructField("gross_revenue", MONEY),
    T.StructField("created_at", TS), T.StructField("updated_at", TS),
    T.StructField("versions", T.LongType()),
])
LATEST_FINANCIALS = T.StructType([
    T.StructField("property_id", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("platform_fee_pct", T.DecimalType(5, 2)), T.StructField("extra_cost", MONEY),
    T.StructField("gross_revenue", MONEY), T.StructField("net_revenue", MONEY),
    T.StructField("created_at", TS), T.StructField("updated_at", TS),
    T.StructField("versions", T.LongType()),
])
LATEST_FEEDBACKS = T.StructType([
    T.StructField("property_id", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("avg_rating", T.DecimalType(3, 2)),
    T.StructField("complaint_categories", T.StringType()),
    T.StructField("summary_ai", T.StringType()), T.StructField("created_at", TS),
])


def _inputs(spark: SparkSession, root: str) -> Inputs:
    configure(spark)
    return Inputs(spark, root)


def latest_bookings_of(booking_feed: DataFrame) -> DataFrame:
    """The current bookings table with creation, update time and version count."""
    return current_bookings(booking_feed, versions=True).select(*LATEST_BOOKINGS.fieldNames())


def latest_financials_of(financial_feed: DataFrame) -> DataFrame:
    """The current financials table; net revenue as recorded."""
    return current_financials(financial_feed, versions=True).select(
        *LATEST_FINANCIALS.fieldNames())


def latest_feedbacks_of(feedback_feed: DataFrame) -> DataFrame:
    """The current feedback table, complaints as JSON text and empty summaries NULL."""
    return normalize_feedbacks(current_feedbacks(feedback_feed)).select(
        *LATEST_FEEDBACKS.fieldNames())


def _materialize(spark: SparkSession, df: DataFrame, job: str, root: str,
                 schema: T.StructType, output: str | None) -> DataFrame:
    path = os.path.join(output or output_root(spark, job, root), "table")
    write_table(df, path)
    return read_table(spark, path, schema)


def latest_bookings(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Apply the booking feed and write the current bookings, partitioned by month.

    The table is rewritten whole from the feed, so replaying it gives the same
    table; the result is read back from what was written.
    """
    inputs = _inputs(spark, root)
    return _materialize(spark, latest_bookings_of(inputs.booking_feed), "latest_bookings",
                        root, LATEST_BOOKINGS, output)


def latest_financials(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Apply the financial feed and write the current financials, partitioned by month."""
    inputs = _inputs(spark, root)
    return _materialize(spark, latest_financials_of(inputs.financial_feed), "latest_financials",
                        root, LATEST_FINANCIALS, output)


def latest_feedbacks(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Apply the feedback feed and write the normalized current feedback table."""
    inputs = _inputs(spark, root)
    return _materialize(spark, latest_feedbacks_of(inputs.feedback_feed), "latest_feedbacks",
                        root, LATEST_FEEDBACKS, output)


def parse_complaints_of(feedback_feed: DataFrame) -> DataFrame:
    """Per delivered feedback record: readable or not, counts per category, JSON."""
    parsed = parse_complaints("complaint_categories")
    rows = distinct_records(feedback_feed).select("record_id", parsed.alias("m"))
    return rows.select(
        "record_id",
        F.col("m").isNotNull().alias("valid"),
        *[category_count("m", c).alias(c) for c in CATEGORIES],
        F.when(F.col("m").isNotNull(), other_categories("m")).otherwise(F.lit(0))
        .alias("other_categories"),
        complaints_json(F.coalesce(F.col("m"), F.create_map().cast("map<string,int>")))
        .alias("complaint_json"),
    )


def parse_complaints_job(spark: SparkSession, root: str) -> DataFrame:
    """Complaint text of every feedback record turned into counts per category."""
    return parse_complaints_of(_inputs(spark, root).feedback_feed)


def pack_complaints_job(spark: SparkSession, root: str) -> DataFrame:
    """The three reported complaint counts of every feedback record as one JSON object."""
    counts = parse_complaints_of(_inputs(spark, root).feedback_feed)
    return counts.select("record_id", complaints_json(pack_complaints()).alias("complaint_categories"))


def normalize_feedbacks_of(feedback_feed: DataFrame) -> DataFrame:
    """Every delivered feedback record, normalized for loading."""
    return normalize_feedbacks(distinct_records(feedback_feed)).select(
        "record_id", "property_id", "month", "avg_rating", "complaint_categories", "summary_ai")


def normalize_feedbacks_job(spark: SparkSession, root: str) -> DataFrame:
    """All feedback versions with complaints as JSON text and empty summaries NULL."""
    return normalize_feedbacks_of(_inputs(spark, root).feedback_feed)


def complaint_totals_of(feedback_feed: DataFrame) -> DataFrame:
    """Complaints per category and month over current feedback, unknown ids included."""
    current = current_feedbacks(feedback_feed).select(
        "month", complaints_or_empty("complaint_categories").alias("m"))
    sums = [F.coalesce(F.sum(category_count("m", c)), F.lit(0)).cast("bigint").alias(c)
            for c in CATEGORIES]
    return (current.groupBy("month")
            .agg(F.count(F.lit(1)).alias("feedback_records"), *sums,
                 F.coalesce(F.sum(other_total("m")), F.lit(0)).cast("bigint").alias("other"))
            .select(month_label("month").alias("month"), "feedback_records", *CATEGORIES, "other"))


def complaint_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total guest complaints per category and month."""
    return complaint_totals_of(_inputs(spark, root).feedback_feed)


def gate_inactive_of(booking_feed: DataFrame, feedback_feed: DataFrame) -> DataFrame:
    """No reservations means zero gross and no rating; other measures are untouched."""
    b = current_bookings(booking_feed).select(*KEY, "num_reservations", "gross_revenue")
    fb = current_feedbacks(feedback_feed).select(*KEY, "avg_rating")
    gated = F.coalesce(F.col("num_reservations") == 0, F.lit(False))
    return (b.join(fb, KEY, "left")
            .select(*KEY, "num_reservations",
                    F.when(gated, F.lit(0).cast(MONEY)).otherwise(F.col("gross_revenue"))
                    .alias("gross_revenue"),
                    F.when(gated, F.lit(None)).otherwise(F.col("avg_rating"))
                    .cast("decimal(3,2)").alias("avg_rating"),
                    gated.alias("gated")))


def gate_inactive(spark: SparkSession, root: str) -> DataFrame:
    """The no-reservation rule applied to current bookings and their rating."""
    inputs = _inputs(spark, root)
    return gate_inactive_of(inputs.booking_feed, inputs.feedback_feed)


def occupancy_pct_job(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy of every current booking over a fixed thirty-day month."""
    b = current_bookings(_inputs(spark, root).booking_feed)
    return b.select(*KEY, "occupied_days", occupancy_pct("occupied_days").alias("occupancy_pct"))


def margin_pct_job(spark: SparkSession, root: str) -> DataFrame:
    """Margin of every current financial record, from the recorded net."""
    f = current_financials(_inputs(spark, root).financial_feed)
    return f.select(*KEY, "gross_revenue", "net_revenue",
                    margin_pct("net_revenue", "gross_revenue").alias("margin_pct"))


def _computed_net(f: DataFrame) -> DataFrame:
    return f.withColumn("computed_net",
                        net_revenue("gross_revenue", "platform_fee_pct", "extra_cost"))


def net_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue recomputed from gross, fee and extra cost for every current record."""
    f = _computed_net(current_financials(_inputs(spark, root).financial_feed))
    return f.select(*KEY, "gross_revenue", "platform_fee_pct", "extra_cost", "computed_net")


def net_revenue_check(spark: SparkSession, root: str) -> DataFrame:
    """Current financial records whose recorded net differs from the recomputed one."""
    f = _computed_net(current_financials(_inputs(spark, root).financial_feed))
    differs = ~F.col("net_revenue").eqNullSafe(F.col("computed_net"))
    return (f.where(differs)
            .select(*KEY, F.col("net_revenue").alias("recorded_net"), "computed_net",
                    (F.col("net_revenue") - F.col("computed_net")).cast(MONEY)
                    .alias("difference")))


def _gross_pair(inputs: Inputs, how: str) -> DataFrame:
    b = current_bookings(inputs.booking_feed).select(
        *KEY, F.col("gross_revenue").alias("gross_booking_revenue"))
    f = current_financials(inputs.financial_feed).select(
        *KEY, F.col("gross_revenue").alias("gross_financial_revenue"))
    return b.join(f, KEY, how)


def reconcile_gross(spark: SparkSession, root: str) -> DataFrame:
    """Both gross figures of every current booking and the reconciled one."""
    pair = _gross_pair(_inputs(spark, root), "left")
    return pair.select(*KEY, "gross_booking_revenue", "gross_financial_revenue",
                       reconciled_gross("gross_financial_revenue", "gross_booking_revenue")
                       .alias("gross_revenue"))


def gross_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Property-months whose booking and financial gross are both known and differ."""
    pair = _gross_pair(_inputs(spark, root), "inner")
    return (pair.where(F.col("gross_booking_revenue") != F.col("gross_financial_revenue"))
            .select(*KEY, "gross_booking_revenue", "gross_financial_revenue",
                    (F.col("gross_financial_revenue") - F.col("gross_booking_revenue"))
                    .cast(MONEY).alias("difference")))


def over_occupied(spark: SparkSession, root: str) -> DataFrame:
    """Current bookings with more occupied days than the month has, or fewer than zero."""
    b = current_bookings(_inputs(spark, root).booking_feed)
    dim = days_in_month("month")
    return (b.where((F.col("occupied_days") > dim) | (F.col("occupied_days") < 0))
            .select(*KEY, "occupied_days", dim.cast("int").alias("days_in_month")))


def financials_without_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Current financial records with no current booking of the same property-month."""
    inputs = _inputs(spark, root)
    f = current_financials(inputs.financial_feed)
    b = current_bookings(inputs.booking_feed).select(*KEY)
    return (f.join(b, KEY, "left_anti")
            .select(*KEY, "gross_revenue", "extra_cost", "net_revenue"))


def feedback_without_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Current feedback records with no current booking; the view never shows them."""
    inputs = _inputs(spark, root)
    fb = current_feedbacks(inputs.feedback_feed)
    b = current_bookings(inputs.booking_feed).select(*KEY)
    return fb.join(b, KEY, "left_anti").select(*KEY, "avg_rating")


def bookings_without_financials(spark: SparkSession, root: str) -> DataFrame:
    """Current bookings of known properties with no current financial record."""
    inputs = _inputs(spark, root)
    b = current_bookings(inputs.booking_feed)
    f = current_financials(inputs.financial_feed).select(*KEY)
    known = inputs.rental_properties.select("property_id")
    return (b.join(f, KEY, "left_anti").join(known, "property_id", "left_semi")
            .select(*KEY, "num_reservations", "gross_revenue"))


RATING_LABEL = "Nota média"
NO_RATING = "sem avaliação"
NO_COMPLAINTS = "sem reclamações"
COMPLAINTS_LABEL = "reclamações"


def feedback_summary_text(rating, complaints):
    """Summary sentence from a rating and a complaint map.

    ``Nota média 4.20; reclamações: limpeza 3, checkin 1`` lists the categories
    with complaints, most frequent first (ties by name); a month without a
    rating or without complaints says so.
    """
    rating_text = F.when(rating.isNull(), F.lit(NO_RATING)).otherwise(
        F.concat(F.lit(RATING_LABEL + " "), rating.cast("string")))
    entries = F.map_entries(F.map_filter(complaints, lambda k, v: v > 0))
    ordered = F.array_sort(entries, lambda a, b: F.when(a["value"] > b["value"], -1)
                           .when(a["value"] < b["value"], 1)
                           .when(a["key"] < b["key"], -1)
                           .when(a["key"] > b["key"], 1).otherwise(0))
    listed = F.array_join(F.transform(ordered, lambda e: F.concat(
        e["key"], F.lit(" "), e["value"].cast("string"))), ", ")
    complaint_text = F.when(F.size(entries) == 0, F.lit(NO_COMPLAINTS)).otherwise(
        F.concat(F.lit(COMPLAINTS_LABEL + ": "), listed))
    return F.concat(rating_text, F.lit("; "), complaint_text)


def summarize_feedback_of(feedback_feed: DataFrame) -> DataFrame:
    """Per current feedback record: rating, parsed complaints and a written summary."""
    current = current_feedbacks(feedback_feed).select(
        *KEY, "avg_rating", complaints_or_empty("complaint_categories").alias("m"))
    return current.select(*KEY, "avg_rating", complaints_json("m").alias("complaint_categories"),
                          feedback_summary_text(F.col("avg_rating"), F.col("m"))
                          .alias("summary_ai"))


def summarize_feedback(spark: SparkSession, root: str) -> DataFrame:
    """The feedback summary of every property and month, written from its figures."""
    return summarize_feedback_of(_inputs(spark, root).feedback_feed)
