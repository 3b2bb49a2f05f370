"""The monthly close: the 17-column consolidated snapshot and its exports.

One row per current booking of a property in the master, whatever its status,
with the current financial record of the same property-month when there is one.
The booking and financial gross are both kept; the reconciled gross is the
financial one when known. Net revenue is the recorded figure; occupancy and
margin are derived in exact decimals.

Plan shape at scale: a month filter is applied to the raw feeds, so it reaches
the Parquet scans; the two current-record aggregations are hash partitioned on
``(property_id, month)`` and join without another shuffle; the joined facts then
meet the property master on ``property_id``. The master is never broadcast by
hint, since it grows with the portfolio; adaptive execution may still pick a
broadcast once it has measured the side.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_close.functions.money import margin_pct, occupancy_pct, reconciled_gross
from rental_close.functions.months import local_instant, month_label, parse_month
from rental_close.operators.current import (KEY, current_bookings, current_feedbacks,
                                            current_financials)
from rental_close.operators.feedback import normalize_feedbacks
from rental_close.session import configure, output_root, work_dir
from rental_close.sources.export_csv import write_feedbacks_export, write_snapshot_export
from rental_close.sources.tables import Inputs


def join_financials(bookings: DataFrame, financials: DataFrame) -> DataFrame:
    """Bookings with the financial record of the same property and month, if any.

    Both gross figures are kept under their own names.
    """
    b = bookings.select(*KEY, "num_reservations",
                        F.col("gross_revenue").alias("gross_booking_revenue"), "occupied_days")
    f = financials.select(*KEY, "platform_fee_pct", "extra_cost",
                          F.col("gross_revenue").alias("gross_financial_revenue"), "net_revenue")
    return b.join(f, KEY, "left")


def join_bookings(properties: DataFrame, facts: DataFrame) -> DataFrame:
    """Property columns for every booked row of a property in the master; status unfiltered."""
    props = properties.select("property_id", "owner_name", "city", "state", "region", "status")
    return props.join(facts, "property_id", "inner")


def snapshot_rows(properties: DataFrame, bookings: DataFrame,
                  financials: DataFrame) -> DataFrame:
    """The 17 snapshot columns over the master and current booking and financial rows.

    The fact join runs first, on the key both current tables are partitioned
    by, and only its result meets the master.
    """
    rows = join_bookings(properties, join_financials(bookings, financials))
    gross = reconciled_gross("gross_financial_revenue", "gross_booking_revenue")
    return rows.select(
        "property_id", "owner_name", "city", "state", "region", "status",
        month_label("month").alias("month"), "num_reservations", "gross_booking_revenue",
        "occupied_days", "platform_fee_pct", "extra_cost", "gross_financial_revenue",
        "net_revenue", gross.alias("gross_revenue"),
        occupancy_pct("occupied_days").alias("occupancy_pct"),
        margin_pct("net_revenue", gross).alias("margin_pct"),
    )


def _months_filter(feed: DataFrame, months) -> DataFrame:
    if months is None:
        return feed
    wanted = [parse_month(m) for m in months]
    return feed.where(F.col("month").isin(wanted))


def close_of(inputs: Inputs, months=None) -> DataFrame:
    """Snapshot rows of the given months (all months when ``months`` is None)."""
    return snapshot_rows(
        inputs.rental_properties,
        current_bookings(_months_filter(inputs.booking_feed, months)),
        current_financials(_months_filter(inputs.financial_feed, months)),
    )


def feedback_export_of(feedback_feed: DataFrame, months=None) -> DataFrame:
    """The 4-column feedback export: current feedback of the months, unknown ids kept."""
    current = normalize_feedbacks(current_feedbacks(_months_filter(feedback_feed, months)))
    return current.select("property_id", month_label("month").alias("month"),
                          "avg_rating", "complaint_categories")


def monthly_close_rows(spark: SparkSession, root: str, month: str | dt.date = "2025-11") -> DataFrame:
    """The snapshot of one month over the tables under ``root``, without writing it."""
    configure(spark)
    return close_of(Inputs(spark, root), [month])


def monthly_close(spark: SparkSession, root: str, month: str | dt.date = "2025-11",
                  output: str | None = None) -> DataFrame:
    """Close one month: write its snapshot and feedback CSVs, return the snapshot.

    The snapshot goes to ``<output>/consolidated/period=YYYY-MM`` and the feedback
    export to ``<output>/feedbacks/period=YYYY-MM``; only that month's folders are
    replaced, so closing one month leaves every other month's files alone. A
    month without feedback writes no feedback folder. The close is computed once, into a
    checkpoint that both the files and the returned rows come from.
    """
    configure(spark)
    work_dir(spark)
    inputs = Inputs(spark, root)
    out = output or output_root(spark, "monthly_close", root)
    label = parse_month(month).strftime("%Y-%m")
    snapshot = close_of(inputs, [month]).checkpoint()
    write_snapshot_export(snapshot, os.path.join(out, "consolidated"), [label])
    write_feedbacks_export(feedback_export_of(inputs.feedback_feed, [month]).checkpoint(),
                           os.path.join(out, "feedbacks"), [label])
    return snapshot


def export_feedbacks(spark: SparkSession, root: str, month: str | dt.date = "2025-11",
                     output: str | None = None) -> DataFrame:
    """Write the month's feedback CSV (nothing when it has no rows) and return its rows."""
    configure(spark)
    work_dir(spark)
    inputs = Inputs(spark, root)
    out = output or output_root(spark, "export_feedbacks", root)
    label = parse_month(month).strftime("%Y-%m")
    feedback = feedback_export_of(inputs.feedback_feed, [month]).checkpoint()
    write_feedbacks_export(feedback, os.path.join(out, "feedbacks"), [label])
    return feedback


def monthly_close_all_months(spark: SparkSession, root: str,
                             output: str | None = None) -> DataFrame:
    """Backfill: the snapshot of every month, one CSV folder per month.

    A rerun replaces every month's folder. The write commits whole months, so a
    restart after a stop simply runs again and ends with the same files.
    """
    configure(spark)
    work_dir(spark)
    out = output or output_root(spark, "monthly_close_all_months", root)
    snapshot = close_of(Inputs(spark, root)).checkpoint()
    write_snapshot_export(snapshot, os.path.join(out, "consolidated"))
    return snapshot


def all_months_rows(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot rows of every month, not written anywhere."""
    configure(spark)
    return close_of(Inputs(spark, root))


def changed_months_of(feeds: dict[str, DataFrame], cutoff: dt.datetime) -> DataFrame:
    """Months with records received at or after ``cutoff``, with per-feed counts.

    Records of all feeds are tagged, reduced to distinct ``record_id`` per feed
    and counted in one aggregate per month.
    """
    parts = []
    for name, feed in feeds.items():
        recent = feed.where(F.col("month").isNotNull()
                            & (F.col("received_at") >= local_instant(cutoff)))
        parts.append(recent.select(F.lit(name).alias("feed"), "record_id", "month",
                                   "received_at").dropDuplicates(["feed", "record_id"]))
    records = parts[0]
    for part in parts[1:]:
        records = records.unionByName(part)
    counts = [F.count(F.when(F.col("feed") == name, True)).alias(f"{name}_records")
              for name in feeds]
    return (records.groupBy("month")
            .agg(*counts, F.max("received_at").alias("latest_received_at"))
            .select(month_label("month").alias("month"), *[f"{n}_records" for n in feeds],
                    "latest_received_at"))


DEFAULT_CUTOFF = dt.datetime(2025, 12, 1)


def changed_months_since(spark: SparkSession, root: str,
                         cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Months whose bookings, financials or feedback got records since ``cutoff``."""
    configure(spark)
    inputs = Inputs(spark, root)
    changed = changed_months_of({"booking": inputs.booking_feed,
                                 "financial": inputs.financial_feed,
                                 "feedback": inputs.feedback_feed}, cutoff)
    return changed


def changed_close_months(inputs: Inputs, cutoff: dt.datetime) -> list[dt.date]:
    """Months with booking or financial records received at or after ``cutoff``.

    The answer has at most one value per calendar month, so it is small by
    construction; it is brought to the driver to prune the feeds' scans.
    """
    months = None
    for feed in (inputs.booking_feed, inputs.financial_feed):
        part = (feed.where(F.col("month").isNotNull() & (F.col("received_at") >= local_instant(cutoff)))
                .select("month").distinct())
        months = part if months is None else months.union(part)
    return sorted({r.month for r in months.distinct().collect()})


def incremental_monthly_close(spark: SparkSession, root: str,
                              cutoff: dt.datetime = DEFAULT_CUTOFF,
                              output: str | None = None) -> DataFrame:
    """Close again only the months that changed since ``cutoff``.

    Only those months' CSV folders are replaced (dynamic partition overwrite);
    every other month's output stays as it was, and a rerun with the same cutoff
    rewrites the same folders with the same rows.
    """
    configure(spark)
    work_dir(spark)
    inputs = Inputs(spark, root)
    out = os.path.join(output or output_root(spark, "monthly_close_all_months", root),
                       "consolidated")
    months = changed_close_months(inputs, cutoff)
    snapshot = close_of(inputs, months).checkpoint()
    write_snapshot_export(snapshot, out, [m.strftime("%Y-%m") for m in months])
    return snapshot
