"""The consolidated reporting view and the questions asked of it.

The view has one row per stored property and current booking of that property,
plus one row with NULL month for a property that has none. Financials and
feedback join on the booking's month, so a record of a month without a booking
never shows.

Plan shape: the three current-record aggregations are all hash partitioned on
``(property_id, month)``, so the two fact joins need no further shuffle; only
the joined facts move once more, to meet the property master on
``property_id``. A filter on ``month`` or ``region`` above the view is pushed by
Catalyst through the joins and the aggregations into the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_close.functions.complaints import complaints_json, complaints_or_empty
from rental_close.functions.money import margin_pct, reconciled_gross
from rental_close.functions.months import parse_month, previous_month
from rental_close.functions.complaints import COMPLAINT_MAP as MAP_TYPE
from rental_close.operators.current import (KEY, current_bookings, current_financials,
                                            current_records)
from rental_close.operators.feedback import summary_or_null
from rental_close.schemas import RATING, VIEW_COLUMNS
from rental_close.session import configure
from rental_close.sources.tables import Inputs

VIEW_NAME = "monthly_consolidated"


def consolidated_view(properties: DataFrame, bookings: DataFrame, financials: DataFrame,
                      feedbacks: DataFrame | None, complaints_as_map: bool = False) -> DataFrame:
    """The 16-column view over the property master and the current fact tables.

    ``bookings``, ``financials`` and ``feedbacks`` hold one row per key with raw
    feed columns (complaints as text), e.g. from ``current_records``. Complaints
    come out as JSON text, or as the parsed map with ``complaints_as_map=True``
    for jobs that total them. Feedback columns the ``feedbacks`` rows lack (or
    all of them, when ``feedbacks`` is None) come out NULL; the feedback join
    never changes which rows the view has, so a job that needs no feedback
    column can leave it out.
    """
    b = bookings.select(*KEY, "num_reservations", "occupied_days",
                        F.col("gross_revenue").alias("_gross_b"))
    f = financials.select(*KEY, "platform_fee_pct", "extra_cost",
                          F.col("gross_revenue").alias("_gross_f"), "net_revenue")
    facts = b.join(f, KEY, "left")
    if feedbacks is not None:
        present = set(feedbacks.columns)
        complaints = complaints_or_empty("complaint_categories")
        if not complaints_as_map:
            complaints = complaints_json(complaints)
        fb = feedbacks.select(
            *KEY,
            F.col("avg_rating") if "avg_rating" in present else F.lit(None).alias("avg_rating"),
            (complaints if "complaint_categories" in present else F.lit(None))
            .alias("complaint_categories"),
            (summary_or_null("summary_ai") if "summary_ai" in present else F.lit(None))
            .alias("summary_ai"))
        facts = facts.join(fb, KEY, "left")
    else:
        facts = facts.select("*", F.lit(None).alias("avg_rating"),
                             F.lit(None).alias("complaint_categories"),
                             F.lit(None).alias("summary_ai"))
    props = properties.select("property_id", "owner_name", "city", "state", "region")
    joined = props.join(facts, "property_id", "left")
    gross = reconciled_gross("_gross_f", "_gross_b")
    complaint_type = MAP_TYPE if complaints_as_map else "string"
    return joined.select(
        "property_id", "owner_name", "city", "state", "region", "month",
        "num_reservations", "occupied_days", gross.alias("gross_revenue"),
        "platform_fee_pct", "extra_cost", "net_revenue",
        margin_pct("net_revenue", gross).alias("margin_pct"),
        F.col("avg_rating").cast(RATING).alias("avg_rating"),
        F.col("complaint_categories").cast(complaint_type).alias("complaint_categories"),
        F.col("summary_ai").cast("string").alias("summary_ai"),
    )


FEEDBACK_COLUMNS = ("avg_rating", "complaint_categories", "summary_ai")


def view_from_inputs(inputs: Inputs, complaints_as_map: bool = False,
                     feedback_columns=FEEDBACK_COLUMNS) -> DataFrame:
    """The view over the raw input tables: current records of each feed first.

    Only the feedback columns a job names are carried through the feedback
    aggregation, so long summary texts are not shuffled for a job that needs the
    rating alone, and no feedback is read at all when none is named.
    """
    feedbacks = None
    if feedback_columns:
        feedbacks = current_records(inputs.feedback_feed, tuple(feedback_columns))
    return consolidated_view(inputs.rental_properties,
                             current_bookings(inputs.booking_feed),
                             current_financials(inputs.financial_feed),
                             feedbacks, complaints_as_map)


def monthly_consolidated(spark: SparkSession, root: str) -> DataFrame:
    """Build the view over the tables under ``root`` and register it by name."""
    configure(spark)
    view = view_from_inputs(Inputs(spark, root))
    view.createOrReplaceTempView(VIEW_NAME)
    return spark.table(VIEW_NAME)


def negative_margin_last_month_of(view: DataFrame, region: str = "Nordeste",
                                  as_of: str | dt.date | None = "2025-12-10") -> DataFrame:
    """Properties of ``region`` with a negative margin in the month before ``as_of``.

    Without ``as_of`` the month is the latest month of the view, found by a
    one-row aggregate. A NULL margin never qualifies, so zero-gross losses are
    not reported here (see ``loss_without_revenue``).
    """
    kept = view.where((F.col("region") == F.lit(region)) & (F.col("margin_pct") < 0))
    if as_of is None:
        latest = view.agg(F.max("month").alias("_latest"))
        kept = kept.join(F.broadcast(latest), F.col("month") == F.col("_latest"), "left_semi")
    else:
        kept = kept.where(F.col("month") == F.lit(previous_month(as_of)))
    return kept.select("property_id", "owner_name", "city", "region", "month",
                       "gross_revenue", "net_revenue", "margin_pct")


def negative_margin_last_month(spark: SparkSession, root: str, region: str = "Nordeste",
                               as_of: str | dt.date | None = "2025-12-10") -> DataFrame:
    """The flagship question over the tables under ``root``."""
    configure(spark)
    view = view_from_inputs(Inputs(spark, root), feedback_columns=())
    return negative_margin_last_month_of(view, region, as_of)


def query_view_of(view: DataFrame, columns, where=None, order_by=(), limit: int | None = None) -> DataFrame:
    """Read-only select, filter, order and row limit over the view's sixteen columns.

    ``columns`` are output column names; ``where`` is a boolean Column over view
    columns; ``order_by`` holds Columns or names; ``limit`` keeps the first rows in that
    order. A name outside the view raises an error before any work is done.
    """
    unknown = [c for c in columns if c not in VIEW_COLUMNS]
    if unknown:
        raise ValueError(f"not a column of {VIEW_NAME}: {', '.join(map(str, unknown))}")
    # Under a name of its own, the filter and the order cannot reach columns behind the view.
    restricted = view.select(*VIEW_COLUMNS).alias(VIEW_NAME)
    if where is not None:
        restricted = restricted.where(where)
    if order_by:
        restricted = restricted.orderBy(*order_by)
    if limit is not None:
        restricted = restricted.limit(limit)
    return restricted.select(*columns)


QUERY_VIEW_COLUMNS = ("property_id", "owner_name", "month", "net_revenue", "margin_pct")


def city_month_net_question(view: DataFrame, city: str = "Recife",
                        month: str | dt.date = "2025-11-01") -> DataFrame:
    """The standard chat question: a city's month ordered by net revenue."""
    return query_view_of(
        view, QUERY_VIEW_COLUMNS,
        where=(F.col("city") == F.lit(city)) & (F.col("month") == F.lit(parse_month(month))),
        order_by=(F.col("net_revenue").desc_nulls_last(), F.col("property_id").asc()),
    )


def query_view(spark: SparkSession, root: str, city: str = "Recife",
               month: str | dt.date = "2025-11-01") -> DataFrame:
    """Net revenue and margin of one city's properties in one month, best first."""
    configure(spark)
    view = view_from_inputs(Inputs(spark, root), feedback_columns=())
    return city_month_net_question(view, city, month)
