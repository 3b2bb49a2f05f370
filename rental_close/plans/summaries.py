"""Questions answered over the consolidated view: summaries, losses, ratings, previews.

Each job builds the view over the input tables and aggregates or filters it.
Group keys are stored text compared exactly (a NULL region or city is a group of
its own); sums skip NULLs and are 0 when nothing is summed; means of decimals are
exact and rounded half away from zero. Grouped aggregates combine map-side, so
a dominant region or city costs no more than any other group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_close.functions.complaints import CATEGORIES, category_count
from rental_close.functions.money import exact_mean, sum_or_zero
from rental_close.functions.months import parse_month
from rental_close.functions.text import pairs_text
from rental_close.plans.view import (QUERY_VIEW_COLUMNS, city_month_net_question,
                                     query_view_of, view_from_inputs)
from rental_close.schemas import MONEY, PCT, RATING
from rental_close.session import configure
from rental_close.sources.tables import Inputs


def _view(spark: SparkSession, root: str, complaints_as_map: bool = False,
          feedback_columns=()) -> DataFrame:
    configure(spark)
    return view_from_inputs(Inputs(spark, root), complaints_as_map, feedback_columns)


def region_month_summary_of(view: DataFrame) -> DataFrame:
    """Per region and month: booked rows, reservations, gross, net and mean rating."""
    return (view.where(F.col("month").isNotNull())
            .groupBy("region", "month")
            .agg(F.count(F.lit(1)).alias("properties"),
                 F.coalesce(F.sum("num_reservations"), F.lit(0)).cast("bigint")
                 .alias("reservations"),
                 sum_or_zero("gross_revenue").alias("total_gross"),
                 sum_or_zero("net_revenue").alias("total_net"),
                 exact_mean("avg_rating", 2, RATING).alias("mean_rating")))


def region_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """Region-by-month portfolio summary from the consolidated view."""
    return region_month_summary_of(_view(spark, root, feedback_columns=("avg_rating",)))


def city_month_summary_of(view: DataFrame) -> DataFrame:
    """Per city exactly as recorded and month: rows, gross, net and mean rating."""
    return (view.where(F.col("month").isNotNull())
            .groupBy("city", "month")
            .agg(F.count(F.lit(1)).alias("properties"),
                 sum_or_zero("gross_revenue").alias("total_gross"),
                 sum_or_zero("net_revenue").alias("total_net"),
                 exact_mean("avg_rating", 2, RATING).alias("mean_rating")))


def city_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """City-by-month summary; spelling variants of a city stay separate groups."""
    return city_month_summary_of(_view(spark, root, feedback_columns=("avg_rating",)))


def complaints_by_region_of(view_with_map: DataFrame) -> DataFrame:
    """Complaint totals per category for each region and month of booked rows."""
    sums = [F.coalesce(F.sum(category_count("complaint_categories", c)), F.lit(0))
            .cast("bigint").alias(c) for c in CATEGORIES]
    return (view_with_map.where(F.col("month").isNotNull())
            .groupBy("region", "month")
            .agg(F.count(F.lit(1)).alias("rows"), *sums))


def complaints_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning, maintenance and check-in complaints per region and month."""
    return complaints_by_region_of(_view(spark, root, complaints_as_map=True,
                                         feedback_columns=("complaint_categories",)))


def negative_margin_by_region_month_of(view: DataFrame) -> DataFrame:
    """The flagship question for every region and month at once."""
    return (view.where(F.col("margin_pct") < 0)
            .groupBy("region", "month")
            .agg(F.count(F.lit(1)).alias("properties"),
                 F.sum("net_revenue").cast(MONEY).alias("total_net"),
                 F.min("margin_pct").cast(PCT).alias("min_margin")))


def negative_margin_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    """How many properties ran a negative margin, and their net, per region and month."""
    return negative_margin_by_region_month_of(_view(spark, root))


def loss_without_revenue_of(view: DataFrame) -> DataFrame:
    """Booked months with negative net but no computable margin (gross not positive)."""
    return (view.where((F.col("net_revenue") < 0) & F.col("margin_pct").isNull())
            .select("property_id", "month", "region", "gross_revenue", "extra_cost",
                    "net_revenue"))


def loss_without_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Losses the margin question cannot see."""
    return loss_without_revenue_of(_view(spark, root))


def low_rated_properties_of(view: DataFrame, month: str | dt.date = "2025-11-01",
                            threshold: float = 3.00) -> DataFrame:
    """Properties whose mean guest rating in ``month`` is below ``threshold``."""
    return (view.where((F.col("month") == F.lit(parse_month(month)))
                       & (F.col("avg_rating") < F.lit(threshold).cast(RATING)))
            .select("property_id", "owner_name", "city", "month", "avg_rating",
                    "complaint_categories"))


def low_rated_properties(spark: SparkSession, root: str, month: str | dt.date = "2025-11-01",
                         threshold: float = 3.00) -> DataFrame:
    """A common chat question: poorly rated properties of a month."""
    return low_rated_properties_of(
        _view(spark, root, feedback_columns=("avg_rating", "complaint_categories")), month, threshold)


def preview_of(ordered: DataFrame, order_by, n: int = 20) -> DataFrame:
    """The first ``n`` rows of an ordered answer, numbered from 1.

    The cut is a distributed top-n (``TakeOrderedAndProject``); numbering then
    runs over at most ``n`` rows.
    """
    first = ordered.orderBy(*order_by).limit(n)
    numbered = first.withColumn("row_no", F.row_number().over(Window.orderBy(*order_by)))
    return numbered.select(F.col("row_no").cast("int").alias("row_no"),
                           *[c for c in ordered.columns])


def preview_order():
    """Order of the standard question: net revenue descending, NULLs last, then id."""
    return (F.col("net_revenue").desc_nulls_last(), F.col("property_id").asc())


def preview_rows(spark: SparkSession, root: str, n: int = 20, city: str = "Recife",
                 month: str | dt.date = "2025-11-01") -> DataFrame:
    """The chat reply's cap: the first ``n`` rows of the standard question."""
    answer = city_month_net_question(_view(spark, root), city, month)
    return preview_of(answer, preview_order(), n)


def format_rows_of(preview: DataFrame, columns=QUERY_VIEW_COLUMNS) -> DataFrame:
    """One ``name: value; ...`` text line per previewed row."""
    types = {f.name: f.dataType for f in preview.schema.fields}
    return preview.select("row_no", pairs_text([(c, types[c]) for c in columns]).alias("text"))


def format_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Render the previewed answer rows as chat lines."""
    return format_rows_of(preview_rows(spark, root, n))



def most_complained_properties(spark: SparkSession, root: str, month: str | dt.date = "2025-11-01",
                               limit: int = 20) -> DataFrame:
    """The properties with the most guest complaints in ``month``, most first."""
    view = _view(spark, root, complaints_as_map=True,
                 feedback_columns=("avg_rating", "complaint_categories"))
    complaints = F.aggregate(F.map_values("complaint_categories"), F.lit(0).cast("bigint"),
                             lambda total, count: total + count)
    first = query_view_of(view, ("property_id", "owner_name", "city", "avg_rating", "complaint_categories"),
                          where=(F.col("month") == F.lit(parse_month(month))) & (complaints > 0),
                          order_by=(complaints.desc(), F.col("property_id")), limit=limit)
    # At most ``limit`` rows are left to number.
    rank = F.row_number().over(Window.orderBy(F.col("complaints").desc(), "property_id"))
    return first.withColumn("complaints", complaints).select(
        rank.cast("int").alias("rank"), "property_id", "owner_name", "city", "avg_rating", "complaints")
