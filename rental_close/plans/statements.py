"""Reviews of the close: restated months, owner statements and unusual revenue."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_close.functions.money import reconciled_gross, sum_or_zero
from rental_close.functions.months import month_label
from rental_close.operators.current import KEY, keyed_rows
from rental_close.plans.close import close_of
from rental_close.plans.master import standardize_cities_of
from rental_close.schemas import MONEY
from rental_close.session import configure
from rental_close.sources.tables import Inputs


def _first_and_final(feed: DataFrame, measures, days: int) -> DataFrame:
    """Per key the record current when its month was first closed, and the one current now.

    Both come from one aggregate, so each feed is read and shuffled once.
    """
    version = F.struct("received_at", "record_id", *measures)
    closed_at = (F.add_months(F.trunc("month", "MM"), 1).cast("timestamp_ntz")
                 + F.make_dt_interval(F.lit(days)))
    return keyed_rows(feed).groupBy(*KEY).agg(
        F.max(F.when(F.col("received_at") < closed_at, version)).alias("first"),
        F.max(version).alias("final"))


def close_restatements(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Each month's revenue when it was first closed and with all records received since.

    A month is first closed ``days`` days after it ended. ``changed_properties`` counts the
    properties whose gross or net differs between the two closes or that only the later has.
    """
    configure(spark)
    inputs = Inputs(spark, root)
    bookings = _first_and_final(inputs.booking_feed, ["gross_revenue"], days)
    financials = _first_and_final(inputs.financial_feed, ["gross_revenue", "net_revenue"], days)
    facts = bookings.select(*KEY, F.col("first").alias("b_first"), F.col("final").alias("b_final")).join(
        financials.select(*KEY, F.col("first").alias("f_first"), F.col("final").alias("f_final")), KEY, "left")
    known = facts.join(inputs.rental_properties.select("property_id"), "property_id", "left_semi")
    was_booked = F.col("b_first").isNotNull()
    rows = known.select(
        month_label("month").alias("month"), was_booked.alias("was_booked"),
        F.when(was_booked, reconciled_gross("f_first.gross_revenue", "b_first.gross_revenue")).alias("first_gross"),
        reconciled_gross("f_final.gross_revenue", "b_final.gross_revenue").alias("final_gross"),
        F.when(was_booked, F.col("f_first.net_revenue")).alias("first_net"),
        F.col("f_final.net_revenue").alias("final_net"))
    same = (F.col("was_booked") & F.col("first_gross").eqNullSafe(F.col("final_gross"))
            & F.col("first_net").eqNullSafe(F.col("final_net")))
    sums = [sum_or_zero(c).alias(c) for c in ("first_gross", "final_gross", "first_net", "final_net")]
    return rows.groupBy("month").agg(*sums, F.count_if(~same).alias("changed_properties"))


def owner_statements(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """What each property earned its owner in ``year``, with a total row per owner.

    The total row has no ``property_id``; properties without an owner share one total.
    """
    configure(spark)
    snapshot = close_of(Inputs(spark, root), [dt.date(year, month, 1) for month in range(1, 13)])
    fee = F.round(F.col("gross_revenue") * F.col("platform_fee_pct") * F.lit(Decimal("0.01")), 2)
    totals = {"total_gross": F.col("gross_revenue"), "total_fee": fee,
              "total_extra_cost": F.col("extra_cost"), "total_net": F.col("net_revenue")}
    properties = snapshot.groupBy("owner_name", "property_id").agg(
        F.count("*").alias("months"), *[sum_or_zero(c).alias(name) for name, c in totals.items()])
    # Level 0 is a property, 1 an owner, 3 the whole portfolio.
    return (properties.rollup("owner_name", "property_id")
            .agg(F.sum("months").alias("months"), *[sum_or_zero(name).alias(name) for name in totals],
                 F.grouping_id().alias("level"))
            .where("level < 3").drop("level"))


def _middle_sum(values: Column) -> Column:
    """Twice the median of a sorted array, which is exact in decimals."""
    def middle(held: Column) -> Column:
        size = F.size(held)
        return F.get(held, F.floor((size - 1) / 2).cast("int")) + F.get(held, F.floor(size / 2).cast("int"))

    # The lambda binds the array, so it is sorted once for both values.
    return F.get(F.transform(F.array(values), middle), F.lit(0))


def unusual_revenue_of(snapshot: DataFrame, k: float = 5, least_months: int = 12) -> DataFrame:
    """Rows whose gross lies over ``k`` median distances from the property's median gross.

    Properties with fewer than ``least_months`` rows or a median distance of 0 give none.
    A property's months are gathered in one array; the calendar bounds its length.
    """
    months = (snapshot.where("gross_revenue is not null").groupBy("property_id")
              .agg(F.collect_list(F.struct("month", "gross_revenue")).alias("months"))
              .where(F.size("months") >= least_months))
    usual = months.withColumn("twice_usual", _middle_sum(F.array_sort("months.gross_revenue")))

    def twice_distance(gross: Column) -> Column:
        return F.abs(gross * 2 - F.col("twice_usual"))

    spread = usual.withColumn("four_spreads", _middle_sum(F.array_sort(
        F.transform("months.gross_revenue", twice_distance))))
    rows = spread.where("four_spreads > 0").select(
        "property_id", "twice_usual", "four_spreads", F.inline("months"))
    far = twice_distance(F.col("gross_revenue")) * 2 > F.col("four_spreads") * F.lit(Decimal(str(k)))
    return rows.where(far).select(
        "property_id", "month", "gross_revenue",
        F.round(F.col("twice_usual") * F.lit(Decimal("0.5")), 2).cast(MONEY).alias("usual_gross"))


def unusual_revenue(spark: SparkSession, root: str, k: float = 5, least_months: int = 12) -> DataFrame:
    """Months in which a property's gross revenue lies far from its usual level."""
    configure(spark)
    return unusual_revenue_of(close_of(Inputs(spark, root)), k, least_months)


def compare_with_city_of(snapshot: DataFrame, cities: DataFrame) -> DataFrame:
    """Each row's gross beside the median of its city and month.

    ``cities`` gives the ``standard_city`` of each property. The median is exact: it comes from
    the counts of equal amounts in cents, which every task adds up before they are shuffled.
    """
    rows = (snapshot.where("gross_revenue is not null").select("property_id", "month", "gross_revenue")
            .join(cities.where("standard_city is not null").select(
                "property_id", F.col("standard_city").alias("city")), "property_id"))
    cents = (F.col("gross_revenue") * 100).cast("bigint")
    medians = rows.groupBy("city", "month").agg(
        F.percentile(cents, F.lit(0.5)).alias("middle"), F.count("*").alias("peers"))
    return rows.join(medians, ["city", "month"]).select(
        "property_id", "month", "city", "gross_revenue",
        F.round(F.col("middle").cast("decimal(20,1)") * F.lit(Decimal("0.01")), 2).cast(MONEY).alias("city_median"),
        "peers")


def compare_with_city(spark: SparkSession, root: str) -> DataFrame:
    """What each property earned in a month beside the median of its city."""
    configure(spark)
    inputs = Inputs(spark, root)
    return compare_with_city_of(close_of(inputs), standardize_cities_of(inputs.rental_properties))
