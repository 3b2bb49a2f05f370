"""The close report and the rankings, KPIs and distributions built on the snapshot.

All of them read the snapshot rows of ``plans.close`` (one row per current
booking of a known property). Rankings use ``row_number`` over a per-month
window with a ``rank <= k`` filter, which Spark turns into a group limit that
already runs before the shuffle; KPIs and quantiles are aggregates that combine
map-side.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_close.functions.money import exact_mean, sum_or_zero
from rental_close.functions.months import parse_month
from rental_close.functions.text import money_text, short_number_text
from rental_close.plans.close import close_of
from rental_close.session import configure, output_root, work_dir
from rental_close.sources.tables import Inputs


def _close(spark: SparkSession, root: str, months=None) -> DataFrame:
    configure(spark)
    return close_of(Inputs(spark, root), months)


def kpi_totals(snapshot: DataFrame, by=("month",)) -> DataFrame:
    """Row count, total gross, total net and the mean rounded occupancy per group."""
    return snapshot.groupBy(*by).agg(
        F.count(F.lit(1)).alias("properties"),
        sum_or_zero("gross_revenue").alias("total_gross"),
        sum_or_zero("net_revenue").alias("total_net"),
        exact_mean("occupancy_pct").alias("mean_occupancy"),
    )


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The three portfolio KPIs of the close for every month."""
    return kpi_totals(_close(spark, root))


def ranking_order() -> tuple[Column, Column]:
    """Gross revenue descending with NULLs last; ties to the lower property id."""
    return (F.col("gross_revenue").desc_nulls_last(), F.col("property_id").asc())


def top_of(snapshot: DataFrame, k: int = 5, by=("month",)) -> DataFrame:
    """Rows ranked 1..k by gross revenue within each group of ``by``."""
    window = Window.partitionBy(*by).orderBy(*ranking_order())
    return (snapshot.withColumn("rank", F.row_number().over(window).cast("int"))
            .where(F.col("rank") <= k))


def top_properties(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five highest-grossing properties of every month."""
    return top_of(_close(spark, root), k).select(
        "month", "rank", "property_id", "owner_name", "gross_revenue", "margin_pct")


def top_properties_by_region(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five highest-grossing properties of every region and month."""
    return top_of(_close(spark, root), k, by=("month", "region")).select(
        "month", "region", "rank", "property_id", "gross_revenue")


def owner_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per owner, exactly as stored, and month: properties, gross, net, mean occupancy."""
    return kpi_totals(_close(spark, root), by=("owner_name", "month")).select(
        "owner_name", "month", "properties", "total_gross", "total_net", "mean_occupancy")


def approx_quantiles_of(snapshot: DataFrame, column: str, quantiles: dict[str, float],
                        accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``column`` per region and month, with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    split across tasks and combined; with ``accuracy`` 10000 the rank error is
    at most a hundredth of a percent of the group size.
    """
    values = snapshot.where(F.col(column).isNotNull())
    aggs = [F.percentile_approx(column, q, accuracy).cast("double").alias(name)
            for name, q in quantiles.items()]
    return values.groupBy("region", "month").agg(F.count(F.lit(1)).alias("n"), *aggs)


def approx_occupancy_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of occupancy per region and month."""
    return approx_quantiles_of(_close(spark, root), "occupancy_pct", {"p50": 0.5, "p90": 0.9})


def approx_margin_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th percentile and median of margin per region and month."""
    return approx_quantiles_of(_close(spark, root), "margin_pct", {"p10": 0.1, "p50": 0.5})


def approx_distinct_booked(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct properties with booking records per month (HyperLogLog++).

    With a relative standard deviation of 1%, a 5% error is five deviations away.
    """
    configure(spark)
    feed = Inputs(spark, root).booking_feed
    rows = feed.where(F.col("property_id").isNotNull() & F.col("month").isNotNull())
    return rows.groupBy("month").agg(
        F.approx_count_distinct("property_id", rsd).cast("double").alias("estimated_properties"))


TITLE = "Relatório Mensal {month}"
TOP_HEADING = "Top 5 imóveis por faturamento bruto"
KPI_HEADING = "KPIs Consolidados"
GROSS_LINE = "Receita Bruta Total: R$ "
NET_LINE = "Receita Líquida Total: R$ "
OCCUPANCY_LINE = "Ocupação Média: "


def report_lines_of(snapshot: DataFrame, label: str, k: int = 5) -> DataFrame:
    """The close report of one month's snapshot as numbered text lines.

    Title, ranking heading, up to ``k`` ranking lines, KPI heading and the three
    KPI lines. The KPI aggregate always yields one row, so the fixed lines exist
    even for a month without rows.
    """
    kpi = snapshot.agg(
        F.least(F.count(F.lit(1)), F.lit(k)).alias("ranked"),
        sum_or_zero("gross_revenue").alias("gross"),
        sum_or_zero("net_revenue").alias("net"),
        exact_mean("occupancy_pct").alias("occupancy"),
    )
    margin = F.when(F.coalesce(F.col("margin_pct"), F.lit(0)) == 0, F.lit("0")).otherwise(
        short_number_text("margin_pct"))
    first = snapshot.orderBy(*ranking_order()).limit(k)
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy(*ranking_order())))
    top = ranked.select(
        (F.col("rank") + 2).cast("int").alias("line_no"),
        F.concat(F.col("property_id"), F.lit(" - "), F.coalesce("owner_name", F.lit("None")),
                 F.lit(" - R$ "), F.coalesce(money_text("gross_revenue"), F.lit("nan")),
                 F.lit(" - Margem "), margin, F.lit("%")).alias("text"))
    def line(no: Column, text: Column) -> Column:
        return F.struct(no.cast("int").alias("line_no"), text.alias("text"))

    fixed = kpi.select(F.explode(F.array(
        line(F.lit(1), F.lit(TITLE.format(month=label))),
        line(F.lit(2), F.lit(TOP_HEADING)),
        line(F.col("ranked") + 3, F.lit(KPI_HEADING)),
        line(F.col("ranked") + 4, F.concat(F.lit(GROSS_LINE), money_text("gross"))),
        line(F.col("ranked") + 5, F.concat(F.lit(NET_LINE), money_text("net"))),
        line(F.col("ranked") + 6, F.concat(F.lit(OCCUPANCY_LINE),
                                           F.coalesce(money_text("occupancy"), F.lit("nan")),
                                           F.lit("%"))),
    )).alias("l")).select("l.line_no", "l.text")
    lines = fixed.unionByName(top)
    return lines.select(F.lit(label).alias("month"), F.col("line_no").cast("int"), "text")


def close_report(spark: SparkSession, root: str, month: str | dt.date = "2025-11",
                 output: str | None = None) -> DataFrame:
    """The monthly close report of ``month`` as text lines.

    It is also written as a text file to ``<output>/reports/period=YYYY-MM``, by default
    beside the snapshots of ``monthly_close``.
    """
    work_dir(spark)
    label = parse_month(month).strftime("%Y-%m")
    lines = report_lines_of(_close(spark, root, [month]), label).checkpoint()
    out = output or output_root(spark, "monthly_close", root)
    (lines.repartition(1).sortWithinPartitions("line_no").select("text")
     .write.mode("overwrite").text(os.path.join(out, "reports", f"period={label}")))
    return lines


def month_over_month_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per property and booked month: gross and net beside the previous booked month's.

    The window runs per property over its booked months, a group bounded by the
    calendar, so no task holds more than one property's months.
    """
    snapshot = _close(spark, root)
    window = Window.partitionBy("property_id").orderBy("month")
    return snapshot.select(
        "property_id", "month", "gross_revenue", "net_revenue",
        F.lag("month").over(window).alias("previous_month"),
        F.lag("gross_revenue").over(window).alias("previous_gross"),
        F.lag("net_revenue").over(window).alias("previous_net"),
    ).withColumn("gross_change", (F.col("gross_revenue") - F.col("previous_gross"))
                 .cast("decimal(18,2)"))


def owner_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per month, each owner's share of the portfolio's gross revenue, in percent.

    Owner totals and month totals are both aggregates; the month totals (one row
    per month) are joined back on the month.
    """
    snapshot = _close(spark, root)
    owners = snapshot.groupBy("month", "owner_name").agg(
        F.count(F.lit(1)).alias("properties"), sum_or_zero("gross_revenue").alias("owner_gross"))
    months = owners.groupBy("month").agg(sum_or_zero("owner_gross").alias("month_gross"))
    share = F.when(F.col("month_gross") > 0,
                   F.round(F.col("owner_gross") * 100 / F.col("month_gross"), 2))
    return owners.join(months, "month").select(
        "month", "owner_name", "properties", "owner_gross", share.cast("decimal(18,2)")
        .alias("gross_share_pct"))


def portfolio_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date gross and net revenue of the portfolio at each closed month."""
    kpis = kpi_totals(_close(spark, root)).withColumn("year", F.substring("month", 1, 4))
    window = (Window.partitionBy("year").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return kpis.select(
        "month", "total_gross", "total_net",
        F.sum("total_gross").over(window).cast("decimal(18,2)").alias("ytd_gross"),
        F.sum("total_net").over(window).cast("decimal(18,2)").alias("ytd_net"))
