"""Jobs over the archived export lines: parsing, quarantine, snapshot choice and checks.

The exported monthly CSV files are kept as raw lines (one row per line). These
jobs parse them into typed snapshot and feedback rows, set bad lines aside with
a reason, choose which exported month to load, check each month's batch before
it is loaded, and compare an export with the close recomputed from the feeds.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_close.functions.months import label, month_from_label, month_label
from rental_close.plans.close import close_of
from rental_close.schemas import FEEDBACK_EXPORT_COLUMNS, SNAPSHOT_COLUMNS
from rental_close.session import configure, output_root
from rental_close.sources.export_csv import (DATASETS, PERIOD_PATTERN, bad_export_lines_of, bad_lines,
                                             consolidated_lines_of, export_line_fields,
                                             typed_feedback_lines, typed_snapshot_lines)
from rental_close.sources.tables import Inputs, write_table


def _inputs(spark: SparkSession, root: str) -> Inputs:
    configure(spark)
    return Inputs(spark, root)


def _split_lines(spark: SparkSession, root: str, dataset: str, output: str) -> DataFrame:
    """The lines of ``dataset`` split into fields, stored under ``output``, bad ones set aside.

    Each line is split once: the stored fields serve the quarantine table and the typed rows.
    """
    lines = export_line_fields(_inputs(spark, root).export_lines)
    columns = ["line_id", "file_path", "line_no", "period", "dataset", "fields", "reason"]
    path = os.path.join(output, "split_lines")
    write_table(lines.where((F.col("dataset") == dataset) | F.col("reason").isNotNull()).select(columns),
                path, partition_by=())
    stored = spark.read.schema(lines.select(columns).schema).parquet(path)
    write_table(bad_lines(stored), os.path.join(output, "bad_lines"), partition_by=())
    return stored


def read_consolidated_csv(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Typed 17-column rows of the good snapshot export lines, keyed by file and line.

    Bad lines go to a quarantine table beside the job's output, with the first
    failing check as their reason.
    """
    lines = _split_lines(spark, root, "consolidated",
                         output or output_root(spark, "read_consolidated_csv", root))
    return typed_snapshot_lines(lines).select("file_path", "line_no", *SNAPSHOT_COLUMNS)


def read_feedbacks_csv(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Typed rows of the good feedback export lines; complaints as JSON text."""
    lines = _split_lines(spark, root, "feedbacks",
                         output or output_root(spark, "read_feedbacks_csv", root))
    return typed_feedback_lines(lines).select("file_path", "line_no", *FEEDBACK_EXPORT_COLUMNS)


def bad_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export lines that cannot be parsed, with the first failing check."""
    return bad_export_lines_of(_inputs(spark, root).export_lines)


def exported_periods(export_lines: DataFrame) -> DataFrame:
    """Distinct ``(dataset, period)`` pairs of the exported files."""
    dataset = F.regexp_extract("file_path", r"^exports/([^/]+)/", 1)
    period = F.regexp_extract("file_path", PERIOD_PATTERN, 1)
    return (export_lines.select(dataset.alias("dataset"), period.alias("period"))
            .where(F.col("dataset").isin(list(DATASETS)) & (F.col("period") != ""))
            .distinct())


def select_snapshot_of(export_lines: DataFrame, requested: str) -> DataFrame:
    """Per dataset: the requested month if exported, else the latest exported month."""
    periods = exported_periods(export_lines)
    chosen = F.when(F.max(F.col("period") == requested), F.lit(requested)).otherwise(
        F.max("period"))
    return (periods.groupBy("dataset").agg(chosen.alias("chosen"))
            .select("dataset", F.lit(requested).alias("requested"), "chosen",
                    (F.col("chosen") != F.lit(requested)).alias("fallback")))


def select_snapshot(spark: SparkSession, root: str, month: str | dt.date = "2026-01") -> DataFrame:
    """Which exported month each dataset would load for the requested month."""
    return select_snapshot_of(_inputs(spark, root).export_lines, label(month))


def batch_violations_of(export_lines: DataFrame, properties: DataFrame) -> DataFrame:
    """Repeated keys per dataset and period, and feedback for unknown properties."""
    month = F.lit(None)
    for dataset, columns in DATASETS.items():
        month = F.when(F.col("dataset") == dataset, F.get("fields", F.lit(columns.index("month")))).otherwise(month)
    per_key = (export_line_fields(export_lines).where(F.col("reason").isNull())
               .select("dataset", "period", F.get("fields", F.lit(0)).alias("property_id"),
                       month_from_label(month).alias("month"))
               .groupBy("dataset", "period", "property_id", "month")
               .agg(F.count(F.lit(1)).alias("rows")))
    duplicates = (per_key.where(F.col("rows") > 1)
                  .withColumn("violation", F.lit("duplicate_key")))
    # Both kinds of violation read the same counts, so the lines are read and split once.
    on_snapshot = F.max((F.col("dataset") == "consolidated") & F.col("period").isNotNull()).over(
        Window.partitionBy("period", "property_id"))
    unknown = (per_key.withColumn("on_snapshot", on_snapshot)
               .where((F.col("dataset") == "feedbacks") & ~F.col("on_snapshot")).drop("on_snapshot")
               .join(properties.select("property_id"), "property_id", "left_anti")
               .withColumn("violation", F.lit("unknown_property")))
    return (duplicates.unionByName(unknown)
            .select("dataset", "period", "property_id", month_label("month").alias("month"),
                    "violation", F.col("rows").cast("bigint")))


def snapshot_batch_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key checks on every exported month's batches before they are loaded."""
    inputs = _inputs(spark, root)
    return batch_violations_of(inputs.export_lines, inputs.rental_properties)


def export_drift(spark: SparkSession, root: str, period: str | dt.date = "2025-11") -> DataFrame:
    """Rows that differ between an exported month and the close recomputed from the feeds.

    Property ids repeated within the export are left out of the comparison.
    """
    inputs = _inputs(spark, root)
    p = label(period)
    rows = consolidated_lines_of(inputs.export_lines).where(F.col("period") == p)
    single = rows.groupBy("property_id").agg(F.count(F.lit(1)).alias("_n")).where("_n = 1")
    e = rows.join(single.select("property_id"), "property_id", "left_semi").select(
        "property_id", F.lit(True).alias("_in_e"),
        *[F.col(c).alias(f"e_{c}") for c in ("num_reservations", "occupied_days",
                                             "gross_revenue", "net_revenue")])
    c = close_of(inputs, [p]).select(
        "property_id", F.lit(True).alias("_in_c"),
        *[F.col(x).alias(f"c_{x}") for x in ("num_reservations", "occupied_days",
                                             "gross_revenue", "net_revenue")])
    joined = e.join(c, "property_id", "full_outer")
    same = None
    for x in ("num_reservations", "occupied_days", "gross_revenue", "net_revenue"):
        eq = F.col(f"e_{x}").eqNullSafe(F.col(f"c_{x}"))
        same = eq if same is None else same & eq
    status = (F.when(F.col("_in_c").isNull(), "only_export")
               .when(F.col("_in_e").isNull(), "only_close")
               .when(~same, "changed"))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select("property_id", "status", F.col("e_gross_revenue").alias("export_gross"),
                    F.col("c_gross_revenue").alias("close_gross"),
                    F.col("e_net_revenue").alias("export_net"),
                    F.col("c_net_revenue").alias("close_net")))
