"""Loading exported months into the stored tables, validated first and upserted by key.

The stored tables are ``properties`` (rewritten whole) and the fact tables
``bookings``, ``financials`` and ``feedbacks`` (partitioned by month; a load
rewrites only the months its batch touches). They start from the property
master and the current records of the feeds.

A load validates before it writes: a snapshot batch with a repeated
``(property_id, month)`` is rejected whole, and a feedback batch is rejected on a
repeated key or a property missing from the properties as they will be after
the load. Counts of inserted, updated and kept keys are taken before any write.
Every table is written through a staging copy, so the published table never
reads from itself; applying the same batch again leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rental_close import schemas
from rental_close.functions.money import margin_pct
from rental_close.functions.months import label
from rental_close.operators.current import KEY, current_bookings, current_financials
from rental_close.operators.upsert import (first_property_records, has_repeated_keys, upsert,
                                           upsert_counts)
from rental_close.plans.exports import exported_periods, select_snapshot_of
from rental_close.plans.feeds import latest_feedbacks_of
from rental_close.plans.view import VIEW_NAME, consolidated_view
from rental_close.schemas import PROPERTY_ATTRS
from rental_close.session import configure, output_root, work_dir
from rental_close.sources.export_csv import consolidated_lines_of, feedback_lines_of
from rental_close.sources.fs import path_exists, read_marker, write_marker
from rental_close.sources.tables import (Inputs, conform_table, finish_publishing, publish,
                                         read_table, write_table)

LOADED_AT = dt.datetime(2026, 1, 6)
#: Properties per bucket of the stored tables, with all their months.
BUCKET_PROPERTIES = 250_000
TABLES = ("properties", "bookings", "financials", "feedbacks")
MEASURES = {
    "properties": PROPERTY_ATTRS,
    "bookings": ("num_reservations", "occupied_days", "gross_revenue"),
    "financials": ("platform_fee_pct", "extra_cost", "gross_revenue", "net_revenue",
                   "margin_pct"),
    "feedbacks": ("avg_rating", "complaint_categories", "summary_ai"),
}
KEYS = {"properties": ("property_id",), "bookings": KEY, "financials": KEY, "feedbacks": KEY}
REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("batch_keys", T.LongType()), T.StructField("inserted", T.LongType()),
    T.StructField("updated", T.LongType()), T.StructField("kept", T.LongType()),
    T.StructField("status", T.StringType()),
])


# ------------------------------------------------------------------ initial tables

def initial_tables(inputs: Inputs) -> dict[str, DataFrame]:
    """The stored tables before any load: the master and the current feed records."""
    f = current_financials(inputs.financial_feed)
    rows = {
        "properties": inputs.rental_properties,
        "bookings": current_bookings(inputs.booking_feed),
        "financials": f.withColumn("margin_pct", margin_pct("net_revenue", "gross_revenue")),
        "feedbacks": latest_feedbacks_of(inputs.feedback_feed),
    }
    return {table: conform_table(df, table) for table, df in rows.items()}


# ------------------------------------------------------------------ batches

def properties_batch(snapshot_rows: DataFrame) -> DataFrame:
    """One property record per id from snapshot rows, ties to the row first on its attributes."""
    return first_property_records(snapshot_rows.select("property_id", *PROPERTY_ATTRS))


def fill_load_defaults(df: DataFrame, table: str) -> DataFrame:
    """Missing booking or financial measures as 0, cast back to their column types."""
    schema = schemas.STORED[table]
    return df.select(*KEY, *[F.coalesce(F.col(c), F.lit(0)).cast(schema[c].dataType).alias(c)
                             for c in MEASURES[table]])


def bookings_batch(snapshot_rows: DataFrame) -> DataFrame:
    """Booking measures of snapshot rows; the reconciled gross is loaded, NULLs as 0."""
    return fill_load_defaults(snapshot_rows, "bookings")


def financials_batch(snapshot_rows: DataFrame) -> DataFrame:
    """Financial columns of every snapshot row, the reconciled gross, NULLs as 0."""
    return fill_load_defaults(snapshot_rows, "financials")


def feedbacks_batch(feedback_rows: DataFrame) -> DataFrame:
    """Rating as exported (NULL kept), parsed complaints, and no summary."""
    return feedback_rows.select(*KEY, "avg_rating", "complaint_categories",
                                F.lit(None).cast("string").alias("summary_ai"))


def split_consolidated(snapshot_rows: DataFrame) -> dict[str, DataFrame]:
    """Project snapshot rows into the property, booking and financial batches.

    Both fact batches carry the reconciled gross; missing measures load as 0.
    """
    return {"properties": properties_batch(snapshot_rows),
            "bookings": bookings_batch(snapshot_rows),
            "financials": financials_batch(snapshot_rows)}


# ------------------------------------------------------------------ the store

class Store:
    """The stored tables under one folder, written through staging copies.

    They are catalog tables with declared types, bucketed by property with one number of
    buckets for all four, so facts and properties join without a shuffle. The number is settled
    when the store is built and kept with it; a later session declares the tables again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.buckets = int(read_marker(spark, self._buckets_marker()) or 0)
        for table in TABLES if self.buckets else ():
            self._declare(table)
            finish_publishing(spark, self.table_path(table), schemas.STORED[table], self._parts(table),
                              write=lambda rows, t=table: self._write(rows, t))

    def _buckets_marker(self) -> str:
        return os.path.join(self.path, "buckets")

    def table_path(self, table: str) -> str:
        return os.path.join(self.path, "tables", table)

    def table_name(self, table: str) -> str:
        """The table's name in the catalog, which follows from the store's folder."""
        return f"rental_{hashlib.sha1(self.path.encode()).hexdigest()[:12]}_{table}"

    def _columns(self, table: str) -> list[str]:
        parts = self._parts(table)
        return [c for c in schemas.STORED[table].fieldNames() if c not in parts] + list(parts)

    def _declare(self, table: str) -> None:
        """Create the table in the catalog if it is absent; files that exist become its rows."""
        name, parts = self.table_name(table), self._parts(table)
        if self.spark.catalog.tableExists(name):
            return
        schema = schemas.STORED[table]
        columns = ", ".join(f"`{c}` {schema[c].dataType.simpleString()}" for c in self._columns(table))
        location = self.table_path(table).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                       + (f"PARTITIONED BY ({', '.join(parts)}) " if parts else "")
                       + f"CLUSTERED BY (property_id) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        if parts and path_exists(self.spark, self.table_path(table)):
            self.spark.catalog.recoverPartitions(name)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.table_name(table)).select(*schemas.STORED[table].fieldNames())

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.table_path(table) + ".built")

    def _parts(self, table: str) -> tuple:
        return () if table == "properties" else ("month",)

    def _write(self, rows: DataFrame, table: str) -> None:
        """Overwrite the whole ``properties`` or the months of a fact table that ``rows`` has.

        Tasks take whole months of a bucket, as many as make a useful size, so that none has to
        sort a bucket with all its months and each month still gets one file a bucket.
        """
        # Spark deals rows to buckets by this hash.
        bucket = F.pmod(F.hash("property_id"), F.lit(self.buckets))
        (rows.withColumn("_bucket", bucket).hint("rebalance", "_bucket", *self._parts(table))
         .select(*self._columns(table)).write.insertInto(self.table_name(table), overwrite=True))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Rewrite ``table`` whole with ``rows``, which don't come from the table itself."""
        if self.exists(table) and self._parts(table):
            # Months are bounded by the calendar. Those that the new rows lack are emptied.
            kept = {r.month for r in rows.select("month").distinct().collect()}
            for old in self.read(table).select("month").distinct().collect():
                if old.month not in kept:
                    self.spark.sql(f"INSERT OVERWRITE {self.table_name(table)} PARTITION (month = DATE'{old.month}') "
                                   f"SELECT {', '.join(self._columns(table)[:-1])} FROM {self.table_name(table)} "
                                   "WHERE false")
        self._write(rows, table)
        write_marker(self.spark, self.table_path(table) + ".built", "")

    def count_upsert(self, table: str, batch: DataFrame) -> dict[str, int]:
        """What an upsert of ``batch`` would do: its keys, how many are new or present, and keys kept.

        A stored fact has one row a key, so the months that the batch lacks are kept row by row;
        only the keys of its own months are compared.
        """
        target = self.read(table)
        if not self._parts(table):
            return upsert_counts(target, batch, KEYS[table])
        # The months of one batch are bounded by the calendar; they prune the read.
        months = [r.month for r in batch.select("month").distinct().collect()]
        touched = F.coalesce(F.col("month").isin(months), F.lit(False))
        counts = upsert_counts(target.where(F.col("month").isin(months)), batch, KEYS[table])
        return counts | {"kept": counts["kept"] + target.where(~touched).count()}

    def upsert(self, table: str, batch: DataFrame, loaded_at: dt.datetime) -> None:
        """Upsert ``batch``; fact tables rewrite only the months the batch touches."""
        target = self.read(table)
        if self._parts(table):
            # The months of one batch are bounded by the calendar; they prune the read.
            months = [r.month for r in batch.select("month").distinct().collect()]
            if not months:
                return
            target = target.where(F.col("month").isin(months))
        merged = upsert(target, batch, KEYS[table], MEASURES[table], loaded_at)
        # Staged first, so that the table is never overwritten while it is being read.
        staging = os.path.join(self.path, "_staging", f"{table}-{uuid.uuid4().hex}")
        write_table(merged.select(*schemas.STORED[table].fieldNames()), staging, partition_by=())
        publish(self.spark, staging, self.table_path(table), schemas.STORED[table], self._parts(table),
                write=lambda rows: self._write(rows, table))

    def declare(self, inputs: Inputs) -> None:
        """Create the four tables in the catalog, empty where the store has no rows yet."""
        if not self.buckets:
            self.buckets = max(1, math.ceil(inputs.rental_properties.count() / BUCKET_PROPERTIES))
            write_marker(self.spark, self._buckets_marker(), str(self.buckets))
        for table in TABLES:
            self._declare(table)

    def initialize(self, inputs: Inputs, tables=TABLES, rebuild: bool = False) -> None:
        """Build the tables that are absent (all with ``rebuild``) from the master and the feeds.

        The tables are independent, so they are built side by side.
        """
        self.declare(inputs)
        initial = initial_tables(inputs)
        side_by_side({t: (lambda t=t: self.replace(t, initial[t]))
                      for t in tables if rebuild or not self.exists(t)})


def open_store(spark: SparkSession, job: str, root: str, output: str | None) -> Store:
    """The store at ``output``, whose tables stay from load to load, or a new one of its own."""
    return Store(spark, output or os.path.join(output_root(spark, job, root), uuid.uuid4().hex))


INITIALIZED = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("stored", T.LongType()), T.StructField("refused", T.LongType()),
])


def initialize_store(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Create the stored tables that are absent; count stored and refused records per month.

    The fact tables take the current records of their feeds. Those of properties that the
    master lacks are refused and kept apart under ``<output>/refused``. Tables that exist stay as
    they are; one that a load has built refused nothing. The reporting view is registered over
    the stored tables.
    """
    configure(spark)
    work_dir(spark)
    inputs = Inputs(spark, root)
    store = open_store(spark, "initialize_store", root, output)
    store.initialize(inputs, tables=("properties",))
    initial = initial_tables(inputs)
    known = inputs.rental_properties.select("property_id", F.lit(True).alias("known"))

    def refused_path(table: str) -> str:
        return os.path.join(store.path, "refused", table)

    def fill(table: str) -> None:
        records = initial[table].join(known, "property_id", "left").checkpoint()
        # The table comes last: once it exists, its refused records do too.
        write_table(records.where("known is null").drop("known"), refused_path(table), partition_by=())
        store.replace(table, records.where("known").drop("known"))

    facts = [t for t in TABLES if t != "properties"]
    side_by_side({t: (lambda t=t: fill(t)) for t in facts if not store.exists(t)})
    consolidated_view(*[store.read(t) for t in TABLES]).createOrReplaceTempView(VIEW_NAME)

    counts = store.read("properties").agg(
        F.lit("properties").alias("table_name"), F.lit(None).cast("date").alias("month"),
        F.count("*").alias("stored"), F.lit(0).cast("bigint").alias("refused"))
    for table in facts:
        refused = (read_table(spark, refused_path(table), schemas.STORED[table])
                   if path_exists(spark, refused_path(table)) else store.read(table).where("false"))
        rows = store.read(table).select("month", F.lit(1).alias("kept")).unionByName(
            refused.select("month", F.lit(0).alias("kept")))
        counts = counts.unionByName(rows.groupBy("month").agg(
            F.sum("kept").alias("stored"), F.sum(1 - F.col("kept")).alias("refused"))
            .select(F.lit(table).alias("table_name"), "month", "stored", "refused"))
    return counts.select(*INITIALIZED.fieldNames())


# ------------------------------------------------------------------ loading one month

def side_by_side(tasks: dict):
    """Run independent read-only Spark actions side by side; return their results by name.

    Spark runs jobs submitted from several threads of one session concurrently,
    so small validation and count jobs overlap instead of queueing.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def plan_load(store: Store, snapshot_rows: DataFrame | None, cons_period: str | None,
              feedback_rows: DataFrame | None, fb_period: str | None):
    """Validate the batches of one load and count them against the current tables.

    Returns the report rows and the batches to apply; nothing is written here.
    The checks run first, then the counts; both are read-only and run side by side.
    """
    checks = {}
    if snapshot_rows is not None:
        checks["snapshot_repeats"] = lambda: has_repeated_keys(snapshot_rows, KEY)
    if feedback_rows is not None:
        checks["feedback_repeats"] = lambda: has_repeated_keys(feedback_rows, KEY)
    found = side_by_side(checks)
    snapshot_ok = snapshot_rows is not None and not found["snapshot_repeats"]
    batches, periods, counts_of = {}, {}, {}
    if snapshot_rows is not None:
        for table, batch in split_consolidated(snapshot_rows).items():
            periods[table] = cons_period
            if snapshot_ok:
                batches[table] = batch
    feedback_ok = False
    if feedback_rows is not None:
        periods["feedbacks"] = fb_period
        known = store.read("properties").select("property_id")
        if snapshot_ok:
            known = known.unionByName(snapshot_rows.select("property_id"))
        unknown = feedback_rows.select("property_id").join(known, "property_id", "left_anti")
        feedback_ok = not found["feedback_repeats"] and not unknown.limit(1).collect()
        if feedback_ok:
            batches["feedbacks"] = feedbacks_batch(feedback_rows)
    for table in periods:
        if table in batches:
            counts_of[table] = (lambda t=table: store.count_upsert(t, batches[t]))
        else:
            counts_of[table] = (lambda t=table: store.read(t).count())
    counted = side_by_side(counts_of)
    report, apply = [], []
    for table in TABLES:
        if table not in periods:
            continue
        if table in batches:
            c = counted[table]
            report.append((table, periods[table], c["batch_keys"], c["inserted"], c["updated"],
                           c["kept"], "loaded"))
            apply.append((table, batches[table]))
        else:
            report.append((table, periods[table], 0, 0, 0, counted[table], "rejected"))
    return report, apply


def apply_load(store: Store, apply, loaded_at: dt.datetime) -> None:
    """Write the accepted batches, properties first, then the fact tables.

    Each fact table's upsert reads and writes only that table, so they run side
    by side once the properties are written.
    """
    batches = dict(apply)
    if "properties" in batches:
        store.upsert("properties", batches.pop("properties"), loaded_at)
    side_by_side({t: (lambda t=t: store.upsert(t, batches[t], loaded_at)) for t in batches})


def _chosen_periods(export_lines: DataFrame, month: str) -> dict[str, str]:
    # One row per dataset, so the answer is tiny.
    return {r.dataset: r.chosen for r in select_snapshot_of(export_lines, month).collect()}


def _period_rows(rows: DataFrame, period: str) -> DataFrame:
    return rows.where(F.col("period") == period)


def load_snapshot(spark: SparkSession, root: str, month: str | dt.date = "2025-11",
                  loaded_at: dt.datetime = LOADED_AT, output: str | None = None) -> DataFrame:
    """Load one exported month into the stored tables and report per table.

    The targets are the tables at ``output``; absent ones are built first from the master
    and the feeds. Only the months of the batch are rewritten. Without ``output`` the load
    gets a store of its own.
    """
    configure(spark)
    work_dir(spark)
    inputs = Inputs(spark, root)
    store = open_store(spark, "load_snapshot", root, output)
    lines = inputs.export_lines

    def batches():
        chosen = _chosen_periods(lines, label(month))
        cons_p, fb_p = chosen.get("consolidated"), chosen.get("feedbacks")
        # Each batch is parsed once and checkpointed; validation, counts and writes reuse it.
        parsed = side_by_side({
            "cons": lambda: (_period_rows(consolidated_lines_of(lines), cons_p).checkpoint()
                             if cons_p else None),
            "fb": lambda: (_period_rows(feedback_lines_of(lines), fb_p).checkpoint()
                           if fb_p else None)})
        return cons_p, parsed["cons"], fb_p, parsed["fb"]

    cons_p, cons, fb_p, fb = side_by_side({
        "batches": batches, "initial": lambda: store.initialize(inputs)})["batches"]
    report, apply = plan_load(store, cons, cons_p, fb, fb_p)
    apply_load(store, apply, loaded_at)
    path = os.path.join(store.path, "report")
    write_table(spark.createDataFrame(report, REPORT), path, partition_by=())
    return read_table(spark, path, REPORT)


def load_all_snapshots(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT,
                       output: str | None = None) -> DataFrame:
    """Replay every exported month in ascending order through the load.

    Progress is kept beside the tables: each month's report is saved before its
    writes and a marker after them. A restart skips finished months, reuses the
    saved report of an unfinished one and re-applies its (idempotent) writes, so
    no month is counted or loaded twice and the final tables equal those of one
    uninterrupted replay. Once a replay has finished, the next call starts a new one.
    """
    configure(spark)
    work_dir(spark)
    inputs = Inputs(spark, root)
    store = Store(spark, output or output_root(spark, "load_all_snapshots", root))
    running = os.path.join(store.path, "replay")
    run = read_marker(spark, running)
    if not run:
        run = uuid.uuid4().hex
        write_marker(spark, running, run)
    progress = os.path.join(store.path, "_progress", run)
    started_marker = os.path.join(progress, "started")
    lines = inputs.export_lines
    steps = {
        # Exported months are bounded by the calendar; the replay walks them in order.
        "pairs": lambda: {(r.dataset, r.period) for r in exported_periods(lines).collect()},
        # The export lines are parsed once and checkpointed; every month's load reuses them.
        "cons": lambda: consolidated_lines_of(lines).checkpoint(),
        "fb": lambda: feedback_lines_of(lines).checkpoint(),
    }
    if read_marker(spark, started_marker) is None:
        steps["initial"] = lambda: store.initialize(inputs, rebuild=True)
    done = side_by_side(steps)
    write_marker(spark, started_marker, "initialized")
    pairs, cons_all, fb_all = done["pairs"], done["cons"], done["fb"]
    periods = sorted({p for _, p in pairs})
    report_root = os.path.join(store.path, "report", run)
    for period in periods:
        if read_marker(spark, os.path.join(progress, f"{period}.done")) is not None:
            continue
        cons = _period_rows(cons_all, period) if ("consolidated", period) in pairs else None
        fb = _period_rows(fb_all, period) if ("feedbacks", period) in pairs else None
        report, apply = plan_load(store, cons, period, fb, period)
        saved = os.path.join(report_root, f"period={period}")
        if not path_exists(spark, os.path.join(saved, "_SUCCESS")):
            rows = [(t, b, i, u, k, s) for t, _, b, i, u, k, s in report]
            write_table(spark.createDataFrame(rows, T.StructType(
                [f for f in REPORT.fields if f.name != "period"])), saved, partition_by=())
        apply_load(store, apply, loaded_at)
        write_marker(spark, os.path.join(progress, f"{period}.done"), "done")
    write_marker(spark, running, "")
    if not periods:
        return spark.createDataFrame([], REPORT).select(
            "period", *[c for c in REPORT.fieldNames() if c != "period"])
    saved = spark.read.schema(T.StructType(
        [f for f in REPORT.fields if f.name != "period"]
        + [T.StructField("period", T.StringType())])).parquet(report_root)
    return saved.select("period", *[c for c in REPORT.fieldNames() if c != "period"])


# ------------------------------------------------------------------ single-table upserts

def _upsert_job(spark: SparkSession, root: str, table: str, batch_of, month, loaded_at,
                output: str | None) -> DataFrame:
    configure(spark)
    work_dir(spark)
    inputs = Inputs(spark, root)
    store = open_store(spark, f"upsert_{table}", root, output)
    # Building the initial table and checking the batch are independent.
    batch = side_by_side({
        "initial": lambda: store.initialize(inputs, tables=(table,)),
        "batch": lambda: batch_of(inputs, label(month)),
    })["batch"]
    if batch is not None:
        store.upsert(table, batch, loaded_at)
    return read_table(spark, store.table_path(table), schemas.STORED[table])


def _snapshot_batch(inputs: Inputs, month: str, or_latest: bool = False) -> DataFrame | None:
    """The month's snapshot rows; for a month never exported None, or the latest one's rows."""
    chosen = _chosen_periods(inputs.export_lines, month).get("consolidated")
    if chosen is None or chosen != month and not or_latest:
        return None
    rows = _period_rows(consolidated_lines_of(inputs.export_lines), chosen)
    return None if has_repeated_keys(rows, KEY) else rows


def upsert_snapshot_properties(spark: SparkSession, root: str, month: str | dt.date = "2025-11",
                               loaded_at: dt.datetime = LOADED_AT,
                               output: str | None = None) -> DataFrame:
    """Load one exported month's property columns into the property master."""
    def batch_of(inputs, m):
        rows = _snapshot_batch(inputs, m, or_latest=True)
        return None if rows is None else properties_batch(rows)
    return _upsert_job(spark, root, "properties", batch_of, month, loaded_at, output)


def upsert_bookings(spark: SparkSession, root: str, month: str | dt.date = "2025-11",
                    loaded_at: dt.datetime = LOADED_AT, output: str | None = None) -> DataFrame:
    """Upsert one exported month's bookings into the current bookings."""
    def batch_of(inputs, m):
        rows = _snapshot_batch(inputs, m)
        return None if rows is None else bookings_batch(rows)
    return _upsert_job(spark, root, "bookings", batch_of, month, loaded_at, output)


def upsert_financials(spark: SparkSession, root: str, month: str | dt.date = "2025-11",
                      loaded_at: dt.datetime = LOADED_AT, output: str | None = None) -> DataFrame:
    """Upsert one exported month's financial columns into the current financials."""
    def batch_of(inputs, m):
        rows = _snapshot_batch(inputs, m)
        return None if rows is None else financials_batch(rows)
    return _upsert_job(spark, root, "financials", batch_of, month, loaded_at, output)


def upsert_feedbacks(spark: SparkSession, root: str, month: str | dt.date = "2025-11",
                     loaded_at: dt.datetime = LOADED_AT, output: str | None = None) -> DataFrame:
    """Upsert one exported month of feedback after checking its keys and properties."""
    def batch_of(inputs, m):
        lines = inputs.export_lines
        chosen = _chosen_periods(lines, m)
        fb_p = chosen.get("feedbacks")
        if fb_p != m:
            return None
        rows = _period_rows(feedback_lines_of(lines), fb_p)
        known = inputs.rental_properties.select("property_id")
        cons_p = chosen.get("consolidated")
        if cons_p is not None:
            known = known.unionByName(
                _period_rows(consolidated_lines_of(lines), cons_p).select("property_id"))
        unknown = rows.select("property_id").join(known, "property_id", "left_anti")
        if has_repeated_keys(rows, KEY) or unknown.limit(1).collect():
            return None
        return feedbacks_batch(rows)
    return _upsert_job(spark, root, "feedbacks", batch_of, month, loaded_at, output)


def dedupe_properties(spark: SparkSession, root: str) -> DataFrame:
    """The property update batch reduced to one record per property."""
    configure(spark)
    updates = Inputs(spark, root).property_updates
    return first_property_records(updates, by_latest="received_at").select(
        "property_id", *PROPERTY_ATTRS, "received_at")


def upsert_properties(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT,
                      output: str | None = None) -> DataFrame:
    """Upsert the deduplicated update batch into the property master, rewritten whole."""
    def batch_of(inputs, _month):
        return first_property_records(inputs.property_updates, by_latest="received_at").select(
            "property_id", *PROPERTY_ATTRS)
    return _upsert_job(spark, root, "properties", batch_of, "2025-11", loaded_at, output)
