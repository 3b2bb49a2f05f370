"""The monthly workflow end to end: close, export, load the export, ask, notify.

1. Close the month and write its snapshot and feedback CSVs.
2. Load the files just written into the stored tables, validated first.
3. Ask the flagship question over the view of the stored tables.
4. Write the closing notice with the answer beside the exports.

The result is one row per step. Each step works on whole tables with Spark; only
the per-step counts come back to the driver to fill the run summary.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rental_close.functions.months import label, month_from_label, parse_month
from rental_close.plans.close import monthly_close
from rental_close.plans.load import LOADED_AT, TABLES, apply_load, open_store, plan_load, side_by_side
from rental_close.plans.view import consolidated_view, negative_margin_last_month_of
from rental_close.session import configure, output_root, work_dir
from rental_close.sources.export_csv import read_feedbacks_export
from rental_close.sources.fs import write_marker
from rental_close.sources.tables import Inputs

CYCLE = T.StructType([
    T.StructField("step", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("inserted", T.LongType()), T.StructField("status", T.StringType()),
])
NOTICE = "Fechamento mensal {month} concluído. {rows} imóveis no relatório; " \
         "{losses} com margem negativa em {region}."


def monthly_cycle(spark: SparkSession, root: str, month: str | dt.date = "2025-11",
                  region: str = "Nordeste", loaded_at: dt.datetime = LOADED_AT,
                  output: str | None = None) -> DataFrame:
    """Run the month's close, export, load, flagship question and notification.

    ``rows`` counts the snapshot's rows for ``close``, the keys loaded for each stored table
    and the properties of the answer for ``question``; ``inserted`` counts the loaded keys that
    were new. A batch that fails its checks is ``rejected`` whole. The notice is written to
    ``notice.txt`` in the output folder.
    """
    configure(spark)
    work_dir(spark)
    inputs = Inputs(spark, root)
    out = output or output_root(spark, "monthly_cycle", root)
    period = label(month)
    exports = os.path.join(out, "exports")
    store = open_store(spark, "monthly_cycle", root, output and os.path.join(output, "store"))

    def close_and_count():
        snapshot = monthly_close(spark, root, month, output=exports)
        feedback = read_feedbacks_export(spark, os.path.join(exports, "feedbacks"), [period])
        counts = side_by_side({"snapshot": snapshot.count, "feedback": feedback.count})
        return snapshot, feedback, counts["snapshot"], counts["feedback"]

    # The store's initial tables come from the inputs alone, not from the close.
    snapshot, feedback, n_snapshot, n_feedback = side_by_side({
        "close": close_and_count,
        "initial": lambda: store.initialize(inputs)})["close"]
    snapshot_rows = snapshot.withColumn("month", month_from_label("month"))
    feedback_rows = feedback.withColumn("month", month_from_label("month"))
    report, apply = plan_load(store, snapshot_rows, period,
                              feedback_rows if n_feedback else None, period)
    apply_load(store, apply, loaded_at)

    view = consolidated_view(store.read("properties"), store.read("bookings"),
                             store.read("financials"), store.read("feedbacks"))
    after = parse_month(month).replace(day=28) + dt.timedelta(days=4)
    losses = negative_margin_last_month_of(view, region, after.replace(day=1)).count()

    write_marker(spark, os.path.join(out, "notice.txt"),
                 NOTICE.format(month=period, rows=n_snapshot, losses=losses, region=region))
    loaded = {table: (batch_keys, inserted, "done" if status == "loaded" else status)
              for table, _, batch_keys, inserted, _, _, status in report}
    steps = [("close", n_snapshot, None, "done"),
             *[(table, *loaded.get(table, (0, 0, "done"))) for table in TABLES],
             ("question", losses, None, "done")]
    return spark.createDataFrame(steps, CYCLE)
