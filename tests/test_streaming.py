"""Streaming jobs end in the same state as their batch counterparts.

Each feed is split into several files delivered newest first, in two rounds with a
restart in between, so arrival order, re-deliveries and resuming from the
checkpoint are all exercised.
"""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from close_checks import sf_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rental_close.operators.current import (current_bookings, current_feedbacks,
                                            current_financials)
from rental_close.plans import feeds, load, quality, report
from rental_close.schemas import FEED_MEASURES
from rental_close.sources.tables import Inputs
from rental_close.streaming import kpis, latest, properties, quarantine
from rental_close.streaming.runtime import KeyedTable


def _split(src_root, dst_root, name, parts, first_round):
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    order = "received_at"
    table = table.sort_by([(order, "descending")])
    folder = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i * size, size) for i in range(parts)]
    pending = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if i < first_round:
            pq.write_table(chunk, path)
        else:
            pending.append((path, chunk))
    return pending



@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return sf_dir(request.param)


@pytest.fixture
def streamed_root(root):
    base = tempfile.mkdtemp(prefix="rc-stream-")
    data = os.path.join(base, "data")
    os.makedirs(data)
    shutil.copy(os.path.join(root, "rental_properties.parquet"), data)
    pending = []
    for name in ("booking_feed", "financial_feed", "feedback_feed", "property_updates"):
        pending += _split(root, data, name, parts=4, first_round=2)

    def deliver_rest():
        for path, chunk in pending:
            pq.write_table(chunk, path)
    return data, os.path.join(base, "out"), deliver_rest


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_latest_bookings_and_feedbacks_equal_batch(spark, root, streamed_root):
    data, out, deliver_rest = streamed_root
    latest.stream_latest_bookings(spark, data, output=out + "/b", max_files_per_trigger=1)
    latest.stream_latest_feedbacks(spark, data, output=out + "/f", max_files_per_trigger=1)
    deliver_rest()
    got_b = latest.stream_latest_bookings(spark, data, output=out + "/b", max_files_per_trigger=1)
    got_f = latest.stream_latest_feedbacks(spark, data, output=out + "/f", max_files_per_trigger=1)
    inputs = Inputs(spark, root)
    assert _rows(got_b) == _rows(feeds.latest_bookings_of(inputs.booking_feed))
    assert _rows(got_f) == _rows(feeds.latest_feedbacks_of(inputs.feedback_feed))


def test_stream_property_upserts_equal_batch_upsert(spark, root, streamed_root):
    data, out, deliver_rest = streamed_root
    properties.stream_property_upserts(spark, data, output=out + "/p", max_files_per_trigger=1)
    deliver_rest()
    got = properties.stream_property_upserts(spark, data, output=out + "/p",
                                             max_files_per_trigger=1)
    expected = load.upsert_properties(spark, root, output=tempfile.mkdtemp(prefix="rc-up-"))
    assert _rows(got) == _rows(expected)


def test_stream_month_kpis_equal_batch_kpis(spark, root, streamed_root):
    data, out, deliver_rest = streamed_root
    kpis.stream_month_kpis(spark, data, output=out + "/k", max_files_per_trigger=1)
    deliver_rest()
    got = kpis.stream_month_kpis(spark, data, output=out + "/k", max_files_per_trigger=1)
    assert _rows(got) == _rows(report.monthly_kpis(spark, root))
    # A stop before the last batch was committed: it runs again and changes nothing.
    commits = os.path.join(out, "k/checkpoint/commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in {last, f".{last}.crc"} & set(os.listdir(commits)):
        os.remove(os.path.join(commits, name))
    again = kpis.stream_month_kpis(spark, data, output=out + "/k", max_files_per_trigger=1)
    assert _rows(again) == _rows(got)


def test_stream_quarantine_equals_batch_quarantine(spark, root, streamed_root):
    data, out, deliver_rest = streamed_root
    quarantine.stream_quarantine(spark, data, output=out + "/q", max_files_per_trigger=1)
    deliver_rest()
    got = quarantine.stream_quarantine(spark, data, output=out + "/q", max_files_per_trigger=1)
    expected = quality.quarantine_of(Inputs(spark, root))
    assert _rows(got) == _rows(expected)
    known = Inputs(spark, root).rental_properties.select("property_id")
    for feed, current in (("bookings", current_bookings), ("financials", current_financials),
                          ("feedbacks", current_feedbacks)):
        columns = ["property_id", "month", *FEED_MEASURES[feed]]
        loadable = current(Inputs(spark, root).feed(feed)).join(known, "property_id", "left_semi")
        assert _rows(quarantine.current_table(spark, out + "/q", feed).read().select(
            *[F.col(c).cast("string") for c in columns]).na.fill("")) == _rows(loadable.select(
                *[F.col(c).cast("string") for c in columns]).na.fill(""))


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    schema = T.StructType([T.StructField("property_id", T.StringType()), T.StructField("status", T.StringType())])
    path = str(tmp_path / "table")
    table = KeyedTable(spark, path, schema, ("property_id",), buckets=8)
    table.replace_rows(spark.createDataFrame([(f"P{k}", "old") for k in range(200)], schema))

    def files():
        return {(folder, name) for folder in os.listdir(path) if folder.startswith("bucket=")
                for name in os.listdir(os.path.join(path, folder)) if name.endswith(".parquet")}

    before = files()
    # A later run may ask for another number of buckets; the table keeps its own.
    again = KeyedTable(spark, path, schema, ("property_id",), buckets=3)
    again.replace_rows(spark.createDataFrame([("P7", "new"), ("P7x", "new")], schema))
    changed = {folder for folder, _ in before ^ files()}
    assert len({folder for folder, _ in before}) == 8 and 1 <= len(changed) <= 2
    rows = {r["property_id"]: r["status"] for r in again.read().collect()}
    assert len(rows) == 201 and {k for k, v in rows.items() if v == "new"} == {"P7", "P7x"}
