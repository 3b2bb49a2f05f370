"""Loads and upserts of exported months, checked against a plain-Python replay."""

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from close_checks import duck_answer, sf_dir
from export_expected import export_rows
from pyspark.sql import functions as F

from rental_close.operators.upsert import keys_by_side, upsert_counts
from rental_close.plans import exports, load, recovery
from rental_close.plans.view import consolidated_view
from rental_close.reference_sql import reference_sql

LOADED = dt.datetime(2026, 1, 6)


def _month(value):
    return str(value)[:10]


def _table(pdf, keys):
    out = {}
    for rec in pdf.to_dict("records"):
        key = tuple(_month(rec[k]) if k == "month" else rec[k] for k in keys)
        out[key] = rec
    return out


def _targets(root):
    bookings = _table(duck_answer(reference_sql("latest_bookings"), root), ("property_id", "month"))
    financials = _table(duck_answer(reference_sql("margin_pct"), root), ("property_id", "month"))
    fin_full = _table(duck_answer(reference_sql("latest_financials"), root), ("property_id", "month"))
    for key, rec in financials.items():
        rec.update({k: fin_full[key][k] for k in ("platform_fee_pct", "extra_cost", "created_at")})
    feedbacks = _table(duck_answer(reference_sql("latest_feedbacks"), root), ("property_id", "month"))
    props = _table(duck_answer("select * from rental_properties", root), ("property_id",))
    return {"properties": props, "bookings": bookings, "financials": financials, "feedbacks": feedbacks}


def _rows_of(good, dataset, period):
    return [r for r in good if r["dataset"] == dataset and r["period"] == period]


def _repeats(rows):
    return any(n > 1 for n in Counter((r["property_id"], r["month"]) for r in rows).values())


def _z(v):
    return Decimal(0) if v is None else v


def _apply(tables, table, batch):
    target = tables[table]
    for key, values in batch.items():
        old = target.get(key)
        target[key] = {**values, "created_at": old["created_at"] if old else LOADED}


def _prop_batch(rows):
    best = {}
    attrs = ("owner_name", "city", "state", "region", "status")
    for r in rows:
        k = tuple((0, "") if r[a] is None else (1, r[a].encode()) for a in attrs)
        if r["property_id"] not in best or k < best[r["property_id"]][0]:
            best[r["property_id"]] = (k, {a: r[a] for a in attrs})
    return {(pid,): v for pid, (_, v) in best.items()}


def _fact_batches(rows):
    bookings, financials = {}, {}
    for r in rows:
        key = (r["property_id"], r["month"])
        bookings[key] = {"num_reservations": r["num_reservations"] or 0,
                         "occupied_days": r["occupied_days"] or 0,
                         "gross_revenue": _z(r["gross_revenue"])}
        financials[key] = {c: _z(r[c]) for c in ("platform_fee_pct", "extra_cost", "net_revenue",
                                                 "margin_pct")}
        financials[key]["gross_revenue"] = _z(r["gross_revenue"])
    return bookings, financials


def _fb_batch(rows):
    return {(r["property_id"], r["month"]): {"avg_rating": r["avg_rating"],
                                             "complaint_categories": r["complaint_categories"],
                                             "summary_ai": None} for r in rows}


def _norm(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    if hasattr(v, "isoformat"):
        return str(v)[:19] if not isinstance(v, dt.date) or isinstance(v, dt.datetime) else str(v)
    return v


def _compare(df, expected, keys, columns, json_cols=("complaint_categories",)):
    import json
    got = {}
    for row in df.collect():
        d = row.asDict()
        key = tuple(_month(d[k]) if k == "month" else d[k] for k in keys)
        got[key] = d
    assert set(got) == set(expected)
    for key, exp in expected.items():
        for c in columns:
            a, b = got[key][c], exp.get(c)
            if c in json_cols and a is not None and b is not None:
                assert json.loads(a) == json.loads(b), (key, c, a, b)
            else:
                assert _norm(a) == _norm(b), (key, c, a, b)



@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return sf_dir(request.param)


@pytest.fixture(scope="module")
def sample(root):
    bad, good = export_rows(root)
    return good


def test_upsert_bookings_and_financials_match_replay(spark, root, sample):
    rows = _rows_of(sample, "consolidated", "2025-11")
    tables = _targets(root)
    if not _repeats(rows):
        b, f = _fact_batches(rows)
        _apply(tables, "bookings", b)
        _apply(tables, "financials", f)
    out = tempfile.mkdtemp(prefix="rc-upsert-")
    _compare(load.upsert_bookings(spark, root, output=os.path.join(out, "b")), tables["bookings"],
             ("property_id", "month"), ("num_reservations", "occupied_days", "gross_revenue",
                                        "created_at"))
    fin = load.upsert_financials(spark, root, output=os.path.join(out, "f"))
    _compare(fin, tables["financials"], ("property_id", "month"),
             ("platform_fee_pct", "extra_cost", "gross_revenue", "net_revenue", "margin_pct",
              "created_at"))


def test_upsert_feedbacks_and_properties_match_replay(spark, root, sample):
    tables = _targets(root)
    cons = _rows_of(sample, "consolidated", "2025-11")
    fb = _rows_of(sample, "feedbacks", "2025-11")
    known = set(k[0] for k in tables["properties"]) | {r["property_id"] for r in cons}
    if not _repeats(fb) and all(r["property_id"] in known for r in fb):
        _apply(tables, "feedbacks", _fb_batch(fb))
    out = tempfile.mkdtemp(prefix="rc-upsert-")
    _compare(load.upsert_feedbacks(spark, root, output=os.path.join(out, "fb")),
             tables["feedbacks"], ("property_id", "month"),
             ("avg_rating", "complaint_categories", "summary_ai", "created_at"))
    if not _repeats(cons):
        _apply(tables, "properties", _prop_batch(cons))
    _compare(load.upsert_snapshot_properties(spark, root, output=os.path.join(out, "p")),
             tables["properties"], ("property_id",),
             ("owner_name", "city", "state", "region", "status", "created_at"))


def _expected_replay(root, sample):
    tables = _targets(root)
    periods = sorted({(r["dataset"], r["period"]) for r in sample})
    report = []
    for period in sorted({p for _, p in periods}):
        cons = _rows_of(sample, "consolidated", period)
        fb = _rows_of(sample, "feedbacks", period)
        ok = False
        if cons:
            ok = not _repeats(cons)
            b, f = _fact_batches(cons)
            batches = {"properties": _prop_batch(cons), "bookings": b, "financials": f}
            for table in ("properties", "bookings", "financials"):
                if ok:
                    keys = set(batches[table])
                    ins = len(keys - set(tables[table]))
                    report.append((period, table, len(keys), ins, len(keys) - ins,
                                   len(set(tables[table]) - keys), "loaded"))
                else:
                    report.append((period, table, 0, 0, 0, len(tables[table]), "rejected"))
            if ok:
                for table in ("properties", "bookings", "financials"):
                    _apply(tables, table, batches[table])
        if fb:
            known = {k[0] for k in tables["properties"]}
            good = not _repeats(fb) and all(r["property_id"] in known for r in fb)
            if good:
                batch = _fb_batch(fb)
                keys = set(batch)
                ins = len(keys - set(tables["feedbacks"]))
                report.append((period, "feedbacks", len(keys), ins, len(keys) - ins,
                               len(set(tables["feedbacks"]) - keys), "loaded"))
                _apply(tables, "feedbacks", batch)
            else:
                report.append((period, "feedbacks", 0, 0, 0, len(tables["feedbacks"]), "rejected"))
    return report, tables


def test_load_all_snapshots_replays_in_order_and_resumes(spark, root, sample, monkeypatch):
    expected, tables = _expected_replay(root, sample)
    out = tempfile.mkdtemp(prefix="rc-load-all-")
    # A stop after the last month's writes but before its marker: the restart reuses
    # the saved report and re-applies idempotent writes.
    last = max(r[0] for r in expected)
    mark = load.write_marker

    def stop_at_last(spark, path, text):
        if path.endswith(f"{last}.done"):
            raise RuntimeError("stopped")
        mark(spark, path, text)

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(load, "write_marker", stop_at_last)
        load.load_all_snapshots(spark, root, output=out)
    got = sorted(tuple(r) for r in load.load_all_snapshots(spark, root, output=out).collect())
    assert got == sorted(expected)
    store = load.Store(spark, out)
    _compare(store.read("bookings"), tables["bookings"], ("property_id", "month"),
             ("num_reservations", "occupied_days", "gross_revenue", "created_at"))
    _compare(store.read("properties"), tables["properties"], ("property_id",),
             ("owner_name", "city", "state", "region", "status", "created_at"))


def test_load_snapshot_reports_each_table(spark, root, sample):
    expected, _ = _expected_replay(root, [r for r in sample if r["period"] == "2025-11"])
    out = tempfile.mkdtemp(prefix="rc-load-")
    got = load.load_snapshot(spark, root, output=out).collect()
    assert sorted((r.period, r.table_name, r.batch_keys, r.inserted, r.updated, r.kept, r.status)
                  for r in got) == sorted(expected)
    # Loading the same batch again changes nothing.
    before = sorted(map(tuple, load.Store(spark, out).read("bookings").collect()))
    load.load_snapshot(spark, root, output=out)
    after = sorted(map(tuple, load.Store(spark, out).read("bookings").collect()))
    assert before == after


def test_batch_violations_match_brute_force(spark, root, sample):
    props = {k[0] for k in _targets(root)["properties"]}
    counts = Counter((r["dataset"], r["period"], r["property_id"], r["month"][:7]) for r in sample)
    expected = {(d, p, pid, m, "duplicate_key", n) for (d, p, pid, m), n in counts.items() if n > 1}
    snap = {(r["period"], r["property_id"]) for r in sample if r["dataset"] == "consolidated"}
    expected |= {(d, p, pid, m, "unknown_property", n) for (d, p, pid, m), n in counts.items()
                 if d == "feedbacks" and pid not in props and (p, pid) not in snap}
    got = {tuple(r) for r in exports.snapshot_batch_violations(spark, root).collect()}
    assert got == expected


def test_a_later_load_rewrites_only_the_months_it_touches(spark, root):
    out = tempfile.mkdtemp(prefix="rc-months-")
    load.load_snapshot(spark, root, month="2025-10", output=out)
    folder = os.path.join(out, "tables", "bookings")
    before = {p: sorted(os.listdir(os.path.join(folder, p))) for p in os.listdir(folder)
              if p.startswith("month=")}
    load.load_snapshot(spark, root, month="2025-11", output=out)
    after = {p: sorted(os.listdir(os.path.join(folder, p))) for p in os.listdir(folder)
             if p.startswith("month=")}
    touched = {p for p in after if before.get(p) != after[p]}
    assert touched and touched <= {"month=2025-11-01", "month=2025-10-01", "month=2025-12-01"}
    assert set(before) <= set(after)


def test_a_month_that_was_never_exported_changes_nothing(spark, root, tmp_path):
    got = load.upsert_bookings(spark, root, month="2031-01", output=str(tmp_path))
    assert got.count() == len(_targets(root)["bookings"])
    assert got.where(got.created_at == LOADED).isEmpty()


def test_initialized_store_refuses_unknown_properties_and_keeps_its_tables(spark, root, tmp_path):
    targets = _targets(root)
    known = {key[0] for key in targets["properties"]}
    expected = Counter()
    for table in ("bookings", "financials", "feedbacks"):
        expected.update((table, month, pid in known) for pid, month in targets[table])
    for _ in range(2):  # the second call finds the tables in place
        got = load.initialize_store(spark, root, output=str(tmp_path)).collect()
        assert {(r.table_name, str(r.month), r.stored, r.refused) for r in got} == {
            (t, m, expected[t, m, True], expected[t, m, False]) for t, m, _ in expected} | {
            ("properties", "None", len(known), 0)}
        assert spark.table("monthly_consolidated").count() >= len(known)


def test_a_store_that_a_load_has_built_can_be_initialized(spark, root, tmp_path):
    load.load_snapshot(spark, root, output=str(tmp_path))
    got = {(r.table_name, r.month): (r.stored, r.refused)
           for r in load.initialize_store(spark, root, output=str(tmp_path)).collect()}
    store = load.Store(spark, str(tmp_path))
    assert got["properties", None] == (store.read("properties").count(), 0)
    for table in ("bookings", "financials", "feedbacks"):
        counts = {(table, r["month"]): (r["count"], 0) for r in store.read(table).groupBy("month").count().collect()}
        assert counts.items() <= got.items()


def test_recovered_tables_hold_known_properties_only(spark, root, tmp_path):
    recovered = recovery.recover_lost_records(spark, root, output=str(tmp_path))
    known = spark.read.parquet(os.path.join(root, "rental_properties.parquet")).select("property_id")
    for table in ("bookings", "financials", "feedbacks"):
        current = spark.read.parquet(str(tmp_path / table))
        assert current.join(known, "property_id", "left_anti").isEmpty() and not current.isEmpty()
        assert not recovered.where(f"feed = '{table}' and becomes_current").isEmpty()


def test_the_view_over_stored_tables_needs_no_shuffle(spark, root, tmp_path, monkeypatch):
    monkeypatch.setattr(load, "BUCKET_PROPERTIES", 50)
    load.initialize_store(spark, root, output=str(tmp_path))
    store = load.Store(spark, str(tmp_path))
    view = consolidated_view(*[store.read(t) for t in load.TABLES])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = view._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert store.buckets > 1 and plan.count("SortMergeJoin") == 3 and "Exchange" not in plan
    # A session that finds only the files declares the same tables again.
    rows = {t: store.read(t).count() for t in load.TABLES}
    for table in load.TABLES:
        spark.sql(f"DROP TABLE {store.table_name(table)}")
    again = load.Store(spark, str(tmp_path))
    assert {t: again.read(t).count() for t in load.TABLES} == rows and all(rows.values())


def test_several_tasks_write_a_bucket_and_each_month_stays_in_one_file(spark, root, tmp_path, monkeypatch):
    sizes = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
             "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
             "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "false",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    before = {key: spark.conf.get(key) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        load.initialize_store(spark, root, output=str(tmp_path))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    store = load.Store(spark, str(tmp_path))
    assert store.buckets == 1
    for table in ("bookings", "financials", "feedbacks"):
        files = list((tmp_path / "tables" / table).glob("month=*/part-*.parquet"))
        assert len(files) == len({f.parent for f in files}) > 1
        assert len({f.name.split("-")[1] for f in files}) > 1  # the number of the task that wrote it


def test_keys_are_dealt_out_before_they_are_grouped(spark, root, tmp_path):
    load.upsert_bookings(spark, root, output=str(tmp_path))
    bookings, keys = load.Store(spark, str(tmp_path)).read("bookings"), ["property_id", "month"]
    plan = keys_by_side(bookings, bookings, keys)._jdf.queryExecution().executedPlan().toString()
    above, _, below = plan.partition("Exchange hashpartitioning")
    assert "Aggregate" in above and "Scan" in below and "Aggregate" not in below


def test_upsert_counts_take_each_key_once_and_match_no_null(spark):
    target = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 1)], "k string, n int")
    batch = spark.createDataFrame([("a", 1), ("c", 1), ("c", 1), (None, 1)], "k string, n int")
    assert upsert_counts(target, batch, ["k", "n"]) == {"batch_keys": 3, "inserted": 2, "updated": 1, "kept": 3}


def test_a_load_compares_only_the_keys_of_its_months(spark, root, tmp_path, monkeypatch):
    load.upsert_bookings(spark, root, output=str(tmp_path))
    store, compared = load.Store(spark, str(tmp_path)), []

    def counts(target, batch, keys):
        compared.append({r.month for r in target.select("month").distinct().collect()})
        return upsert_counts(target, batch, keys)

    monkeypatch.setattr(load, "upsert_counts", counts)
    bookings, month = store.read("bookings"), dt.date(2025, 11, 1)
    stored = bookings.where(bookings.month == month)
    new = stored.limit(1).withColumn("property_id", F.lit("new"))
    batch = stored.unionByName(new)
    n = stored.count()
    assert store.count_upsert("bookings", batch) == {
        "batch_keys": n + 1, "inserted": 1, "updated": n, "kept": bookings.count() - n}
    assert store.count_upsert("bookings", batch.limit(0))["kept"] == bookings.count()
    assert compared == [{month}, set()]
