"""The close report, approximate aggregates and the export comparison, against plain Python."""

import math
import os
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from export_expected import export_rows
from pyspark.sql import functions as F

from rental_close.plans import close, exports, report


def _snapshot(spark, root, month="2025-11"):
    return [r.asDict() for r in close.monthly_close_rows(spark, root, month).collect()]


def _float_text(value):
    return repr(float(value))


def test_close_report_lines(spark, root):
    rows = _snapshot(spark, root)
    ranked = sorted(rows, key=lambda r: (r["gross_revenue"] is None,
                                         -(r["gross_revenue"] or 0), r["property_id"]))[:5]
    lines = ["Relatório Mensal 2025-11", "Top 5 imóveis por faturamento bruto"]
    for r in ranked:
        margin = r["margin_pct"]
        margin_text = "0" if not margin else _float_text(margin)
        lines.append(f"{r['property_id']} - {r['owner_name']} - R$ {r['gross_revenue']:.2f} - "
                     f"Margem {margin_text}%")
    gross = sum((r["gross_revenue"] for r in rows if r["gross_revenue"] is not None), Decimal(0))
    net = sum((r["net_revenue"] for r in rows if r["net_revenue"] is not None), Decimal(0))
    occ = [r["occupancy_pct"] for r in rows if r["occupancy_pct"] is not None]
    mean = (sum(occ) / len(occ)).quantize(Decimal("0.01"), ROUND_HALF_UP) if occ else "nan"
    lines += ["KPIs Consolidados", f"Receita Bruta Total: R$ {gross:.2f}",
              f"Receita Líquida Total: R$ {net:.2f}", f"Ocupação Média: {mean}%"]
    got = sorted((r.line_no, r.text) for r in report.close_report(spark, root).collect())
    assert got == list(enumerate(lines, start=1))


def test_close_report_is_written_beside_the_snapshot(spark, root, tmp_path):
    lines = report.close_report(spark, root, output=str(tmp_path)).orderBy("line_no").collect()
    files = list((tmp_path / "reports" / "period=2025-11").glob("part-*.txt"))
    assert [f.read_text(encoding="utf-8").splitlines() for f in files] == [[r.text for r in lines]]


def test_close_report_of_an_empty_month(spark, root):
    got = [r.text for r in report.close_report(spark, root, "1990-01").orderBy("line_no").collect()]
    assert got == ["Relatório Mensal 1990-01", "Top 5 imóveis por faturamento bruto",
                   "KPIs Consolidados", "Receita Bruta Total: R$ 0.00",
                   "Receita Líquida Total: R$ 0.00", "Ocupação Média: nan%"]


def _exact_groups(spark, root, column):
    groups = defaultdict(list)
    for r in close.all_months_rows(spark, root).collect():
        if r[column] is not None:
            groups[(r.region, r.month)].append(float(r[column]))
    return groups


def _rank_ok(values, q, estimate):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(rank - target) <= slack for rank in ranks)


def test_approx_quantiles_are_within_rank_bounds(spark, root):
    for job, column, qs in ((report.approx_occupancy_quantiles, "occupancy_pct",
                             {"p50": 0.5, "p90": 0.9}),
                            (report.approx_margin_quantiles, "margin_pct",
                             {"p10": 0.1, "p50": 0.5})):
        groups = _exact_groups(spark, root, column)
        got = job(spark, root).collect()
        assert {(r.region, r.month) for r in got} == set(groups)
        for r in got:
            values = groups[(r.region, r.month)]
            assert r.n == len(values)
            for name, q in qs.items():
                assert _rank_ok(values, q, r[name]), (r, name)


def test_approx_distinct_booked_within_five_percent(spark, root):
    feed = spark.read.parquet(os.path.join(root, "booking_feed.parquet"))
    exact = {r.month: r.n for r in feed.where("property_id is not null and month is not null")
             .groupBy("month").agg(F.countDistinct("property_id").alias("n")).collect()}
    got = {r.month: r.estimated_properties for r in report.approx_distinct_booked(spark, root).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_export_drift_matches_brute_force(spark, root):
    _, good = export_rows(root)
    rows = [r for r in good if r["dataset"] == "consolidated" and r["period"] == "2025-11"]
    counts = defaultdict(int)
    for r in rows:
        counts[r["property_id"]] += 1
    exported = {r["property_id"]: r for r in rows if counts[r["property_id"]] == 1}
    closed = {r["property_id"]: r for r in _snapshot(spark, root)}
    expected = set()
    for pid in set(exported) | set(closed):
        e, c = exported.get(pid), closed.get(pid)
        if c is None:
            status = "only_export"
        elif e is None:
            status = "only_close"
        elif any(e[k] != c[k] for k in ("num_reservations", "occupied_days", "gross_revenue",
                                         "net_revenue")):
            status = "changed"
        else:
            continue
        expected.add((pid, status, e and e["gross_revenue"], c and c["gross_revenue"],
                      e and e["net_revenue"], c and c["net_revenue"]))
    got = {tuple(r) for r in exports.export_drift(spark, root).collect()}
    assert got == expected


def test_monthly_close_rerun_replaces_only_its_month(spark, root):
    out = tempfile.mkdtemp(prefix="rc-close-")
    first = sorted(map(tuple, close.monthly_close(spark, root, "2025-11", output=out).collect()))
    close.monthly_close(spark, root, "2025-10", output=out)
    again = sorted(map(tuple, close.monthly_close(spark, root, "2025-11", output=out).collect()))
    assert first == again
    periods = sorted(os.listdir(os.path.join(out, "consolidated")))
    assert [p for p in periods if p.startswith("period=")] == ["period=2025-10", "period=2025-11"]
    expected = sorted(map(tuple, close.monthly_close_rows(spark, root, "2025-11").collect()))
    assert first == expected


def test_incremental_close_touches_only_changed_months(spark, root):
    out = tempfile.mkdtemp(prefix="rc-incr-")
    close.monthly_close_all_months(spark, root, output=out)
    folder = os.path.join(out, "consolidated")
    stamps = {p: os.path.getmtime(os.path.join(folder, p)) for p in os.listdir(folder)
              if p.startswith("period=")}
    changed = {r.month for r in close.incremental_monthly_close(spark, root, output=out)
               .select("month").distinct().collect()}
    after = {p: os.path.getmtime(os.path.join(folder, p)) for p in os.listdir(folder)
             if p.startswith("period=")}
    assert set(after) == set(stamps)
    for p, t in stamps.items():
        if p[len("period="):] not in changed:
            assert after[p] == t, p
