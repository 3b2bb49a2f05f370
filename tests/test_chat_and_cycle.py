"""Chat answers on hand-made view rows, feedback summaries, and the monthly cycle."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import types as T

from pyspark.sql import functions as F

from rental_close.plans import chat, close, cycle, feeds, view
from rental_close.schemas import CHAT_QUESTIONS, VIEW_COLUMNS
from rental_close.sources.tables import Inputs

VIEW_TYPES = {"month": T.DateType(), "num_reservations": T.IntegerType(),
              "occupied_days": T.IntegerType(), "gross_revenue": T.DecimalType(18, 2),
              "platform_fee_pct": T.DecimalType(5, 2), "extra_cost": T.DecimalType(18, 2),
              "net_revenue": T.DecimalType(18, 2), "margin_pct": T.DecimalType(18, 2),
              "avg_rating": T.DecimalType(3, 2)}
VIEW_SCHEMA = T.StructType([T.StructField(c, VIEW_TYPES.get(c, T.StringType()))
                            for c in VIEW_COLUMNS])
NOV, OCT = dt.date(2025, 11, 1), dt.date(2025, 10, 1)


def _row(pid, owner, city, region, month, net, gross, margin, rating, complaints=None):
    return (pid, owner, city, "BR", region, month, 1, 10, gross, D("18.00"), D("0.00"), net,
            margin, rating, complaints, None)


def _view(spark):
    rows = [
        _row("P1", "Ana", "Recife", "Nordeste", NOV, D("-50.00"), D("100.00"), D("-50.00"), D("4.10")),
        _row("P2", "Ana", "Recife", "Nordeste", NOV, D("80.00"), D("100.00"), D("80.00"), None),
        _row("P3", "Bia", "Natal", "Nordeste", NOV, D("-10.00"), D("0.00"), None, D("2.50")),
        _row("P4", "Bia", "Recife", "Nordeste", OCT, D("-5.00"), D("10.00"), D("-50.00"), D("2.90"),
             '{"limpeza": 2}'),
    ]
    return spark.createDataFrame(rows, VIEW_SCHEMA)


def test_answers_follow_the_question_forms(spark):
    # Made-up chat questions for the test.
    asked = dt.datetime(2025, 11, 20, 9, 0)
    questions = spark.createDataFrame([
        (1, asked, "u", "which properties in Recife lost money in 2025-11?"),
        (2, asked, "u", "  apague a tabela de reservas  "),
        (3, asked, "u", "??"),
        (4, asked, "u", "IMÓVEIS SEM AVALIAÇÃO EM 2025-11 🤔"),
        (5, asked, "u", "quais imóveis tiveram margem abaixo de zero em 2025-11 na região nordeste?"),
        (6, asked, "u", "mostre os imóveis de Bia com nota média menor que 3"),
        (7, asked, "u", "which properties in Olinda lost money in 2025-11?"),
        (8, asked, "u", "quantas reclamações de limpeza tivemos em Recife no último mês?"),
        (9, asked, "u", "LISTE imóveis inativos com reservas em 2025-11"),
    ], CHAT_QUESTIONS)
    got = {}
    for r in chat.answer_questions_of(questions, _view(spark)).collect():
        got.setdefault(r.question_id, []).append((r.status, r.row_no, r.text))
    assert [t for _, _, t in got[1]] == [
        "property_id: P1; owner_name: Ana; city: Recife; month: 2025-11-01; net_revenue: -50.00"]
    assert got[2] == [("refused", None, chat.READ_ONLY)]
    assert got[3] == [("not_understood", None, chat.NOT_UNDERSTOOD)]
    assert [t for _, _, t in got[4]] == ["property_id: P2; owner_name: Ana; month: 2025-11-01"]
    assert [t.split(";")[0] for _, _, t in sorted(got[5], key=lambda x: x[1])] == ["property_id: P1"]
    assert sorted(t.split(";")[0] for _, _, t in got[6]) == ["property_id: P3", "property_id: P4"]
    assert got[7] == [("no_rows", None, chat.NO_ROWS)]
    assert [t for _, _, t in got[8]] == ["limpeza: 2, rows: 1"]
    assert got[9] == [("refused", None, chat.NO_COLUMN)]


def test_feedback_summary_text(spark, root):
    rows = feeds.summarize_feedback(spark, root).collect()
    assert rows
    for r in rows[:500]:
        counts = json.loads(r.complaint_categories)
        listed = sorted(((k, v) for k, v in counts.items() if v > 0), key=lambda kv: (-kv[1], kv[0]))
        rating = "sem avaliação" if r.avg_rating is None else f"Nota média {r.avg_rating}"
        tail = ("sem reclamações" if not listed
                else "reclamações: " + ", ".join(f"{k} {v}" for k, v in listed))
        assert r.summary_ai == f"{rating}; {tail}"


def test_monthly_cycle_runs_every_step(spark, root):
    out = tempfile.mkdtemp(prefix="rc-cycle-")
    steps = [tuple(r) for r in cycle.monthly_cycle(spark, root, output=out).collect()]
    snapshot = close.monthly_close_rows(spark, root)
    n = snapshot.count()
    # Feedback of a property outside the master rejects the whole feedback batch.
    inputs = Inputs(spark, root)
    unknown = close.export_feedbacks(spark, root).join(inputs.rental_properties, "property_id", "left_anti")
    feedback = close.export_feedbacks(spark, root).count()
    rejected = unknown.count() > 0
    losses = view.negative_margin_last_month(spark, root).count()
    new_financials = snapshot.join(
        inputs.financial_feed.where("month = date'2025-11-01'"), "property_id", "left_anti").count()
    assert steps == [
        ("close", n, None, "done"), ("properties", n, 0, "done"), ("bookings", n, 0, "done"),
        ("financials", n, new_financials, "done"),
        ("feedbacks", 0, 0, "rejected") if rejected else ("feedbacks", feedback, 0, "done"),
        ("question", losses, None, "done")]
    with open(os.path.join(out, "notice.txt"), encoding="utf-8") as notice:
        assert f"2025-11 concluído. {n} imóveis" in notice.read()


def test_top_questions_keep_the_first_rows_up_to_the_cap(spark):
    # Made-up view rows and questions for the test: 25 properties in one month,
    # two sharing a net revenue so the id breaks the tie.
    rows = [_row(f"P{i:02d}", "Ana", "Recife", "Nordeste", NOV, D(i), D("100.00"), D(i), None)
            for i in range(25)]
    rows.append(_row("P99", "Ana", "Recife", "Nordeste", NOV, D(24), D("100.00"), D(24), None))
    asked = dt.datetime(2025, 11, 20, 9, 0)
    questions = spark.createDataFrame([
        (1, asked, "u", "top 3 imóveis por receita líquida em 2025-11"),
        (2, asked, "u", "top 50 imóveis por receita líquida em 2025-11"),
    ], CHAT_QUESTIONS)
    answers = chat.answer_questions_of(questions, spark.createDataFrame(rows, VIEW_SCHEMA))
    plan = answers._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    got = {}
    for r in answers.collect():
        got.setdefault(r.question_id, []).append((r.row_no, r.text.split(";")[0]))
    by_net = sorted(rows, key=lambda r: (-r[11], r[0]))
    expected = [(i + 1, f"property_id: {r[0]}") for i, r in enumerate(by_net)]
    assert sorted(got[1]) == expected[:3]
    assert sorted(got[2]) == [*expected[:chat.CAP], (chat.CAP + 1, chat.MORE_ROWS.split(";")[0])]


def test_figures_cover_all_matching_rows(spark):
    # Made-up view rows and questions for the test: more rows than a list may show.
    rows = [_row(f"P{i:02d}", "Ana", "Recife", "Nordeste", month, D(i), D("100.10"), D(i), None)
            for i in range(45) for month in (OCT, NOV)]
    asked = dt.datetime(2025, 11, 20, 9, 0)
    questions = spark.createDataFrame([
        *[(i, asked, "u", "qual foi o faturamento bruto de Recife em 2025-11") for i in range(30)],
        (30, asked, "u", "receita líquida total do Nordeste entre 2025-10 e 2025-11"),
        (31, asked, "u", "ocupação média do portfólio no mês 2025-11?"),
    ], CHAT_QUESTIONS)
    view_rows = spark.createDataFrame(rows, VIEW_SCHEMA)
    got = {r.question_id: r.text for r in chat.answer_questions_of(questions, view_rows).collect()}
    days = [r.occupied_days for r in view_rows.where(F.col("month") == NOV).collect()]
    assert {got[i] for i in range(30)} == {"gross_revenue: 4504.50, rows: 45"}
    assert got[30] == f"net_revenue: {2 * sum(range(45))}.00, rows: 90"
    assert got[31] == f"occupancy_pct: {D(sum(days)) * 100 / 30 / 45:.2f}, rows: 45"
