"""Business rules on small hand-made rows, including the awkward ones."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

from rental_close import schemas
from rental_close.functions.complaints import (complaints_json, complaints_or_empty, pack_complaints,
                                               parse_complaints)
from rental_close.functions.money import exact_mean, margin_pct, net_revenue, occupancy_pct
from rental_close.functions.months import month_from_label, previous_month
from rental_close.functions.regions import derived_region, platform_fee
from rental_close.operators.current import current_bookings
from rental_close.operators.upsert import upsert
from rental_close.plans.view import query_view_of
from rental_close.sources.export_csv import (read_feedbacks_export, read_snapshot_export,
                                             write_feedbacks_export, write_snapshot_export)

MONEY = "decimal(18,2)"


def _money_row(spark, rows):
    schema = "city string, gross decimal(18,2), fee decimal(5,2), extra decimal(18,2), days int"
    df = spark.createDataFrame(rows, schema)
    net = net_revenue("gross", "fee", "extra")
    return df.select(net.alias("net"), occupancy_pct("days").alias("occ"),
                     margin_pct(net, "gross").alias("margin")).collect()


def test_close_arithmetic_examples(spark):
    got = _money_row(spark, [
        ("Rio de Janeiro", D("11435.50"), D("12"), D("1200"), 24),
        ("Salvador", D("0"), D("18"), D("0"), 25),
        ("Recife", D("1000"), D("18"), D("1200"), 0),
        ("Recife", D("0"), D("18"), D("150"), 0),
        ("São Paulo", D("1000.10"), D("15"), D("0"), 31),
        ("São Paulo", None, D("15"), D("0"), None),
    ])
    assert [(r.net, r.occ, r.margin) for r in got] == [
        (D("8863.24"), D("80.00"), D("77.51")),
        (D("0.00"), D("83.33"), None),
        (D("-380.00"), D("0.00"), D("-38.00")),
        (D("-150.00"), D("0.00"), None),
        (D("850.09"), D("103.33"), D("85.00")),
        (None, None, None),
    ]


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", D("0.01")), ("a", D("0.02")), ("b", D("-0.01")),
                                ("b", D("-0.02")), ("c", None)], "g string, x decimal(18,2)")
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_mean("x").alias("m")).collect()}
    assert got == {"a": D("0.02"), "b": D("-0.02"), "c": None}


def test_city_tables_match_exact_code_points(spark):
    cities = ["São Paulo", "Rio de Janeiro", "Recife", "Curitiba", "sao paulo", " Recife",
              "São Paulo", None]
    df = spark.createDataFrame([(c,) for c in cities], "city string")
    got = [(r.region, r.fee) for r in df.select(derived_region("city").alias("region"),
                                                 platform_fee("city").alias("fee")).collect()]
    assert got == [("Sudeste", D("15.00")), ("Sudeste", D("12.00")), ("Nordeste", D("18.00")),
                   (None, D("18.00")), (None, D("18.00")), (None, D("18.00")),
                   (None, D("18.00")), (None, D("18.00"))]


@pytest.mark.parametrize("text, expected", [
    ('{"limpeza": 1, "manutencao": 0, "checkin": 2}', {"limpeza": 1, "manutencao": 0, "checkin": 2}),
    ("{'limpeza': 3, 'checkin': 0}", {"limpeza": 3, "checkin": 0}),
    ('{\n  "limpeza": 2,\n  "wifi": 1\n}', {"limpeza": 2, "wifi": 1}),
    ("{}", {}),
    ("", None), (None, None), ("N/A", None), ("[1, 0, 2]", None),
    ("limpeza=2;checkin=0", None), ("{'limpeza': 0, 'manutencao'", None),
    ("{'limpeza': None, 'checkin': 1}", None), ('{"limpeza": "muitas"}', None),
    ('{"limpeza": 1.5}', None), ('{"limpeza": null}', None), ('{"a": 1} trailing', None),
])
def test_complaint_text_forms(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_complaints("t").alias("m"),
                    complaints_json(complaints_or_empty("t")).alias("j")).first()
    assert row.m == expected
    assert (row.j == "{}") == (expected is None or expected == {})


def test_month_labels_and_previous_month(spark):
    df = spark.createDataFrame([("2025-11",), ("2025/11",), ("2025-13",), (None,)], "m string")
    assert [r.d for r in df.select(month_from_label("m").alias("d")).collect()] == [
        dt.date(2025, 11, 1), None, None, None]
    assert previous_month("2025-01-31") == dt.date(2024, 12, 1)
    assert previous_month("2025-12-10") == dt.date(2025, 11, 1)


def test_current_record_rules(spark):
    # Made-up feed rows: a correction stamped with the same instant as the version it
    # replaces, a re-delivered copy, a NULL measure in the winner and a NULL key.
    t0, t1 = dt.datetime(2025, 12, 3), dt.datetime(2025, 12, 5)
    rows = [
        (1, "P1", dt.date(2025, 11, 1), 3, 10, D("100.00"), t0),
        (2, "P1", dt.date(2025, 11, 1), 4, 11, D("120.00"), t1),
        (3, "P1", dt.date(2025, 11, 1), 5, None, D("130.00"), t1),
        (3, "P1", dt.date(2025, 11, 1), 5, None, D("130.00"), t1),
        (4, "p1 ", dt.date(2025, 11, 1), 9, 9, D("9.00"), t1),
        (5, None, dt.date(2025, 11, 1), 1, 1, D("1.00"), t1),
    ]
    feed = spark.createDataFrame(rows, schemas.BOOKING_FEED)
    got = {r.property_id: r for r in current_bookings(feed, versions=True).collect()}
    assert set(got) == {"P1", "p1 "}
    p1 = got["P1"]
    assert (p1.num_reservations, p1.occupied_days, p1.gross_revenue) == (5, None, D("130.00"))
    assert (p1.created_at, p1.updated_at, p1.versions) == (t0, t1, 3)


def test_upsert_overwrites_with_null_and_keeps_created_at(spark):
    schema = "property_id string, rating decimal(3,2), created_at timestamp_ntz"
    t0 = dt.datetime(2025, 1, 1)
    target = spark.createDataFrame([("A", D("4.00"), t0), ("B", D("3.00"), t0)], schema)
    batch = spark.createDataFrame([("A", None), ("C", D("5.00"))], "property_id string, rating decimal(3,2)")
    loaded = dt.datetime(2026, 1, 6)
    once = upsert(target, batch, ["property_id"], ["rating"], loaded)
    assert sorted(map(tuple, once.collect())) == [("A", None, t0), ("B", D("3.00"), t0),
                                                   ("C", D("5.00"), loaded)]
    twice = upsert(once, batch, ["property_id"], ["rating"], dt.datetime(2027, 1, 1))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    empty = upsert(target, batch.limit(0), ["property_id"], ["rating"], loaded)
    assert sorted(map(tuple, empty.collect())) == sorted(map(tuple, target.collect()))


def test_query_view_rejects_unlisted_columns(spark):
    view = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType())
                                                   for c in schemas.VIEW_COLUMNS]))
    with pytest.raises(ValueError):
        query_view_of(view, ["property_id", "status"])


def test_snapshot_csv_round_trip_is_exact(spark):
    # Made-up owner names with commas, quotes, line breaks, trailing spaces and accents.
    rows = [("P1", 'Pousada "Mar", Ltda', "São Paulo", "BR", "Sudeste", "active", "2025-11", 3,
             D("10.50"), 31, D("15.00"), D("0.00"), None, D("-1.25"), D("10.50"), D("103.33"), None),
            ("P2", "Dono\r\n de \n\"casa\"  ", None, "", "Sul", None, "2025-11", None, None, None, None, None,
             D("1.00"), None, D("1.00"), None, D("-12.00"))]
    df = spark.createDataFrame(rows, schemas.SNAPSHOT)
    path = os.path.join(tempfile.mkdtemp(prefix="rc-csv-"), "consolidated")
    write_snapshot_export(df, path)
    back = read_snapshot_export(spark, path, ["2025-11"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_a_month_that_lost_its_rows_is_emptied_and_others_stay(spark, tmp_path):
    path = str(tmp_path / "feedbacks")
    rows = spark.createDataFrame([("P1", "2025-10", D("4.00"), "{}"), ("P1", "2025-11", D("5.00"), "{}")],
                                 schemas.FEEDBACK_EXPORT)
    write_feedbacks_export(rows, path)
    write_feedbacks_export(rows.limit(0), path, ["2025-11", "2025-12"])
    assert [r.month for r in read_feedbacks_export(spark, path).collect()] == ["2025-10"]
    assert not os.path.exists(os.path.join(path, "period=2025-12"))
    write_feedbacks_export(rows.limit(0), path)
    assert read_feedbacks_export(spark, path).count() == 0


def test_conform_and_split(spark):
    from rental_close.plans.load import fill_load_defaults, split_consolidated
    from rental_close.sources.tables import conform_table

    raw = spark.createDataFrame([("P1", "2025-11-01", "3")], "property_id string, month string, num_reservations string")
    conformed = conform_table(raw, "bookings")
    assert conformed.schema == schemas.BOOKINGS
    assert conformed.first().asDict() == {"property_id": "P1", "month": dt.date(2025, 11, 1),
                                          "num_reservations": 3, "occupied_days": None,
                                          "gross_revenue": None, "created_at": None}
    assert fill_load_defaults(conformed, "bookings").first().occupied_days == 0
    snap = spark.createDataFrame([("P1", "Ana", None, None, None, None, dt.date(2025, 11, 1), None,
                                   None, None, None, None, None, None, D("5.00"), None, None)],
                                 T.StructType([T.StructField("month", T.DateType())
                                               if f.name == "month" else f
                                               for f in schemas.SNAPSHOT.fields]))
    parts = split_consolidated(snap)
    assert parts["bookings"].first().gross_revenue == D("5.00")
    assert parts["financials"].first().net_revenue == D("0.00")


def test_packed_complaints_keep_zero_and_drop_null(spark):
    rows = [(1, 0, None), (None, None, None), (2, 3, 4)]
    df = spark.createDataFrame(rows, "limpeza int, manutencao int, checkin int")
    assert [r.m for r in df.select(pack_complaints().alias("m")).collect()] == [
        {"limpeza": 1, "manutencao": 0}, {}, {"limpeza": 2, "manutencao": 3, "checkin": 4}]
