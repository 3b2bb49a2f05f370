"""Export line parsing checked against Python's csv module, line by line."""

import csv
import json
import os
import re
from decimal import Decimal

import duckdb
import pytest
from export_expected import parse_complaints

from rental_close.plans.exports import read_consolidated_csv, read_feedbacks_csv
from rental_close.sources.export_csv import (NUMERIC_FIELDS, bad_export_lines_of,
                                             consolidated_lines_of, feedback_lines_of,
                                             split_csv_line)
from rental_close.sources.tables import read_input
from rental_close.schemas import SNAPSHOT_COLUMNS

NUM = re.compile(r"-?[0-9]+(\.[0-9]+)?")
MONTH = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


def brute_force(root):
    rows = duckdb.connect().execute(
        f"select line_id, file_path, line_no, line from "
        f"read_parquet('{os.path.join(root, 'export_lines.parquet')}')").fetchall()
    bad, good = {}, {}
    for line_id, path, no, line in rows:
        if path.startswith("exports/consolidated/"):
            cols = SNAPSHOT_COLUMNS
            nums = NUMERIC_FIELDS["consolidated"]
        elif path.startswith("exports/feedbacks/"):
            cols = ("property_id", "month", "avg_rating", "complaint_categories")
            nums = NUMERIC_FIELDS["feedbacks"]
        else:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if no == 1 or text.strip() == "":
            continue
        fields = next(csv.reader([text]))
        if len(fields) != len(cols):
            bad[line_id] = "field_count"
            continue
        rec = dict(zip(cols, fields))
        if rec["property_id"] == "":
            bad[line_id] = "missing_key"
        elif not MONTH.fullmatch(rec["month"]):
            bad[line_id] = "bad_month"
        elif any(rec[c] != "" and not NUM.fullmatch(rec[c]) for c in nums):
            bad[line_id] = "bad_number"
        else:
            good[(path, no)] = rec
    return bad, good


@pytest.mark.parametrize("which", ["odd", "sf0.1"])
def test_quarantine_and_typed_rows_match_csv_module(spark, tmp_path, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    bad, good = brute_force(root)
    lines = read_input(spark, root, "export_lines")
    got_bad = {r.line_id: r.reason for r in bad_export_lines_of(lines).collect()}
    assert got_bad == bad
    got = {}
    for job in (read_consolidated_csv, read_feedbacks_csv):
        output = str(tmp_path / job.__name__)
        got.update({(r.file_path, r.line_no): r for r in job(spark, root, output).collect()})
        aside = spark.read.parquet(f"{output}/bad_lines").collect()
        assert {r.line_id: r.reason for r in aside} == bad
    assert set(got) == set(good)
    for key, rec in good.items():
        row = got[key]
        assert row.property_id == rec["property_id"]
        if "owner_name" in rec:
            assert row.owner_name == (rec["owner_name"] or None)
            assert row.month.strftime("%Y-%m") == rec["month"]
            want = rec["gross_revenue"]
            assert row.gross_revenue == (Decimal(want).quantize(Decimal("0.01")) if want else None)
            n = rec["num_reservations"]
            assert row.num_reservations == (int(Decimal(n)) if n else None)
        else:
            rating = rec["avg_rating"]
            assert row.avg_rating == (Decimal(rating).quantize(Decimal("0.01")) if rating else None)
            assert json.loads(row.complaint_categories) == json.loads(
                parse_complaints(rec["complaint_categories"] or None))


def test_split_handles_quotes_commas_and_empty_fields(spark):
    # Made-up lines for the test: quoted commas, doubled quotes, empty first and last fields.
    df = spark.createDataFrame([(",a,",), ('"x, y","say ""hi""",3',), ("",), ('"",z',)], "line string")
    got = [r.f for r in df.select(split_csv_line(df.line).alias("f")).collect()]
    assert got == [[None, "a", None], ["x, y", 'say "hi"', "3"], [None], [None, "z"]]


def times_split(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(")


def test_each_line_is_split_once(spark, odd_root, tmp_path):
    lines = read_input(spark, odd_root, "export_lines")
    for rows in (consolidated_lines_of(lines), feedback_lines_of(lines), bad_export_lines_of(lines)):
        assert times_split(rows) == 1
    for job in (read_consolidated_csv, read_feedbacks_csv):
        assert times_split(job(spark, odd_root, str(tmp_path / job.__name__))) == 0
