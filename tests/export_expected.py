"""Plain-Python reading of the archived export lines, used as the expected answer."""

import csv
import json
import os
import re
from decimal import Decimal

import duckdb

from rental_close.schemas import FEEDBACK_EXPORT_COLUMNS, SNAPSHOT_COLUMNS
from rental_close.sources.export_csv import NUMERIC_FIELDS

NUM = re.compile(r"-?[0-9]+(\.[0-9]+)?")
MONTH = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")
INTS = ("num_reservations", "occupied_days")


def parse_complaints(text):
    """JSON text of a readable complaint object (JSON or single-quoted), else '{}'."""
    if text is None:
        return "{}"
    for candidate in (text, text.replace("'", '"')):
        try:
            value = json.loads(candidate)
        except ValueError:
            continue
        if isinstance(value, dict) and all(type(v) is int for v in value.values()):
            return json.dumps(value)
        return "{}"
    return "{}"


def export_rows(root):
    """(bad, good) where bad maps line_id to reason and good is a list of typed dicts."""
    rows = duckdb.connect().execute(
        "select line_id, file_path, line_no, line from read_parquet(?) order by line_id",
        [os.path.join(root, "export_lines.parquet")]).fetchall()
    bad, good = {}, []
    for line_id, path, no, line in rows:
        if path.startswith("exports/consolidated/"):
            dataset, cols = "consolidated", SNAPSHOT_COLUMNS
        elif path.startswith("exports/feedbacks/"):
            dataset, cols = "feedbacks", FEEDBACK_EXPORT_COLUMNS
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
        elif any(rec[c] != "" and not NUM.fullmatch(rec[c]) for c in NUMERIC_FIELDS[dataset]):
            bad[line_id] = "bad_number"
        else:
            typed = {"dataset": dataset, "period": re.search(r"period=([0-9]{4}-[0-9]{2})", path).group(1),
                     "file_path": path, "line_no": no}
            for c, v in rec.items():
                if v == "" and c == "complaint_categories":
                    typed[c] = "{}"
                elif v == "":
                    typed[c] = None
                elif c == "month":
                    typed[c] = v + "-01"
                elif c in INTS:
                    typed[c] = int(Decimal(v))
                elif c == "complaint_categories":
                    typed[c] = parse_complaints(v)
                elif c in NUMERIC_FIELDS[dataset]:
                    typed[c] = Decimal(v).quantize(Decimal("0.01"))
                else:
                    typed[c] = v
            good.append(typed)
    return bad, good
