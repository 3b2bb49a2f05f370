"""Where the sample tables lie, and comparisons of a job's rows with those of reference SQL."""

import json
import os
from decimal import Decimal

import duckdb
import pandas as pd

from rental_close.schemas import INPUTS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def duck_answer(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in INPUTS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(value, json_col=False):
    if value is None or value is pd.NaT or (isinstance(value, float) and pd.isna(value)):
        return None
    if json_col:
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, Decimal):
        return format(value.normalize(), "f")
    if hasattr(value, "isoformat"):
        text = value.isoformat()
        return text[:-9] if text.endswith("T00:00:00") else text
    if isinstance(value, float):
        return repr(round(value, 6))
    if hasattr(value, "item"):
        return _norm(value.item(), json_col)
    return value


def rows_of(pdf: pd.DataFrame, json_cols=()) -> list:
    out = []
    for rec in pdf.to_dict("records"):
        out.append(tuple(_norm(rec[c], c in json_cols) for c in pdf.columns))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame, json_cols=()):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, json_cols), rows_of(expected, json_cols)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in result: {sorted(sa - sb, key=repr)[:5]}; "
            f"only expected: {sorted(sb - sa, key=repr)[:5]}")
