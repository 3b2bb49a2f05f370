import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rental_close.functions.complaints import parse_complaints
from rental_close.plans.view import query_view_of, view_from_inputs
from rental_close.sources.export_csv import FIELD_PATTERN
from rental_close.sources.tables import Inputs


def test_complaint_text_is_one_object(spark):
    texts = {'\n\t{"limpeza": 1,\n "x y": 2}\r\n': {"limpeza": 1, "x y": 2}, "{'a': 3}": {"a": 3}, "{}": {},
             '{"a": 1}}': None, '{"a": 1} {"b": 2}': None, '{"a": 1} b}': None, '{"a": "1"}': None,
             '{"a}b": 1}': {"a}b": 1}, '{"a": 1,}': None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_complaints("t").alias("m"))
    assert {r["t"]: r["m"] for r in rows.collect()} == texts


def test_fields_of_any_length_are_read(spark):
    # A made-up line: one very long quoted field, and one with many doubled quotes.
    line = ',"' + "a," * 60_000 + '",b,"' + '""' * 60_000 + '"'
    found = spark.createDataFrame([(line,)], "l string").select(
        F.regexp_extract_all("l", F.lit(FIELD_PATTERN), F.lit(1)).alias("f")).first()["f"]
    assert list(map(len, found)) == [120_002, 1, 120_002]


def test_a_question_reaches_only_the_views_columns(spark, root):
    view = view_from_inputs(Inputs(spark, root), feedback_columns=())
    rows = query_view_of(view, ["property_id"], where=F.col("net_revenue") > 0, order_by=["property_id"], limit=3)
    assert rows.count() == 3
    hidden = view.withColumn("hidden", F.lit(1))
    for question in ({"where": F.col("hidden") == 1}, {"order_by": ["hidden"]}):
        with pytest.raises(AnalysisException):
            query_view_of(hidden, ["property_id"], **question).count()
