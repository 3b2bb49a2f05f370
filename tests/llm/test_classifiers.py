import os
import random

import pytest
from pyspark.sql import functions as F

from rental_close.llm import quality, toxicity
from rental_close.llm.storage import chosen_by_hash
from tests_llm_data import invented_words


@pytest.fixture(scope="module")
def corpus(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return (spark.read.parquet(os.path.join(root, "documents.parquet")),
            spark.read.parquet(os.path.join(root, "labels.parquet")))


def test_quality_agrees_with_labels_it_has_not_seen(corpus):
    documents, labels = corpus
    out = quality.score_quality(documents).join(labels.withColumnRenamed("quality", "good"), "doc_id").where("n_chars > 0")
    rate = {r["good"]: r["rate"] for r in out.groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("rate")).collect()}
    assert rate[1] >= 0.99 and rate[0] <= 0.05


def test_samples_neither_vanish_nor_fill_with_copies(spark):
    """A count of 10 billion rows still leaves the wanted share; one copied text enters once."""
    keys = spark.range(1_000_000).select(F.xxhash64("id").alias("key"))
    for count, expected in ((10**6 // 2, 16_000), (10**10, 1)):
        got = keys.where(chosen_by_hash(F.col("key"), 8_000, count)).count()
        assert abs(got - expected) <= 5 * expected**0.5
    copied = spark.createDataFrame([(k, "one text that every row has, word for word") for k in range(3000)], "doc_id long, text string")
    assert quality.score_quality(copied).select("quality").distinct().count() == 1


def test_toxic_documents_are_found_with_half_of_the_labels(corpus):
    documents, labels = corpus
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    out = toxicity.score_toxicity(documents, labels.where(~held_out)).withColumnRenamed("toxic", "found")
    out = out.join(labels.where(held_out), "doc_id")
    rate = {r["toxic"]: r["rate"] for r in out.groupBy("toxic").agg(F.avg(F.col("found").cast("int")).alias("rate")).collect()}
    assert rate[1] >= 0.9 and rate[0] <= 0.02


def test_severity_rises_with_the_grades(spark):
    """Invented texts: marked words stand for toxic ones, more of them for a worse grade."""
    chance, words = random.Random(8), invented_words(400)
    marks = [f"zz{k}mark" for k in range(6)]
    rows = []
    for k in range(900):
        grade = k % 3
        rows.append((k, " ".join(chance.sample(words, 40) + chance.sample(marks, 2 * grade)), grade))
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    out = toxicity.score_toxicity(table, table.where("doc_id < 600"), label_col="grade").join(
        table.withColumnRenamed("grade", "true"), "doc_id").where("doc_id >= 600")
    mean = {r["true"]: (r["severity"], r["right"]) for r in out.groupBy("true").agg(
        F.avg("severity").alias("severity"), F.avg((F.col("grade") == F.col("true")).cast("int")).alias("right")).collect()}
    assert mean[0][0] < 0.2 < 0.8 < mean[1][0] < 1.3 < 1.7 < mean[2][0]
    assert all(right > 0.9 for _, right in mean.values())


def test_odd_and_no_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 0), (5, 1), (None, 1), (6, None)], "doc_id long, toxic int")
    scored = quality.score_quality(odd_documents)
    assert scored.count() == odd_documents.count() and set(scored.columns) == set(odd_documents.columns)
    assert {r["kept"] for r in scored.where("doc_id < 5").collect()} == {False}
    assert quality.score_quality(no_documents).count() == 0
    graded = toxicity.score_toxicity(odd_documents, labels).collect()
    assert len(graded) == odd_documents.count() and not any(r["toxic"] for r in graded)
    assert toxicity.score_toxicity(no_documents, labels.where("false")).count() == 0
