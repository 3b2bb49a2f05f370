"""Every stage of the corpus pipeline on invented rows: missing and repeated ids, odd texts, clashing names."""

import os
import random

import pytest

import corpus_pipeline
from tests_llm_data import invented_words

SHARED = "a line that every one of these has"
COLUMNS = "doc_id long, text string, n_chars int, kept string, quality int, id long, task string"


def prose(chance, words, count):
    return " ".join(chance.choices(words, k=count)).capitalize() + "."


@pytest.fixture(scope="module")
def documents(spark):
    chance, words = random.Random(12), invented_words(900)
    texts = [prose(chance, words, 120) for _ in range(30)]
    rows = [(k, f"{text}\n{SHARED}") for k, text in enumerate(texts)]
    rows += [(3, rows[3][1]), (None, rows[4][1]), (None, rows[5][1] + " End"), (None, None), (50, ""), (50, " \n"),
             (51, "#$%& " * 40), (52, prose(chance, words, 400_000))]
    return spark.createDataFrame([(doc_id, text, len(text or ""), "x", 7, 1, "y") for doc_id, text in rows], COLUMNS)


@pytest.fixture
def benchmark_root(spark, documents, tmp_path):
    words = documents.where("doc_id = 8").first()["text"].split()
    items = [(1, " ".join(words[20:60])), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    return str(tmp_path)


def ids_after(stage, spark, documents, root=""):
    out = stage(spark, documents, root)
    assert out.columns == documents.columns
    assert stage(spark, documents.where("false"), root).count() == 0
    return sorted((row["doc_id"] if row["doc_id"] is not None else -1) for row in out.collect())


def test_quality_drops_junk_and_blank_texts(spark, documents):
    assert ids_after(corpus_pipeline.keep_good_texts, spark, documents) == sorted([*range(30), 3, -1, -1, 52])


def test_one_document_keeps_a_shared_line(spark, documents):
    out = corpus_pipeline.drop_shared_lines(spark, documents, "")
    rows = out.collect()
    assert out.columns == documents.columns and len(rows) == documents.count()
    assert sum(SHARED in row["text"].split("\n") for row in rows) == 1
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    without_ids = documents.withColumn("doc_id", documents["doc_id"] * None)
    assert sum(SHARED in row["text"].split("\n") for row in corpus_pipeline.drop_shared_lines(
        spark, without_ids, "").collect()) == 1


def test_one_of_each_group_of_near_copies_stays(spark, documents):
    # The blank text and the empty one differ; they share an id.
    assert ids_after(corpus_pipeline.drop_near_duplicates, spark, documents) == [*range(30), 50, 50, 51, 52]


def test_leaks_go_whatever_their_ids(spark, documents, benchmark_root):
    nameless = documents.union(documents.where("doc_id = 8").selectExpr("null", *documents.columns[1:]))
    found = ids_after(corpus_pipeline.drop_benchmark_leaks, spark, nameless, benchmark_root)
    everything = sorted((row["doc_id"] if row["doc_id"] is not None else -1) for row in documents.collect())
    everything.remove(8)
    assert found == everything


def test_every_text_is_encoded(spark, documents):
    out = corpus_pipeline.encode_texts(spark, documents, "")
    assert out.count() == documents.count() and out.where("token_ids is null").isEmpty()
