"""From raw documents to training tokens, stage by stage.

Every stage works on all that the one before kept. ``run`` writes each stage's rows to the
shared folder before the next one reads them, so a lost executor costs no finished stage.
Where a stage has to tell rows apart it numbers them itself: ids may be missing or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_close.llm import byte_bpe, decontamination, jobs, line_dedup, minhash_dedup, quality
from rental_close.llm.storage import stored, with_row_key

#: The column that numbers a stage's rows; no table of documents has it.
ROW = "row of the stage"


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.score_quality(docs).where("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more share; the first one keeps them.

    So of a text with ten copies one stays whole. ``n_chars`` follows the new text.
    """
    kept = line_dedup.drop_repeated_lines(with_row_key(docs, ROW), ROW, keep_first=True).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near-duplicates."""
    rows = with_row_key(docs, ROW)
    classes = minhash_dedup.near_duplicates(rows, row_col=ROW)
    return rows.join(classes.where("not kept").select(ROW), ROW, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = with_row_key(docs, ROW)
    leaks = decontamination.benchmark_leaks(rows, jobs.table(spark, sf_dir, "benchmark"), ROW)
    return rows.join(leaks.select(ROW).distinct(), ROW, "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    # The workers that run the other stages as well have less memory to spare for known words.
    return byte_bpe.encode_documents(docs, jobs.rank_file(), cache_entries=150_000)


STAGES = [
    ("quality", keep_good_texts),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents at ``sf_dir``; returns the encoded documents."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
