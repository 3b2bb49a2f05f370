"""The operators applied to the stored corpus tables, each a function of ``(spark, root)``.

``root`` is the folder with one Parquet dataset per table: ``documents`` (doc_id, text),
``labels`` (doc_id, toxic), ``pages`` (page_id, url), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_close.llm import (byte_bpe, decontamination, license_scan, line_dedup, minhash_dedup,
                              packing, quality, toxicity, url_filter, vector_dedup)

#: Which parts of the web the corpus takes: verdict, host and path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def rank_file() -> str:
    """The vocabulary that the corpus is encoded with, from the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document mentions."""
    return license_scan.scan_licenses(table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language per document."""
    return toxicity.score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score per document, and whether it is kept."""
    return quality.score_quality(table(spark, root, "documents").select("doc_id", "text")).drop("text")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vector_dedup.near_duplicate_vectors(table(spark, root, "embeddings"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of each document."""
    return minhash_dedup.near_duplicates(table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return url_filter.filter_urls(table(spark, root, "pages"), URL_RULES)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return byte_bpe.encode_documents(table(spark, root, "documents"), rank_file(), keep_ids=False)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Digest of each document's text without the lines that ten or more documents share."""
    kept = line_dedup.drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of a document lies in the training sequences, and a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, root, "documents"),
                                    os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.benchmark_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
