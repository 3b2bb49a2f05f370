import hashlib
import random
import struct

import tiktoken
from pyspark.sql import functions as F

from rental_close.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def other_encoder(rank_file):
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(rank_file))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_another_library(rank_file):
    other = other_encoder(rank_file)
    coder = byte_bpe.Codec(byte_bpe.read_ranks(rank_file))
    chance = random.Random(4)
    signs = "abcXYZ  \n\n\t\r'stredlvm0129½²٣éß.,!-\u3000\x85\x1c\u0301<|endoftext|>\U0001F600\0"
    texts = ["".join(chance.choice(signs) for _ in range(chance.randrange(60))) for _ in range(3000)]
    for text, ids in zip(texts, map(b"".join, coder.encode(texts)), strict=True):
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == other.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_whole_documents_come_back(spark, odd_documents, rank_file):
    other = other_encoder(rank_file)
    out = byte_bpe.encode_documents(odd_documents, rank_file).orderBy("doc_id").collect()
    texts = [row["text"] or "" for row in odd_documents.orderBy("doc_id").collect()]
    assert len(out) == len(texts)
    for row, text in zip(out, texts, strict=True):
        ids = other.encode_ordinary(text)
        assert (row["token_ids"], row["n_tokens"]) == (ids, len(ids))
        assert row["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_no_documents(no_documents, rank_file):
    out = byte_bpe.encode_documents(no_documents, rank_file, keep_ids=False)
    assert out.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] and out.count() == 0


def test_text_column_of_only_nulls(spark, rank_file):
    rows = spark.range(2).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    assert [r["n_tokens"] for r in byte_bpe.encode_documents(rows, rank_file).collect()] == [0, 0]
