"""Removal of lines that many documents share, by a perfect hash index of those lines.

One pass counts in how many documents each line occurs. The lines that reach the limit are
indexed: a minimal perfect hash, built shard by shard on the executors, gives every such
line its own slot in compact arrays of fingerprints and counts. In a second pass each
document probes the arrays, so no table of lines is ever joined with the documents and no
text is shuffled.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rental_close.llm.storage import stored
from rental_close.llm.text import mix

#: Lines per shard of the index.
SHARD_LINES = 250_000
#: Shards that one pass over the documents carries: at most about 30 MB each million lines.
PASS_SHARDS = 16
#: Texts that are split into lines at once.
GROUP_TEXTS = 512

_U = np.uint64
_WHITE = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None) -> list[bytes]:
    """The keys of a text's lines: stripped of ASCII white space, A-Z lower-cased."""
    return [line.strip(_WHITE).lower() for line in (text or "").encode("utf-8", "replace").split(b"\n")]


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of ``GROUP_TEXTS`` rows, whose lines fit in memory as objects."""
    for batch in batches:
        for start in range(0, len(batch), GROUP_TEXTS):
            yield batch.slice(start, GROUP_TEXTS)


def _hashes(keys: list[bytes]) -> np.ndarray:
    """Two independent 64-bit hashes per key, as an array of two columns."""
    digests = b"".join(map(xxhash.xxh3_128_digest, keys))
    return np.frombuffer(digests, _U).reshape(-1, 2)


class PerfectHash:
    """A minimal perfect hash of distinct 128-bit keys with a fingerprint per slot.

    Level by level, every key falls on a random bit; keys alone on their bit stay there,
    the others go on to the next level. A key's slot is the rank of its bit.
    """

    def __init__(self, keys: np.ndarray):
        left, self.sizes, parts = np.arange(len(keys)), [], []
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            bit = self._bits(keys[left], len(self.sizes), size)
            alone = np.bincount(bit, minlength=size)[bit] == 1
            level = np.zeros(size, np.uint8)
            level[bit[alone]] = 1
            parts.append(np.packbits(level, bitorder="little").view(_U))
            self.sizes.append(size)
            left = left[~alone]
        self.words = np.concatenate([*parts, np.zeros(0, _U)])
        self.ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))
        self.fingerprints = np.zeros(len(keys), _U)
        self.fingerprints[self._slots(keys)] = keys[:, 1]

    @staticmethod
    def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] ^ mix(keys[:, 1], level), level) % _U(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            bit = self._bits(keys[left], level, size) + base
            word, at = self.words[bit >> 6], (bit & 63).astype(_U)
            found = (word >> at) & _U(1) == 1
            below = np.bitwise_count(word & ((_U(1) << at) - _U(1)))
            slots[left[found]] = (self.ranks[bit >> 6] + below)[found]
            left, base = left[~found], base + size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that are not indexed."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == keys[known, 1]
        return np.where(known, slots, -1)


def count_lines(documents: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """Lines found in at least ``min_docs`` rows: ``h1``, ``h2``, ``n`` and ``first`` id.

    ``documents`` has the columns ``doc_id`` (NULL allowed) and ``text``. Each task counts
    its own lines first, so a line that every document has costs a row per batch.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keys, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = {k for k in line_keys(text.as_py()) if _long_enough(k, min_chars)}
                keys.extend(own)
                ids.extend([np.iinfo(np.int64).max if doc_id is None else doc_id] * len(own))
            found = pd.DataFrame(_hashes(keys).view(np.int64), columns=["h1", "h2"])
            found["first"] = np.array(ids, np.int64)
            rows = found.groupby(["h1", "h2"], sort=False)["first"].agg(["size", "min"]).reset_index()
            rows.columns = ["h1", "h2", "n", "first"]
            yield pa.RecordBatch.from_pandas(rows.astype("int64"), preserve_index=False)

    lines = documents.mapInArrow(count, "h1 bigint, h2 bigint, n bigint, first bigint")
    return (lines.groupBy("h1", "h2").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
            .where(F.col("n") >= min_docs))


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (min_chars <= 1 or len(key.decode()) >= min_chars)


def index_shards(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard of ``lines``: ``shard`` and the pickled hash with its arrays."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.stack((rows["h1"], rows["h2"]), 1).view(_U)
        table = PerfectHash(keys)
        slots = table.find(keys)
        counts, first = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        counts[slots], first[slots] = rows["n"], rows["first"]
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]],
                             "arrays": [pickle.dumps((table, counts, first))]})

    return (lines.withColumn("shard", F.pmod("h1", F.lit(shards)).cast("int"))
            .groupBy("shard").applyInPandas(build, "shard int, arrays binary"))


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_docs: int = 10, min_chars: int = 1,
                        keep_first: bool = False) -> DataFrame:
    """Drop every line that at least ``min_docs`` rows of ``documents`` have.

    Lines are compared by their keys (see ``line_keys``); keys under ``min_chars`` characters
    are never dropped. With ``keep_first`` the row with the smallest id keeps the line.

    Returns all columns of ``documents`` with the text replaced by its other lines, joined by
    new lines, and with ``n_lines`` (before dropping) and ``n_dropped``, which replace columns
    of those names. A NULL or empty text has one empty line and comes back empty; so does a
    text that lost all its lines. Repeated rows count as rows of their own.

    The lines of ``PASS_SHARDS`` shards fit in one pass, which sends them to every executor;
    more lines take further passes over the documents.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).cast("bigint").alias("doc_id"),
                            F.col(text_col).alias("text"))
    lines = stored(count_lines(rows, min_docs, min_chars), "repeated-lines")
    shards = max(1, math.ceil(lines.count() / SHARD_LINES))
    index = stored(index_shards(lines, shards), "line-index")
    out = (documents.drop("n_lines", "n_dropped")
           .withColumns({"n_lines": F.lit(None).cast("bigint"), "n_dropped": F.lit(0).cast("bigint")}))
    for start in range(0, shards, PASS_SHARDS):
        if start:
            out = stored(out, "lines-dropped")
        held = index.where(F.col("shard").between(start, start + PASS_SHARDS - 1)).collect()
        arrays = spark.sparkContext.broadcast({row["shard"]: bytes(row["arrays"]) for row in held})
        out = _probe(out, arrays, shards, id_col, text_col, keep_first)
    return out


def _probe(documents: DataFrame, arrays, shards: int, id_col: str, text_col: str,
           keep_first: bool) -> DataFrame:
    names = documents.columns
    id_at, text_at, lines_at, dropped_at = map(names.index, (id_col, text_col, "n_lines", "n_dropped"))
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in documents.schema])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {shard: pickle.loads(held) for shard, held in arrays.value.items()}
        for batch in small_batches(batches):
            texts = batch.column(text_at).to_pylist()
            keys = [line_keys(text) for text in texts]
            ends = np.cumsum([len(own) for own in keys])
            hashes = _hashes([key for own in keys for key in own])
            drop = np.zeros(len(hashes), bool)
            at = hashes[:, 0].view(np.int64) % shards
            ids = np.repeat(batch.column(id_at).cast(pa.int64()).fill_null(-1).to_numpy(
                zero_copy_only=False), np.diff(ends, prepend=0)) if keep_first else None
            for shard, (table, _, first) in tables.items():
                own = np.flatnonzero(at == shard)
                slots = table.find(hashes[own])
                hit = slots >= 0
                if keep_first:
                    hit[hit] = first[slots[hit]] != ids[own[hit]]
                drop[own[hit]] = True
            kept, dropped = [], []
            for text, end, count in zip(texts, ends, map(len, keys), strict=True):
                flags = drop[end - count:end]
                dropped.append(int(flags.sum()))
                kept.append("\n".join([line for line, gone in zip((text or "").split("\n"), flags,
                                                            strict=True) if not gone])
                            if dropped[-1] else text or "")
            columns = list(batch.columns)
            columns[text_at] = pa.array(kept, columns[text_at].type)
            before = columns[lines_at].to_pylist()
            columns[lines_at] = pa.array([len(own) if n is None else n
                                          for own, n in zip(keys, before, strict=True)], pa.int64())
            columns[dropped_at] = pa.array(np.array(dropped, np.int64)
                                           + columns[dropped_at].to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return documents.mapInArrow(probe, schema)
