"""Byte-level BPE encoding and decoding through a sentencepiece model.

The vocabulary comes as a rank file (base64 token and rank per line). Its merges take the
adjacent pair whose joined bytes have the lowest rank, which is what a sentencepiece BPE
model does with scores of minus the rank. So the model file is written directly from the
vocabulary, each byte standing as one printable character, and nothing is trained.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pre-tokens kept with their ids in each Python worker; beyond it the cache starts anew.
CACHE_ENTRIES = 800_000
#: Texts whose new pre-tokens are encoded in one call.
GROUP_TEXTS = 64


_BEYOND_BASIC_PLANE = re.compile("[\U00010000-\U0010ffff]")


@lru_cache(maxsize=2)
def split_pattern(last: int = 0x10FFFF) -> re.Pattern:
    """Splits a text into pre-tokens: contractions, letters, numbers, other signs, white space.

    Letter and number classes are written out as ranges of characters up to ``last``,
    which the standard module matches several times faster than named Unicode classes are
    matched elsewhere, and fastest without characters beyond the basic plane.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, last + 1))))

    def ranges(name: str) -> str:
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}"
                       for run in regex.findall(f"{name}+", every))

    letters, numbers, spaces = ranges(r"\p{L}"), ranges(r"\p{N}"), ranges(r"\s")
    return re.compile(f" ?[{letters}]+| ?[{numbers}]+|'(?:s|t|re|ve|m|ll|d)"
                      f"| ?[^{spaces}{letters}{numbers}]+"
                      f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


def split(text: str) -> list[str]:
    """The pre-tokens of a text; joined, they give the text again."""
    last = 0x10FFFF if _BEYOND_BASIC_PLANE.search(text) else 0xFFFF
    return split_pattern(last).findall(text)


def byte_characters() -> list[str]:
    """One printable character per byte; none of them is white space."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [tokens[rank] for rank in range(len(tokens))]


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol buffer field: a varint, a 32-bit float or a length-delimited value."""
    def varint(x: int) -> bytes:
        out = bytearray()
        while x > 0x7F:
            out.append(x & 0x7F | 0x80)
            x >>= 7
        return bytes([*out, x])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialized sentencepiece BPE model whose piece ids are the ranks of ``tokens``.

    The unknown piece, which a model must have, comes last; no text reaches it, as every
    single byte is a token. The normalizer changes nothing.
    """
    normal, unknown, bpe = 1, 2, 2
    characters = byte_characters()
    pieces = [_field(1, "".join(characters[b] for b in token).encode())
              + _field(2, -float(rank)) + _field(3, normal)
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes texts to token ids, pre-token by pre-token, and decodes ids to bytes."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.cache_entries = tokens, CACHE_ENTRIES
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=sentencepiece_model(tokens))
        self._characters = dict(enumerate(byte_characters()))
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[list[bytes]]:
        """Per text the ids of its pre-tokens, as little-endian unsigned 32-bit integers."""
        return self.encode_split(list(map(split, texts)))

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each of a text's pre-tokens."""
        return self.encode_split([pieces])[0]

    def encode_split(self, parts: list[list[str]]) -> list[list[bytes]]:
        """As ``encode``, for texts that are split. A pre-token is encoded once, then looked up."""
        known = self._known
        if len(known) > self.cache_entries:
            known.clear()
        found = [list(map(known.get, part)) for part in parts]
        new = list({piece for part, ids in zip(parts, found, strict=True) if None in ids
                    for piece, own in zip(part, ids, strict=True) if own is None})
        if not new:
            return found
        mapped = [p.encode("utf-8", "replace").decode("latin-1").translate(self._characters)
                  for p in new]
        for piece, ids in zip(new, self._model.encode(mapped, num_threads=1), strict=True):
            known[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return [[known[piece] if own is None else own
                 for piece, own in zip(part, ids, strict=True)] if None in ids else ids
                for part, ids in zip(parts, found, strict=True)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` (as from ``encode``) stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    """The codec of a rank file's tokens (joined by new lines, in base64), one per worker."""
    return Codec([base64.b64decode(t) for t in rank_file.split(b"\n")])


def packed_ranks(path: str) -> bytes:
    """The tokens of a rank file in the form that ``codec`` takes; under 1 MB."""
    return b"\n".join(map(base64.b64encode, read_ranks(path)))


def encode_documents(documents: DataFrame, rank_file: str, id_col: str = "doc_id",
                     text_col: str = "text", keep_ids: bool = True,
                     cache_entries: int = CACHE_ENTRIES) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns per row of ``documents``: the id column, ``token_ids`` (array of int; left out
    without ``keep_ids``), ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (of the decoded bytes). A NULL text counts as an
    empty one, which has no tokens. Repeated rows each get their own result row; other
    columns are ignored. The rank file is read on the driver and broadcast: its size is
    that of the vocabulary, whatever the corpus. Each worker keeps up to ``cache_entries``
    pre-tokens with their ids from task to task: fewer take less memory and more time.
    """
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(packed_ranks(rank_file))
    rows = documents.select(F.col(id_col).alias("doc_id"),
                            F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    kept = "token_ids array<int>, " if keep_ids else ""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(ranks.value)
        coder.cache_entries = cache_entries
        for batch in batches:
            ids, counts, digests, decoded = [], [], [], []
            for start in range(0, len(batch), GROUP_TEXTS):
                texts = batch.column(1).slice(start, GROUP_TEXTS).to_pylist()
                for own in map(b"".join, coder.encode(texts)):
                    counts.append(len(own) // 4)
                    digests.append(hashlib.sha256(own).hexdigest())
                    decoded.append(hashlib.sha256(coder.decode(own)).hexdigest())
                    if keep_ids:
                        ids.append(np.frombuffer(own, "<i4"))
            columns = [batch.column(0)] + ([pa.array(ids, pa.list_(pa.int32()))] if keep_ids else [])
            names = ["doc_id"] + ["token_ids"] * keep_ids
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(decoded, pa.string())],
                names=[*names, "n_tokens", "ids_sha256", "decoded_sha256"])

    out = rows.mapInArrow(encode, f"doc_id {id_type}, {kept}n_tokens bigint, "
                                  "ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("doc_id", id_col)
