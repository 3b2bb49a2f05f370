"""Packing of documents into training sequences of one length, with hardly any padding.

Documents are packed in the order in which a task reads them, into a fixed number of open
windows. Each goes whole to the window that it fits best. When none has room, the fullest
window takes as much of the document as it lacks and is closed, so documents are cut only
where that fills a window. What a task still holds at its end is joined with what other tasks
have left.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from rental_close.llm.byte_bpe import byte_characters
from rental_close.llm.storage import stored

#: Windows that a task keeps open.
OPEN_WINDOWS = 32
#: Tasks whose leftovers, less than a window each, are joined in one task.
JOINED_TASKS = 256
#: Words kept with their ids in each Python worker; beyond it the cache starts anew.
CACHE_ENTRIES = 300_000
#: Texts whose new words are encoded in one call.
GROUP_TEXTS = 256

ID_BYTES = 4


#: Words of these characters change only in case before they are encoded.
_PLAIN = re.compile("[!-~\xa1-\u024f]+")
#: Stands for the end of a word in the vocabulary of ``tiktoken``; no plain word has it.
_END = "\x01"


class WordCoder:
    """Token ids of texts, for a BPE tokenizer with word ends that drops white space.

    No token crosses a space, so each stretch between spaces is encoded once, then looked up.
    New stretches of plain characters are encoded together by ``tiktoken``, from the same
    vocabulary with one byte for the end of a word: several times faster, with equal ids. The
    tokenizer itself encodes all others. The strings of special tokens are ordinary text.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        described = json.loads(tokenizer)
        special = {token["content"] for token in described["added_tokens"]}
        suffix = described["model"]["end_of_word_suffix"]
        byte_of = {character: bytes([byte]) for byte, character in enumerate(byte_characters())}
        ranks = {}
        for token, rank in described["model"]["vocab"].items():
            if token not in special:
                body = token.removesuffix(suffix)
                ranks[b"".join(map(byte_of.__getitem__, body)) + _END.encode() * (body != token)] = rank
        self._words = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._merges = tiktoken.Encoding("words", pat_str=f"[^{_END} ]+{_END}| ", mergeable_ranks=ranks,
                                         special_tokens={})
        self._space = ranks[b" "]
        self._known: dict[str, bytes] = {"": b""}

    def _encode_plain(self, words: list[str]) -> Iterator[bytes]:
        marked = self._words.sub(rf"\g<0>{_END}", " ".join(words).lower())
        ids = np.array(self._merges.encode_ordinary(marked), "<u4")
        spaces, data = np.flatnonzero(ids == self._space), ids.tobytes()
        for start, stop in zip([0, *(spaces + 1).tolist()], [*spaces.tolist(), len(ids)], strict=True):
            yield data[ID_BYTES * start:ID_BYTES * stop]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        known = self._known
        if len(known) > CACHE_ENTRIES:
            known.clear()
            known[""] = b""
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        new = set(chain.from_iterable(parts)).difference(known)
        plain = [word for word in new if _PLAIN.fullmatch(word)]
        if plain:
            known.update(zip(plain, self._encode_plain(plain), strict=True))
        others = list(new.difference(plain))
        for word, found in zip(others, self._tokenizer.encode_batch(others, add_special_tokens=False), strict=True):
            known[word] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(known.__getitem__, part)) for part in parts]


@lru_cache(maxsize=2)
def coder(tokenizer: str) -> WordCoder:
    """The coder of a tokenizer, one per worker."""
    return WordCoder(tokenizer)


class Piece(NamedTuple):
    """Consecutive tokens of a document."""

    doc_id: object
    start: int
    doc_tokens: int
    ids: bytes

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` tokens, and the rest."""
        return (self._replace(ids=self.ids[:ID_BYTES * length]),
                self._replace(ids=self.ids[ID_BYTES * length:], start=self.start + length))


def _length(piece: Piece) -> int:
    return len(piece.ids) // ID_BYTES


class OpenWindows:
    """A bounded number of windows that are filled best-fit."""

    def __init__(self, size: int, count: int = OPEN_WINDOWS):
        self.size, self.count = size, count
        self.windows: list[tuple[int, int]] = []  # tokens held and the window's number, sorted
        self.held: dict[int, list[Piece]] = {}
        self.opened = 0

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a piece; yields the windows that it fills."""
        while length := _length(piece):
            if length >= self.size:
                whole, piece = piece.cut(self.size)
                yield [whole]
                continue
            at = bisect_right(self.windows, (self.size - length, self.opened)) - 1
            if at >= 0:
                tokens, number = self.windows.pop(at)
            elif len(self.windows) < self.count:
                tokens, number = 0, self.opened
                self.opened, self.held[number] = number + 1, []
            else:
                tokens, number = self.windows.pop()
                fitting, piece = piece.cut(self.size - tokens)
                yield [*self.held.pop(number), fitting]
                continue
            self.held[number].append(piece)
            if tokens + length == self.size:
                yield self.held.pop(number)
            else:
                insort(self.windows, (tokens + length, number))
            return

    def left(self) -> list[Piece]:
        """The pieces of the windows that are not full, the fullest first."""
        return [piece for _, number in reversed(self.windows) for piece in self.held[number]]


def filled_windows(pieces: list[Piece], size: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows filled with the pieces one after another, and the pieces of the last, open one."""
    full, window, room = [], [], size
    for piece in pieces:
        while _length(piece) >= room:
            fitting, piece = piece.cut(room)
            full.append([*window, fitting])
            window, room = [], size
        if piece.ids:
            window.append(piece)
            room -= _length(piece)
    return full, window


def cut_at_powers(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces as sequences whose lengths are falling powers of two."""
    while total := sum(map(_length, pieces)):
        (sequence, *more), rest = filled_windows(pieces, 1 << total.bit_length() - 1)
        yield sequence
        pieces = [piece for other in more for piece in other] + rest


_FIELDS = (T.StructType().add("start", T.LongType()).add("length", T.LongType()).add("doc_tokens", T.LongType())
           .add("sequence_id", T.LongType()).add("offset", T.LongType()).add("token_ids", T.BinaryType()))


class _Output:
    """Rows of packed pieces, collected for a record batch."""

    def __init__(self, id_type: pa.DataType, first_sequence: int):
        self.id_type, self.next, self.rows = id_type, first_sequence, []

    def add(self, sequence: list[Piece], closed: bool = True) -> None:
        offset = 0
        for piece in sequence:
            length = _length(piece)
            self.rows.append((piece.doc_id, piece.start, length, piece.doc_tokens,
                              self.next if closed else None, offset, piece.ids))
            offset += length
        self.next += closed

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * 7
        self.rows = []
        types = [self.id_type, *[pa.int64()] * 5, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          names=["doc_id", *_FIELDS.names])


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and pack it into sequences.

    Returns a row per piece of a document: its id, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens`` (of the whole document), ``sequence_id``, ``offset`` (where the
    piece lies in the sequence) and ``token_ids`` (as little-endian unsigned 32-bit integers).
    Every sequence has ``size`` tokens, a power of two, but for a few of smaller powers of two
    at the very end. A NULL or empty text has only its end token. Repeated rows are packed each
    for themselves; other columns are ignored. The tokenizer is read on the driver and
    broadcast: its size is that of the vocabulary.
    """
    if size & (size - 1):
        raise ValueError("the size of a sequence must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType), *_FIELDS.fields])
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows, out = coder(tokenizer.value), OpenWindows(size), None
        for batch in batches:
            out = out or _Output(batch.schema.field(0).type, TaskContext.get().partitionId() << 32)
            for at in range(0, len(batch), GROUP_TEXTS):
                part = batch.slice(at, GROUP_TEXTS)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()),
                                       strict=True):
                    ids += end
                    for sequence in windows.place(Piece(doc_id, 0, len(ids) // ID_BYTES, ids)):
                        out.add(sequence)
                yield out.batch()
        if out:
            full, rest = filled_windows(windows.left(), size)
            for sequence in full:
                out.add(sequence)
            out.add(rest, closed=False)
            yield out.batch()

    def join_leftovers(table: pa.Table) -> pa.Table:
        table = table.sort_by([("task", "ascending"), ("offset", "ascending")])
        group = table["task"][0].as_py() // JOINED_TASKS
        pieces = [Piece(*row) for row in zip(*[table[c].to_pylist() for c in
                                               ("doc_id", "start", "doc_tokens", "token_ids")], strict=True)]
        full, rest = filled_windows(pieces, size)
        out = _Output(table.schema.field("doc_id").type, (1 << 62) + (group << 32))
        for sequence in [*full, *cut_at_powers(rest)]:
            out.add(sequence)
        return pa.Table.from_batches([out.batch()])

    packed = stored(rows.mapInArrow(pack, schema).withColumn("task", F.spark_partition_id()), "packed-documents")
    joined = (packed.where("sequence_id is null").groupBy(F.floor(F.col("task") / JOINED_TASKS))
              .applyInArrow(join_leftovers, schema))
    return packed.where("sequence_id is not null").drop("task").union(joined).withColumnRenamed("doc_id", id_col)
