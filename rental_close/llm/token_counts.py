"""Token counts of documents that are edited, without encoding them again.

A document's pre-tokens are kept in short runs, the leaves of a tree whose nodes hold the
sums of characters and tokens below them. An edit finds its leaves by their sums, encodes
only these, with as much context as the pre-token rule looks at, and corrects the sums above.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rental_close.llm.byte_bpe import GROUP_TEXTS, Codec, codec, packed_ranks, split

#: A leaf is closed when it has so many characters.
LEAF_CHARS = 512

_COUNTS = (T.StructType().add("leaf_chars", T.ArrayType(T.IntegerType()))
           .add("leaf_tokens", T.ArrayType(T.IntegerType())).add("n_tokens", T.LongType()))


def leaves(pre_tokens: list[str], ids: list[bytes]) -> tuple[list[int], list[int]]:
    """Characters and tokens of the leaves into which a text's pre-tokens fall."""
    chars, tokens = [0], [0]
    for piece, own in zip(pre_tokens, ids, strict=True):
        if chars[-1] >= LEAF_CHARS:
            chars.append(0)
            tokens.append(0)
        chars[-1] += len(piece)
        tokens[-1] += len(own) // 4
    return chars, tokens


class CountTree:
    """Sums of characters and tokens over the leaves of one text."""

    def __init__(self, coder: Codec, text: str, chars: list[int], tokens: list[int]):
        self.coder, self.encoded = coder, 0
        ends = [0]
        for count in chars:
            ends.append(ends[-1] + count)
        self._build([text[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], tokens)

    def _build(self, parts: list[str], tokens: list[int]) -> None:
        self.parts, self.size = parts, 1 << max(len(parts) - 1, 0).bit_length()
        self.sums = [(0, 0)] * (2 * self.size)
        self.sums[self.size:self.size + len(parts)] = [
            (len(part), count) for part, count in zip(parts, tokens, strict=True)]
        for node in range(self.size - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = a + c, b + d

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it begins; the last one at the end."""
        node, begin = 1, 0
        char = min(max(char, 0), max(self.sums[1][0] - 1, 0))
        while node < self.size:
            node *= 2
            if char >= begin + self.sums[node][0] and self.sums[node + 1][0]:
                begin += self.sums[node][0]
                node += 1
        return node - self.size, begin

    def edit(self, start: int, stop: int, text: str) -> None:
        """Replace the characters from ``start`` up to ``stop`` by ``text``."""
        length = self.sums[1][0]
        start = min(max(start, 0), length)
        stop = min(max(stop, start), length)
        # The rule looks at two characters beyond a pre-token: leaves that end before stay.
        first, begin = self.leaf_at(start - 2)
        last, last_begin = self.leaf_at(stop)
        new = "".join(self.parts[first:last + 1])
        new = new[:start - begin] + text + new[stop - begin:]
        while True:
            after = next((k for k in range(last + 1, len(self.parts)) if self.parts[k]), None)
            pieces = split(new + (self.parts[after] if after is not None else ""))
            own, reached = 0, 0
            while reached < len(new):
                reached += len(pieces[own])
                own += 1
            if reached == len(new):
                break
            new, last = new + self.parts[after], after  # the next leaf doesn't begin a pre-token now
        self.encoded += len(new)
        tokens = sum(map(len, self.coder.encode_pieces(pieces[:own]))) // 4
        for leaf in range(first, last + 1):
            self.parts[leaf] = new if leaf == first else ""
            node = self.size + leaf
            self.sums[node] = (len(new), tokens) if leaf == first else (0, 0)
            while node > 1:
                node //= 2
                self._sum(node)
        if len(new) > 8 * LEAF_CHARS:
            self._split(first, pieces[:own])

    def _split(self, leaf: int, pieces: list[str]) -> None:
        """Deal a leaf that has grown long into leaves of the usual length."""
        chars, tokens = leaves(pieces, self.coder.encode_pieces(pieces))
        parts, at, text = [], 0, self.parts[leaf]
        for count in chars:
            parts.append(text[at:at + count])
            at += count
        held = [count for _, count in self.sums[self.size:self.size + len(self.parts)]]
        self._build(self.parts[:leaf] + parts + self.parts[leaf + 1:], held[:leaf] + tokens + held[leaf + 1:])


def _with_counts(documents: DataFrame, text_col: str, extra: list[T.StructField]) -> T.StructType:
    kept = [T.StructField(f.name, T.StringType() if f.name == text_col else f.dataType, True)
            for f in documents.schema]
    return T.StructType([*kept, *_COUNTS.fields, *extra])


def count_tokens(documents: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Count every text's tokens and keep the counts of its leaves.

    Returns all columns of ``documents`` with ``leaf_chars``, ``leaf_tokens`` and ``n_tokens``,
    which replace columns of those names. A NULL or empty text has no tokens. Repeated rows are
    counted alike.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(packed_ranks(rank_file))
    rows = documents.drop(*_COUNTS.names)
    at, names = rows.columns.index(text_col), [*rows.columns, *_COUNTS.names]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(ranks.value)
        for batch in batches:
            found = []
            for start in range(0, len(batch), GROUP_TEXTS):
                texts = [text or "" for text in batch.column(at).slice(start, GROUP_TEXTS).to_pylist()]
                parts = list(map(split, texts))
                found += map(leaves, parts, coder.encode_split(parts))
            chars, tokens = ([own[k] for own in found] for k in range(2))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(chars, pa.list_(pa.int32())), pa.array(tokens, pa.list_(pa.int32())),
                 pa.array(list(map(sum, tokens)), pa.int64())], names=names)

    return rows.mapInArrow(count, _with_counts(rows, text_col, []))


def apply_edits(counted: DataFrame, rank_file: str, text_col: str = "text",
                edits_col: str = "edits") -> DataFrame:
    """Apply each row's edits to its text and correct the counts of ``count_tokens``.

    An edit has ``start``, ``stop`` and ``text``: the characters that it replaces, and by what.
    Edits are applied in their order, each to the text as the ones before left it; places beyond
    the text mean its end, and a NULL edit, place or text means nothing, 0 or an empty text.
    Returns all columns but the edits, with text and counts as after the edits, and
    ``encoded_chars``, the characters that had to be encoded again.
    """
    ranks = counted.sparkSession.sparkContext.broadcast(packed_ranks(rank_file))
    rows = counted.select(*[c for c in counted.columns if c not in (*_COUNTS.names, edits_col, "encoded_chars")],
                          *_COUNTS.names, edits_col)
    kept = rows.drop(edits_col, *_COUNTS.names)
    at, names = rows.columns.index(text_col), [*kept.columns, *_COUNTS.names, "encoded_chars"]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(ranks.value)
        for batch in batches:
            texts, chars, tokens, totals, encoded = [], [], [], [], []
            columns = [batch.column(k).to_pylist() for k in (at, -4, -3, -1)]
            for text, own_chars, own_tokens, edits in zip(*columns, strict=True):
                tree = CountTree(coder, text or "", own_chars, own_tokens)
                for change in edits or []:
                    if change:
                        tree.edit(change["start"] or 0, change["stop"] or 0, change["text"] or "")
                held = tree.sums[tree.size:tree.size + len(tree.parts)]
                texts.append("".join(tree.parts))
                chars.append([count for count, _ in held])
                tokens.append([count for _, count in held])
                totals.append(tree.sums[1][1])
                encoded.append(tree.encoded)
            columns = list(batch.columns[:-4])
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(chars, pa.list_(pa.int32())), pa.array(tokens, pa.list_(pa.int32())),
                 pa.array(totals, pa.int64()), pa.array(encoded, pa.int64())], names=names)

    return rows.mapInArrow(edit, _with_counts(kept, text_col, [T.StructField("encoded_chars", T.LongType())]))
