"""Search for benchmark items in documents, up to a share of edited words.

The edit distance between word sequences is mapped to a Hamming distance by a random walk:
at each step the walk notes the word under it and moves on by one word or stays, as a random
bit of that word and step says. Walks over equal words make equal notes. However the allowed
edits are spread over an item, they leave some run of its words whole, whose least length
follows from their number. So the notes over a run of that length make a key; the keys of
every item at every offset are indexed, and the walk from every word of every document looks
for them, which misses no item. Each find is verified by the exact edit distance between the
item and an item-sized window of the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rental_close.llm.text import SLICE_BYTES, doc_slices, mix, text_bytes, word_hashes

#: Steps of a walk, at most. One that hardly moves ends with fewer words noted.
STEPS = 16
#: Items looked for in one pass over the documents; more items take more passes.
PASS_ITEMS = 20_000

#: Finds whose windows are compared at once; bounds the memory of the temporary arrays.
SLICE_FINDS = 1 << 15

#: Bits of a filter's size, at most; fewer items need less.
FILTER_BITS = 22

_U = np.uint64


def _place(key: np.ndarray, held: np.ndarray) -> np.ndarray:
    """The place of each key in the filter ``held``, whose size is a power of two."""
    return (key >> _U(65 - len(held).bit_length())).astype(np.int64)


def walk_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              wanted: list | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keys of the walks from ``starts`` after each step.

    Entry ``k`` has the positions in ``starts`` of the walks that still go, and their keys of
    the first ``k + 1`` notes. A walk ends at its entry of ``ends``, and, where ``wanted`` is
    given, when its key is not in the filter for that step.
    """
    going, at = np.arange(len(starts)), starts
    key, out = np.zeros(len(starts), _U), []
    for step in range(STEPS):
        inside = at < ends[going]
        if not inside.all():
            going, at, key = going[inside], at[inside], key[inside]
        noted = words[at]
        key = mix(key ^ noted, 1)
        if wanted is not None:
            likely = wanted[step][_place(key, wanted[step])]
            going, at, key, noted = going[likely], at[likely], key[likely], noted[likely]
        out.append((going, key))
        move = noted * _U(2 * step * 0x9E3779B97F4A7C15 % 2**64 + 1)
        at = at + (move >> _U(63)).astype(np.int64)
    return out


class ItemIndex:
    """The walk keys of all items at all offsets."""

    def __init__(self, ids: tuple[int, ...], texts: tuple[str, ...], max_edits: float):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        words, ends = word_hashes(data, offsets)
        self.ids, self.items = ids, [words[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.counts = np.diff(ends)
        self.allowed = (max_edits * self.counts).astype(np.int64)
        item = np.repeat(np.arange(len(ids)), self.counts)
        # So many edits cut the words they leave into one run more than there are edits.
        run = np.maximum(1, -(-(self.counts - self.allowed) // (self.allowed + 1)))[item]
        starts = np.flatnonzero(np.arange(len(words)) + run <= ends[item + 1])
        levels = walk_keys(words, starts, starts + run[starts])
        last = np.zeros(len(starts), np.int64)
        for level, (going, _) in enumerate(levels):
            last[going] = level
        entries = np.stack((item, np.arange(len(words)) - ends[item]), 1)[starts]
        slots = 1 << min(FILTER_BITS, (16 * len(words) + 1).bit_length())
        self.keys, self.entries, self.filters = [], [], []
        for level, (going, key) in enumerate(levels):
            use = last[going] == level
            order = np.argsort(key[use], kind="stable")
            self.keys.append(key[use][order])
            self.entries.append(entries[going[use]][order])
            self.filters.append(np.zeros(slots, bool))
            self.filters[-1][_place(key, self.filters[-1])] = True
        self.own_words = np.zeros(slots, bool)
        self.own_words[_place(mix(words + mix(item.astype(_U))), self.own_words)] = True

    def candidates(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Distinct rows of text number, item number and the word where the item would begin."""
        text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        found = [np.zeros((0, 3), np.int64)]
        levels = walk_keys(words, np.arange(len(words)), ends[text + 1], self.filters)
        for (going, key), keys, entries in zip(levels, self.keys, self.entries, strict=True):
            low, high = np.searchsorted(keys, key), np.searchsorted(keys, key, "right")
            total = np.concatenate(([0], np.cumsum(high - low)))
            for first in range(0, total[-1], SLICE_FINDS):
                number = np.arange(first, min(first + SLICE_FINDS, total[-1]))
                walk = np.searchsorted(total, number, "right") - 1
                item, offset = entries[low[walk] + number - total[walk]].T
                rows = np.unique(np.stack((text[going[walk]], item, going[walk] - offset), 1), axis=0)
                found.append(rows[self._share_words(words, ends, *rows.T)])
        return np.unique(np.concatenate(found), axis=0)

    def window(self, ends: np.ndarray, text: np.ndarray, item: np.ndarray,
               start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words between which an item lies that would begin at ``start`` without edits."""
        return (np.maximum(ends[text], start - self.allowed[item]),
                np.minimum(ends[text + 1], start + self.counts[item] + self.allowed[item]))

    def _share_words(self, words: np.ndarray, ends: np.ndarray, text: np.ndarray, item: np.ndarray,
                     start: np.ndarray) -> np.ndarray:
        """Whether the window has as many of the item's words as the edits must leave."""
        low, high = self.window(ends, text, item, start)
        first = np.cumsum(high - low) - (high - low)
        at = np.arange((high - low).sum()) + np.repeat(low - first, high - low)
        key = mix(words[at] + np.repeat(mix(item.astype(_U)), high - low))
        own = self.own_words[_place(key, self.own_words)]
        shared = np.add.reduceat(own, first, dtype=np.int64)
        return shared >= self.counts[item] - self.allowed[item]


@lru_cache(maxsize=1)
def item_index(ids: tuple[int, ...], texts: tuple[str, ...], max_edits: float) -> ItemIndex:
    """The index of these items, built once per worker."""
    return ItemIndex(ids, texts, max_edits)


def edit_distance_within(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """The fewest word edits that turn ``item`` into a part of ``window``, and where it ends.

    One machine integer holds a column of the dynamic programme, a bit per item word.
    """
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rising, falling, distance = every, 0, len(item)
    best, best_end = distance, 0
    for k, word in enumerate(window.tolist(), 1):
        same = places.get(word, 0)
        diagonal = ((same & rising) + rising ^ rising) | same | falling
        up = (falling | ~(diagonal | rising)) & every
        down = rising & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & every, down << 1 & every
        rising = (down | ~(diagonal | up)) & every
        falling = up & diagonal
        if distance < best:
            best, best_end = distance, k
    return best, best_end


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", max_edits: float = 0.2) -> DataFrame:
    """Benchmark items that documents contain with at most ``max_edits`` of their words edited.

    Returns one row per document row and item found: the document's id, the item's id,
    ``edits`` (fewest words inserted, removed or replaced) and ``end_word`` (the document's
    word after which the best match ends). Case and punctuation do not count. Texts that are
    NULL or have no words match nothing. Items of one to four words have to occur as they are.
    Equal items are all reported. Documents are read once per ``PASS_ITEMS`` items and never
    shuffled; only that bounded slice of the benchmark is sent to the executors.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item_id"),
                             F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    passes = max(1, math.ceil(items.count() / PASS_ITEMS))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = None
    for k in range(passes):
        part = items if passes == 1 else items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        held = part.collect()
        sent = spark.sparkContext.broadcast((tuple(r["item_id"] for r in held), tuple(r["text"] for r in held)))
        leaks = rows.mapInArrow(_search(sent, max_edits), f"doc_id {id_type}, item_id bigint, "
                                                          "edits int, end_word bigint")
        found = leaks if found is None else found.unionByName(leaks)
    return found.withColumnsRenamed({"doc_id": id_col, "item_id": item_col})


def _search(sent, max_edits: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = item_index(*sent.value, max_edits)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in doc_slices(offsets, SLICE_BYTES):
                part = offsets[a:b + 1]
                words, ends = word_hashes(data[part[0]:part[-1]], part - part[0])
                best: dict[tuple[int, int], tuple[int, int]] = {}
                rows = index.candidates(words, ends)
                windows = np.stack(index.window(ends, *rows.T), 1)
                for (text, item, _), (low, high) in zip(rows.tolist(), windows.tolist(), strict=True):
                    own = index.items[item]
                    if best.get((text, item), (len(own),))[0] == 0:
                        continue
                    edits, end = edit_distance_within(own, words[low:high])
                    if edits <= index.allowed[item]:
                        found = edits, int(low + end - ends[text])
                        best[text, item] = min(best.get((text, item), found), found)
                if best:
                    at = pa.array([a + text for text, _ in best], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(at),
                         pa.array([index.ids[item] for _, item in best], pa.int64()),
                         pa.array([edits for edits, _ in best.values()], pa.int32()),
                         pa.array([end for _, end in best.values()], pa.int64())],
                        names=["doc_id", "item_id", "edits", "end_word"])

    return search
