"""Near-duplicate documents by the weighted Jaccard similarity of their word shingles.

A document is the multiset of its runs of five words. Its signature samples that multiset
with BagMinHash: every shingle owns a Poisson process over its possible weights, split into
intervals that double in length, and a document sees the points up to the shingle's count.
The earliest point of each signature component is equal in two documents with a probability
equal to their weighted Jaccard similarity. Points later than a signature needs are never
made, so a signature costs little more than hashing the words.

Bands of the signatures propose clusters of documents that may be similar. Within a cluster
the exact overlap of the multisets decides. Exact copies are represented by one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rental_close.llm.components import connected_components
from rental_close.llm.storage import stored, with_row_key
from rental_close.llm.text import SLICE_BYTES, doc_slices, mix, shingle_hashes, text_bytes, word_hashes

#: Bands and components per band: a pair of similarity 0.8 shares one with probability 0.9996.
BANDS, BAND_SIZE = 20, 5
SHINGLE_WORDS = 5
#: Shingles that are compared in one task; larger clusters are split into blocks of half of it.
TASK_SHINGLES = 2_000_000

#: Bits of the filter that finds the documents to compare before their texts are shuffled.
FILTER_BITS = 1 << 26

_U = np.uint64
_HASH_BITS = 44


def shingle_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of text number and shingle, and the index at which each key's run begins."""
    shingles, ends = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
    text = np.repeat(np.arange(len(ends) - 1, dtype=_U), np.diff(ends))
    keys = np.sort(text << _U(_HASH_BITS) | shingles >> _U(64 - _HASH_BITS))
    return keys, np.flatnonzero(np.diff(keys, prepend=~keys[:1]))


def bag_minhash(keys: np.ndarray, runs: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures of ``size`` components, a row per text; infinite for a text without words."""
    text = (keys[runs] >> _U(_HASH_BITS)).astype(np.int64)
    shingle = keys[runs] & _U((1 << _HASH_BITS) - 1)
    weight = np.diff(runs, append=len(keys))
    total = np.bincount(text, weight, minlength=texts)
    signature = np.full(texts * size, np.inf)
    latest = np.where(total > 0, (math.log(size) + 5) * size / np.maximum(total, 1), 0)
    while True:
        # Intervals of weights: up to 1, then 1 to 2, 2 to 4, 4 to 8 and so on.
        low, high, level = 0, 1, 0
        while len(text) and low < weight.max(initial=0):
            use = weight > low
            _scatter(signature, size, mix(shingle[use], level), text[use], latest,
                     high - low, weight[use] - low)
            low, high, level = high, 2 * high, level + 1
        open_texts = np.isinf(signature).reshape(texts, size).any(1) & (total > 0)
        if not open_texts.any():
            return signature.reshape(texts, size)
        use = open_texts[text]
        text, shingle, weight = text[use], shingle[use], weight[use]
        latest = latest * 4


def _scatter(signature: np.ndarray, size: int, seed: np.ndarray, text: np.ndarray,
             latest: np.ndarray, length: int, covered: np.ndarray) -> None:
    """Lower the signatures by the points of one interval's processes, in order of time."""
    time, limit, number = np.zeros(len(seed)), latest[text], 0
    while len(seed):
        number += 1
        value = mix(seed, number)
        time = time - np.log(((value >> _U(11)).astype(float) + 1) * 2.0**-53) / length
        early = time < limit
        seed, text, time, limit, covered, value = (
            x[early] for x in (seed, text, time, limit, covered, value))
        place = mix(value)
        at = text * size + (place % _U(size)).astype(np.int64)
        if length > 1:
            seen = (place >> _U(32)) % _U(length) < covered.astype(_U)
            np.minimum.at(signature, at[seen], time[seen])
        else:
            np.minimum.at(signature, at, time)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for a, b in doc_slices(offsets, SLICE_BYTES):
            part = offsets[a:b + 1] - offsets[a]
            own = data[offsets[a]:offsets[b]]
            keys, runs = shingle_runs(own, part)
            values = bag_minhash(keys, runs, b - a, BANDS * BAND_SIZE).view(_U)
            bands = np.repeat(np.arange(BANDS, dtype=_U)[None], b - a, 0)
            for k in range(BAND_SIZE):
                bands = mix(bands ^ values.reshape(b - a, BANDS, BAND_SIZE)[:, :, k])
            shingles = np.bincount((keys >> _U(_HASH_BITS)).astype(np.int64), minlength=b - a)
            copies = np.frombuffer(b"".join(
                xxhash.xxh3_128_digest(own[x:y]) for x, y in zip(part[:-1], part[1:], strict=True)),
                np.int64).reshape(-1, 2)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(np.where(shingles > 0, BANDS, 0)))), pa.int32()),
                pa.array(bands[shingles > 0].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a), pa.array(copies[:, 0]), pa.array(copies[:, 1]),
                 pa.array(shingles.astype(np.int64)), lists],
                names=["doc_id", "id", "copy_1", "copy_2", "shingles", "bands"])


def linked_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set of tokens (numbered from 0, rarest first) the first set it is linked to.

    Sets are linked when their Jaccard similarity reaches ``threshold``, directly or through
    others. A set similar to another shares one of that set's rarest tokens with it, so only
    sets behind those are compared, and each only until it has found its group.
    """
    sizes = np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(tokens, kind="stable")
    holders, ends = owner[order], np.searchsorted(tokens[order], np.arange(tokens.max(initial=0) + 2))
    first, marked = np.full(len(sets), -1), np.zeros(len(ends), bool)
    for start in range(len(sets)):
        if first[start] >= 0:
            continue
        first[start], waiting = start, [start]
        while waiting:
            own = sets[x := waiting.pop()]
            rare = own[:len(own) - math.ceil(threshold * len(own) - 1e-9) + 1]
            near = np.unique(np.concatenate([holders[ends[t]:ends[t + 1]] for t in rare.tolist()]
                                            or [np.zeros(0, np.int64)]))
            near = near[first[near] < 0]
            if len(near):
                marked[own] = True
                at = np.concatenate([np.arange(begins[y], begins[y] + sizes[y]) for y in near.tolist()])
                shared = np.bincount(np.repeat(np.arange(len(near)), sizes[near]), marked[tokens[at]],
                                     minlength=len(near))
                marked[own] = False
                found = near[shared >= threshold * (sizes[near] + len(own) - shared) - 1e-9]
                first[found] = start
                waiting.extend(found.tolist())
    return first


def _links(threshold: float):
    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("block", "ascending"), ("doc_id", "ascending")])
        table = table.combine_chunks()
        ids = table["doc_id"].to_numpy()
        keys, runs = shingle_runs(*text_bytes(table["text"].chunk(0)))
        # The n-th copy of a shingle is a token of its own: sets of these overlap as multisets do.
        copy = np.arange(len(keys)) - np.repeat(runs, np.diff(runs, append=len(keys)))
        text = (keys >> _U(_HASH_BITS)).astype(np.int64)
        tokens = mix(keys & _U((1 << _HASH_BITS) - 1)) + mix(copy.astype(_U), 1)
        ends = np.searchsorted(text, np.arange(len(ids) + 1))
        place = np.stack((table["cluster"].to_numpy(), table["block"].to_numpy()), 1)
        cuts = [*np.flatnonzero(np.any(np.diff(place, axis=0, prepend=~place[:1]) != 0, 1)), len(ids)]
        a, b = [], []
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            own = tokens[ends[low]:ends[high]]
            _, number, count = np.unique(own, return_inverse=True, return_counts=True)
            rank = np.empty(len(count), np.int64)
            rank[np.argsort(count, kind="stable")] = np.arange(len(count))
            at = ends[low:high + 1] - ends[low]
            sets = [np.sort(rank[number[x:y]]) for x, y in zip(at[:-1], at[1:], strict=True)]
            first = linked_sets(sets, threshold)
            linked = np.flatnonzero(first != np.arange(high - low))
            a.append(ids[low + linked])
            b.append(ids[low + first[linked]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return links


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.8, row_col: str | None = None) -> DataFrame:
    """Classes of documents linked by a weighted Jaccard similarity of ``threshold`` or more.

    Returns per row of ``documents`` the id, ``class_id`` (the smallest id of its class) and
    ``kept``, which is true for exactly one row of each class, the one with that id. Case,
    punctuation and spacing do not count. Equal texts are always of one class; NULL counts as
    the empty text. A text of one to four words has one shingle of all its words; one without
    words is only linked to equal texts. Ids are integers that may be missing or repeat: of rows
    with the same id one stays, and a class without any id has a NULL ``class_id``. Other columns
    are ignored. Where ``row_col`` of ``documents`` numbers its rows, the result has it too; else
    the rows are numbered here.
    """
    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                            *([F.col(row_col).alias("doc_id")] if row_col else []))
    if not row_col:
        rows = with_row_key(rows, "doc_id")
    signed = stored(rows.select("doc_id", "text", "id").mapInArrow(
        _signatures, "doc_id bigint, id bigint, copy_1 bigint, copy_2 bigint, shingles bigint, "
                     "bands array<bigint>"), "signatures")
    copies = stored(signed.groupBy("copy_1", "copy_2").agg(
        F.min("doc_id").alias("first"), F.max("shingles").alias("shingles"),
        F.min("bands").alias("bands")), "distinct-texts")
    bands = copies.select(F.explode("bands").alias("band"), "first")
    shared = bands.groupBy("band").agg(F.min("first").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(bands.join(shared, "band").select(F.col("first").alias("a"), "b"))
    links = connected_components(_verified(rows, copies, clusters, threshold))
    classes = (copies.join(links.withColumnRenamed("node", "first"), "first", "left")
               .select("copy_1", "copy_2", F.coalesce("component", "first").alias("class")))
    classed = stored(signed.select("doc_id", "id", "copy_1", "copy_2").join(classes, ["copy_1", "copy_2"])
                     .select("doc_id", "id", "class"), "text-classes")
    first = classed.groupBy("class").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id")).alias("first"))
    return classed.join(first, "class").select(
        F.col("id").alias(id_col), F.col("first.id").alias("class_id"),
        (F.col("doc_id") == F.col("first.doc_id")).alias("kept"),
        *([F.col("doc_id").alias(row_col)] if row_col else []))


def _verified(rows: DataFrame, copies: DataFrame, clusters: DataFrame, threshold: float) -> DataFrame:
    """Links between documents of a cluster whose exact similarity reaches the threshold.

    Clusters share tasks by size. One that is too large for a task is dealt into blocks, and
    every pair of its blocks is compared in a task of its own.
    """
    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    members = members.union(members.select("cluster", "cluster").distinct())
    sized = stored(members.join(copies.select(F.col("first").alias("doc_id"), "shingles"), "doc_id"),
                   "cluster-members")
    large = (sized.groupBy("cluster").agg(F.sum("shingles").alias("n"))
             .select("cluster", F.ceil(2 * F.col("n") / TASK_SHINGLES).cast("int").alias("blocks"))
             .where("blocks > 2"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = (sized.join(large, "cluster", "left").withColumn("own", F.coalesce(own, F.lit(0)))
             .withColumn("other", other)
             .where("blocks is null or blocks > 1")
             .withColumn("block", F.greatest("own", "other") * F.lit(1 << 20).cast("bigint")
                         + F.least("own", "other")))
    tasks = max(1, math.ceil((sized.agg(F.sum("shingles")).first()[0] or 0) / (TASK_SHINGLES / 4)))
    dealt = dealt.select("doc_id", "cluster", "block",
                         F.pmod(F.xxhash64("cluster", "block"), F.lit(tasks)).alias("task"))
    return (_likely(rows, sized).join(dealt, "doc_id").groupBy("task")
            .applyInArrow(_links(threshold), "a bigint, b bigint"))


def _likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose id is in ``wanted``, and a few others.

    The ids are hashed to bits of a bitmap of fixed size, 8 MB at most however many there are,
    which every executor gets. The more ids, the more other rows pass it.
    """
    def bit() -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))

    bitmaps = wanted.select(bit().alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))
    place = F.bitmap_bit_position(bit())
    byte = F.conv(F.hex(F.substring("bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(bit()) == F.col("bucket"))
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).drop("bucket", "bitmap"))
