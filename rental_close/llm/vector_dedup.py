"""Near-duplicate vectors through an inverted multi-index.

Each half of a vector has a codebook of its own; a pair of codewords, one per half, is a cell
of the index. A vector is stored in its nearest cell and looks for partners in the nearest
cells of the grid, in rising order of their distance, until the distance beyond which hardly
any partner lies. That distance is measured on partners made at exactly the similarity in
question. What is found in the visited cells is verified by its exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rental_close.llm.components import connected_components
from rental_close.llm.storage import chosen_by_hash, stored

#: Numbers in the sample that the codebooks are fitted on, over all its vectors.
SAMPLE_NUMBERS = 1_000_000
#: Vectors per cell that the grid is made for, and the most codewords per half.
CELL_VECTORS, MAX_CODEWORDS = 50, 1024
#: Share of partners at the threshold whose cell is visited; closer ones are found more often.
TARGET_RECALL = 0.999
#: Vectors of one side that are compared in one task.
TASK_VECTORS = 20_000


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a list column, scaled to length 1; those of length 0 stay 0."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    rows = rows / np.maximum(np.abs(rows).max(1, initial=0, keepdims=True), 1e-300)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def square_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1), 0)


def fit_codebook(rows: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``size`` groups of rows, by k-means from a spread of the rows themselves."""
    centres = rows[np.linspace(0, len(rows) - 1, size).astype(int)]
    for _ in range(rounds):
        nearest = square_distances(rows, centres).argmin(1)
        count = np.bincount(nearest, minlength=size)
        order = np.argsort(nearest, kind="stable")
        filled = count > 0
        sums = np.add.reduceat(rows[order], (np.cumsum(count) - count)[filled])
        centres = centres.copy()
        centres[filled] = sums / count[filled, None]
    return centres


class MultiIndex:
    """Codebooks of both halves, and how much farther than the nearest cell a search goes."""

    def __init__(self, sample: np.ndarray, codewords: int, threshold: float):
        self.half = sample.shape[1] // 2
        self.books = [fit_codebook(part, codewords) for part in self._halves(sample)]
        random = np.random.default_rng(5)
        aside = random.standard_normal(sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        partner = threshold * sample + math.sqrt(max(1 - threshold**2, 0)) * aside
        first, second = self.distances(sample)
        cell = [d.argmin(1) for d in self.distances(partner)]
        every = np.arange(len(sample))
        beyond = first[every, cell[0]] + second[every, cell[1]] - first.min(1) - second.min(1)
        self.slack = float(np.quantile(beyond, TARGET_RECALL)) if len(sample) else 0.0

    def _halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, :self.half], rows[:, self.half:]

    def distances(self, rows: np.ndarray) -> list[np.ndarray]:
        return [square_distances(part, book) for part, book in zip(self._halves(rows), self.books, strict=True)]

    def reaches(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether each of ``rows`` (down) visits the own cell of each of ``others`` (across)."""
        first, second = self.distances(rows)
        cells = [d.argmin(1) for d in self.distances(others)]
        return first[:, cells[0]] + second[:, cells[1]] <= self._limit(first, second)[:, None]

    def _limit(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.min(1) + second.min(1) + self.slack + 1e-12

    def visits(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Row numbers, first and second codewords of the visited cells.

        Both codebooks are walked in rising order of distance. Step by step the next codeword
        of the first half is joined with those of the second that still keep within reach.
        """
        first, second = self.distances(rows)
        orders = np.argsort(first, 1), np.argsort(second, 1)
        first, second = np.take_along_axis(first, orders[0], 1), np.take_along_axis(second, orders[1], 1)
        limit = self._limit(first, second)
        for step in range(first.shape[1]):
            within = second <= (limit - first[:, step])[:, None]
            row, other = np.nonzero(within)
            if not len(row):
                return
            yield row, orders[0][row, step], orders[1][row, other]


def _cells(index, size: int):
    """Per vector a row for its own cell, and a row per first codeword that it visits."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                rows = unit_rows(part.column(2), size)
                own = [d.argmin(1) for d in index.value.distances(rows)]
                at, group = [np.arange(len(rows))], [own[0]]
                lists, role = [own[1][:, None].astype(np.int32)], [np.zeros(len(rows), bool)]
                lists = [list(lists[0])]
                for row, first, second in index.value.visits(rows):
                    begins = np.flatnonzero(np.diff(row, prepend=-1))
                    at.append(row[begins])
                    group.append(first[begins])
                    lists.append(np.split(second.astype(np.int32), begins[1:]))
                    role.append(np.ones(len(begins), bool))
                at = pa.array(np.concatenate(at))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(at), part.column(1).take(at), part.column(2).take(at),
                     pa.array(np.concatenate(group).astype(np.int32)),
                     pa.array([x for own_lists in lists for x in own_lists], pa.list_(pa.int32())),
                     pa.array(np.concatenate(role))],
                    names=["first", "copies", "vector", "cell", "others", "visits"])

    return cells


def _groups(linked: np.ndarray, visitors: np.ndarray, residents: np.ndarray) -> np.ndarray:
    """Pairs of each vector that is linked to another with the smallest id it reaches here."""
    seen = linked.any(0)
    linked, residents = linked[:, seen], residents[seen]
    none = np.iinfo(np.int64).max
    low = residents
    while True:
        of_visitor = np.minimum(np.where(linked, low, none).min(1), visitors)
        new = np.minimum(np.where(linked, of_visitor[:, None], none).min(0), low)
        if (new == low).all():
            return np.concatenate((np.stack((visitors, of_visitor), 1), np.stack((residents, low), 1)))
        low = new


def _compare(index, threshold: float, size: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        rows = unit_rows(table["vector"].chunk(0), size)
        ids, copies = table["first"].to_numpy(), table["copies"].to_numpy()
        visits = table["visits"].to_numpy()
        others = table["others"].chunk(0)
        owner = np.repeat(np.arange(len(ids)), others.value_lengths().to_numpy())
        order = np.argsort(cells := others.flatten().to_numpy(), kind="stable")
        found, pairs = np.zeros(len(ids), np.int64), []
        for members in np.split(owner[order], np.flatnonzero(np.diff(cells[order])) + 1):
            here, coming = members[~visits[members]], members[visits[members]]
            for start in range(0, len(coming) if len(here) else 0, 1024):
                part = coming[start:start + 1024]
                linked = rows[part] @ rows[here].T >= threshold
                linked &= ids[part][:, None] != ids[here]
                some, seen = linked.any(1), linked.any(0)
                if some.any():
                    part, near, linked = part[some], here[seen], linked[some][:, seen]
                    found[part] += linked @ copies[near]
                    # A resident that visits the visitor's cell counts this link there.
                    unseen = linked & ~index.value.reaches(rows[near], rows[part]).T
                    found[near] += copies[part] @ unseen
                    pairs.append(_groups(linked, ids[part], ids[near]))
        a, b = np.concatenate([np.zeros((0, 2), np.int64), *pairs]).T
        # One table carries both results: numbers of links, and pairs (with 0 links) that connect vectors.
        some = found > 0
        return pa.table({"a": np.concatenate((ids[some], a[a != b])),
                         "b": np.concatenate((ids[some], b[a != b])),
                         "links": np.concatenate((found[some], np.zeros((a != b).sum(), np.int64)))})

    return compare


def near_duplicate_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine reaches ``threshold``, and name the groups they form.

    Returns per row of ``embeddings``: its id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether that is its
    own). Ids are distinct integers. Vectors that are NULL, empty or zero, or that hold NULL or
    non-finite numbers, link with nothing. Vectors of different sizes don't link; each size, of
    which a table has one per model that made its vectors, has an index of its own. Equal
    vectors are compared once and always linked. Other columns are ignored.
    """
    rows = embeddings.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0)
    rows = rows.withColumns({
        "size": F.when(usable, F.size("vector")), "key_1": F.xxhash64("vector"),
        "key_2": F.xxhash64(F.lit(1), "vector")})
    distinct = stored(rows.where("size > 0").groupBy("size", "key_1", "key_2").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")),
        "distinct-vectors")
    found = rows.drop("vector")
    known = None
    for row in distinct.groupBy("size").count().orderBy("size").collect():
        own = _links_of_size(distinct.where(F.col("size") == row["size"]), row["size"], row["count"], threshold)
        known = own if known is None else known.unionByName(own)
    if known is None:
        found = found.withColumns({"group": F.lit(None).cast("bigint"), "n_links": F.lit(0)})
    else:
        found = found.join(known, ["size", "key_1", "key_2"], "left")
    component = F.coalesce("group", "vec_id")
    return found.select(
        F.col("vec_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _links_of_size(distinct: DataFrame, size: int, count: int, threshold: float) -> DataFrame:
    """Per distinct vector of one size its keys, the smallest id of its group and its links."""
    spark = distinct.sparkSession
    wanted = max(SAMPLE_NUMBERS // size, 1)
    sample = distinct.where(chosen_by_hash(F.col("key_1"), wanted, count)).select("vector").toArrow()
    sample = np.concatenate([np.zeros((0, size)), *[
        unit_rows(chunk, size) for chunk in sample["vector"].chunks if len(chunk)]])
    codewords = int(min(max(math.sqrt(count / CELL_VECTORS), 1), MAX_CODEWORDS, max(len(sample) / 20, 1)))
    if not len(sample):
        sample = np.eye(1, size)
    index = spark.sparkContext.broadcast(MultiIndex(sample, codewords, threshold))

    kind = distinct.schema["vector"].dataType.simpleString()
    placed = distinct.select("first", "copies", "vector").mapInArrow(
        _cells(index, size), f"first bigint, copies bigint, vector {kind}, cell int, others array<int>, "
                             "visits boolean")
    # A row per first codeword at most: how many blocks its vectors and its visitors need.
    loads = stored(placed.drop("vector").groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("visits")) / TASK_VECTORS).cast("int").alias("blocks"),
        F.ceil(F.count_if("visits") / TASK_VECTORS).cast("int").alias("visitor_blocks")), "cell-loads")
    own, other = (F.when(F.col("visits"), F.col(a)).otherwise(F.col(b)) for a, b in
                  (("visitor_blocks", "blocks"), ("blocks", "visitor_blocks")))
    dealt = placed.join(F.broadcast(loads), "cell").withColumns({
        "own": F.pmod(F.xxhash64("first"), F.greatest(own, F.lit(1))).cast("int"),
        "other": F.explode(F.sequence(F.lit(0), F.greatest(other, F.lit(1)) - 1))})
    compared = stored(dealt.select(
        "first", "copies", "vector", "others", "visits", "cell",
        F.when(F.col("visits"), F.col("other")).otherwise(F.col("own")).alias("block"),
        F.when(F.col("visits"), F.col("own")).otherwise(F.col("other")).alias("visitor_block"))
        .groupBy("cell", "block", "visitor_block")
        .applyInArrow(_compare(index, threshold, size), "a bigint, b bigint, links bigint"), "vector-links")
    links = compared.where("links > 0").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(compared.where("links = 0").select("a", "b"))
    return (distinct.drop("vector").join(links, "first", "left")
            .join(groups.withColumnRenamed("node", "first"), "first", "left")
            .select("size", "key_1", "key_2", F.coalesce("component", "first").alias("group"),
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
