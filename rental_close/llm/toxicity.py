"""Severity of toxic language by cumulative-link ordinal regression.

A document is the sparse set of its words and of their first bytes, so that a word with an
unseen ending still counts by its stem. One weight per feature serves all grades; only the
thresholds between neighbouring grades differ. The result is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rental_close.llm.text import (doc_slices, prefix_hashes, text_bytes, word_hashes,
                                   word_starts)

#: Labelled documents that the model is fitted on, chosen by a hash of their id.
SAMPLE_DOCS = 10_000
#: Features are hashed to so many bits.
FEATURE_BITS = 20
PREFIX_SIZES = (4, 5, 6)
#: A feature enters the model when toxic documents have it this much more often than chance.
MIN_SCORE, MIN_TOXIC_DOCS = 5.0, 4
#: Weight of the squared weights in the fit.
PENALTY = 0.1

_SHIFT = np.uint64(64 - FEATURE_BITS)


def text_features(data: np.ndarray, offsets: np.ndarray,
                  wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and feature; only features that are not 0 in ``wanted``."""
    words, ends = word_hashes(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    lower, begins = word_starts(data, offsets)
    pairs = [(text, words)] + [(text[number], value) for number, value in
                               (prefix_hashes(lower, begins, size) for size in PREFIX_SIZES)]
    found = []
    for of, value in pairs:
        feature = (value >> _SHIFT).astype(np.int64)
        if wanted is not None:
            use = wanted[feature] != 0
            of, feature = of[use], feature[use]
        found.append(of << FEATURE_BITS | feature)
    found = np.unique(np.concatenate(found))
    return found >> FEATURE_BITS, found & ((1 << FEATURE_BITS) - 1)


def choose_features(features: np.ndarray, toxic: np.ndarray, docs: int,
                    toxic_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Features that toxic documents have more often than clean ones, and how far beyond chance."""
    size = 1 << FEATURE_BITS
    every = np.bincount(features, minlength=size)
    bad = np.bincount(features, toxic, minlength=size)
    share = toxic_docs / max(docs, 1)
    score = (bad - every * share) / np.sqrt(every * share * (1 - share) + 1e-9)
    chosen = np.flatnonzero((score >= MIN_SCORE) & (bad >= MIN_TOXIC_DOCS))
    return chosen, score[chosen]


def fit_ordinal(docs: np.ndarray, features: np.ndarray, grades: np.ndarray, values_of: np.ndarray,
                steps: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds such that P(grade >= k) = logistic(weights - threshold k).

    ``docs`` and ``features`` are the pairs that occur. A feature counts with its value in
    ``values_of``: the higher it is, the less the weights' penalty holds the feature back.
    """
    size = len(values_of)
    top = int(grades.max(initial=1))
    bounds = np.concatenate(([2.0], np.full(top - 1, 2.0)))  # the first threshold, then the gaps
    values = np.concatenate((np.zeros(size), bounds))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(len(grades))
    # Documents of a rare grade count for more, or the model would rather never name it.
    share = np.sqrt(len(grades) / (top + 1) / np.maximum(np.bincount(grades, minlength=top + 1), 1))[grades]
    for step in range(1, steps + 1):
        weights, cuts = values[:size] * values_of, np.cumsum(values[size:])
        score = np.bincount(docs, weights[features], minlength=len(grades))
        reach = np.ones((len(grades), top + 2))
        reach[:, 1:-1] = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50)))
        reach[:, -1] = 0
        low, high = reach[rows, grades], reach[rows, grades + 1]
        chance = np.maximum(low - high, 1e-9)
        pull = share * (1 - low - high)
        slope = np.zeros_like(values)
        slope[:size] = PENALTY * values[:size] - values_of * np.bincount(features, pull[docs], minlength=size)
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grades, share * low * (1 - low) / chance)
        np.add.at(by_cut, grades + 1, -share * high * (1 - high) / chance)
        slope[size:] = np.cumsum(by_cut[1:-1][::-1])[::-1]
        slope /= max(len(grades), 1)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values -= 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        values[size + 1:] = np.maximum(values[size + 1:], 0.1)
    return values[:size] * values_of, np.cumsum(values[size:])


def severity_grades(flags: np.ndarray, breadth: np.ndarray) -> np.ndarray:
    """Grades for labels that only tell toxic from clean: 0, 1, or 2 for the broader half.

    ``breadth`` is the number of a document's features that speak for toxicity.
    """
    toxic = flags > 0
    middle = np.median(breadth[toxic]) if toxic.any() else 0
    return toxic.astype(np.int64) + (toxic & (breadth > middle))


def score_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", min_chance: float = 0.4) -> DataFrame:
    """Grade every document by a model fitted on the labelled ones.

    ``labels`` has an id and an integer label: 0 for clean, higher for worse. If no label is
    above 1, toxic documents are graded by ``severity_grades``. Labels that are NULL or have no
    document are ignored. Returns per row of ``documents`` its id, ``severity`` (the expected
    grade), ``grade`` (the highest one reached with a chance of ``min_chance``: a missed one costs
    more than one looked at in vain) and ``toxic`` (grade above 0). Texts that are NULL or have no words, and all texts where no label is
    toxic, get the grade 0. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")
                          ).where("doc_id is not null and label is not null")
    part = 1_000_000 * SAMPLE_DOCS // max(known.count(), 1)
    # At most a few more than SAMPLE_DOCS rows of two numbers: small enough for every executor.
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part))
    sample = rows.join(chosen, "doc_id").select("text", "label").mapInArrow(
        _labelled_features, "label int, features binary").toArrow()
    model = spark.sparkContext.broadcast(_fit(sample))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, cuts = model.value
        for batch in batches:
            reached = []
            data, offsets = text_bytes(batch.column(1))
            for a, b in doc_slices(offsets):
                text, feature = text_features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a],
                                              weights)
                value = np.bincount(text, weights[feature], minlength=b - a)
                found = np.bincount(text, minlength=b - a) > 0
                reached.append(found[:, None] / (1 + np.exp(np.clip(cuts - value[:, None], -50, 50))))
            reached = np.concatenate([np.zeros((0, len(cuts))), *reached])
            grade = (reached >= min_chance).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(reached.sum(1)), pa.array(grade.astype(np.int32)),
                 pa.array(grade > 0)], names=["doc_id", "severity", "grade", "toxic"])

    return rows.mapInArrow(score, f"doc_id {id_type}, severity double, grade int, toxic boolean"
                           ).withColumnRenamed("doc_id", id_col)


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        for a, b in doc_slices(offsets):
            text, feature = text_features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            ends = np.searchsorted(text, np.arange(b - a + 1))
            feature = feature.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(a, b - a),
                 pa.array([feature[x:y].tobytes() for x, y in zip(ends[:-1], ends[1:], strict=True)],
                          pa.binary())], names=["label", "features"])


def _fit(sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A weight for every hashed feature, 0 for those outside the model, and the thresholds."""
    labels = sample["label"].to_numpy().astype(np.int64)
    held = sample["features"].to_pylist()
    docs = np.repeat(np.arange(len(held)), [len(x) // 4 for x in held])
    features = np.frombuffer(b"".join(held), np.int32).astype(np.int64)
    chosen, strength = choose_features(features, labels[docs] > 0, len(labels), int((labels > 0).sum()))
    weights = np.zeros(1 << FEATURE_BITS)
    if not len(chosen):
        return weights, np.array([50.0])
    place = np.full(1 << FEATURE_BITS, -1)
    place[chosen] = np.arange(len(chosen))
    use = place[features] >= 0
    docs, features = docs[use], place[features[use]]
    grades = np.maximum(labels, 0)
    if grades.max() == 1:
        grades = severity_grades(labels, np.bincount(docs, minlength=len(labels)))
    weights[chosen], cuts = fit_ordinal(docs, features, grades, strength / strength.max())
    return weights, cuts
