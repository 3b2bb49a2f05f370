"""Text quality learned from overlapping heuristics instead of labels.

Each heuristic votes good, bad or nothing on a document. Expectation-maximisation over the
counts of all vote patterns estimates how often each heuristic is right, and from that the
probability that a pattern of votes means a good text. These probabilities are the training
target of a linear scorer over hashed text features, which then judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rental_close.llm.storage import chosen_by_hash
from rental_close.llm.text import SLICE_BYTES, doc_slices, mix, text_bytes, word_hashes

#: Distinct texts that the scorer is fitted on, about so many, chosen by their hash.
SAMPLE_DOCS = 8_000
FEATURES = 1 << 10

_LOWER, _UPPER, _DIGIT, _SPACE, _BREAK, _STOP, _SIGN, _BEYOND = range(8)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _SIGN, np.uint8)
    for byte in range(256):
        letter = chr(byte)
        if byte >= 0x80:
            classes[byte] = _BEYOND
        elif letter.isalpha():
            classes[byte] = _UPPER if letter.isupper() else _LOWER
        elif letter.isdigit():
            classes[byte] = _DIGIT
        elif letter.isspace():
            classes[byte] = _BREAK if letter in "\n\r" else _SPACE
        elif letter in ".,;:?'\"()-":
            classes[byte] = _STOP
    return classes


BYTE_CLASSES = _byte_classes()

#: Per heuristic: the measure, from where on it votes bad, and up to where it votes good.
#: They overlap: each kind of junk is seen by two or more.
HEURISTICS = {
    "signs": (0.05, 0.025),         # unusual signs per byte
    "sign_runs": (0.3, 0.05),       # unusual signs after one another, per word
    "capitals": (0.5, 0.2),         # capitals among ASCII letters
    "repeats": (0.3, 0.1),          # words equal to the one before
    "known_words": (0.6, 0.45),     # words that occurred before in the text
    "loose_signs": (0.25, 0.1),     # separate signs per word, as in tables
}
#: Heuristics vote only on texts of at least so many words.
MIN_VOTE_WORDS = 12


def measures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The byte class of every text byte, and per text its number of words and its measures."""
    classes = BYTE_CLASSES[data]
    texts = len(offsets) - 1
    text = np.repeat(np.arange(texts), np.diff(offsets))
    count = np.bincount(text * 8 + classes, minlength=texts * 8).reshape(texts, 8)
    sign = classes == _SIGN
    loose = sign.copy()
    blank = (classes == _SPACE) | (classes == _BREAK)
    loose[1:] &= blank[:-1]
    loose[:-1] &= blank[1:]
    run = np.flatnonzero(sign[1:] & sign[:-1] & (text[1:] == text[:-1])) + 1
    words, ends = word_hashes(data, offsets)
    of = np.repeat(np.arange(texts), np.diff(ends))
    same = np.flatnonzero((words[1:] == words[:-1]) & (of[1:] == of[:-1]))
    keys = np.sort(of.astype(np.uint64) << np.uint64(40) | words >> np.uint64(24))
    again = (keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)
    n = np.diff(ends)
    per_word = np.maximum(n, 1)
    return classes, n, np.stack((
        count[:, _SIGN] / np.maximum(np.diff(offsets), 1),
        np.bincount(text[run], minlength=texts) / per_word,
        count[:, _UPPER] / np.maximum(count[:, _UPPER] + count[:, _LOWER], 1),
        np.bincount(of[same], minlength=texts) / per_word,
        np.bincount(again, minlength=texts) / per_word,
        np.bincount(text[loose], minlength=texts) / per_word), 1)


def votes(n_words: np.ndarray, measured: np.ndarray) -> np.ndarray:
    """Per text one number whose base-3 digits are the votes: 0 none, 1 bad, 2 good."""
    bad, good = np.array(list(HEURISTICS.values())).T
    vote = np.where(measured >= bad, 1, np.where(measured <= good, 2, 0))
    vote[n_words < MIN_VOTE_WORDS] = 0
    return vote @ 3 ** np.arange(len(HEURISTICS))


def features(classes: np.ndarray, offsets: np.ndarray, n_words: np.ndarray,
             measured: np.ndarray) -> np.ndarray:
    """Hashed features, a row per text: shares of byte-class trigrams, and measures by level."""
    texts = len(offsets) - 1
    grams = classes.astype(np.int64)
    grams[1:] += 8 * grams[:-1]
    grams[2:] += 64 * classes[:-2].astype(np.int64)
    place = (mix(np.arange(1 << 9, dtype=np.uint64)) % np.uint64(FEATURES)).astype(np.int64)
    text = np.repeat(np.arange(texts), np.diff(offsets))
    rows = np.bincount(text * FEATURES + place[grams & 511], minlength=texts * FEATURES)
    rows = np.sqrt(rows.reshape(texts, FEATURES) / np.maximum(np.diff(offsets), 1)[:, None])
    levels = np.minimum(measured * 20, 19).astype(np.uint64)
    for k in range(measured.shape[1]):
        at = mix(levels[:, k] + np.uint64(1000 * (k + 1))) % np.uint64(FEATURES)
        rows[np.arange(texts), at.astype(np.int64)] += n_words >= MIN_VOTE_WORDS
    return rows.astype(np.float32)


def pattern_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of a good text per vote pattern, by expectation-maximisation.

    Given the text's quality, heuristics are taken to vote independently; one that does not
    vote says nothing. They start as rarely wrong when they say bad, which settles which of
    the two classes is the good one.
    """
    digits = patterns[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    says_bad, says_good = (digits == 1).astype(float), (digits == 2).astype(float)
    prior = 0.7
    # Chance that a heuristic which votes says bad: on bad texts, on good ones.
    on_bad, on_good = np.full(len(HEURISTICS), 0.4), np.full(len(HEURISTICS), 0.03)
    for _ in range(rounds):
        bad = np.log(1 - prior) + says_bad @ np.log(on_bad) + says_good @ np.log(1 - on_bad)
        good = np.log(prior) + says_bad @ np.log(on_good) + says_good @ np.log(1 - on_good)
        posterior = 1 / (1 + np.exp(np.clip(bad - good, -50, 50)))
        prior = ((counts * posterior).sum() + 1) / (counts.sum() + 2)
        on_bad, on_good = (((weight @ says_bad) + 0.5) / (weight @ (says_bad + says_good) + 1)
                           for weight in (counts * (1 - posterior), counts * posterior))
    return posterior


def fit_scorer(rows: np.ndarray, target: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights of a logistic scorer, the last one its bias, for targets between 0 and 1."""
    rows = np.concatenate((rows, np.ones((len(rows), 1), np.float32)), 1)
    weights, mean, square = (np.zeros(rows.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(rows @ weights))) - target
        slope = error.astype(np.float32) @ rows / max(len(rows), 1) + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return weights


def score_quality(documents: DataFrame, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """Score every document's text and decide whether it is kept.

    Returns all columns of ``documents`` with ``quality`` (0 to 1) and ``kept`` (whether it
    reaches ``min_score``), which replace columns of those names. A NULL or empty text, or one
    without words, scores 0. Repeated rows are scored alike. The votes of all documents are
    counted; the scorer is fitted on about ``SAMPLE_DOCS`` distinct texts, each taken once
    however many copies it has.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = (texts.mapInArrow(_vote, "pattern int, n bigint").groupBy("pattern")
               .agg(F.sum("n").alias("n")).collect())
    total = sum(row["n"] for row in counted)
    patterns = np.array([row["pattern"] for row in counted], np.int64)
    posterior = np.full(3 ** len(HEURISTICS), 0.5)
    if total:
        posterior[patterns] = pattern_posteriors(patterns, np.array([row["n"] for row in counted], float))
    key = F.xxhash64("text")
    distinct = texts.agg(F.approx_count_distinct(key)).first()[0]
    sample = (texts.where(chosen_by_hash(key, SAMPLE_DOCS, distinct)).groupBy(key)
              .agg(F.any_value("text").alias("text")).select("text")
              .mapInArrow(_features, "pattern int, features binary").toArrow())
    rows = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    weights = spark.sparkContext.broadcast(
        fit_scorer(rows, posterior[sample["pattern"].to_numpy().astype(np.int64)]))

    kept = documents.drop("quality", "kept")
    names = kept.columns
    at = names.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for classes, offsets, n, measured in _measured(batch.column(at)):
                value = features(classes, offsets, n, measured) @ weights.value[:-1] + weights.value[-1]
                scores.append(np.where(n > 0, 1 / (1 + np.exp(-value.astype(float))), 0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))],
                names=[*names, "quality"])

    schema = kept.withColumn("quality", F.lit(None).cast("double")).schema
    return kept.mapInArrow(score, schema).withColumn("kept", F.col("quality") >= min_score)


def _measured(column: pa.Array) -> Iterator[tuple]:
    data, offsets = text_bytes(column)
    for a, b in doc_slices(offsets, SLICE_BYTES):
        own = offsets[a:b + 1] - offsets[a]
        classes, n, measured = measures(data[offsets[a]:offsets[b]], own)
        yield classes, own, n, measured


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, n, measured in _measured(batch.column(0)):
            patterns, counts = np.unique(votes(n, measured)[n > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(patterns.astype(np.int32)), pa.array(counts)],
                                             names=["pattern", "n"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for classes, offsets, n, measured in _measured(batch.column(0)):
            rows = features(classes, offsets, n, measured)[n > 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(votes(n, measured)[n > 0].astype(np.int32)),
                 pa.array([row.tobytes() for row in rows], pa.binary())], names=["pattern", "features"])
