"""Stretches of words that repeat with a period, found through minimizers at several scales.

At each scale the text is hashed in grams as long as the longest period in question, and of
every window the gram with the smallest hash is chosen. Where words repeat, so do the windows,
and with them the chosen grams: each is followed by its equal at the distance of the period.
Such pairs are the seeds from which a stretch is extended word by word. The windows of a scale
are short enough for two of them, a period apart, to lie in every stretch of three periods, so
none is missed. Periods too short for windows are looked for directly, by comparing words that
far apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rental_close.llm.text import doc_slices, mix, text_bytes

#: A run has so many words and repeats its period so often, at least.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Periods up to this one are looked for directly.
SHORT_PERIOD = 8

_RUNS = T.ArrayType(T.StructType().add("start", T.LongType()).add("length", T.LongType())
                    .add("period", T.LongType()))
_U = np.uint64


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest value of every ``width`` consecutive ones."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:len(values) - (width - span)], values[width - span:])


def _minimizers(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions whose gram has the smallest hash of some window of ``width`` positions."""
    lowest = _sliding(np.minimum, grams, width)
    edge = np.zeros(width - 1, _U)
    return np.flatnonzero(_sliding(np.maximum, np.concatenate((edge, lowest, edge)), width) == grams)


def _short_seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Places, by period, from which words seem to equal those a short period later.

    A run is long against such a period: several of the few places that are probed lie in it.
    """
    for period in range(1, SHORT_PERIOD + 1):
        step = (max(MIN_WORDS, MIN_PERIODS * period) - period) // 4
        same = words[:-period:step] == words[period::step]
        yield np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * step, period


def _seeds(words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of equal minimizers, scale by scale.

    ``words`` has each text's word hashes and, after them, a value of that text's own.
    """
    at, grams, size, low = np.arange(len(words)), words, 1, SHORT_PERIOD
    while len(counts):
        high = low * 3 // 2  # this scale finds periods above low, up to high
        long = counts >= MIN_PERIODS * (low + 1)
        if not long.all():
            kept = np.repeat(long, counts + 1)
            at, grams, counts = at[kept], grams[kept], counts[long]
        width = 2 * (low + 1) - high + 1
        if len(grams) < high + width:
            return
        while 2 * size <= high:
            grams = mix(mix(grams) + np.concatenate((grams[size:], np.zeros(size, _U))))
            size *= 2
        ahead = high - size
        whole = mix(mix(grams[:len(grams) - ahead]) + grams[ahead:])
        chosen = _minimizers(whole, width)
        order = chosen[np.argsort(whole[chosen], kind="stable")]
        distance = np.diff(order)
        pair = np.flatnonzero((whole[order[1:]] == whole[order[:-1]]) & (distance > low) & (distance <= high))
        yield at[order[pair]], distance[pair]
        low = high


def _same_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values ``a`` and ``b`` share."""
    done, size, length = 0, 64, min(len(a), len(b))
    while done < length:
        differs = a[done:min(done + size, length)] != b[done:min(done + size, length)]
        if differs.any():
            return done + int(differs.argmax())
        done, size = done + size, 2 * size
    return length


def periodic_runs(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All runs in texts of ``counts`` words: rows of text, start, length and period, in order.

    A run can't be extended, and no shorter period fits it. ``words`` is as in ``_seeds``.
    """
    begins = np.cumsum(counts + 1) - (counts + 1)
    found = [np.zeros((0, 4), np.int64)]
    for places, periods in chain(_short_seeds(words), _seeds(words, counts)):
        rows, periods = [], np.broadcast_to(periods, places.shape)
        order, last, end = np.lexsort((places, periods)), 0, 0
        for place, period in zip(places[order].tolist(), periods[order].tolist(), strict=True):
            if period == last and place < end:
                continue  # in the stretch found before
            end = place + _same_ahead(words[place:], words[place + period:])
            start = place - _same_ahead(words[:place][::-1], words[period:place + period][::-1])
            last = period
            if end - start + period >= max(MIN_WORDS, MIN_PERIODS * period):
                text = int(np.searchsorted(begins, start, "right")) - 1
                rows.append((text, start - begins[text], end - start + period, period))
        found.append(np.array(rows, np.int64).reshape(-1, 4))
    runs = np.unique(np.concatenate(found), axis=0)
    # A multiple of a period fits the same stretch; the smallest comes first.
    return runs[np.any(np.diff(runs[:, :3], axis=0, prepend=-1) != 0, 1)]


def _without_repeats(words: list[bytes], runs: list[dict]) -> bytes:
    """The words that no run has after its first period, joined by spaces."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
    return b" ".join([words[k] for k in np.flatnonzero(kept)])


def collapse_repetitions(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Find every periodic run of words and reduce it to its first period.

    Words are separated by ASCII white space and compared as written. A run has at least
    ``MIN_WORDS`` words and ``MIN_PERIODS`` periods, can't be extended, and has no shorter
    period. Returns all columns of ``documents`` with ``runs`` (``start``, ``length`` and
    ``period`` in words, by start and period) and ``collapsed`` (the words left, joined by
    spaces), which replace columns of those names. A NULL or blank text has no words: no runs
    and an empty ``collapsed``. Repeated rows are treated alike.
    """
    kept = documents.drop("runs", "collapsed")
    at, names = kept.columns.index(text_col), [*kept.columns, "runs", "collapsed"]
    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(at))
            for a, b in doc_slices(offsets):
                texts = [data[x:y].tobytes().split() for x, y in
                         zip(offsets[a:b], offsets[a + 1:b + 1], strict=True)]
                counts = np.array(list(map(len, texts)), np.int64)
                words = np.empty(counts.sum() + len(texts), _U)
                own = np.cumsum(counts + 1) - 1
                words[own] = mix(np.arange(len(texts), dtype=_U), 3)
                inside = np.ones(len(words), bool)
                inside[own] = False
                words[inside] = np.fromiter(map(hash, chain.from_iterable(texts)), np.int64, counts.sum()).view(_U)
                runs: list[list[dict]] = [[] for _ in texts]
                for text, start, length, period in periodic_runs(words, counts).tolist():
                    runs[text].append({"start": start, "length": length, "period": period})
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([sorted(r, key=lambda x: (x["start"], x["period"])) for r in runs], runs_type),
                     pa.array(map(_without_repeats, texts, runs), pa.string(), size=len(texts))], names=names)

    schema = T.StructType([*[T.StructField(f.name, f.dataType, True) for f in kept.schema],
                           T.StructField("runs", _RUNS), T.StructField("collapsed", T.StringType())])
    return kept.mapInArrow(collapse, schema)


def summarize_repetitions(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``collapse_repetitions``: the run repeated most often, and digests.

    That run has the greatest length for its period; among equals it starts first and has the
    shortest period. Returns the id, ``n_runs``, the run's ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of its number of periods, rounded down; all NULL without a
    run), ``runs_sha256`` (of a line ``start,length,period`` per run) and ``collapsed_sha256``.
    """
    def better(best, run):
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]),
                      run).otherwise(best)

    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]),
                                                     F.lit("\n")))
    return collapsed.withColumn("most", F.aggregate("runs", none, better)).select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
