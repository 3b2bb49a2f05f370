"""Texts of an Arrow batch as one byte array, and the hashes of their words.

Words are runs of ASCII letters and digits and of any character beyond ASCII, with A-Z
lower-cased. Whole batches are hashed at once by array operations; no Python object is
made for a text or a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that are hashed together; bounds the memory of the temporary arrays.
SLICE_BYTES = 1 << 20

_U = np.uint64


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for byte in range(256):
        if byte >= 0x80 or chr(byte).isalnum():
            table[byte] = ord(chr(byte).lower()) if byte < 0x80 else byte
    return table


#: The lower-cased byte, or 0 for a byte that separates words.
WORD_BYTES = _word_bytes()
_BYTE_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=_U)
_BYTE_VALUES[0] = 0
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every bit."""
    x = x + _U((seed * 0xD1B54A32D192ED03 + _BASE) % 2**64)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    up, down = (np.full(length, b, _U) for b in (_BASE, pow(_BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=_U), np.cumprod(down, dtype=_U)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the ``n + 1`` offsets of the texts in them.

    NULL counts as an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def doc_slices(offsets: np.ndarray, most: int = 4 * SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with at most ``most`` bytes together, or one text."""
    start, count = 0, len(offsets) - 1
    while start < count:
        end = int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1
        end = min(max(end, start + 1), count)
        yield start, end
        start = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text bytes in lower case, 0 between words, and whether a word begins at each."""
    lower = WORD_BYTES[data]
    inside = lower > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    return lower, begins


def prefix_hashes(lower: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words longer than ``size`` bytes, and a hash of their first bytes."""
    starts = np.flatnonzero(begins)
    number, total = np.arange(len(starts)), np.zeros(len(starts), _U)
    for k in range(size + 1):
        at = starts[number] + k
        inside = at < len(lower)
        inside[inside] = (lower[at[inside]] > 0) & ((k == 0) | ~begins[at[inside]])
        number, total, at = number[inside], total[inside], at[inside]
        if k < size:
            total = total * _U(_BASE) + _BYTE_VALUES[lower[at]]
    return number, mix(total, size)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the ``n + 1`` offsets of each text's words in them."""
    lower, begins = word_starts(data, offsets)
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), _U)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + SLICE_BYTES, SLICE_BYTES))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a < b:
            low = starts[a]
            high = starts[b] if b < len(starts) else len(data)
            length = 2 * SLICE_BYTES
            while length < high - low:
                length *= 2
            up, down = _powers(length)
            at = starts[a:b] - low
            values = _BYTE_VALUES[lower[low:high]]
            values *= up[:high - low]
            hashes[a:b] = np.add.reduceat(values, at) * down[at]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray,
                   size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``size`` consecutive words, and each text's offsets in them.

    A text of fewer words has one shingle of all its words, a text without words none.
    """
    counts = np.diff(offsets)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate(([0], np.cumsum(kept)))
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], kept)
    total = np.zeros(len(at), _U)
    padded = np.concatenate((words, np.zeros(size, _U)))
    short = np.repeat(np.where(counts < size, counts, size), kept)
    for k in range(size):
        part = padded[at + k] * _U(2 * k * 0x632BE59BD9B4E019 % 2**64 + 1)
        total += part if short.min(initial=size) > k else np.where(short > k, part, _U(0))
    return mix(total), ends
