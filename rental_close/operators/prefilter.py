"""Bloom filters that keep most rows of a large table out of a shuffle.

A filter is a small table of bitmaps, one per block. A key belongs to one block and sets a few
bits of it, so a row needs one broadcast lookup and is dropped where it stands. Rows that pass
may still lack a partner; the exact join that follows decides. With more keys than the largest
filter has room for, more rows pass, and results stay the same.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one block: what Spark's bitmap functions build.
BLOCK_BITS = 1 << 15
#: Bits per key, bits that a key sets, and the most blocks: 32 MB are broadcast at most.
KEY_BITS, KEY_MARKS, MOST_BLOCKS = 12, 4, 1 << 13


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _marks(key: str) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(k), key), F.lit(BLOCK_BITS)) for k in range(KEY_MARKS)]


def likely_members(rows: DataFrame, members: DataFrame, key: str, count: int) -> DataFrame:
    """The rows whose ``key`` may be among the ``count`` distinct keys of ``members``.

    Keeps every row that has a partner, and a few others; NULL keys never pass.
    """
    blocks = min(max(1, math.ceil(count * KEY_BITS / BLOCK_BITS)), MOST_BLOCKS)
    bitmaps = (members.select(_block(key, blocks).alias("_block"), F.explode(F.array(*_marks(key))).alias("_mark"))
               .groupBy("_block").agg(F.bitmap_construct_agg("_mark").alias("_bits")))
    found = rows.where(F.col(key).isNotNull()).join(F.broadcast(bitmaps), _block(key, blocks) == F.col("_block"))
    for mark in _marks(key):
        byte = F.substring("_bits", (mark / 8).cast("int") + 1, F.lit(1))
        found = found.where(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (mark % 8).cast("int")) == 1)
    return found.drop("_block", "_bits")
