"""Tell tasks which hashes matter, with a filter that has the same size for every corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 16 MB. A full filter lets everything pass, which costs time but no result.
FILTER_BITS = 1 << 27
_CHUNK = 1 << 15  # bits of one value of Spark's bitmap functions
# The filter of ``drop_rows`` has half a million rows of 64 bits at most.
DROP_BITS = 1 << 25


def hash_filter(wanted: DataFrame, column: str | Column) -> np.ndarray:
    """The bits of the 64-bit hashes in ``column``, packed as bytes."""
    slot = F.col(column) if isinstance(column, str) else column
    slot = slot.bitwiseAND(FILTER_BITS - 1)
    chunks = wanted.groupBy(F.floor(slot / _CHUNK).alias("chunk")).agg(F.bitmap_construct_agg(slot % _CHUNK).alias("bits"))
    bits = np.zeros((FILTER_BITS // _CHUNK, _CHUNK // 8), np.uint8)
    for row in chunks.collect():
        bits[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` may be among the wanted ones; false alarms are possible."""
    slot = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def drop_rows(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``rows`` without those whose ``key`` is in ``dropped``.

    A plain join shuffles all rows once ``dropped`` is too long to be broadcast. Here a filter
    of bounded size tells which rows may be in it, and only these are joined; all others stay
    in their partitions. Both tables are read twice, so they should be written ones.
    """
    slot = F.xxhash64(key).bitwiseAND(DROP_BITS - 1)
    place, bit = F.floor(slot / 64), (slot % 64).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bits = F.broadcast(dropped.groupBy(place.alias("_place")).agg(F.bit_or(one).alias("_bits")))
    marked = rows.withColumn("_place", place).join(bits, "_place", "left")
    suspect = F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1
    suspects = marked.where(suspect).select(rows.columns).join(dropped, key, "left_anti")
    return marked.where(~suspect).select(rows.columns).unionByName(suspects)
