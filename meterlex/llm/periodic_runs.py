"""Stretches of text that repeat a few words over and over.

The basic factors of a text are its runs of 1, 2, 4, 8, ... words. Each is named by a hash of
the names of its two halves, so equal factors have equal names. Where a factor comes again
after d words, no more than it is long, the words between have the period d, and the places
where this happens in a row form one stretch, extended as far as it goes. A period is looked
for with factors of one length only, the least that is not shorter, so no stretch is found twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlex.llm.words import TextBlock, map_blocks, mix

# A run is at least so many words and so many of its periods long.
MIN_WORDS, MIN_PERIODS = 6, 4

_NAMES = np.uint64(0x9E3779B97F4A7C15)


def _next_equal(names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``at`` (ascending) whose name comes again there, and the next such position."""
    bits = np.uint64(max(int(at[-1]).bit_length(), 1))
    place = (np.uint64(1) << bits) - np.uint64(1)
    # Sorting single numbers is fast: the name's upper bits with the position below them.
    keys = np.sort((names[at] & ~place) | at.astype(np.uint64))
    order = (keys & place).astype(np.int64)
    near = (keys[1:] ^ keys[:-1]) <= place
    same = names[order[1:]] == names[order[:-1]]
    if (near & ~same).any():  # Two names differ in their lower bits only.
        order = at[np.argsort(names[at], kind="stable")]
        same = names[order[1:]] == names[order[:-1]]
    return order[:-1][same], order[1:][same]


def find_runs(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The runs of documents given by the names (64-bit hashes) of their words.

    Document d has the words ``first[d]`` to ``first[d + 1]``. Returns rows of start, length and
    period, ordered by start, then period.
    """
    index = np.arange(len(names))
    end, size = np.repeat(first[1:], np.diff(first)), np.repeat(np.diff(first), np.diff(first))
    found, factor = [np.zeros((0, 3), np.int64)], 1
    while True:
        # The periods to be found are longer than half the factor.
        shortest = max(MIN_WORDS, MIN_PERIODS * (factor // 2 + 1))
        at = index[(index + factor <= end) & (size >= shortest)]
        if not len(at):
            break
        here, again = _next_equal(names, at)
        period = again - here
        fits = (period <= factor) & (2 * period > factor) & (again < end[here])
        order = np.argsort(here[fits])
        here, period = here[fits][order], period[fits][order]
        opens = np.ones(len(here), bool)
        opens[1:] = (np.diff(here) != 1) | (np.diff(period) != 0)
        closes = np.append(opens[1:], True)[: len(opens)]
        start, period = here[opens], period[opens]
        length = here[closes] + period + factor - start
        long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append(np.stack([start, length, period], axis=1)[long])
        names = mix(names * _NAMES + np.append(names[factor:], np.zeros(min(factor, len(names)), np.uint64)))
        factor *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column("text")
    block = TextBlock(texts)
    starts, ends, first = block.starts, block.ends, block.first
    runs = find_runs(block.word_hashes(), first)
    depth = np.zeros(len(starts) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(depth)[:-1] == 0

    # A word that stays takes the byte behind it along as the space to the next one.
    edges = np.zeros(len(block.data) + 1, np.int8)
    edges[starts[stays]] += 1
    edges[ends[stays]] -= 1
    kept = np.cumsum(edges, dtype=np.int8)[:-1] > 0
    word = np.flatnonzero(stays)
    doc = block.doc_of_word[word]
    spaces = ends[word[:-1][doc[1:] == doc[:-1]]]
    kept[spaces] = True
    data = block.data.copy()
    data[spaces] = 0x20
    offsets = np.concatenate([[0], np.cumsum(kept)])[block.offsets].astype(np.int32)
    nulls = pa.py_buffer(np.packbits(texts.is_valid().to_numpy(zero_copy_only=False), bitorder="little"))
    text = pa.Array.from_buffers(pa.string(), len(texts), [nulls, pa.py_buffer(offsets), pa.py_buffer(data[kept])])

    owner = np.searchsorted(runs[:, 0], first).astype(np.int32)
    begins = np.repeat(first[:-1], np.diff(owner))
    parts = [runs[:, 0] - begins, runs[:, 1], runs[:, 2]]
    listed = pa.ListArray.from_arrays(owner, pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
    return pa.RecordBatch.from_arrays([batch.column("row"), text, listed], ["row", "text", "runs"])


def collapse_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Reduce every run of repeated words in a text to its first period.

    A run is a stretch of words with the smallest period p (words p apart are equal) that is
    six words and four periods long at least and can't be extended. Words are separated by ASCII
    white space. Returns the columns of ``docs``, with the remaining words of each text joined by
    single spaces, and ``runs``, an array of start (the word's number, from 0), length and period
    by start, then period; a column of that name in ``docs`` is replaced. A null text stays null
    and, like an empty one, has no runs. Each row stands for itself, so repeated rows and ids
    don't matter. A text is held whole by one task, with about 100 bytes for each of its words.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    rows = rows.withColumn("row", F.col("row").dropFields(text_column) if len(docs.columns) > 1 else F.lit(0))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, runs array<struct<start:long,length:long,period:long>>"
    out = map_blocks(rows, _collapse, schema)
    return out.select(
        *(F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns if c != "runs"),
        "runs",
    )
