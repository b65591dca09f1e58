"""Passages that stand word for word in more than one place of a corpus, to the byte.

Every window of 200 bytes has an anchor, the run of 66 bytes in it with the lowest hash. Equal
windows have equal anchors in the same place, so only text around equal anchors is compared.
Consecutive windows around one anchor form a segment; all windows of a segment that occurs
twice are repeated. Different segments around one anchor are laid over each other, anchor on
anchor, and sorted as a collection of texts that grows by one symbol each at a time, from the
right: the order of all suffixes that begin in a column follows from the order one column
further right by a stable sort on the new symbols, and so do the lengths of the prefixes that
neighbours have in common. Where that length reaches 200, a window is repeated. A segment has 334
bytes at most, so that many rounds do, however long the documents are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlex.config import cut_lineage
from meterlex.llm.hash_filter import hash_filter, passes
from meterlex.llm.words import ByteBlock, map_blocks, text_blocks

WINDOW, ANCHOR = 200, 66
BEFORE = WINDOW - ANCHOR  # an anchor is at most so far from its window's start
# More segments than this around one anchor are not sorted in one task.
CROWD = 20_000

_NONE = np.uint8(255)  # stands in no UTF-8 text
_SEGMENT = "anchor long, segment long"


class Segments(ByteBlock):
    """The segments of a block: their document, first and last byte, anchor and hashes."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        size = len(self.data)
        doc = np.repeat(np.arange(self.n_docs), np.diff(self.offsets))
        left = self.offsets[1:][doc] - np.arange(size)
        grams = np.flatnonzero(left >= ANCHOR)
        place = np.uint64((1 << max(size.bit_length(), 1)) - 1)
        # The position in the lower bits makes the first of equal runs the lowest.
        lowest = np.full(size + WINDOW, np.uint64(2**64 - 1))
        lowest[grams] = (self.span_hashes(grams, grams + ANCHOR) & ~place) | grams.astype(np.uint64)
        span, wide = 1, BEFORE + 1
        while 2 * span <= wide:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        lowest = np.minimum(lowest[: len(lowest) - (wide - span)], lowest[wide - span :])
        windows = np.flatnonzero(left >= WINDOW)
        at = (lowest[windows] & place).astype(np.int64)
        # The next document's first window never continues this one's last.
        opens = np.ones(len(windows), bool)
        opens[1:] = (np.diff(windows) != 1) | (np.diff(at) != 0)
        closes = np.append(opens[1:], True)[: len(opens)]
        self.begin, self.end, self.at = windows[opens], windows[closes] + WINDOW, at[opens]
        self.doc = doc[self.begin]
        self.anchor = self.span_hashes(self.at, self.at + ANCHOR)
        self.segment = self.span_hashes(self.begin, self.end)


def _count(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = Segments(batch.column("text"))
    _, one, n = np.unique(found.segment, return_index=True, return_counts=True)
    hashes = [pa.array(h[one].view(np.int64)) for h in (found.anchor, found.segment)]
    return pa.RecordBatch.from_arrays([*hashes, pa.array(n)], ["anchor", "segment", "n"])


def _places(batch: pa.RecordBatch, repeated: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
    """Where segments stand that may be repeated, with their bytes if others share the anchor."""
    found = Segments(batch.column("text"))
    varied = passes(shared, found.anchor)
    some = np.flatnonzero(varied | passes(repeated, found.segment))
    begin, end, doc = found.begin[some], found.end[some], found.doc[some]
    data = found.data.tobytes()
    texts = [data[b:e] if v else None for b, e, v in zip(begin, end, varied[some])]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(found.anchor[some].view(np.int64)), pa.array(found.segment[some].view(np.int64)),
            batch.column("text_key").take(pa.array(doc)), pa.array(begin - found.offsets[doc]),
            pa.array(end - begin), pa.array(found.at[some] - begin), pa.array(texts, pa.binary()),
        ],
        ["anchor", "segment", "text_key", "begin", "size", "at", "bytes"],
    )


def repeated_windows(columns: np.ndarray) -> np.ndarray:
    """Which windows of a collection occur in two of its texts, in the same column.

    ``columns`` has a row for each column of the texts laid over each other, 255 where a text has
    no byte. The result has a row for each column that a window can begin in.
    """
    n = columns.shape[1]
    order, common = np.arange(n), np.zeros(n + 1, np.int32)
    repeated = np.zeros((BEFORE + 1, n), bool)
    for column in range(len(columns) - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols, order = symbols[moved], order[moved]
        # Neighbours with one first symbol share what all texts between them shared before.
        rest = np.minimum.reduceat(common, moved + 1)
        common = np.zeros(n + 1, np.int32)
        same = (symbols[1:] == symbols[:-1]) & (symbols[1:] != _NONE)
        common[1:n][same] = rest[:-1][same] + 1
        if column <= BEFORE:
            long = common[1:n] >= WINDOW
            repeated[column, order[1:][long]] = True
            repeated[column, order[:-1][long]] = True
    return repeated


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches that hold all segments around each of their anchors; rows come by anchor."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        last = int(np.searchsorted(anchors, anchors[-1]))
        if kept and (last or kept[-1].column("anchor")[-1].as_py() != anchors[0]):
            yield pa.concat_batches([*kept, batch.slice(0, last)])
            kept = []
        elif last:
            yield batch.slice(0, last)
        kept.append(batch.slice(last))
    if kept:
        yield pa.concat_batches(kept)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of each segment that also stand in another one around the same anchor."""
    for batch in _sorted_groups(batches):
        texts = ByteBlock(batch.column("bytes"))
        size = np.diff(texts.offsets)
        first = BEFORE - batch.column("at").to_numpy()
        row = np.repeat(np.arange(batch.num_rows), size)
        columns = np.full((BEFORE + WINDOW, batch.num_rows), _NONE)
        columns[np.arange(len(row)) - texts.offsets[row] + first[row], row] = texts.data
        row, column = np.nonzero(repeated_windows(columns).T)
        opens = np.ones(len(row), bool)
        opens[1:] = (np.diff(row) != 0) | (np.diff(column) != 1)
        closes = np.append(opens[1:], True)[: len(opens)]
        row, begin, end = row[opens], column[opens], column[closes] + WINDOW
        keys = [batch.column(c).take(pa.array(row)) for c in ("anchor", "segment")]
        yield pa.RecordBatch.from_arrays(
            [*keys, pa.array(begin - first[row]), pa.array(end - first[row])], ["anchor", "segment", "from", "to"]
        )


def _windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = ByteBlock(batch.column("bytes"))
    window, row = texts.gram_hashes(WINDOW)
    at = np.concatenate([np.arange(n) for n in np.bincount(row, minlength=batch.num_rows)])
    keys = [batch.column(c).take(pa.array(row)) for c in ("anchor", "segment")]
    return pa.RecordBatch.from_arrays([*keys, pa.array(at), pa.array(window.view(np.int64))], ["anchor", "segment", "from", "window"])


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Texts without their spans, with the number of removed bytes and of runs of them."""
    block, spans = ByteBlock(batch.column("text")), batch.column("spans")
    listed, doc = spans.flatten(), np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
    depth = np.zeros(len(block.data) + 1, np.int64)
    for name, step in (("from", 1), ("to", -1)):
        np.add.at(depth, block.offsets[doc] + listed.field(name).to_numpy(), step)
    gone = np.cumsum(depth)[:-1] > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    opens[block.offsets[:-1][np.diff(block.offsets) > 0]] |= gone[block.offsets[:-1][np.diff(block.offsets) > 0]]
    stays, removed, runs = (np.concatenate([[0], np.cumsum(x)])[block.offsets] for x in (~gone, gone, opens))
    kept = pa.Array.from_buffers(
        pa.binary(), block.n_docs, [None, pa.py_buffer(stays.astype(np.int32)), pa.py_buffer(block.data[~gone])]
    )
    counts = [np.diff(block.offsets), np.diff(removed), np.diff(runs)]
    return pa.RecordBatch.from_arrays([batch.column("row"), kept, *map(pa.array, counts)], ["row", "kept", "n_bytes", "n_removed", "n_spans"])


def _repeated_parts(texts: DataFrame, crowd: int) -> DataFrame:
    """(text_key, from, to): the parts of texts that also stand elsewhere; parts may overlap."""
    found = map_blocks(texts.select("text"), _count, f"{_SEGMENT}, n long")
    counts = cut_lineage(found.groupBy("anchor", "segment").agg(F.sum("n").alias("n")), "segments")
    repeated = counts.where("n > 1").select("anchor", "segment")
    shared = cut_lineage(counts.groupBy("anchor").agg(F.count("*").alias("segments")).where("segments > 1"), "anchors")
    twice, varied = hash_filter(repeated, "segment"), hash_filter(shared, "anchor")
    places = cut_lineage(
        map_blocks(
            texts, lambda b: _places(b, twice, varied),
            f"{_SEGMENT}, text_key binary, begin long, size long, at long, bytes binary",
        ),
        "places",
    )
    each = places.where("bytes is not null").select("anchor", "segment", "at", "bytes").dropDuplicates(["anchor", "segment"])
    each = each.join(shared, "anchor")
    few = each.where(F.col("segments") <= crowd).drop("segments").repartition("anchor").sortWithinPartitions("anchor")
    parts = few.mapInArrow(_compare, f"{_SEGMENT}, from long, to long")
    if not shared.where(F.col("segments") > crowd).isEmpty():
        # Too many texts around one anchor for one task: their windows are counted one by one.
        many = map_blocks(each.where(F.col("segments") > crowd), _windows, f"{_SEGMENT}, from long, window long", "bytes")
        many = cut_lineage(many, "windows")
        again = many.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        again = many.join(again, ["anchor", "window"]).select("anchor", "segment", "from", (F.col("from") + WINDOW).alias("to"))
        parts = parts.union(again)
    parts = cut_lineage(parts, "parts")
    place = places.select("anchor", "segment", "text_key", "begin", "size")
    whole = place.join(repeated, ["anchor", "segment"]).select("text_key", F.col("begin").alias("from"), (F.col("begin") + F.col("size")).alias("to"))
    some = place.join(parts, ["anchor", "segment"]).select("text_key", *((F.col("begin") + F.col(c)).alias(c) for c in ("from", "to")))
    return whole.union(some)


def remove_repeats(docs: DataFrame, text_column: str = "text", crowd: int = CROWD) -> DataFrame:
    """Remove every byte that lies in 200 bytes which also begin at another place of the corpus.

    Texts are compared as UTF-8 bytes, whole and as given: what goes in one place doesn't spare
    another, all copies go, and so does the overlap of a text with itself. Returns the columns of
    ``docs`` and kept (the remaining bytes, in which a character may be cut), n_bytes, n_removed
    and n_spans (runs of removed bytes); columns of these names in ``docs`` are replaced. A
    null text counts as empty; texts under 200 bytes stay as they are. Only texts are compared,
    so null and repeated ids don't matter.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.unhex(F.substring(F.sha2(text, 256), 1, 32))
    texts = docs.select(text.alias("text"), key.alias("text_key"))
    spans = _repeated_parts(texts, crowd).distinct().groupBy("text_key").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), key.alias("text_key")).join(spans, "text_key", "left")
    none = F.array().cast("array<struct<from:long,to:long>>")
    rows = rows.select("row", "text", F.coalesce("spans", none).alias("spans"))
    made = ["kept", "n_bytes", "n_removed", "n_spans"]
    schema = f"row {rows.schema['row'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long"
    return map_blocks(rows, _cut, schema).select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in made), *made)
