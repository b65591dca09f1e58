"""Passages of evaluation sets inside training documents, found with a positional index.

``build_index`` stores, for every run of documents of a bounded size, one sorted array of
postings: the word in the high bits, its position in the low ones. ``find_passages`` looks
up windows of consecutive benchmark words. In each segment of the index a window starts from
the list of its rarest word, and the other words' lists are intersected with it, shifted by
their distance. Segments are bounded, so a passage found in a third of all documents is
spread over as many tasks as the documents themselves.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlex.config import cut_lineage, map_batches
from meterlex.llm.words import LETTER_WORDS, TextBlock, map_blocks

WINDOW_WORDS = 10
# Text in a segment of the index; its postings take about half as much again.
SEGMENT_BYTES = 1 << 18
# Windows looked up at a time; more of them are taken in turns.
QUERY_WINDOWS = 200_000
# How far a word may stand from its place in a window that counts as close by.
SLOP_WORDS = 2

_MATCH = pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())])


def _segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    block = TextBlock(batch.column("text"), LETTER_WORDS, fold_case=True)
    words = block.word_hashes()
    bits = np.uint64(max(len(words), 1).bit_length())
    postings = np.sort((words >> bits << bits) | np.arange(len(words), dtype=np.uint64))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([uuid.uuid4().hex]),
            pa.ListArray.from_arrays(np.array([0, batch.num_rows], np.int32), batch.column("doc_id")),
            pa.ListArray.from_arrays(
                np.array([0, len(block.first)], np.int32), block.first.astype(np.int32)
            ),
            pa.array([postings.tobytes()], pa.binary()),
        ],
        ["segment", "doc_ids", "first", "postings"],
    )


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The positional index of all words of ``docs``, stored in the shared work folder.

    Words are runs of ASCII letters, digits and all non-ASCII characters, compared without
    regard to ASCII case. A null text has none.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"segment string, doc_ids array<{id_type}>, first array<int>, postings binary"
    return cut_lineage(map_blocks(texts, _segment, schema, block_bytes=SEGMENT_BYTES), "index")


def _windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    block = TextBlock(batch.column("text"), LETTER_WORDS, fold_case=True)
    words = block.word_hashes()
    _, at = block.window_hashes(WINDOW_WORDS, words)
    doc = block.doc_of_word[at]
    sizes = np.minimum(block.first[1:][doc] - at, WINDOW_WORDS)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    inner = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes) + np.repeat(at, sizes)
    return pa.RecordBatch.from_arrays(
        [
            batch.column("item_id").take(pa.array(doc)),
            pa.ListArray.from_arrays(offsets, words[inner].view(np.int64)),
        ],
        ["item_id", "words"],
    )


def _search(postings: np.ndarray, first: np.ndarray, windows: np.ndarray, sizes: np.ndarray, slop: int):
    """(window, start, exact) of the places where the words of ``windows`` stand.

    ``windows`` has a row of word hashes for each window, of which ``sizes`` are in use.
    """
    n = len(postings)
    bits = np.uint64(max(n, 1).bit_length())
    terms, place = np.unique(windows >> bits << bits, return_inverse=True)
    place = place.reshape(windows.shape)
    low = np.searchsorted(postings, terms)
    count = np.searchsorted(postings, terms + ((np.uint64(1) << bits) - np.uint64(1)), "right") - low
    used = np.arange(windows.shape[1]) < sizes[:, None]
    lengths = np.where(used, count[place], n + 1)
    rarest = lengths.argmin(axis=1)
    shortest = lengths[np.arange(len(windows)), rarest]
    window = np.repeat(np.arange(len(windows)), shortest)
    begin = np.repeat(low[place[np.arange(len(windows)), rarest]], shortest)
    nth = np.arange(len(window)) - np.repeat(np.cumsum(shortest) - shortest, shortest)
    start = (postings[begin + nth] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start -= rarest[window]
    inside = (start >= 0) & (start + sizes[window] <= n)
    window, start = window[inside], start[inside]
    doc = np.searchsorted(first, start, "right")
    same = start + sizes[window] <= first[doc]
    window, start, doc = window[same], start[same], doc[same]
    exact = np.ones(len(window), bool)
    for k in range(windows.shape[1]):
        term, wanted = terms[place[window, k]], start + k
        lowest = np.maximum(wanted - slop, first[doc - 1]).astype(np.uint64)
        at = np.searchsorted(postings, term | lowest)
        found = postings[np.minimum(at, n - 1)]
        free = k >= sizes[window]
        near = free | ((at < n) & (found <= (term | np.minimum(wanted + slop, first[doc] - 1).astype(np.uint64))))
        window, start, doc, exact = window[near], start[near], doc[near], exact[near]
        if slop:
            key = (term | np.minimum(wanted, n - 1).astype(np.uint64))[near]
            hit = postings[np.minimum(np.searchsorted(postings, key), n - 1)] == key
            exact &= hit | free[near]
    return window, start, exact


def _matches(batch: pa.RecordBatch, items: list, windows: np.ndarray, sizes: np.ndarray, slop: int) -> pa.RecordBatch:
    """One row per document of a segment with its matches, joined where windows overlap."""
    postings = np.frombuffer(batch.column("postings")[0].as_buffer(), np.uint64)
    first = batch.column("first").flatten().to_numpy()
    n_docs = len(first) - 1
    found: dict[tuple, list[list[int]]] = {}
    if len(postings) and len(windows):
        window, start, exact = _search(postings, first, windows, sizes, slop)
        doc = np.searchsorted(first, start, "right") - 1
        start, end = start - first[doc], start - first[doc] + sizes[window]
        for at in np.lexsort((start, doc)):
            spans = found.setdefault((int(doc[at]), bool(exact[at]), items[window[at]]), [])
            if spans and start[at] <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], int(end[at]))
            else:
                spans.append([int(start[at]), int(end[at])])
    matches: list[list[dict]] = [[] for _ in range(n_docs)]
    for (doc_no, is_exact, item), spans in found.items():
        matches[doc_no] += [{"item_id": item, "start": a, "end": b, "exact": is_exact} for a, b in spans]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([batch.column("segment")[0].as_py()] * n_docs, pa.string()),
            pa.array(np.arange(n_docs, dtype=np.int32)),
            batch.column("doc_ids").flatten(),
            pa.array(np.diff(first).astype(np.int64)),
            pa.array(matches, pa.list_(_MATCH)),
        ],
        ["segment", "doc_no", "doc_id", "n_words", "matches"],
    )


def find_passages(
    index: DataFrame, items: DataFrame, id_column: str = "item_id", text_column: str = "text",
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Every document of ``index`` with the passages of ``items`` that it holds.

    Returns doc_id, n_words and matches: an array of (item_id, start, end, exact) in words,
    end exclusive. A match is a run of ten consecutive words of an item, or all of a shorter
    item; overlapping runs of one item are joined. It is exact, or close by: each word at
    most ``slop`` words from its place. Items without words match nothing; an item without
    an id is reported under a null item_id.
    """
    texts = items.select(F.col(id_column).cast("string").alias("item_id"), F.col(text_column).alias("text"))
    windows = map_blocks(texts, _windows, "item_id string, words array<long>").distinct()
    windows = cut_lineage(windows, "windows")
    turns = max(1, -(-windows.count() // QUERY_WINDOWS))
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    match = "array<struct<item_id:string,start:int,end:int,exact:boolean>>"
    schema = f"segment string, doc_no int, doc_id {id_type}, n_words long, matches {match}"
    parts = []
    for turn in range(turns):
        rows = windows.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(turns)) == turn).toArrow()
        lists = rows.column("words").to_pylist()
        sizes = np.array([len(x) for x in lists], np.int64)
        padded = np.zeros((len(lists), WINDOW_WORDS), np.int64)
        for k, words in enumerate(lists):
            padded[k, : len(words)] = words
        queries = index.sparkSession.sparkContext.broadcast(
            (rows.column("item_id").to_pylist(), padded.view(np.uint64), sizes)
        )

        def run(batches, queries=queries):
            for batch in batches:
                for k in range(batch.num_rows):
                    yield _matches(batch.slice(k, 1), *queries.value, slop)

        parts.append(map_batches(index, run, schema))
    if turns == 1:
        return parts[0].select("doc_id", "n_words", "matches")
    rows = reduce(DataFrame.union, parts).groupBy("segment", "doc_no", "doc_id", "n_words")
    return rows.agg(F.flatten(F.collect_list("matches")).alias("matches")).select(
        "doc_id", "n_words", "matches"
    )


def words_hit(matches: Column) -> Column:
    """How many words of a document lie inside at least one exact match."""
    spans = F.array_sort(
        F.transform(F.filter(matches, lambda m: m["exact"]), lambda m: F.struct(m["start"], m["end"]))
    )
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to"))
    add = lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["to"]))).alias("n"),
        F.greatest(a["to"], s["end"]).alias("to"),
    )
    return F.aggregate(spans, zero, add, lambda a: a["n"])


def items_found(matches: Column) -> Column:
    """The ids of the items with an exact match, sorted as strings."""
    exact = F.filter(matches, lambda m: m["exact"] & m["item_id"].isNotNull())
    return F.array_sort(F.array_distinct(F.transform(exact, lambda m: m["item_id"])))
