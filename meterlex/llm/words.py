"""Words of many documents at once: numpy over the UTF-8 bytes of Arrow text columns.

Tasks that work on whole texts get them as Arrow batches. ``text_blocks`` cuts each batch
into blocks of a bounded number of bytes (one long document makes a block of its own), and
``TextBlock`` finds the words of a whole block with a few array operations, so no Python
runs per word. Words, lines and runs of words are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlex.config import map_batches

BLOCK_BYTES = 1 << 20

# Word characters by byte; bytes of 0x80 and more belong to non-ASCII characters.
SPACED_WORDS = np.ones(256, bool)
SPACED_WORDS[[0x20, *range(0x09, 0x0E)]] = False
LETTER_WORDS = np.zeros(256, bool)
LETTER_WORDS[0x80:] = True
for low, high in ("09", "AZ", "az"):
    LETTER_WORDS[ord(low) : ord(high) + 1] = True

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, _MASK, 256, np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_powers: dict[str, np.ndarray] = {}


def _power_table(base: int, name: str, size: int) -> np.ndarray:
    """base ** i modulo 2**64 for i < size, kept for later blocks."""
    if name not in _powers or len(_powers[name]) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[name] = np.multiply.accumulate(table)
    return _powers[name][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the len + 1 offsets of its values; null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class ByteBlock:
    """The bytes of a run of documents: ``data``, and ``offsets`` of where each begins."""

    def __init__(self, column: pa.Array, fold_case: bool = False):
        self.data, self.offsets = byte_view(column)
        self.codes = _FOLDED_CODES if fold_case else _BYTE_CODES
        self._sums: np.ndarray | None = None

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span; equal bytes give equal hashes anywhere."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(self.codes[self.data] * _power_table(_BASE, "up", len(self.data)), out=self._sums[1:])
        back = _power_table(pow(_BASE, -1, 1 << 64), "down", len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * back[starts])

    def gram_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every ``size`` consecutive bytes of a document, and each one's document."""
        starts = np.arange(max(len(self.data) - size + 1, 0))
        doc = np.repeat(np.arange(self.n_docs), np.diff(self.offsets))[: len(starts)]
        inside = starts + size <= self.offsets[1:][doc]
        starts, doc = starts[inside], doc[inside]
        return self.span_hashes(starts, starts + size), doc


class TextBlock(ByteBlock):
    """The words of a run of documents.

    ``starts`` and ``ends`` are byte positions of the words in ``data``; ``first[d]`` is the
    index of document d's first word (``first[-1]`` the number of words).
    """

    def __init__(self, column: pa.Array, word_bytes: np.ndarray = SPACED_WORDS, fold_case: bool = False):
        super().__init__(column, fold_case)
        inside = word_bytes[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | edge[1:-1]
        closes = inside
        closes[:-1] &= ~inside[1:] | edge[1:-1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_docs), self.n_words)

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def window_hashes(self, size: int, words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each run of ``size`` words and the index of its first word.

        A document of fewer words, but not none, has one run: all its words.
        """
        words = self.word_hashes() if words is None else words
        last = np.repeat(self.first[1:], self.n_words)
        index = np.arange(len(words))
        at = np.flatnonzero((index + size <= last) | (index == np.repeat(self.first[:-1], self.n_words)))
        out, weight = words[at].copy(), 1
        short = at + size > last[at]
        for k in range(1, size):
            there = words[np.minimum(at + k, len(words) - 1)]
            if short.any():
                there = np.where(at + k < last[at], there, np.uint64(0))
            weight = weight * _STEP & _MASK
            out += there * np.uint64(weight)
        return mix(out), at


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``block_bytes`` of text at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = byte_view(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def map_blocks(docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``function`` to the rows of ``docs``, a bounded block of text at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, column, block_bytes):
            yield function(block)

    return map_batches(docs, run, schema)
