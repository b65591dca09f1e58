"""Line-first cleaning: drop the lines that are not prose, then judge what is left.

Each line is held against three rules. A document that loses too large a part of its words
with the lines that fail is rejected, as are very short and very repetitive texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlex.llm.words import TextBlock, map_blocks, mix

# Bytes of text that are judged at once. Tables with a number for each byte take far more room.
BLOCK_BYTES = 1 << 18
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A line fails the punctuation rule above this many marks for 100 characters of its words.
MAX_MARKS_PERCENT = 12
# A line fails the navigation rule with so many separators, and one for every three words.
MIN_SEPARATORS = 3
# A line of at most this many words, two of them from the list, fails the boilerplate rule.
MAX_NOTICE_WORDS = 15
NOTICE_WORDS = (
    "browser", "click", "cookie", "cookies", "copyright", "disclaimer", "javascript", "login",
    "newsletter", "password", "policy", "privacy", "reserved", "rights", "sitemap", "subscribe",
)
# The largest part of its words that a document may lose.
MAX_LOST_PERCENT = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_MARKS = _SYMBOLS.copy()
_MARKS[list(b"!?=~^_{}[]\\")] = True
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[list(b"|>")] = True

METRICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lost_words long, base_failed boolean, kept boolean"


def _running(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def _repeated(keys: np.ndarray, later_only: bool) -> np.ndarray:
    """Which keys occur more than once; with ``later_only`` the first of each stays out."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    if not later_only:
        found[order[:-1][same]] = True
    return found


def _notice_hashes() -> np.ndarray:
    block = TextBlock(pa.array([" ".join(NOTICE_WORDS)]), fold_case=True)
    return block.word_hashes()


def _clean(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column("text")
    block = TextBlock(texts)
    data, first, n_words = block.data, block.first, block.n_words
    doc_key = mix(np.arange(block.n_docs, dtype=np.uint64) + np.uint64(1))

    characters = _running((data & 0xC0) != 0x80)
    in_words = _running(characters[block.ends] - characters[block.starts])
    symbols, marks, separators = (_running(t[data]) for t in (_SYMBOLS, _MARKS, _SEPARATORS))

    hashes, at = block.window_hashes(REPEAT_WORDS)
    repeated = at[_repeated(hashes ^ doc_key[block.doc_of_word[at]], later_only=False)]
    cover = np.zeros(len(block.starts) + REPEAT_WORDS + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + REPEAT_WORDS, -1)
    covered = _running(np.cumsum(cover)[: len(block.starts)] > 0)

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    line_doc = np.searchsorted(np.sort(breaks), block.offsets[:-1]) + np.arange(block.n_docs)
    doc_lines = np.concatenate([line_doc, [len(line_starts)]])
    line_ends = np.concatenate([line_starts[1:] - 1, [len(data)]])
    line_ends[doc_lines[1:] - 1] = block.offsets[1:]
    line_from, line_to = np.searchsorted(block.starts, line_starts), np.searchsorted(block.starts, line_ends)
    words = line_to - line_from
    owner = np.repeat(np.arange(block.n_docs), np.diff(doc_lines))
    full = np.flatnonzero(words > 0)
    again = np.zeros(len(words), bool)
    again[full] = _repeated(
        block.span_hashes(line_starts[full], line_ends[full]) ^ doc_key[owner[full]], later_only=True
    )

    length = in_words[line_to] - in_words[line_from]
    cut = separators[line_ends] - separators[line_starts]
    folded = TextBlock(texts, fold_case=True)
    notices = _running(np.isin(folded.word_hashes(), _notice_hashes()))
    fails = 100 * (marks[line_ends] - marks[line_starts]) > MAX_MARKS_PERCENT * length
    fails |= (cut >= MIN_SEPARATORS) & (3 * cut >= words)
    fails |= (words <= MAX_NOTICE_WORDS) & (notices[line_to] - notices[line_from] >= 2)
    fails &= words > 0

    lost = np.bincount(owner, np.where(fails, words, 0), block.n_docs).astype(np.int64)
    dup_lines = np.bincount(owner, again, block.n_docs).astype(np.int64)
    repeats = covered[first[1:]] - covered[first[:-1]]
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    kept = ~failed & (100 * lost <= MAX_LOST_PERCENT * n_words)

    cleaned = texts
    if fails.any():
        cleaned = texts.to_pylist()
        for d in np.unique(owner[fails]):
            lines = range(doc_lines[d], doc_lines[d + 1])
            keep = [data[line_starts[k] : line_ends[k]].tobytes() for k in lines if not fails[k]]
            cleaned[d] = b"\n".join(keep).decode()
        cleaned = pa.array(cleaned, pa.string())
    metrics = [
        n_words, in_words[first[1:]] - in_words[first[:-1]],
        symbols[block.offsets[1:]] - symbols[block.offsets[:-1]],
        dup_lines, repeats, lost, failed, kept,
    ]
    return pa.RecordBatch.from_arrays(
        [batch.column("row"), cleaned, *map(pa.array, metrics)],
        ["row", "text", *(m.split()[0] for m in METRICS.split(", "))],
    )


def clean_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Judge every document by its lines and drop the lines that fail.

    Returns the columns of ``docs``, the text without failed lines, and n_words, word_chars
    (characters in words), n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words in runs of eight that occur twice), n_lost_words, base_failed (too
    short or repetitive) and kept. All counts are those of the text as given; a column of
    the same name in ``docs`` is replaced. A null text has no words, stays null and fails.
    """
    names = [m.split()[0] for m in METRICS.split(", ")]
    # The other columns go along; the text itself is sent only once.
    others = [c for c in docs.columns if c not in (text_column, *names)]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text_column).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, {METRICS}"
    out = map_blocks(rows, _clean, schema, block_bytes=BLOCK_BYTES)
    return out.select(
        *(
            F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c)
            for c in docs.columns
            if c not in names
        ),
        *names,
    )
