"""Word categories from context: whether a word is a noun, verb, adjective or adverb here.

A line is a Markov chain of labels. Stop words, and words that the dictionary lists under one
part of speech only, have one possible label; counts of such neighbours give the chance of each
step. Every other word takes the label on the most probable path through its line.

A path between two words with one label each depends on nothing outside them, so only those
short stretches are searched, and equal stretches once. Chances are compared as exact fractions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlex.functions.text import normalize, split_tokens
from meterlex.operators.lexicon import CATEGORY_OF_SENSE, CATEGORY_POS_ORDER, lemma_candidates
from meterlex.sources.lexical import Dictionary

CATEGORIES = tuple(CATEGORY_OF_SENSE[p] for p in CATEGORY_POS_ORDER)
# Labels are numbers: the categories, the mark before each line, then the stop words.
LINE_START = len(CATEGORIES)


def possible_categories(d: Dictionary) -> DataFrame:
    """(form, options): a bit for each category that the dictionary allows a form."""
    bit = F.element_at(F.create_map(*[F.lit(x) for i, p in enumerate(CATEGORY_POS_ORDER) for x in (p, 1 << i)]), F.col("pos"))
    allowed = lemma_candidates(d).where(F.col("pos").isin(*CATEGORY_POS_ORDER))
    return allowed.groupBy("form").agg(F.bit_or(bit).alias("options"))


def _codes(d: Dictionary) -> tuple[dict[str, int], int]:
    """The label of every word that has one, minus the options of the others; stop words.

    As large as the dictionary and the stop list, whatever the corpus. Words that are not in it
    are nouns.
    """
    codes = {}
    for row in possible_categories(d).toLocalIterator():
        one = row.options & (row.options - 1) == 0
        codes[row.form] = row.options.bit_length() - 1 if one else -row.options
    stops = sorted(r.word for r in d.stop_words.where("word is not null").select("word").distinct().collect())
    codes |= {word: LINE_START + 1 + i for i, word in enumerate(stops)}
    return codes, len(stops)


class _Lines:
    """The non-empty tokens of a batch of lines with their labels (negative: options)."""

    def __init__(self, batch: pa.RecordBatch, codes: dict[str, int]):
        lists = batch.column("tokens")
        tokens, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
        row = np.repeat(np.arange(len(lists)), sizes)
        number = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        full = np.flatnonzero(pc.not_equal(tokens, "").to_numpy(zero_copy_only=False))
        self.tokens, self.row, self.number = tokens.take(pa.array(full)), row[full], number[full]
        words = self.tokens.dictionary_encode()
        known = np.array([codes.get(w, 0) for w in words.dictionary.to_pylist()], np.int64)
        self.labels = known[words.indices.to_numpy()] if len(known) else np.zeros(0, np.int64)
        self.opens = np.append(True, self.row[1:] != self.row[:-1])[: len(self.row)]

    @property
    def before(self) -> np.ndarray:
        return np.where(self.opens, LINE_START, np.roll(self.labels, 1))


def _steps(batches: Iterator[pa.RecordBatch], codes: dict[str, int], n_labels: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = _Lines(batch, codes)
        a, b = lines.before, lines.labels
        sure = (a >= 0) & (b >= 0)
        pairs, n = np.unique(a[sure] * n_labels + b[sure], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs // n_labels), pa.array(pairs % n_labels), pa.array(n)], ["a", "b", "n"])


def best_path(left: int, options: tuple[int, ...], right: int, step: Callable[[int, int], tuple[int, int]]) -> list[int]:
    """The most probable labels between ``left`` and ``right`` (-1: the line ends).

    ``options`` has a bit for each label a word may have. Of equally probable paths, the one
    with the lower label at their first difference is taken.
    """
    # Per label, the chance of the best rest of the path, as a fraction, and its next label.
    ahead = {right: (1, 1)} if right >= 0 else {}
    ways = []
    for mask in reversed(options):
        here, way = {}, {}
        for label in (i for i in range(len(CATEGORIES)) if mask >> i & 1):
            top = (0, 1) if ahead else (1, 1)
            for after, (up, down) in ahead.items():
                up, down = up * step(label, after)[0], down * step(label, after)[1]
                if up * top[1] > top[0] * down:
                    top, way[label] = (up, down), after
            here[label] = top
        ahead, ways = here, [way, *ways]
    first = {label: (up * step(left, label)[0], down * step(left, label)[1]) for label, (up, down) in ahead.items()}
    path, at = [], next(iter(first))
    for label, (up, down) in first.items():
        if up * first[at][1] > first[at][0] * down:
            at = label
    for way in ways:
        path.append(at)
        at = way.get(at, -1)
    return path


def _label(batches: Iterator[pa.RecordBatch], codes: dict[str, int], counts: dict[tuple[int, int], int], n_labels: int) -> Iterator[pa.RecordBatch]:
    totals: dict[int, int] = {}
    for (a, _), n in counts.items():
        totals[a] = totals.get(a, 0) + n
    step = lambda a, b: (counts.get((a, b), 0) + 1, totals.get(a, 0) + n_labels - 1)
    solve = lru_cache(1 << 16)(lambda left, options, right: best_path(left, options, right, step))
    names = np.array(CATEGORIES, object)
    for batch in batches:
        lines = _Lines(batch, codes)
        labels, before = lines.labels.copy(), lines.before
        open_ = lines.labels < 0
        begins = np.flatnonzero(open_ & (lines.opens | (before >= 0)))
        line_ends = np.append(lines.opens[1:], True)[: len(labels)]
        ends = np.flatnonzero(open_ & (line_ends | (np.append(lines.labels[1:], 0)[: len(labels)] >= 0))) + 1
        for begin, end in zip(begins.tolist(), ends.tolist()):
            right = -1 if line_ends[end - 1] else int(lines.labels[end])
            labels[begin:end] = solve(int(before[begin]), tuple((-lines.labels[begin:end]).tolist()), right)
        counted = np.flatnonzero(labels < LINE_START)
        rows = pa.array(lines.row[counted])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("file_name").take(rows), batch.column("line_no").take(rows),
                pa.array(lines.number[counted].astype(np.int32)), lines.tokens.take(pa.array(counted)),
                pa.array(names[labels[counted]], pa.string()),
            ],
            ["file_name", "line_no", "token_no", "token", "category"],
        )


def categories_in_context(lines: DataFrame, d: Dictionary) -> DataFrame:
    """(file_name, line_no, token_no, token, category) of every token but stop words.

    Lines are read twice and never shuffled: once to count sure neighbours, which gives one row
    per pair of labels, and once to label the words.
    """
    codes, stops = _codes(d)
    n_labels = LINE_START + 1 + stops
    split = lines.select("file_name", "line_no", split_tokens(normalize(F.col("line"))).alias("tokens"))
    steps = split.mapInArrow(lambda b: _steps(b, codes, n_labels), "a long, b long, n long")
    counts = {(r.a, r.b): r.n for r in steps.groupBy("a", "b").agg(F.sum("n").alias("n")).collect()}
    return split.mapInArrow(
        lambda b: _label(b, codes, counts, n_labels), "file_name string, line_no long, token_no int, token string, category string"
    )
