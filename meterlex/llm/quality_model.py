"""A quality classifier that needs no labelled texts.

Several rough rules each vote good or bad on a document, or abstain. How far each can be
trusted is estimated by expectation-maximisation over the whole corpus, from nothing but how
often the rules agree. The resulting probabilities serve as labels for a linear scorer over
hashed byte sequences, which also judges texts on which the rules are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlex.llm.words import TextBlock, map_blocks, text_blocks

RULES = ("marks", "capitals", "word length", "variety", "stutter", "sentences")
GRAM_BYTES = 3
BUCKET_BITS = 14
# Documents that the scorer is trained on, about; all of them if there are fewer.
FIT_DOCUMENTS = 5000
TRAINING_STEPS = 200

_MARKS = np.zeros(256, bool)
_MARKS[list(b"#*$%&|<>!?=~^_{}[]\\")] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[ord("A") : ord("Z") + 1] = True
_LETTERS = _CAPITALS.copy()
_LETTERS[ord("a") : ord("z") + 1] = True
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?\"')")] = True


def _vote(value: np.ndarray, good: tuple[float, float], bad: tuple[float, float]) -> np.ndarray:
    """1 inside ``good``, -1 outside ``bad``, 0 between the two."""
    inside = (value >= good[0]) & (value <= good[1])
    return np.where(inside, 1, np.where((value < bad[0]) | (value > bad[1]), -1, 0))


def rule_votes(column: pa.Array) -> np.ndarray:
    """The votes of ``RULES`` (1 good, -1 bad, 0 none) on every text; all abstain on no words."""
    block = TextBlock(column)
    hashes, doc = block.word_hashes(), block.doc_of_word
    n_words = block.n_words
    per_doc = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[block.offsets])
    by_word = lambda values: np.bincount(doc, values, block.n_docs)
    words = np.maximum(n_words, 1)
    letters = np.maximum(per_doc(_LETTERS[block.data]), 1)
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])]) if len(hashes) else np.zeros(0, bool)
    distinct = np.bincount(np.unique(np.column_stack([doc, hashes.view(np.int64)]), axis=0)[:, 0], minlength=block.n_docs) if len(hashes) else np.zeros(block.n_docs)
    stops = by_word(_STOPS[block.data[block.ends - 1]])
    measures = [
        _vote(per_doc(_MARKS[block.data]) / words, (0, 0.05), (0, 0.3)),
        _vote(per_doc(_CAPITALS[block.data]) / letters, (0, 0.15), (0, 0.4)),
        _vote(by_word(block.ends - block.starts) / words, (3, 9), (2, 14)),
        _vote(distinct / np.sqrt(words), (4, np.inf), (2.5, np.inf)),
        _vote(by_word(again) / words, (0, 0.03), (0, 0.2)),
        _vote(stops / words, (0.02, 0.3), (0.01, 0.6)),
    ]
    return np.where(n_words[:, None] > 0, np.column_stack(measures), 0)


def label_model(votes: np.ndarray, times: np.ndarray, steps: int = 100) -> np.ndarray:
    """The probability that a document with each pattern of votes is good.

    Each rule has a chance of voting good or bad on good and on bad documents, independent of
    the other rules. The first guess is the majority's.
    """
    good = np.clip(0.5 + votes.mean(axis=1), 0.05, 0.95)
    for _ in range(steps):
        odds = np.full(len(votes), np.log((good @ times + 1) / ((1 - good) @ times + 1)))
        for vote in (1, -1):
            cast = votes == vote
            on_good = ((good * times) @ cast + 1) / (good @ times + 3)
            on_bad = (((1 - good) * times) @ cast + 1) / ((1 - good) @ times + 3)
            odds += cast @ np.log(on_good / on_bad)
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


def _gram_shares(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, bucket, weight) of the hashed byte sequences; a text's squares sum to 1."""
    block = TextBlock(column)
    grams, doc = block.gram_hashes(GRAM_BYTES)
    keys = (doc.astype(np.int64) << BUCKET_BITS) | (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    keys, count = np.unique(keys, return_counts=True)
    doc, weight = keys >> BUCKET_BITS, np.sqrt(count)
    norm = np.sqrt(np.bincount(doc, weight**2, block.n_docs))
    return doc, keys & ((1 << BUCKET_BITS) - 1), weight / norm[doc]


def fit_quality(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Train the scorer on ``docs``: the votes of all documents, the texts of a bounded part."""
    texts = docs.select(F.coalesce(text_column, F.lit("")).alias("text"))

    def votes_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        votes = pa.array((rule_votes(batch.column("text"))).tolist(), pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([votes], ["votes"])

    patterns = map_blocks(texts, votes_of, "votes array<int>").groupBy("votes").count().orderBy("votes").toArrow()
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    if not patterns.num_rows:
        return weights
    votes, times = np.array(patterns.column("votes").to_pylist()), patterns.column("count").to_numpy()
    good = dict(zip(map(tuple, votes.tolist()), label_model(votes, times).tolist()))
    part = 1_000_000 * min(1.0, FIT_DOCUMENTS / times.sum())
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < part)

    def examples(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, bucket, weight = _gram_shares(batch.column("text"))
        offsets = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
        label = [good.get(tuple(v), 0.5) for v in rule_votes(batch.column("text")).tolist()]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(label), pa.ListArray.from_arrays(offsets, bucket.astype(np.int32)),
                pa.ListArray.from_arrays(offsets, weight.astype(np.float32)),
            ],
            ["label", "buckets", "weights"],
        )

    table = map_blocks(sample, examples, "label double, buckets array<int>, weights array<float>").toArrow()
    table = table.combine_chunks()
    label = table.column("label").to_numpy()
    length = np.array([len(x) for x in table.column("buckets")], np.int64)
    row = np.repeat(np.arange(len(label)), length)
    bucket = np.concatenate([c.flatten().to_numpy() for c in table.column("buckets").chunks] or [row])
    value = np.concatenate([c.flatten().to_numpy() for c in table.column("weights").chunks] or [row])
    for _ in range(TRAINING_STEPS):
        p = 1 / (1 + np.exp(-np.bincount(row, weights[bucket] * value, len(label)) - weights[-1]))
        miss = (label - p) / max(len(label), 1)
        weights[:-1] += 50 * np.bincount(bucket, miss[row] * value, len(weights) - 1) - 1e-4 * weights[:-1]
        weights[-1] += 2 * miss.sum()
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, score (0 to 1) and kept (score of 0.5 at least) of every row.

    A null or empty text has nothing to recommend it: it scores 0 and is not kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            doc, bucket, value = _gram_shares(batch.column("text"))
            total = np.bincount(doc, shared.value[bucket] * value, batch.num_rows) + shared.value[-1]
            some = np.bincount(doc, minlength=batch.num_rows) > 0
            score = np.where(some, 1 / (1 + np.exp(-np.clip(total, -30, 30))), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array(score >= 0.5)], ["doc_id", "score", "kept"]
            )

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double, kept boolean")
