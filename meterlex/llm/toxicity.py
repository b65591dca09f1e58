"""Score texts for toxicity with a weighted grammar of finite-state transducers.

Words of five kinds matter: insults, threats, words for a target, negations, and words that
report what somebody else said. Three small transducers read a clause's words in turn. One
marks what a negation denies, one what is only reported, one what is aimed at a target. They
are composed into a single machine, and a text is scored by the clauses that it accepts, with
weights learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlex.config import cut_lineage
from meterlex.llm.words import LETTER_WORDS, TextBlock, map_blocks, text_blocks

# What each kind of word starts with; insults are joined by those learned from labels.
WORDS = {
    "insult": "idiot idiots moron morons stupid loser losers trash scum clown pathetic worthless disgusting dumb fool garbage ugly",
    "threat": "kill hurt beat destroy burn shoot stab strangle punch smash",
    "target": "you your yourself he him she her they them these those people",
    "negation": "not never no nobody isn aren wasn don doesn without",
    "report": "said says called calls wrote claims alleged quoted reportedly",
}
# Labelled texts to learn from, about; all of them if there are fewer.
FIT_DOCUMENTS = 20_000
_PARTS = 1_000_000
# A learned insult is in so many toxic texts at least, and so many times more common there than
# in others. No share of them is asked for: insults of one language may be rare among all texts.
# The ratio is high because many rare words are looked at, some commoner there by chance.
LEAST_TEXTS, LEAST_RATIO = 8, 100.0
# Besides whole words, word beginnings of so many characters are learned, for inflected insults.
BEGINNINGS = range(3, 9)

CLAUSES = ("insult", "threat", "aimed insult", "aimed threat", "reported", "denied")
_END = "end"
_CLAUSE_MARKS = np.zeros(256, bool)
_CLAUSE_MARKS[list(b".!?;:\n")] = True

Machine = dict[tuple[object, str], tuple[object, str]]


def _marker(opener: str, mark: dict[str, str]) -> Machine:
    """Rewrites words by ``mark`` after ``opener``, until the clause ends."""
    symbols = [*WORDS, *CLAUSES, _END]
    table: Machine = {}
    for state, symbol in product((0, 1), symbols):
        after = 0 if symbol == _END else int(state or symbol == opener)
        table[state, symbol] = (after, mark.get(symbol, symbol) if state else symbol)
    return table


def compose(first: Machine, second: Machine) -> Machine:
    """The transducer that feeds what ``first`` writes to ``second``."""
    table: Machine = {}
    for (a, symbol), (next_a, written) in first.items():
        for b in {state for state, _ in second}:
            next_b, out = second[b, written]
            table[(a, b), symbol] = ((next_a, next_b), out)
    return table


GRAMMAR = compose(
    compose(
        _marker("negation", {"insult": "denied", "threat": "denied"}),
        _marker("report", {"insult": "reported", "threat": "reported"}),
    ),
    _marker("target", {"insult": "aimed insult", "threat": "aimed threat"}),
)
_START = ((0, 0), 0)


def word_hashes(words: str) -> np.ndarray:
    return TextBlock(pa.array([words]), LETTER_WORDS, fold_case=True).word_hashes()


def beginning_hashes(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of beginnings, the words that are long enough and a hash of how they start.

    The hashes differ from those of whole words, so that both can be in one list.
    """
    characters = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))
    first = np.searchsorted(characters, block.starts)
    for size in BEGINNINGS:
        ends = characters[np.minimum(first + size, len(characters) - 1)]
        words = np.flatnonzero((first + size < len(characters)) & (ends <= block.ends))
        yield words, ~block.span_hashes(block.starts[words], ends[words])


def clause_counts(column: pa.Array, lexicon: dict[str, np.ndarray]) -> np.ndarray:
    """How many clauses of each kind every text has. A clause counts once for each kind."""
    block = TextBlock(column, LETTER_WORDS, fold_case=True)
    hashes, kinds = block.word_hashes(), list(lexicon)
    kind = np.full(len(hashes), -1)
    for words, starts in beginning_hashes(block):
        kind[words[np.isin(starts, lexicon["insult"])]] = kinds.index("insult")
    for k in range(len(kinds) - 1, -1, -1):
        kind[np.isin(hashes, lexicon[kinds[k]])] = k
    counts = np.zeros((block.n_docs, len(CLAUSES)))
    doc = block.doc_of_word
    marks = np.cumsum(_CLAUSE_MARKS[block.data])
    # Only texts with an insult or a threat can have a clause that counts.
    loaded = np.zeros(block.n_docs, bool)
    loaded[doc[(kind == kinds.index("insult")) | (kind == kinds.index("threat"))]] = True
    at = np.flatnonzero((kind >= 0) & loaded[doc])
    clause = marks[block.starts[at]]
    state, before, seen = _START, None, set()
    for d, c, k in zip(doc[at].tolist(), clause.tolist(), kind[at].tolist()):
        if (d, c) != before:
            state, before, seen = _START, (d, c), set()
        state, out = GRAMMAR[state, kinds[k]]
        if k <= 1 and out not in seen:
            seen.add(out)
            counts[d, CLAUSES.index(out)] += 1
    return counts


def _features(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(counts)), np.log1p(counts), counts.sum(axis=1) > 0])


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def labelled_texts(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", wanted: int = FIT_DOCUMENTS
) -> DataFrame:
    """(text, toxic) of about ``wanted`` labelled documents, chosen by a hash of their ids.

    The choice falls on the labels, so only the chosen texts are written, once for all
    passes that learn from them. Labels without an id, a text or a value are left out.
    """
    rows = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    share = min(1.0, wanted / max(rows.count(), 1))
    # Written first, so that Spark knows how few they are before it joins them.
    chosen = cut_lineage(rows.where(F.pmod(F.xxhash64("id"), F.lit(_PARTS)) < _PARTS * share), "labels")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return cut_lineage(texts.join(chosen, "id").where("text is not null").select("text", F.col("label").alias("toxic")), "labelled")


def fit_grammar(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic") -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Learn further insults and the clauses' weights from texts labelled 1 (toxic) or 0.

    All texts are read several times; :func:`labelled_texts` writes a bounded number of them.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")).dropna()
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        block = TextBlock(batch.column("text"), LETTER_WORDS, fold_case=True)
        toxic = batch.column("label").to_numpy() == 1
        doc, parts = block.doc_of_word, [(np.arange(len(block.starts)), block.word_hashes()), *beginning_hashes(block)]
        docs, hashes = np.concatenate([doc[at] for at, _ in parts]), np.concatenate([h for _, h in parts])
        order = np.lexsort((docs, hashes))
        docs, hashes = docs[order], hashes[order]
        once = np.ones(len(docs), bool)  # a text counts once for each word
        once[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
        words, which = np.unique(hashes[once], return_inverse=True)
        n_toxic, n_texts = np.bincount(which[toxic[docs[once]]], minlength=len(words)), np.bincount(which, minlength=len(words))
        return pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(n_toxic), pa.array(n_texts - n_toxic)],
            ["word", "toxic", "clean"],
        )

    sizes = rows.agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") != 1).alias("clean")).first()
    words = map_blocks(rows, count, "word long, toxic long, clean long")
    words = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = (F.col("toxic") / max(sizes["toxic"], 1)) / ((F.col("clean") + 0.5) / max(sizes["clean"], 1))
    learned = words.where((F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO)).select("word").toArrow()
    lexicon = {kind: word_hashes(text) for kind, text in WORDS.items()}
    lexicon["insult"] = np.union1d(lexicon["insult"], learned.column("word").to_numpy().view(np.uint64))

    def clauses(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = clause_counts(batch.column("text"), lexicon)
        return pa.RecordBatch.from_arrays([batch.column("label"), pa.array(counts.tolist(), pa.list_(pa.float64()))], ["label", "counts"])

    table = map_blocks(rows, clauses, "label int, counts array<double>").groupBy("label", "counts").count().toArrow()
    counts = np.array(table.column("counts").to_pylist(), float).reshape(-1, len(CLAUSES))
    times, label = table.column("count").to_numpy(), table.column("label").to_numpy() == 1
    order = np.lexsort((*counts.T, label))  # the same sums whatever the order of the rows
    order = np.repeat(order, times[order])
    if label.all() or not label.any():  # nothing to learn from: any clause that counts is toxic
        return lexicon, np.array([-4.0, 1, 1, 1, 1, 0, 0, 4])
    return lexicon, _logistic(_features(counts[order]), label[order].astype(float))


def score_toxicity(
    docs: DataFrame, lexicon: dict[str, np.ndarray], weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """doc_id and score (0 to 1, higher is likelier toxic) of every row; null scores as empty."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            x = _features(clause_counts(batch.column("text"), lexicon))
            score = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
