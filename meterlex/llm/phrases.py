"""Collocations: phrases whose words stand together more often than chance explains.

Every run of one to three words gets two fingerprints, differences of prefix polynomials that
numpy computes for a whole block of texts at once. The shuffle adds up equal fingerprints and
keeps a pointer to one text each came from. Only phrases frequent enough to matter are then read
from the texts that the pointers name, where their fingerprints are compared once more.

A phrase can't be more frequent than its parts. So runs of two words are counted only where both
words are frequent, and runs of three where both pairs are: bit filters of a fixed size tell the
tasks which ones are. A filter's false alarms bring some rare phrases along and change no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlex.config import cut_lineage
from meterlex.llm.hash_filter import hash_filter, passes
from meterlex.llm.words import TextBlock, map_blocks, mix, text_blocks

# Bytes that end a piece of text, which no phrase crosses, and those between its words.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD_BYTES = ~BREAKS & ~np.isin(np.arange(256), list(b" \t"))

# Texts are read in small blocks, as each byte takes many numbers while phrases are counted.
BLOCK_BYTES = 1 << 18

# For each of the two fingerprints: its base and the start of its byte codes.
_HASHES = ((0x9E3779B97F4A7C15, 11), (0xC2B2AE3D27D4EB4F, 12))
_GRAM = "fp long, check long"


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    """base ** i modulo 2**64 for i < 2**bits."""
    table = np.full(1 << bits, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """The polynomial of each values[start:end], from differences of the prefix polynomials."""
    bits = max(len(values).bit_length(), BLOCK_BYTES.bit_length())
    up, down = _powers(base, bits), _powers(pow(base, -1, 1 << 64), bits)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, up[: len(values)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * down[starts])


@lru_cache
def _byte_codes(seed: int) -> np.ndarray:
    codes = np.random.Generator(np.random.PCG64(seed)).integers(1, 1 << 63, 256, np.uint64)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


class PhraseBlock(TextBlock):
    """The words of a block of texts and the fingerprints of all their phrases."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts, WORD_BYTES, fold_case=True)
        piece = np.concatenate([[0], np.cumsum(BREAKS[self.data])])
        self.piece = piece[self.starts] + self.doc_of_word
        self.words = [_runs(_byte_codes(seed)[self.data], self.starts, self.ends, base) for base, seed in _HASHES]

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first word of each phrase of ``size`` words and its two fingerprints."""
        at = np.arange(max(len(self.starts) - size + 1, 0))
        at = at[self.piece[at] == self.piece[at + size - 1]]
        first, second = (_runs(w, at, at + size, base) for w, (base, _) in zip(self.words, _HASHES))
        return at, first, second


def _count_block(batch: pa.RecordBatch, size: int, parts: np.ndarray | None) -> pa.RecordBatch:
    block = PhraseBlock(batch.column("text"))
    at, fp, check = block.phrases(size)
    if parts is not None:
        begin, part, _ = block.phrases(size - 1)
        frequent = np.zeros(len(block.starts) + 1, bool)
        frequent[begin] = passes(parts, part)
        both = frequent[at] & frequent[at + 1]
        at, fp, check = at[both], fp[both], check[both]
    doc = block.doc_of_word[at]
    lang = batch.column("lang").dictionary_encode()
    own = mix(lang.indices.to_numpy().astype(np.uint64) + np.uint64(1))[doc]
    _, one, n = np.unique(fp ^ own, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [
            batch.column("lang").take(pa.array(doc[one])), pa.array(fp[one].view(np.int64)),
            pa.array(check[one].view(np.int64)), pa.array(n), batch.column("text_key").take(pa.array(doc[one])),
        ],
        ["lang", "fp", "check", "n", "text_key"],
    )


def _counts(texts: DataFrame, size: int, parts: np.ndarray | None, least: int) -> DataFrame:
    """How often each phrase of ``size`` words occurs in each language, with a text it is in."""
    found = map_blocks(texts, lambda b: _count_block(b, size, parts), f"lang string, {_GRAM}, n long, text_key long", block_bytes=BLOCK_BYTES)
    counts = found.groupBy("lang", "fp", "check").agg(F.sum("n").alias("n"), F.min("text_key").alias("text_key"))
    return cut_lineage(counts.where(F.col("n") >= least), "phrases").withColumn("size", F.lit(size))


def _read(batches: Iterator[pa.RecordBatch], max_words: int) -> Iterator[pa.RecordBatch]:
    """The words of the phrases wanted from each text."""
    for batch in text_blocks(batches, block_bytes=BLOCK_BYTES):
        block = PhraseBlock(batch.column("text"))
        wanted = batch.column("wanted")
        asked = wanted.flatten()
        doc = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
        own = mix(np.arange(block.n_docs, dtype=np.uint64) + np.uint64(1))
        data, out = block.data.tobytes(), []
        for size in range(1, max_words + 1):
            at, fp, check = block.phrases(size)
            if not len(at):
                continue
            key = fp ^ own[block.doc_of_word[at]]
            order = np.argsort(key)
            ask = asked.field("fp").to_numpy().view(np.uint64)
            place = order[np.minimum(np.searchsorted(key[order], ask ^ own[doc]), len(key) - 1)]
            same = (fp[place] == ask) & (check[place].view(np.int64) == asked.field("check").to_numpy())
            same &= asked.field("size").to_numpy() == size
            for k, p in zip(np.flatnonzero(same), at[place[same]]):
                words = [data[block.starts[w] : block.ends[w]].decode() for w in range(p, p + size)]
                out.append((k, [w.translate(_LOWER) for w in words]))
        rows = pa.array([k for k, _ in out], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [asked.field("fp").take(rows), asked.field("check").take(rows), pa.array([w for _, w in out], pa.list_(pa.string()))],
            ["fp", "check", "words"],
        )


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _worded(frequent: DataFrame, texts: DataFrame, max_words: int) -> DataFrame:
    """``frequent`` with the words of each phrase."""
    wanted = frequent.groupBy("text_key").agg(F.collect_set(F.struct("fp", "check", "size")).alias("wanted"))
    # Copies of a text hold the same phrases, so one of them is read.
    named = texts.select("text_key", "text").join(wanted.select("text_key"), "text_key", "left_semi")
    found = named.dropDuplicates(["text_key"]).join(wanted, "text_key").select("text", "wanted")
    words = found.mapInArrow(lambda b: _read(b, max_words), f"{_GRAM}, words array<string>")
    return frequent.drop("text_key").join(words.dropDuplicates(["fp", "check"]), ["fp", "check"])


def _weakest_cut(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with the cut into two parts that scores lowest."""
    parts = phrases.select("lang", F.col("words").alias("part"), F.col("n").alias("f"))
    cuts = phrases.where("size > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", F.slice("words", F.lit(1), F.col("cut")))
    cuts = cuts.withColumn("rest", F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut")))
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "f": count}), ["lang", side])
    # Integers of 38 digits: the products pass 64 bits.
    wide = cuts.selectExpr("*", "CAST(n AS DECIMAL(15, 0)) AS a", "CAST(l AS DECIMAL(15, 0)) * CAST(r AS DECIMAL(15, 0)) AS lr")
    scored = wide.withColumn("score", F.expr("(a * a * CAST(1000000 AS DECIMAL(7, 0))) DIV lr"))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("low")
    return scored.groupBy("lang", "words", "size", "n").agg(lowest).select("lang", "words", "size", "n", "low.score", "low.l", "low.r")


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    group_column: str = "lang",
    max_words: int = 3,
    least: int = 10,
    inside_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Phrases have two to ``max_words`` words, stand ``least`` times or more in the language's texts
    and cross neither punctuation nor line ends. ASCII case is ignored. With a occurrences, cut
    into parts that occur l and r times, a phrase scores a * a / (l * r) in millionths, at its
    lowest-scoring cut. A phrase is left out if a longer one that holds it occurs at least
    ``inside_percent`` as often.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score, ties in the order of
    the phrases. A null language is ``und``, a null text empty. Repeated rows count each time; no
    column besides text and language is read. A language without frequent phrases has no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(text.alias("text"), F.coalesce(F.col(group_column), F.lit("und")).alias("lang"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    levels = [_counts(texts, 1, None, 1)]
    totals = levels[0].groupBy("lang").agg(F.sum("n").alias("total"))
    levels[0] = levels[0].where(F.col("n") >= least)
    for size in range(2, max_words + 1):
        levels.append(_counts(texts, size, hash_filter(levels[-1], "fp"), least))
    frequent = levels[0]
    for level in levels[1:]:
        frequent = frequent.union(level)
    phrases = cut_lineage(_worded(frequent, texts, max_words), "worded")

    scored = _weakest_cut(phrases)
    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1),
        lambda k: F.transform(F.sequence(F.lit(1), F.col("size") - k + 1), lambda s: F.slice("words", s, k)),
    )))
    longer = phrases.where("size > 2").select("lang", inner.alias("words"), "n").groupBy("lang", "words").agg(F.max("n").alias("longer"))
    free = scored.join(longer, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    ranked = free.withColumn("phrase", F.array_join("words", " ")).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"
    )
