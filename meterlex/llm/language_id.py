"""Tell the language of a text with one bit-sliced Bloom filter for all languages.

Every language has a Bloom filter of the short byte sequences that are common in it. The
filters lie side by side: slot i of the shared array holds bit i of each of them, so a
sequence's few slots, combined by AND, name all the languages that contain it. A language's
score is the share of a text's sequences that it contains, less what its filter would claim
by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlex.llm.words import TextBlock, map_blocks, text_blocks

GRAM_BYTES = 5
# Documents of each language to learn from, about; all of them if there are fewer.
FIT_DOCUMENTS = 3000
# A sequence belongs to a language if it makes up this share of its text. This bounds a
# language's sequences to 50,000, whatever the size of the corpus.
LEAST_SHARE = 2e-5
SLOTS_BITS = 20
UNKNOWN = "und"


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter slots of each sequence."""
    low = np.uint64((1 << SLOTS_BITS) - 1)
    return (grams & low).astype(np.int64), (grams >> np.uint64(40) & low).astype(np.int64)


@dataclass
class LanguageFilters:
    """``masks[slot, l // 64]`` has bit l % 64 set if the slot is taken in language l's filter."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = list(grams)
        masks = np.zeros((1 << SLOTS_BITS, -(-len(languages) // 64) or 1), np.uint64)
        chance = np.zeros(len(languages))
        for k, language in enumerate(languages):
            taken = np.zeros(1 << SLOTS_BITS, bool)
            for slots in _slots(grams[language]):
                taken[slots] = True
            masks[taken, k // 64] |= np.uint64(1 << k % 64)
            chance[k] = taken.mean() ** 2
        return cls(languages, masks, chance)

    def shares(self, column: pa.Array) -> np.ndarray:
        """For each text and language, the corrected share of sequences it contains."""
        block = TextBlock(column, fold_case=True)
        grams, doc = block.gram_hashes(GRAM_BYTES)
        one, two = _slots(grams)
        count = np.bincount(doc, minlength=block.n_docs)
        ends = np.concatenate([[0], np.cumsum(count)])
        out = np.zeros((block.n_docs, len(self.languages)))
        for part in range(self.masks.shape[1]):
            found = self.masks[one, part] & self.masks[two, part]
            for k in range(part * 64, min(len(self.languages), part * 64 + 64)):
                hits = np.cumsum((found >> np.uint64(k % 64) & np.uint64(1)).astype(np.int32), dtype=np.int64)
                hits = np.concatenate([[0], hits])[ends]
                out[:, k] = np.diff(hits) / np.maximum(count, 1)
        return np.clip((out - self.chance) / (1 - self.chance), 0, 1)


def fit_filters(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageFilters:
    """Learn the filters from labelled documents; rows without text or language are left out."""
    rows = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    if not sizes:
        return LanguageFilters.build({})
    part = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, FIT_DOCUMENTS / n))))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * part[F.col("lang")]

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, doc = TextBlock(batch.column("text"), fold_case=True).gram_hashes(GRAM_BYTES)
        names = batch.column("lang").dictionary_encode()
        language = names.indices.to_numpy(zero_copy_only=False)[doc]
        found = [np.unique(grams[language == k], return_counts=True) for k in range(len(names.dictionary))]
        return pa.RecordBatch.from_arrays(
            [
                names.dictionary.take(pa.array(np.repeat(np.arange(len(found)), [len(g) for g, _ in found]))),
                pa.array(np.concatenate([g for g, _ in found]).view(np.int64)),
                pa.array(np.concatenate([n for _, n in found])),
            ],
            ["lang", "gram", "n"],
        )

    counts = map_blocks(rows.where(chosen), count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").where(F.col("n") >= LEAST_SHARE * F.col("total"))
    table = common.select("lang", "gram").toArrow()
    names, grams = np.array(table.column("lang").to_pylist()), table.column("gram").to_numpy().view(np.uint64)
    return LanguageFilters.build({k: grams[names == k] for k in sizes})


def predict_language(
    docs: DataFrame, filters: LanguageFilters, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row.

    A text that is null or has no letter is ``und`` with a score of 0. Ties, and texts too
    short to tell, go to the language with more documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), has_letter.alias("has_letter")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in text_blocks(batches):
            known = batch.column("has_letter").to_numpy(zero_copy_only=False) & (len(names) > 1)
            shares = shared.value.shares(batch.column("text"))
            best = shares.argmax(axis=1) if len(names) > 1 else np.zeros(batch.num_rows, int)
            score = shares.max(axis=1, initial=0.0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                    pa.array(np.where(known, score, 0.0)),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")


def fold(id_column: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
