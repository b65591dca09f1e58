"""Jobs over the document tables of a data folder, one function per registered query."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlex.config import new_output_dir
from meterlex.llm.contamination import build_index, find_passages, items_found, words_hit
from meterlex.llm.language_id import fit_filters, fold, predict_language
from meterlex.llm.line_cleaning import clean_lines
from meterlex.llm.near_duplicates import near_duplicate_groups
from meterlex.llm.page_text import extract_text
from meterlex.llm.periodic_runs import collapse_runs
from meterlex.llm.phrases import collocations
from meterlex.llm.quality_model import fit_quality, score_quality
from meterlex.llm.repeated_passages import remove_repeats
from meterlex.llm.secret_scan import KINDS, find_secrets, span_list
from meterlex.llm.source_mixing import mix_sources
from meterlex.llm.token_files import read_token_files, write_token_files
from meterlex.llm.toxicity import fit_grammar, labelled_texts, score_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article of every web page."""
    return extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a quality model trained on rules that vote."""
    docs = _table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its lines: counts, and whether it stays in the corpus."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix in which every source meets its target."""
    mix = mix_sources(_table(spark, data_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "rate")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(kind).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(span_list("assign", "access", "hex"), 256).alias("base_sha256"),
        span_list(*KINDS).alias("spans"),
    )


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text()


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and list where each one lies in the files."""
    path = new_output_dir(spark, "tokens")
    write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_json(), END_ID)
    return read_token_files(spark, path, with_ids=False)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of them is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = fold("doc_id", 5) == 0
    lexicon, weights = fit_grammar(labelled_texts(docs, labels.where(~held_out)))
    scores = score_toxicity(docs, lexicon, weights)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents; a quarter of them is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    found = predict_language(docs, fit_filters(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark passages in all documents: words hit and the items they come from."""
    index = build_index(_table(spark, data_dir, "documents"))
    found = find_passages(index, _table(spark, data_dir, "benchmark"))
    items, hit = items_found(F.col("matches")), words_hit(F.col("matches"))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near copies among all documents and mark the one to keep of each group."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def run_report(docs: DataFrame) -> DataFrame:
    """For documents (doc_id, text): the run of most periods, and digests of all runs and the rest."""
    found = collapse_runs(docs.select("doc_id", "text"))
    run = lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("first"), (-r["period"]).alias("shorter"), r["length"].alias("length"))
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    top = F.array_max(F.transform("runs", run))
    length, period = F.col("top")["length"], -F.col("top")["shorter"]
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top")["first"]).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"),
    )


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return collocations(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that stand in several places of all documents; digests of what is left."""
    found = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
