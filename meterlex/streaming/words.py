"""Corpus lines as a stream: running word counts.

Lines are normalised, split and stripped of stop words as they arrive, then joined
to the static dictionary annotations and counted
per word in update mode. Changed counts are published per micro-batch like the trip
aggregates, so restarts neither lose nor double-count lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlex.operators.lexicon import annotations
from meterlex.operators.tokens import kept_tokens
from meterlex.operators.words import tag_tokens, word_counts
from meterlex.config import MAX_FILE_AGE, cut_lineage
from meterlex.sources.lexical import Dictionary
from meterlex.sources.text import LINE_SCHEMA
from meterlex.streaming.trips import current_rows, publish_changes


def line_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Line records (file_name, line_no, line) arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source).select("file_name", "line_no", "line")


def stream_word_counts(
    spark: SparkSession,
    source: str,
    dictionary: Dictionary,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
):
    """Maintain word counts while lines stream in, against static dictionary tables."""
    notes = cut_lineage(annotations(dictionary))
    kept = kept_tokens(line_stream(spark, source, max_files_per_trigger, file_pattern), dictionary.stop_words)
    updates = word_counts(tag_tokens(kept, notes))
    return publish_changes(updates, out_dir, checkpoint, available_now)


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_rows(spark, out_dir, ["word"])
