"""Line normalisation, tokenizing and stop-word removal, as column expressions.

Everything here is a built-in expression or an ``explode``, so it runs inside the
scan's generated code with no Python worker and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlex.functions.text import PUNCTUATION, normalize, split_tokens


def normalize_text(lines: DataFrame, deleted: str = PUNCTUATION) -> DataFrame:
    """(file_name, line_no, text): each line with the punctuation set deleted, lowercased."""
    return lines.select("file_name", "line_no", normalize(F.col("line"), deleted).alias("text"))


def tokenize(normalized: DataFrame) -> DataFrame:
    """(file_name, line_no, token_no, token): one row per token of each text split at
    single spaces; consecutive, leading or trailing spaces give empty tokens."""
    return normalized.select(
        "file_name",
        "line_no",
        F.posexplode(split_tokens(F.col("text"))).alias("_pos", "token"),
    ).select("file_name", "line_no", (F.col("_pos") + 1).alias("token_no"), "token")


def remove_stopwords(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokens that are not exactly a stop word (case-sensitive, no trimming).

    The stop list is deduplicated and joined as an anti-join. Spark broadcasts it
    while it is small, and then does not shuffle the tokens.
    """
    stops = stop_words.select(F.col("word").alias("token")).where(F.col("token").isNotNull()).distinct()
    return tokens.join(stops, "token", "left_anti").select(*tokens.columns)


def drop_empty_tokens(tokens: DataFrame) -> DataFrame:
    """Drop only the empty token; a token of a tab or of symbols stays (no trimming)."""
    return tokens.where(F.col("token") != "")


def kept_tokens(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Normalise, split and drop stop words: the token stream every word count uses."""
    return remove_stopwords(tokenize(normalize_text(lines)), stop_words)


def vocabulary_counts(kept: DataFrame) -> DataFrame:
    """One row per distinct kept token: occurrences ``n`` and distinct ``files``.

    Counting happens map-side before the shuffle, so a hot token costs one row per
    task rather than one per occurrence.
    """
    per_file = kept.groupBy("token", "file_name").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("token").agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).alias("files")
    )
