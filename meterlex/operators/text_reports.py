"""Reports on where words stand, who speaks them, and which may be misspelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlex.functions.text import normalize, split_tokens
from meterlex.operators.lexicon import annotate
from meterlex.operators.tokens import remove_stopwords

# Lines of a file that one task puts in order; a longer file is shared by several tasks.
BLOCK_LINES = 100_000


def word_concordance(tagged: DataFrame) -> DataFrame:
    """(word, file_name, n, line_nos): how often and on which lines a file has each word."""
    lines = tagged.groupBy("word", "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return lines.groupBy("word", "file_name").agg(
        F.sum("n").alias("n"), F.array_sort(F.collect_list("line_no")).alias("line_nos")
    )


def speakers(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``lines`` with ``tag``, the name if the line is a speaker tag, and ``speaker``, the
    last name tagged so far in the file (NULL before the first).

    Each block of lines is ordered by itself. The last tag before a block comes from a
    small table with one row per block.
    """
    name = F.nullif(F.regexp_extract("line", r"\A([A-Z]{2,})\.\z", 1), F.lit(""))
    lines = lines.withColumns({"tag": name, "_block": F.floor(F.col("line_no") / block_lines)})
    blocks = lines.groupBy("file_name", "_block").agg(
        F.max_by("tag", F.when(F.col("tag").isNotNull(), F.col("line_no"))).alias("_last")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_last", F.last("_last", ignorenulls=True).over(earlier))
    so_far = Window.partitionBy("file_name", "_block").orderBy("line_no")
    return (
        lines.join(blocks, ["file_name", "_block"])
        .withColumn("speaker", F.coalesce(F.last("tag", ignorenulls=True).over(so_far), "_last"))
        .drop("_block", "_last")
    )


def speaker_profiles(lines: DataFrame, stop_words: DataFrame, notes: DataFrame) -> DataFrame:
    """(file_name, speaker, speeches, lines, words, vocabulary) of everybody who speaks.

    A tag is carried along as a row without a token, so that speakers who say nothing
    are listed too. Stage directions, which start with a bracket, belong to nobody.
    """
    spoken = speakers(lines).where(F.col("speaker").isNotNull() & ~F.col("line").startswith("["))
    tokens = F.when(F.col("tag").isNotNull(), F.array(F.lit(None).cast("string"))).otherwise(
        split_tokens(normalize(F.col("line")))
    )
    tokens = spoken.select("file_name", "speaker", "line_no", "tag", F.explode(tokens).alias("token"))
    words = annotate(remove_stopwords(tokens, stop_words), notes)
    return (
        words.where(F.col("tag").isNotNull() | (F.col("word") != ""))
        .groupBy("file_name", "speaker")
        .agg(
            F.count("tag").alias("speeches"),
            F.count_distinct(F.when(F.col("word").isNotNull(), F.col("line_no"))).alias("lines"),
            F.count("word").alias("words"),
            F.count_distinct("word").alias("vocabulary"),
        )
    )


def _without_each(word: str) -> Column:
    """(place, rest) for every character that can be left out of the column ``word``."""
    return F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda i: F.struct(
            i.alias("place"),
            F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))).alias("rest"),
        ),
    )


def word_suggestions(unknown: DataFrame, lemmas: DataFrame) -> DataFrame:
    """(token, suggestion, n): the ``lemmas`` (lemma) one edit away from each unknown token.

    One character is replaced if both words are equal without the character at the same
    place; it is deleted or inserted if one word equals the other without a character. So
    the pairs come from one equi-join, and no two words are compared for nothing. Tokens
    that are two characters longer than any lemma have no suggestion and are left out first.
    """
    lemmas = lemmas.where(F.length("lemma") > 0).select("lemma").distinct()
    longest = lemmas.agg((F.max(F.length("lemma")) + 1).alias("_longest"))
    tokens = unknown.where(F.length("token") > 0).join(F.broadcast(longest), F.length("token") <= F.col("_longest"))

    def keys(word: str, whole: int, part: int) -> Column:
        """Place 0 holds shortened tokens and whole lemmas, place -1 the reverse."""
        shorter = _without_each(word)
        itself = F.array(F.struct(F.lit(whole).alias("place"), F.col(word).alias("rest")))
        parts = F.transform(shorter, lambda x: F.struct(F.lit(part).alias("place"), x["rest"].alias("rest")))
        return F.inline(F.concat(shorter, itself, F.array_distinct(parts)))

    left = tokens.select("token", "n", keys("token", -1, 0))
    right = lemmas.select(F.col("lemma").alias("suggestion"), keys("lemma", 0, -1))
    pairs = left.join(right, ["place", "rest"]).where("token != suggestion")
    return pairs.select("token", "suggestion", "n").distinct()
