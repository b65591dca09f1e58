"""Word statistics over tagged tokens: counts, top words, per-file figures, pairs.

``tagged`` below is the output of :func:`tag_tokens`: one row per kept token with its
counted ``word`` and ``category``. Counting is always a grouped aggregate with
map-side partial counts, so a very frequent word costs one row per task before the
shuffle; top-N cuts are window limits that Spark applies per task before the shuffle
as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlex.config import cut_lineage
from meterlex.operators.lexicon import annotate

CATEGORIES = ("noun", "verb", "adjective", "adverb")


def tag_tokens(kept: DataFrame, notes: DataFrame) -> DataFrame:
    """Each kept token with its counted word (verb lemma of its noun lemma) and the
    category of the original token; rows whose word is empty are dropped."""
    return (
        annotate(kept, notes)
        .where(F.col("word") != "")
        .select("file_name", "line_no", "token_no", "token", "word", "category")
    )


def count_words(kept: DataFrame, notes: DataFrame, *columns: str) -> DataFrame:
    """(*columns, n): occurrences by any of word, category and file_name.

    Equal tokens are counted before they are looked up, so the dictionary join sees each
    distinct token once (per file), however often it occurs.
    """
    place = [c for c in columns if c == "file_name"]
    tokens = kept.groupBy(*place, "token").agg(F.count(F.lit(1)).alias("n"))
    return annotate(tokens, notes).where(F.col("word") != "").groupBy(*columns).agg(F.sum("n").alias("n"))


def rank_words(counts: DataFrame) -> DataFrame:
    """(position, word, n) of all words by frequency, ties by word (code points).

    The words are cut into ranges of that order. Each range is numbered by itself, from
    the number of words in the ranges before it, so no task holds the whole vocabulary.
    """
    order = [F.col("n").desc(), F.col("word")]
    ranges = cut_lineage(counts.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")).select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_place", place).join(starts, "_range").select(
        (F.col("_start") + F.col("_place")).cast("int").alias("position"), "word", "n"
    )


def word_counts(tagged: DataFrame) -> DataFrame:
    """(word, n): occurrences of every counted word over the whole corpus."""
    return tagged.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts_by_category(tagged: DataFrame) -> DataFrame:
    """(category, word, n): occurrences of every counted word within each category."""
    return tagged.groupBy("category", "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, n: int) -> DataFrame:
    """(position, word, n): the ``n`` most frequent words, ties by word (code points).

    ``orderBy().limit()`` plans as a per-task top-N followed by a merge of at most
    ``n`` rows per task, so no task sees the whole vocabulary.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word"))).alias("position"),
        "word",
        "n",
    )


def top_per_group(counts: DataFrame, group: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Per ``group``, the ``n`` rows with the largest ``n`` column, ties by word."""
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col("word"))
    return (
        counts.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= n)
        .select(group, rank_col, "word", "n")
    )


def top_words_by_category(tagged: DataFrame, n: int = 20) -> DataFrame:
    """(category, rank, word, n): the ``n`` most frequent words in each category."""
    return top_per_group(word_counts_by_category(tagged), "category", n)


def top_words_per_file(tagged: DataFrame, k: int = 5) -> DataFrame:
    """(file_name, rank, word, n): the ``k`` most frequent counted words of each file."""
    per_file = tagged.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))
    return top_per_group(per_file, "file_name", k)


def lemma_category_conflicts(by_category: DataFrame) -> DataFrame:
    """Words tagged with two or more categories, with their total count and the
    category most of their occurrences carry (ties to the first in code points)."""
    return (
        by_category.groupBy("word")
        .agg(
            F.array_sort(F.collect_set("category")).alias("categories"),
            F.sum("n").alias("n"),
            F.min(F.struct(-F.col("n"), F.col("category"))).alias("_top"),
        )
        .where(F.size("categories") >= 2)
        .select("word", "categories", "n", F.col("_top.category").alias("top_category"))
    )


def unknown_words(annotated_vocabulary: DataFrame) -> DataFrame:
    """(token, n, files) of non-empty kept tokens the dictionary cannot place at all."""
    return annotated_vocabulary.where(~F.col("known") & (F.col("token") != "")).select(
        "token", "n", "files"
    )


def lexicon_coverage_by_file(annotated_kept: DataFrame) -> DataFrame:
    """Per file: non-empty kept tokens, how many the dictionary recognises, and the share."""
    return (
        annotated_kept.where(F.col("token") != "")
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("kept"), F.count_if(F.col("known")).alias("known"))
        .withColumn("coverage", F.col("known") / F.col("kept"))
    )


def word_bigrams(tagged: DataFrame) -> DataFrame:
    """(first, second, n): counts of consecutive counted words within each line.

    Consecutive means adjacent among the line's tagged rows by token_no, so removed
    stop words and empty tokens do not break a pair; pairs never cross lines. The
    window is partitioned by line, which spreads evenly however hot a word is.
    """
    w = Window.partitionBy("file_name", "line_no").orderBy("token_no")
    pairs = tagged.select(
        F.col("word").alias("first"), F.lead("word").over(w).alias("second")
    ).where(F.col("second").isNotNull())
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def tf_idf_by_file(pairs: DataFrame) -> DataFrame:
    """Term frequency x inverse file frequency of each (file_name, word, n) of ``pairs``,
    which is read several times and should be a written table.

    tf = n / rows of the file, idf = ln(F / df) with F the number of files and df the
    files containing the word. File totals and F are small aggregates; F enters as
    a scalar subquery.
    """
    return pairs.sparkSession.sql(
        """
        WITH file_rows AS (SELECT file_name, sum(n) AS rows FROM {pairs} GROUP BY file_name),
             doc_freq AS (SELECT word, count(*) AS df FROM {pairs} GROUP BY word),
             files AS (SELECT count(*) AS f FROM file_rows)
        SELECT p.file_name, p.word, p.n,
               p.n / r.rows AS tf,
               d.df,
               ln((SELECT f FROM files) / d.df) AS idf,
               (p.n / r.rows) * ln((SELECT f FROM files) / d.df) AS tf_idf
        FROM {pairs} p
        JOIN file_rows r ON p.file_name = r.file_name
        JOIN doc_freq d ON p.word = d.word
        """,
        pairs=pairs,
    )


def category_share_by_file(tagged: DataFrame) -> DataFrame:
    """Per file: tagged tokens, counts per category, and the noun share."""
    counts = [F.count_if(F.col("category") == c).alias(c + "s") for c in CATEGORIES]
    return (
        tagged.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("tokens"), *counts)
        .withColumn("noun_share", F.col("nouns") / F.col("tokens"))
    )


def approx_distinct_tokens_per_file(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per file: exact non-empty kept token count and a HyperLogLog++ estimate of its
    distinct tokens (relative standard deviation ``rsd``), in one pass."""
    return (
        kept.where(F.col("token") != "")
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("tokens"),
            F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens"),
        )
    )


def approx_top_words(tagged: DataFrame, share: float = 0.005, slack: float = 0.0005) -> DataFrame:
    """Heavy hitters: words making up at least ``share`` of all tagged tokens.

    Counts are combined map-side per task, so every task ships at most its own
    vocabulary; the threshold is applied against the total as a scalar subquery.
    Words are kept from ``share - slack`` up, which reports every word at or above
    ``share`` and none below ``share - 2 * slack``.
    """
    spark = tagged.sparkSession
    counts = word_counts(tagged)
    # The total is the sum of the same counts, so both sides share one aggregate.
    return spark.sql(
        "SELECT word, n AS n_est FROM {counts} "
        "WHERE n >= (SELECT sum(n) FROM {counts}) * {threshold}",
        counts=counts,
        threshold=share - slack,
    )

