"""Corpus jobs as functions of (spark, data_dir): each reads the line table and the
dictionary tables of ``data_dir`` and returns its result as a DataFrame.

The dictionary annotations (noun lemma, counted word and category per known form)
are derived from the dictionary alone, materialised once per job in the shared
checkpoint folder, and then joined to the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlex.config import cut_lineage, new_output_dir
from meterlex.operators import lexicon as lx
from meterlex.operators import text_reports as tr
from meterlex.operators import tokens as tk
from meterlex.operators import words as wd
from meterlex.operators.style import closest_by_style
from meterlex.operators.word_context import categories_in_context
from meterlex.sources.lexical import (
    Dictionary,
    dictionary_checks as dictionary_checks_of,
    lexicon_first_senses as first_senses,
    load_dictionary,
)
from meterlex.functions.text import normalize, split_tokens
from meterlex.sources.text import load_lines, read_plain_lines

TOP_N = 20


def _dictionary(spark: SparkSession, data_dir: str) -> Dictionary:
    return load_dictionary(spark, data_dir)


def _kept(spark: SparkSession, data_dir: str, d: Dictionary | None = None) -> DataFrame:
    d = d or _dictionary(spark, data_dir)
    return tk.kept_tokens(load_lines(spark, data_dir), d.stop_words)


def _notes(d: Dictionary) -> DataFrame:
    return cut_lineage(lx.annotations(d))


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _dictionary(spark, data_dir)
    return wd.tag_tokens(_kept(spark, data_dir, d), _notes(d))


def _counted(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    d = _dictionary(spark, data_dir)
    return wd.count_words(_kept(spark, data_dir, d), _notes(d), *columns)


def _annotated_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct kept tokens with counts and their annotations (vocabulary-sized)."""
    d = _dictionary(spark, data_dir)
    vocab = tk.vocabulary_counts(_kept(spark, data_dir, d))
    return lx.annotate(vocab, _notes(d))


# --- lines and tokens -----------------------------------------------------------------------


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.normalize_text(load_lines(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.tokenize(tk.normalize_text(load_lines(spark, data_dir)))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, data_dir)


def vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.vocabulary_counts(_kept(spark, data_dir))


# --- dictionary ---------------------------------------------------------------------------------


def lexicon_first_senses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the dictionary tables, write the checks, the first-sense table and the
    form annotations as lookup tables, and return the first-sense table."""
    d = _dictionary(spark, data_dir)
    out = new_output_dir(spark, "lexicon")
    dictionary_checks_of(d).write.mode("overwrite").parquet(f"{out}/checks")
    first_senses(d.lexicon).write.mode("overwrite").parquet(f"{out}/first_senses")
    lx.annotations(d).write.mode("overwrite").parquet(f"{out}/annotations")
    return spark.read.parquet(f"{out}/first_senses")


def lemmatize_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = _annotated_vocabulary(spark, data_dir)
    return vocab.select("token", F.col("noun_lemma").alias("lemma"))


def lemmatize_verbs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _annotated_vocabulary(spark, data_dir).select("token", "noun_lemma", "word")


def categorize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _annotated_vocabulary(spark, data_dir).select("token", "category")


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.unknown_words(_annotated_vocabulary(spark, data_dir))


def lexicon_coverage_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _dictionary(spark, data_dir)
    return wd.lexicon_coverage_by_file(lx.annotate(_kept(spark, data_dir, d), _notes(d)))


# --- tagged tokens and counts ----------------------------------------------------------------------


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tagged(spark, data_dir)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counted(spark, data_dir, "word")


def word_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counted(spark, data_dir, "category", "word")


def word_frequency_top_n(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Whole word-frequency job: tokens, stop words, lemmas, counts; writes the word
    counts table and returns the ``n`` most frequent words."""
    out = new_output_dir(spark, "word_counts")
    _counted(spark, data_dir, "word").write.mode("overwrite").parquet(out)
    return wd.top_words(spark.read.parquet(out), n)


def word_frequency_top_500(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-frequency report with the 500 most frequent words."""
    return word_frequency_top_n(spark, data_dir, n=500)


def word_frequency_of_files(spark: SparkSession, files_dir: str, data_dir: str) -> DataFrame:
    """The word-frequency job on the plain-text files under ``files_dir``, with the
    dictionary of ``data_dir``: writes the word counts table and ranks all words."""
    d = _dictionary(spark, data_dir)
    tokens = read_plain_lines(spark, files_dir).select(F.explode(split_tokens(normalize(F.col("line")))).alias("token"))
    out = new_output_dir(spark, "word_counts")
    wd.count_words(tk.remove_stopwords(tokens, d.stop_words), _notes(d), "word").write.parquet(out)
    return wd.rank_words(spark.read.parquet(out))


def word_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the files and lines in which every counted word occurs."""
    return cut_lineage(tr.word_concordance(_tagged(spark, data_dir)), "concordance")


def speaker_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every speaker of a play says, and with how many different words."""
    d = _dictionary(spark, data_dir)
    return tr.speaker_profiles(load_lines(spark, data_dir), d.stop_words, _notes(d))


def unknown_word_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary words one edit away from the words that the dictionary lacks."""
    lemmas = _dictionary(spark, data_dir).lexicon.select("lemma")
    return tr.word_suggestions(unknown_words(spark, data_dir), lemmas)


def top_words_by_category(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Whole tagging job: writes the tagged token table, then returns the ``n`` most
    frequent words of each category computed from the written table."""
    out = new_output_dir(spark, "tagged_tokens")
    _tagged(spark, data_dir).write.mode("overwrite").parquet(out)
    return wd.top_words_by_category(spark.read.parquet(out), n)


def lemma_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.lemma_category_conflicts(_counted(spark, data_dir, "category", "word"))


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.top_words_per_file(_tagged(spark, data_dir), k=5)


def word_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.word_bigrams(_tagged(spark, data_dir))


def tf_idf_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.tf_idf_by_file(cut_lineage(_counted(spark, data_dir, "file_name", "word"), "file_words"))


def category_share_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.category_share_by_file(_tagged(spark, data_dir))


def approx_distinct_tokens_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.approx_distinct_tokens_per_file(_kept(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.approx_top_words(_tagged(spark, data_dir))


def word_category_guesser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word categories from the spelling of dictionary lemmas, then guess the
    category of every non-empty kept token the dictionary cannot place.

    Returns (token, n, files, guessed_category, confidence) for those unknown tokens.
    """
    from meterlex.operators import learning as ml

    d = _dictionary(spark, data_dir)
    model = ml.train_category_guesser(ml.category_training_rows(first_senses(d.lexicon)))
    vocab = lx.annotate(tk.vocabulary_counts(_kept(spark, data_dir, d)), _notes(d))
    unknown = wd.unknown_words(vocab).withColumn("word", F.col("token"))
    return ml.guess_categories(model, unknown).select(
        "token", "n", "files", "guessed_category", "confidence"
    )


def dictionary_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data checks over the stop list and dictionary tables: (table, check, failing_rows)."""
    return dictionary_checks_of(_dictionary(spark, data_dir))


def drop_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tokens without the empty token (tabs and symbols stay)."""
    return tk.drop_empty_tokens(_kept(spark, data_dir))


def word_categories_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each word is used as noun, verb, adjective or adverb, judged by its neighbours."""
    return categories_in_context(load_lines(spark, data_dir), _dictionary(spark, data_dir))


def closest_plays_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every play the one closest in style, by how often it uses the 150 commonest words."""
    return closest_by_style(load_lines(spark, data_dir))
