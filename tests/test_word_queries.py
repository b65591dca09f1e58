"""Each corpus job against its expected-result SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from meterlex.plans import word_queries as q
from meterlex.plans import word_sql as sql
from tests.compare import assert_same_bag

CASES = {
    "normalize_text": sql.NORMALIZE_TEXT,
    "tokenize": sql.TOKENIZE,
    "remove_stopwords": sql.REMOVE_STOPWORDS,
    "vocabulary_counts": sql.VOCABULARY_COUNTS,
    "lexicon_first_senses": sql.LEXICON_FIRST_SENSES,
    "lemmatize_nouns": sql.LEMMATIZE_NOUNS,
    "lemmatize_verbs": sql.LEMMATIZE_VERBS,
    "categorize_words": sql.CATEGORIZE_WORDS,
    "tag_tokens": sql.TAG_TOKENS,
    "word_counts": sql.WORD_COUNTS,
    "word_counts_by_category": sql.WORD_COUNTS_BY_CATEGORY,
    "word_frequency_top_n": sql.WORD_FREQUENCY_TOP_N,
    "top_words_by_category": sql.TOP_WORDS_BY_CATEGORY,
    "lemma_category_conflicts": sql.LEMMA_CATEGORY_CONFLICTS,
    "unknown_words": sql.UNKNOWN_WORDS,
    "lexicon_coverage_by_file": sql.LEXICON_COVERAGE_BY_FILE,
    "top_words_per_file": sql.TOP_WORDS_PER_FILE,
    "word_bigrams": sql.WORD_BIGRAMS,
    "word_concordance": sql.WORD_CONCORDANCE,
    "speaker_profiles": sql.SPEAKER_PROFILES,
    "tf_idf_by_file": sql.TF_IDF_BY_FILE,
    "category_share_by_file": sql.CATEGORY_SHARE_BY_FILE,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, sf001, name):
    df = getattr(q, name)(spark, sf001)
    assert_same_bag(df, sf001, CASES[name])


@pytest.mark.parametrize(
    "name", ["remove_stopwords", "vocabulary_counts", "tag_tokens", "word_counts", "unknown_words"]
)
def test_odd_rows_match_expected_sql(spark, odd_dir, name):
    df = getattr(q, name)(spark, odd_dir)
    assert_same_bag(df, odd_dir, CASES[name])
