"""A hand-made corpus and dictionary with known answers for every text step.

The lines and dictionary rows are made up for the test.
"""

from __future__ import annotations

import pytest

from meterlex.operators import lexicon as lx
from meterlex.operators import tokens as tk
from meterlex.operators import words as wd
from meterlex.sources.lexical import Dictionary

LINES = [
    "The cats chased mice, and the CAT chases!",
    "Don't  run; running quickly",
    "",
    "Leaves fall (softly) -- good,bad",
    "wills \t tiny better",
]
STOP_WORDS = ["the", "and", "don't", "will"]
# lemma, pos, part of speech of its first sense
LEXICON = [
    ("cat", "n", "n"), ("mouse", "n", "n"), ("chase", "n", "n"), ("run", "n", "n"),
    ("running", "n", "n"), ("leaf", "n", "n"), ("leave", "n", "n"), ("fall", "n", "n"),
    ("will", "n", "n"), ("chase", "v", "v"), ("run", "v", "v"), ("leave", "v", "v"),
    ("fall", "v", "v"), ("good", "a", "a"), ("tiny", "a", "s"), ("quickly", "r", "r"),
]
EXCEPTIONS = [("mice", "n", "mouse", 1), ("running", "v", "run", 1), ("better", "a", "good", 1)]
# Detachment rules by part of speech, in rule order: suffix -> replacement.
RULES = {
    "n": [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"), ("ches", "ch"),
          ("shes", "sh"), ("men", "man"), ("ies", "y")],
    "v": [("s", ""), ("ies", "y"), ("es", "e"), ("es", ""), ("ed", "e"), ("ed", ""),
          ("ing", "e"), ("ing", "")],
    "a": [("er", ""), ("est", ""), ("er", "e"), ("est", "e")],
}


@pytest.fixture(scope="module")
def dictionary(spark):
    rules = [(p, s, r, i + 1) for p, rs in RULES.items() for i, (s, r) in enumerate(rs)]
    return Dictionary(
        stop_words=spark.createDataFrame([(w,) for w in STOP_WORDS], "word string"),
        lexicon=spark.createDataFrame(
            [(lemma, pos, 1, sense, None) for lemma, pos, sense in LEXICON],
            "lemma string, pos string, sense_no int, sense_pos string, gloss string",
        ),
        exceptions=spark.createDataFrame(EXCEPTIONS, "form string, pos string, lemma string, ord int"),
        rules=spark.createDataFrame(rules, "pos string, suffix string, replacement string, ord int"),
    )


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        [("f.txt", i + 1, line) for i, line in enumerate(LINES)],
        "file_name string, line_no bigint, line string",
    )


@pytest.fixture(scope="module")
def tagged(lines, dictionary):
    kept = tk.kept_tokens(lines, dictionary.stop_words)
    return wd.tag_tokens(kept, lx.annotations(dictionary))


def test_token_counts(lines, dictionary):
    tokens = tk.tokenize(tk.normalize_text(lines))
    assert tokens.count() == 23
    kept = tk.kept_tokens(lines, dictionary.stop_words)
    assert kept.count() == 20
    assert kept.where("token = ''").count() == 2


def test_words_and_categories(tagged):
    got = {r["token"]: (r["word"], r["category"]) for r in tagged.collect()}
    assert tagged.count() == 18
    expected = {
        "cats": ("cat", "noun"), "cat": ("cat", "noun"), "mice": ("mouse", "noun"),
        "chased": ("chase", "verb"), "chases": ("chase", "noun"), "run": ("run", "noun"),
        "running": ("run", "noun"), "leaves": ("leaf", "noun"), "fall": ("fall", "noun"),
        "dont": ("dont", "noun"), "wills": ("will", "noun"), "quickly": ("quickly", "adverb"),
        "better": ("better", "adjective"), "tiny": ("tiny", "noun"),
        "(softly)": ("(softly)", "noun"), "--": ("--", "noun"), "goodbad": ("goodbad", "noun"),
        "\t": ("\t", "noun"),
    }
    assert got == expected


def test_counts_and_top(tagged):
    counts = wd.word_counts(tagged)
    assert counts.count() == 15
    top = [(r["word"], r["n"]) for r in wd.top_words(counts, 3).orderBy("position").collect()]
    assert top == [("cat", 2), ("chase", 2), ("run", 2)]


def test_spark_lowercasing_special_cases(spark):
    from pyspark.sql import functions as F

    from meterlex.functions.text import normalize

    df = spark.createDataFrame([("ΟΔΟΣ İstanbul",)], "line string")
    out = df.select(normalize(F.col("line")).alias("t")).first()["t"]
    assert out == "οδος i̇stanbul"


def test_dictionary_checks_count_each_fault(spark):
    from meterlex.sources.lexical import dictionary_checks, lexicon_first_senses

    # A made-up dictionary with one fault of each kind the checks look for.
    faulty = Dictionary(
        stop_words=spark.createDataFrame([("the",), (None,)], "word string"),
        lexicon=spark.createDataFrame(
            [
                ("cat", "n", 1, "n", None),
                ("cat", "n", 1, "n", None),  # duplicate key
                ("cat", "x", 1, "n", None),  # unknown pos
                ("dog", "n", 1, "q", None),  # unknown sense pos
                (None, "n", 1, "n", None),  # missing lemma
                ("dog", "n", 2, "n", None),
            ],
            "lemma string, pos string, sense_no int, sense_pos string, gloss string",
        ),
        exceptions=spark.createDataFrame(
            [("mice", "n", "mouse", 1), ("mice", "n", "mouse", 1), ("geese", "z", "goose", 1)],
            "form string, pos string, lemma string, ord int",
        ),
        rules=spark.createDataFrame(
            [("n", "s", "", 1), ("n", "", "", 2), ("n", "es", "", 2)],
            "pos string, suffix string, replacement string, ord int",
        ),
    )
    got = {(r["table"], r["check"]): r["failing_rows"] for r in dictionary_checks(faulty).collect()}
    assert got == {
        ("lexicon", "pos in n,v,a,r"): 1,
        ("lexicon", "sense_pos in n,v,a,s,r"): 1,
        ("lexicon", "lemma present"): 1,
        ("lexicon", "unique lemma,pos,sense_no"): 1,
        ("lemma_exceptions", "pos in n,v,a,r"): 1,
        ("lemma_exceptions", "unique form,pos,ord"): 1,
        ("suffix_rules", "pos in n,v,a,r"): 0,
        ("suffix_rules", "suffix not empty"): 1,
        ("suffix_rules", "unique pos,ord"): 1,
        ("stop_words", "word present"): 1,
    }
    senses = {(r["lemma"], r["pos"]): (r["first_sense_pos"], r["senses"])
              for r in lexicon_first_senses(faulty.lexicon).collect()}
    # Bad codes and missing lemmas are left out; the duplicate counts once.
    assert senses == {("cat", "n"): ("n", 1), ("dog", "n"): ("n", 1)}
