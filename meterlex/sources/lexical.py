"""Stop list and dictionary tables: declared schemas, loading and checks.

The dictionary is three tables: ``lexicon`` (senses of each lemma under each part of
speech), ``lemma_exceptions`` (irregular forms) and ``suffix_rules`` (detachment
rules). They are small and fixed; the corpus is what grows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from meterlex.sources.tables import read_table

STOP_WORD_SCHEMA = StructType([StructField("word", StringType())])

LEXICON_SCHEMA = StructType(
    [
        StructField("lemma", StringType()),
        StructField("pos", StringType()),
        StructField("sense_no", IntegerType()),
        StructField("sense_pos", StringType()),
        StructField("gloss", StringType()),
    ]
)

EXCEPTION_SCHEMA = StructType(
    [
        StructField("form", StringType()),
        StructField("pos", StringType()),
        StructField("lemma", StringType()),
        StructField("ord", IntegerType()),
    ]
)

RULE_SCHEMA = StructType(
    [
        StructField("pos", StringType()),
        StructField("suffix", StringType()),
        StructField("replacement", StringType()),
        StructField("ord", IntegerType()),
    ]
)

# Parts of speech a lemma is listed under: noun, verb, adjective, adverb.
PARTS_OF_SPEECH = ("n", "v", "a", "r")
# Parts of speech of a sense: the above plus 's', a satellite adjective.
SENSE_POS = ("n", "v", "a", "s", "r")


@dataclass(frozen=True)
class Dictionary:
    """The stop list and the three dictionary tables, as DataFrames."""

    stop_words: DataFrame
    lexicon: DataFrame
    exceptions: DataFrame
    rules: DataFrame


def load_dictionary(spark: SparkSession, data_dir: str) -> Dictionary:
    """Read the stop list and dictionary tables of ``data_dir`` under declared schemas."""
    return Dictionary(
        stop_words=read_table(spark, data_dir, "stop_words", STOP_WORD_SCHEMA),
        lexicon=read_table(spark, data_dir, "lexicon", LEXICON_SCHEMA),
        exceptions=read_table(spark, data_dir, "lemma_exceptions", EXCEPTION_SCHEMA),
        rules=read_table(spark, data_dir, "suffix_rules", RULE_SCHEMA),
    )


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A stop list kept as plain text, one word per line, as the ``word`` table.

    Lines are taken exactly as written (no trimming or case folding, like the stop
    test itself); empty lines are skipped.
    """
    lines = spark.read.schema(StructType([StructField("value", StringType())])).option(
        "lineSep", "\n"
    ).text(path)
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("word")).where(
        F.col("word") != ""
    )


def valid_lexicon(lexicon: DataFrame, any_sense: bool = False) -> DataFrame:
    """Lexicon rows with known part-of-speech codes, one row per (lemma, pos, sense_no).

    With ``any_sense``, the code of the sense itself need not be known.
    """
    return lexicon.where(
        F.col("lemma").isNotNull()
        & F.col("pos").isin(*PARTS_OF_SPEECH)
        & (F.lit(any_sense) | F.col("sense_pos").isin(*SENSE_POS))
        & F.col("sense_no").isNotNull()
    ).dropDuplicates(["lemma", "pos", "sense_no"])


def lexicon_first_senses(lexicon: DataFrame, any_sense: bool = False) -> DataFrame:
    """One row per (lemma, pos): the part of speech of its first sense and its number
    of senses. Lemmas compare exactly (case and underscores kept)."""
    return valid_lexicon(lexicon, any_sense).groupBy("lemma", "pos").agg(
        F.min_by("sense_pos", "sense_no").alias("first_sense_pos"),
        F.count(F.lit(1)).alias("senses"),
    )


def dictionary_checks(d: Dictionary) -> DataFrame:
    """Data checks over the dictionary tables as rows (table, check, failing_rows).

    Checks part-of-speech codes, missing values and key uniqueness; a count of 0
    means the check passed. All checks run as one union of small aggregates.
    """

    def check(table: str, name: str, df: DataFrame, bad) -> DataFrame:
        return df.agg(F.count_if(bad).alias("failing_rows")).select(
            F.lit(table).alias("table"), F.lit(name).alias("check"), "failing_rows"
        )

    def duplicates(table: str, df: DataFrame, key: list[str]) -> DataFrame:
        extra = df.groupBy(*key).count().agg(
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("failing_rows")
        )
        return extra.select(
            F.lit(table).alias("table"),
            F.lit("unique " + ",".join(key)).alias("check"),
            F.col("failing_rows").cast("bigint"),
        )

    lex, exc, rules = d.lexicon, d.exceptions, d.rules
    parts = [
        check("lexicon", "pos in n,v,a,r", lex, ~F.coalesce(F.col("pos").isin(*PARTS_OF_SPEECH), F.lit(False))),
        check("lexicon", "sense_pos in n,v,a,s,r", lex, ~F.coalesce(F.col("sense_pos").isin(*SENSE_POS), F.lit(False))),
        check("lexicon", "lemma present", lex, F.col("lemma").isNull()),
        duplicates("lexicon", lex, ["lemma", "pos", "sense_no"]),
        check("lemma_exceptions", "pos in n,v,a,r", exc, ~F.coalesce(F.col("pos").isin(*PARTS_OF_SPEECH), F.lit(False))),
        duplicates("lemma_exceptions", exc, ["form", "pos", "ord"]),
        check("suffix_rules", "pos in n,v,a,r", rules, ~F.coalesce(F.col("pos").isin(*PARTS_OF_SPEECH), F.lit(False))),
        check("suffix_rules", "suffix not empty", rules, F.coalesce(F.col("suffix") == "", F.lit(True))),
        duplicates("suffix_rules", rules, ["pos", "ord"]),
        check("stop_words", "word present", d.stop_words, F.col("word").isNull()),
    ]
    return reduce(DataFrame.unionByName, parts)
