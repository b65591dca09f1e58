"""Lemmas and word categories from dictionary tables, as joins.

For a form f and part of speech p, the candidates are f itself (order 0); then the
lemmas that ``lemma_exceptions`` lists for (f, p) (their ``ord``) if there are any,
otherwise f with each matching suffix rule of p applied once (the rule's ``ord``).
A candidate counts only if ``lexicon`` lists it under p. The lemma L(f, p) is the
counting candidate with the fewest characters, ties to the lowest order; f if none
counts.

Instead of generating candidates from every token, the candidate table is built in
reverse from the dictionary: a rule (suffix s, replacement r) reaches the lexicon
entry e from exactly one form, e without its ending r plus s. So the table of every
(form, pos, candidate) that can count is computed once from the three small
dictionary tables, and its size depends on the dictionary, never on the corpus. The
corpus side is then a single equi-join of tokens against the per-form
:func:`annotations` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlex.sources.lexical import Dictionary, lexicon_first_senses

# Word category of a first sense's part of speech; anything else (such as 's',
# a satellite adjective) falls back to noun.
CATEGORY_OF_SENSE = {"n": "noun", "v": "verb", "a": "adjective", "r": "adverb"}
DEFAULT_CATEGORY = "noun"

# Order in which parts of speech are tried when categorising a token.
CATEGORY_POS_ORDER = ("n", "v", "a", "r")


def lemma_candidates(d: Dictionary, entries: DataFrame | None = None) -> DataFrame:
    """Every counting candidate (form, pos, lemma, ord) the dictionary allows.

    ``entries`` are the distinct (lemma, pos) pairs of the lexicon; they are derived
    from ``d.lexicon`` when not given.
    """
    if entries is None:
        entries = lexicon_first_senses(d.lexicon, any_sense=True).select("lemma", "pos")
    itself = entries.select(F.col("lemma").alias("form"), "pos", "lemma", F.lit(0).alias("ord"))
    exceptions = d.exceptions.where(
        F.col("form").isNotNull() & F.col("lemma").isNotNull() & F.col("ord").isNotNull()
    ).select("form", "pos", "lemma", "ord")
    listed_exceptions = exceptions.join(entries, ["lemma", "pos"], "left_semi")
    rules = d.rules.where(
        (F.length("suffix") > 0) & F.col("replacement").isNotNull() & F.col("ord").isNotNull()
    ).select("pos", "suffix", "replacement", "ord")
    reached = entries.join(rules, "pos").where(F.col("lemma").endswith(F.col("replacement")))
    stem = F.expr("substring(lemma, 1, length(lemma) - length(replacement))")
    by_rule = reached.select(F.concat(stem, F.col("suffix")).alias("form"), "pos", "lemma", "ord")
    # Suffix rules apply only to forms without an exception under that part of speech.
    by_rule = by_rule.join(exceptions.select("form", "pos").distinct(), ["form", "pos"], "left_anti")
    return itself.unionByName(listed_exceptions).unionByName(by_rule)


def _pick(order: list[Column]) -> Column:
    """A struct that orders candidates by ``order`` and carries the lemma and pos."""
    return F.struct(*order, F.col("lemma").alias("_lemma"), F.col("pos").alias("_pos"))


def _best_per_form(candidates: DataFrame) -> DataFrame:
    """Per form, in one aggregation: the noun lemma L(form, 'n'), the verb lemma
    L(form, 'v') and the (lemma, pos) that decides the category.

    L(f, p) takes the fewest characters, then the lowest order. The category comes
    from the first part of speech in n, v, a, r order with a candidate, then the
    lowest order, fewer characters and code points. Minima over structs skip the
    NULLs that the conditions leave for other parts of speech.
    """
    length, order = F.length("lemma").alias("_len"), F.col("ord").alias("_ord")
    rank = F.array_position(
        F.array(*[F.lit(p) for p in CATEGORY_POS_ORDER]), F.col("pos")
    ).alias("_rank")
    return candidates.groupBy("form").agg(
        F.min(F.when(F.col("pos") == "n", _pick([length, order]))).alias("_n"),
        F.min(F.when(F.col("pos") == "v", _pick([length, order]))).alias("_v"),
        F.min(_pick([rank, order, length])).alias("_c"),
    )


def annotations(d: Dictionary) -> DataFrame:
    """Per form with any counting candidate: its noun lemma, counted word and category.

    noun_lemma = L(form, 'n'); word = L(noun_lemma, 'v'); category from the first
    sense of the deciding (lemma, pos). A form absent from this table is unknown to
    the dictionary: its noun lemma and word are the form itself and its category is
    noun. The table is derived from the dictionary alone, so its size is bounded by
    the dictionary's, whatever the corpus.

    Plan: the per-form winners come from one aggregation over the candidate table;
    the verb pass is a lookup of the per-form table by the noun lemma and the
    category a lookup of the first-sense table. All inputs are small fixed tables,
    so re-deriving a shared piece is cheaper than writing it out; callers write the
    finished table once.
    """
    senses = lexicon_first_senses(d.lexicon, any_sense=True)
    best = _best_per_form(lemma_candidates(d, senses.select("lemma", "pos")))
    per_form = best.select(
        "form",
        F.coalesce(F.col("_n._lemma"), F.col("form")).alias("noun_lemma"),
        F.col("_c._lemma").alias("_c_lemma"),
        F.col("_c._pos").alias("_c_pos"),
    )
    verbs = best.where(F.col("_v").isNotNull()).select(
        F.col("form").alias("noun_lemma"), F.col("_v._lemma").alias("_verb")
    )
    category = F.coalesce(
        F.element_at(
            F.create_map(*[x for kv in CATEGORY_OF_SENSE.items() for x in map(F.lit, kv)]),
            F.col("first_sense_pos"),
        ),
        F.lit(DEFAULT_CATEGORY),
    )
    first = senses.select(
        F.col("lemma").alias("_c_lemma"), F.col("pos").alias("_c_pos"), "first_sense_pos"
    )
    return (
        per_form.join(verbs, "noun_lemma", "left")
        .join(first, ["_c_lemma", "_c_pos"], "left")
        .select(
            "form",
            "noun_lemma",
            F.coalesce(F.col("_verb"), F.col("noun_lemma")).alias("word"),
            category.alias("category"),
        )
    )


def lemma_map(candidates: DataFrame, pos: str) -> DataFrame:
    """(form, lemma) = L(form, pos) for every form with a counting candidate under pos."""
    best = candidates.where(F.col("pos") == pos).groupBy("form").agg(
        F.min(_pick([F.length("lemma").alias("_len"), F.col("ord").alias("_ord")])).alias("_b")
    )
    return best.select("form", F.col("_b._lemma").alias("lemma"))


def annotate(tokens: DataFrame, notes: DataFrame, token_col: str = "token") -> DataFrame:
    """Add noun_lemma, word, category and ``known`` to each row of ``tokens``.

    ``notes`` is the :func:`annotations` table. Spark broadcasts it while it is
    small, and then does not shuffle the tokens.
    """
    looked_up = tokens.join(notes.withColumnRenamed("form", token_col).withColumn("_known", F.lit(True)),
        token_col,
        "left",
    )
    return looked_up.withColumns(
        {
            "noun_lemma": F.coalesce(F.col("noun_lemma"), F.col(token_col)),
            "word": F.coalesce(F.col("word"), F.col(token_col)),
            "category": F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY)),
            "known": F.coalesce(F.col("_known"), F.lit(False)),
        }
    ).drop("_known")
