"""Find passwords, access keys and other random strings in texts.

Three kinds of secret have a form of their own: values assigned to a telling name, cloud
access keys, and long hexadecimal strings. Others only stand out by their randomness. For
these, a window slides over every long string of letters and digits, and the Shannon entropy
of its characters is kept up to date by counting the character that enters and the one that
leaves. What counts as random depends on the class of characters that the string is made of.

The scan uses SQL functions only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
# Unbroken strings of at least this length, with a digit, are looked at for randomness.
WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"
# Least entropy, in bits, of the most random window of a string of each class.
LEAST_ENTROPY = {"digits": 3.0, "hex": 3.0, "alphanumeric": 3.7, "base64": 3.9}
# Strings that look random and are no secrets: UUIDs, dates, paths, and values for examples.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    r"|^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"|^/?([a-z0-9_-]{1,15}/)+[a-z0-9_-]*$"
    r"|(?i)example|sample|dummy|placeholder|xxxx|0123456789|abcdefgh"
)
KINDS = ("assign", "access", "hex", "entropy")

_SPANS = "array<struct<start:bigint,end:bigint,text:string>>"


def _spans(text: Column, pattern: str, cut: Column | None = None) -> Column:
    """Start, end and text of the matches, leftmost first, in characters.

    The text between the matches comes from splitting at the same pattern, so each match
    begins where the lengths of all that comes before it end.
    """
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("found"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end"), pair["hit"].alias("text")))
        return F.struct(
            end.alias("at"),
            F.when(pair["hit"].isNull(), state["found"]).otherwise(F.concat(state["found"], span)).alias("found"),
        )

    found = F.aggregate(pairs, start, add, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of ``window`` consecutive characters.

    With n the count of a character in the window, the entropy is log2(window) less the mean
    of log2(n) over its characters. The counts are kept while the window slides: a step takes
    one from the character that leaves, adds one to the character that enters, and changes the
    sum of n * log2(n) by the terms of these two. A string shorter than the window gives null.
    """
    weigh = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)))
    letters = F.split(string, "")
    term = lambda n: F.element_at(weigh, n + 1)
    alphabet = F.array_distinct(letters)
    first = F.slice(letters, 1, window)
    counts_first = F.transform(alphabet, lambda x: F.size(F.filter(first, lambda y: x == y)))
    sum_first = F.aggregate(counts_first, F.lit(0.0), lambda s, n: s + term(n))
    # For every step, the places in the alphabet of the characters that leave and enter.
    codes = F.transform(letters, lambda x: F.array_position(alphabet, x).cast("int"))

    def step(state: Column, move: Column) -> Column:
        leaves, enters = move["leaves"], move["enters"]
        left, entered = F.element_at(state["counts"], leaves), F.element_at(state["counts"], enters)
        changed = state["sum"] + term(left - 1) - term(left) + term(entered + 1) - term(entered)
        total = F.when(leaves == enters, state["sum"]).otherwise(changed)
        counts = F.transform(
            state["counts"], lambda n, i: n - (i + 1 == leaves).cast("int") + (i + 1 == enters).cast("int")
        )
        return F.struct(total.alias("sum"), F.least(state["least"], total).alias("least"), counts.alias("counts"))

    length = F.size(letters)
    moves = F.arrays_zip(
        F.slice(codes, F.lit(1), F.greatest(length - window, F.lit(0))).alias("leaves"),
        F.slice(codes, F.lit(window + 1), F.greatest(length - window, F.lit(0))).alias("enters"),
    )
    start = F.struct(sum_first.alias("sum"), sum_first.alias("least"), counts_first.alias("counts"))
    least = F.aggregate(moves, start, step, lambda s: s["least"])
    return F.when(length >= window, F.lit(math.log2(window)) - least / window)


def _is_random(span: Column) -> Column:
    text = span["text"]
    least = (
        F.when(text.rlike(r"^[0-9+/_=-]+$"), LEAST_ENTROPY["digits"])
        .when(text.rlike(r"^([0-9a-f]+|[0-9A-F]+)$"), LEAST_ENTROPY["hex"])
        .when(text.rlike(r"^[A-Za-z0-9]+$"), LEAST_ENTROPY["alphanumeric"])
        .otherwise(LEAST_ENTROPY["base64"])
    )
    return ~text.rlike(ALLOWED) & (window_entropy(text) >= least)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets in every text, as arrays of (start, end, text) in characters, end exclusive.

    Returns doc_id and one column for each of ``KINDS``. Matches of one kind do not overlap,
    those of different kinds may. A null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    named = F.filter(
        _spans(text, ASSIGNED), lambda s: F.length(F.regexp_extract(s["text"], ASSIGNED, 2)) >= 6
    )
    return (
        docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
        .withColumns(
            {
                "assign": named,
                "access": _spans(text, ACCESS_KEY),
                "hex": _spans(text, HEXADECIMAL),
                "entropy": F.filter(_spans(text, CANDIDATE), _is_random),
            }
        )
        .drop("text")
    )


def span_list(*kinds: str) -> Column:
    """All spans of ``kinds`` as kind:start:end by start, then kind, joined by commas."""
    def named(place: int, kind: str) -> Column:
        return F.transform(
            kind,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end")
            ),
        )

    rows = [named(place, kind) for place, kind in enumerate(kinds)]
    return F.array_join(
        F.transform(F.array_sort(F.concat(*rows)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
