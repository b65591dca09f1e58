"""Column expressions for line normalisation and splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 15 punctuation characters deleted (not replaced) before lowercasing:
# " ' , . : ; { } [ ] ? ! $ % &
PUNCTUATION = "\"',.:;{}[]?!$%&"

# Tokens are separated by each single ASCII space; other whitespace stays in tokens.
TOKEN_SEPARATOR = " "


def normalize(line: Column, deleted: str = PUNCTUATION) -> Column:
    """Delete every character of ``deleted`` from ``line``, then lowercase it.

    Lowercasing is Unicode's default full mapping (final sigma, dotted capital I),
    independent of locale. Spaces are neither collapsed nor trimmed.
    """
    return F.lower(F.translate(line, deleted, ""))


def split_tokens(text: Column) -> Column:
    """Array of tokens of ``text`` split at every single space, empty tokens kept."""
    return F.split(text, TOKEN_SEPARATOR, -1)
