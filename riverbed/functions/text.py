"""Text predicates and tokenisers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokens for counting jobs: maximal runs of ASCII letters, digits and '_'
# after lower-casing; every other character separates.
WORD_PATTERN = r"[a-z0-9_]+"
# Search tokens: maximal runs of Unicode letters and digits, lower-cased.
SEARCH_PATTERN = r"[\p{L}\p{N}]+"


def not_blank(col: Column) -> Column:
    """True when the text holds a character other than white space."""
    return F.coalesce(col.rlike(r"\S"), F.lit(False))


def is_blank(col: Column) -> Column:
    return ~not_blank(col)


def word_tokens(line: Column) -> Column:
    """Array of word tokens of a line; empty for null or blank lines."""
    return F.coalesce(F.regexp_extract_all(F.lower(line), F.lit(WORD_PATTERN), 0),
                      F.array().cast("array<string>"))


def search_tokens(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(SEARCH_PATTERN), 0),
                      F.array().cast("array<string>"))
