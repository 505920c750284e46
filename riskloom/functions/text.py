"""Text normalisation and tokenising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# White space of all scripts: no-break and ideographic spaces too.
WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]+"


def squeeze_whitespace(text: Column) -> Column:
    """Trim and turn every run of white space into one space."""
    return F.trim(F.regexp_replace(text, WHITE_SPACE, " "))


def tokens(text: Column) -> Column:
    """Lower-cased tokens of the text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def padded_token_text(text: Column) -> Column:
    """Tokens joined by single spaces with a space at each end, so that a phrase of
    consecutive tokens is found by searching for ' w1 w2 '."""
    return F.concat(F.lit(" "), F.array_join(tokens(text), " "), F.lit(" "))


def bigrams(toks: Column) -> Column:
    """Adjacent token pairs joined by one space."""
    return F.transform(
        F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))),
        lambda t, i: F.concat(t, F.lit(" "), F.element_at(toks, i + 2)),
    )
