"""Tokenising expressions for text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that separates clean tokens: space, tab, newline, carriage return
# and form feed.  Every other character, U+3000 included, belongs to a token.
TOKEN_DELIMITERS = " \t\n\r\f"
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"
# Characters deleted from a clean token: anything but ASCII letters, digits and
# the underscore.
NON_WORD_PATTERN = "[^A-Za-z0-9_]+"


def raw_tokens(line: Column) -> Column:
    """Array of the whitespace-separated tokens of ``line``, characters untouched."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def clean_word(token: Column) -> Column:
    """A token with every character other than ASCII letters, digits and underscore deleted."""
    return F.regexp_replace(token, NON_WORD_PATTERN, "")


def clean_words(line: Column) -> Column:
    """Array of clean words of ``line``.

    The line is cut at runs of whitespace; each token then loses every
    character other than ASCII letters, digits and underscore.  A token made
    only of such characters becomes the empty word, which is kept.
    """
    tokens = F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)
    return F.transform(tokens, lambda t: F.regexp_replace(t, NON_WORD_PATTERN, ""))


def space_tokens(line: Column) -> Column:
    """Array of tokens of ``line`` cut at single spaces, punctuation kept.

    A non-empty line of only spaces gives no tokens, an empty line one empty
    token; otherwise trailing spaces are dropped and every single space cuts,
    so leading and doubled spaces give empty tokens.
    """
    only_spaces = (F.length(line) > 0) & (F.rtrim(line) == F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(line), " ")
    )


def text_before_tab(line: Column) -> Column:
    """The text before the first tab, or the whole line when it has none."""
    return F.substring_index(line, "\t", 1)
