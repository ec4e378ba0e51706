"""Words of a text in built-in Spark expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separators between words that may hold any printable character.
SPACES = r"[\x20\x09-\x0D]+"

#: Separators between words of lower-case letters, digits and characters beyond ASCII.
PUNCTUATION = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is."""
    # lower() is the faster one, but changes letters beyond ASCII too.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def pieces(text: Column, separators: str) -> Column:
    """The text cut at separators; the first and the last piece may be empty. Null gives one empty piece."""
    return F.split(F.coalesce(text, F.lit("")), separators)


def first_word(pieces: Column) -> Column:
    """Index of the first word among the pieces; beyond the last one if there is no word."""
    return F.when(F.get(pieces, F.lit(0)) == "", 1).otherwise(0)


def last_word(pieces: Column) -> Column:
    """Index of the last word among the pieces."""
    return F.size(pieces) - F.when(F.get(pieces, F.size(pieces) - 1) == "", 2).otherwise(1)


def word_count(text: Column, separators: str = SPACES) -> Column:
    """The number of words, 0 for null."""
    cut = pieces(text, separators)
    return F.greatest(last_word(cut) - first_word(cut) + 1, F.lit(0)).cast("long")
