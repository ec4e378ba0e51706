"""Text cleaning (whitespace normalisation and HTML tag removal)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space.
_UNICODE_SPACE = r"[\s\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def normalize_space(c: Column) -> Column:
    """Collapse runs of space, tab, CR and LF into one space and trim them.

    Other white space, such as no-break spaces, is kept.
    """
    # A single space between words is no match, so most texts are searched but not rebuilt.
    collapsed = F.regexp_replace(c, r"[ \t\r\n](?:(?<! )|(?=[ \t\r\n]))[ \t\r\n]*+", " ")
    return F.trim(collapsed)


def trim_space(c: Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    # A run is tried from its first character only, so long runs inside a text cost no more than others.
    return F.regexp_replace(c, rf"^{_UNICODE_SPACE}++|(?<!{_UNICODE_SPACE}){_UNICODE_SPACE}++$", "")


def strip_html(c: Column) -> Column:
    """Delete every ``<...>`` tag, then trim Unicode white space; entities stay encoded."""
    return strip_unicode_space(F.regexp_replace(c, r"<[^>]+>", ""))


def clean_text(df: DataFrame, col: str, mode: str, out: str | None = None) -> DataFrame:
    """Add a cleaned copy of ``col``: mode ``normalize`` or ``strip_html``."""
    if mode == "normalize":
        expr = normalize_space(F.col(col))
    elif mode == "strip_html":
        expr = strip_html(F.col(col))
    else:
        raise ValueError(f"unknown cleaning mode: {mode}")
    return df.withColumn(out or f"{col}_clean", expr)
