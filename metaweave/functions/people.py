"""Person names and ORCID identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORCID_BASE = "https://orcid.org/"


def display_name(family: Column, given: Column) -> Column:
    """``family, given`` with commas and spaces stripped from both ends.

    A NULL part counts as empty.
    """
    joined = F.concat(F.coalesce(family, F.lit("")), F.lit(", "), F.coalesce(given, F.lit("")))
    return F.regexp_replace(joined, r"^[, ]+|[, ]+$", "")


def name_type(name: Column) -> Column:
    """Personal when the name contains a comma, else Organizational."""
    return F.when(name.contains(","), F.lit("Personal")).otherwise(F.lit("Organizational"))


def orcid_url(orcid: Column) -> Column:
    """Trimmed ORCID as a URL; NULL when blank. Values starting ``http`` stay as they are."""
    from metaweave.functions.text import strip_unicode_space

    t = strip_unicode_space(orcid)
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("string")).when(
        t.startswith("http"), t
    ).otherwise(F.concat(F.lit(ORCID_BASE), t))
