"""Identifier rules: normalisation, classification and DOI extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metaweave.functions.values import computed_once


def dc_primary_identifier(text: Column) -> Column:
    """DataCite identifier struct(value, id_type) from a normalised DC identifier.

    A DOI URL, a ``doi:10.`` text or a bare ``10.`` text is a DOI; any other
    text is a URL; a missing or empty value is ``Unknown`` of type ``Other``.
    """
    t = F.coalesce(text, F.lit(""))
    value = (
        F.when(t.startswith("https://doi.org/"), F.substring(t, 17, 1 << 30))
        .when(t.startswith("http://doi.org/"), F.substring(t, 16, 1 << 30))
        .when(t.startswith("doi:10."), F.substring(t, 5, 1 << 30))
        .when(t.startswith("10."), t)
        .when(t != "", t)
        .otherwise(F.lit("Unknown"))
    )
    id_type = (
        F.when(
            t.startswith("https://doi.org/")
            | t.startswith("http://doi.org/")
            | t.startswith("doi:10.")
            | t.startswith("10."),
            F.lit("DOI"),
        )
        .when(t != "", F.lit("URL"))
        .otherwise(F.lit("Other"))
    )
    return F.struct(value.alias("value"), id_type.alias("id_type"))


def strip_doi_prefix(text: Column) -> Column:
    """A value starting ``doi:`` in any case keeps what follows the last lower-case ``doi:``.

    So ``doi:10.1/x`` becomes ``10.1/x`` while ``DOI:10.1/x`` stays unchanged.
    """
    return F.when(
        F.lower(F.substring(text, 1, 4)) == "doi:",
        F.substring_index(text, "doi:", -1),
    ).otherwise(text)


def classify_identifier(text: Column) -> Column:
    """Identifier type by the first matching, case-sensitive test."""
    return (
        F.when(text.contains("doi.org") | text.contains("10."), F.lit("DOI"))
        .when(text.contains("hdl.handle.net"), F.lit("Handle"))
        .when(text.startswith("urn:"), F.lit("URN"))
        .when(text.startswith("http://") | text.startswith("https://"), F.lit("URL"))
        .when(text.contains("isbn"), F.lit("ISBN"))
        .when(text.contains("issn"), F.lit("ISSN"))
        .otherwise(F.lit("Other"))
    )


def alternate_identifiers(raw_texts: Column, normalized: Column) -> Column:
    """Alternate identifiers of a DC record as array<struct<value, id_type>>.

    ``raw_texts`` holds the untrimmed identifier texts, ``normalized`` their
    normalised values at the same positions. The preferred class is the
    first of DOI, Handle and URN present. The result lists the identifiers
    outside that class, typed, then the class's identifiers after its
    first, typed as the class. Without a preferred class it lists all but
    the first identifier. Returns NULL when nothing remains.
    """
    typed = F.transform(
        raw_texts,
        lambda x, i: F.struct(
            classify_identifier(x).alias("id_type"),
            F.get(normalized, i).alias("value"),
            i.alias("i"),
        ),
    )

    def chosen(typed: Column) -> Column:
        def rest(cls: str) -> Column:
            outside = F.filter(typed, lambda e: e["id_type"] != cls)
            inside = F.filter(typed, lambda e: e["id_type"] == cls)
            return F.concat(outside, F.slice(inside, 2, F.greatest(F.size(inside) - 1, F.lit(0))))

        def has(cls: str) -> Column:
            return F.exists(typed, lambda e: e["id_type"] == cls)

        return (
            F.when(has("DOI"), rest("DOI"))
            .when(has("Handle"), rest("Handle"))
            .when(has("URN"), rest("URN"))
            .otherwise(F.filter(typed, lambda e: e["i"] > 0))
        )

    result = F.transform(
        computed_once(typed, chosen), lambda e: F.struct(e["value"].alias("value"), e["id_type"].alias("id_type"))
    )
    return computed_once(result, lambda found: F.when(F.size(found) > 0, found))


def extract_citation_doi(citation: Column) -> Column:
    """DOI of a citation text.

    The trimmed text after the last ``https://doi.org/``; else, when the text
    contains ``DOI:``, the whole text with that marker removed, trimmed;
    else NULL.
    """
    from metaweave.functions.text import strip_unicode_space

    marker = "https://doi.org/"
    return (
        F.when(citation.contains(marker), strip_unicode_space(F.substring_index(citation, marker, -1)))
        .when(citation.contains("DOI:"), strip_unicode_space(F.replace(citation, F.lit("DOI:"), F.lit(""))))
    )
