"""Dublin Core records to DataCite.

Records are parsed twice with ``from_xml``, both times in the JVM: once
for element text, read as strings so mixed content keeps all of its text,
and once for the ``xml:lang`` attributes. The two arrays share document
order, so they are zipped by position. Elements of the Dublin Core
namespace count whatever their prefix; they are marked before parsing, as
``from_xml`` does not tell namespaces apart. The payload root must be
``oai_dc:dc`` or ``dc:dc``; any other root gives no Dublin Core record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaweave.crosswalks import model
from metaweave.functions.dates import labelled_date, publication_year
from metaweave.functions.identifiers import alternate_identifiers, classify_identifier, dc_primary_identifier
from metaweave.functions.people import name_type
from metaweave.functions.resource_types import classify_resource_type
from metaweave.functions.rights import dc_rights_uri
from metaweave.functions.text import normalize_space
from metaweave.functions.xmltext import (
    XML_OPTIONS_PLAIN,
    element_text,
    mark_elements,
    metadata_root_name,
    protect_escaped_lt,
)
from metaweave.operators.envelope import valid_records

DC_NAMESPACE = "http://purl.org/dc/elements/1.1/"
DC_PREFIX = "oai_dc"
DC_ROOTS = ("oai_dc:dc", "dc:dc")
# The fifteen Dublin Core elements.
DC_ELEMENTS = (
    "title",
    "creator",
    "subject",
    "description",
    "publisher",
    "contributor",
    "date",
    "type",
    "format",
    "identifier",
    "source",
    "language",
    "relation",
    "coverage",
    "rights",
)
# Elements whose xml:lang is carried into the resource.
LANG_ELEMENTS = ("title", "subject", "description", "rights")

# Put before the name of an element of the Dublin Core namespace.
DC_MARK = "purl_"

DC_TEXT_FIELDS = "metadata: STRUCT<dc: STRUCT<" + ", ".join(f"{DC_MARK}{e}: ARRAY<STRING>" for e in DC_ELEMENTS) + ">>"
DC_TEXT_SCHEMA = "STRUCT<" + DC_TEXT_FIELDS + ">"
DC_LANG_SCHEMA = (
    "STRUCT<metadata: STRUCT<dc: STRUCT<"
    + ", ".join(f"{DC_MARK}{e}: ARRAY<STRUCT<_lang: STRING>>" for e in LANG_ELEMENTS)
    + ">>>"
)

_ELEMENT = "array<struct<raw: string, value: string, lang: string>>"


def dc_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Distinct, live, well-formed ``oai_dc`` records with an identifier and a DC root.

    Adds a ``dc`` struct holding, per element, an array of
    struct(raw, value, lang): ``raw`` the untrimmed text with entities
    decoded, ``value`` that text whitespace-normalised, ``lang`` the
    ``xml:lang`` attribute (NULL if absent or not carried).
    """
    cols = keep or ["landing_id", "endpoint_code", "run_id", "metadata_prefix", "fetched_at", "xml"]
    base = records.where(F.col("metadata_prefix") == DC_PREFIX).where(
        metadata_root_name(F.col("xml")).isin(*DC_ROOTS)
    )
    parsed = valid_records(base, DC_TEXT_FIELDS, columns=cols, source=dc_source(F.col("xml"))).where(~F.col("is_deleted"))
    # The attribute parse is a column of its own: built inline, Catalyst
    # would copy it into every element that reads it.
    parsed = parsed.withColumn("_dc_lang", _payload(F.col("_source"), DC_LANG_SCHEMA))
    dc = dc_elements(F.col("_rec")["metadata"]["dc"], F.col("_dc_lang"))
    out_cols = [c for c in parsed.columns if c not in ("_rec", "_source", "_dc_lang")]
    if "xml" not in cols:
        out_cols = [c for c in out_cols if c != "xml"]
    return parsed.select(*out_cols, dc.alias("dc"))


def dc_elements(text: Column, langs: Column) -> Column:
    """Struct of every DC element as array<struct<raw, value, lang>> from the two parses."""
    elements = []
    for e in DC_ELEMENTS:
        raw = F.transform(F.coalesce(text[DC_MARK + e], F.array().cast("array<string>")), element_text)
        elem = F.transform(raw, _element(langs[DC_MARK + e] if e in LANG_ELEMENTS else None))
        elements.append(elem.cast(_ELEMENT).alias(e))
    return F.struct(*elements)


def dc_source(xml: Column) -> Column:
    """The record as the Dublin Core parses read it: elements marked, escaped '<' protected."""
    return mark_elements(protect_escaped_lt(xml), xml, DC_NAMESPACE, DC_ELEMENTS, DC_MARK)


def _payload(source: Column, schema: str) -> Column:
    return F.from_xml(source, schema, XML_OPTIONS_PLAIN)["metadata"]["dc"]


def text_parse(xml: Column) -> Column:
    """Element texts of the DC payload (mixed content kept as inner markup)."""
    return _payload(dc_source(xml), DC_TEXT_SCHEMA)


def with_dc_payload(df: DataFrame, when: Column, xml_col: str = "xml") -> DataFrame:
    """Add ``_dc``: the ``dc`` struct of rows where ``when`` holds and the root is a DC root, else NULL.

    The text to parse and the two parses are materialised as columns first, so each is made
    once per row however many elements read them.
    """
    xml, source = F.col(xml_col), F.col("_dc_source")
    df = df.withColumn("_dc_source", F.when(when & metadata_root_name(xml).isin(*DC_ROOTS), dc_source(xml)))
    df = df.withColumn("_dc_text", _payload(source, DC_TEXT_SCHEMA)).withColumn("_dc_lang", _payload(source, DC_LANG_SCHEMA))
    elements = F.when(source.isNotNull(), dc_elements(F.col("_dc_text"), F.col("_dc_lang")))
    return df.withColumn("_dc", elements).drop("_dc_source", "_dc_text", "_dc_lang")


def _element(langs: Column | None):
    def build(raw: Column, i: Column) -> Column:
        lang = F.lit(None).cast("string") if langs is None else F.get(langs, i)["_lang"]
        return F.struct(raw.alias("raw"), normalize_space(raw).alias("value"), lang.alias("lang"))

    return build


def values(dc: Column, element: str) -> Column:
    """Normalised texts of one element, in document order."""
    return F.transform(dc[element], lambda e: e["value"])


def first_value(dc: Column, element: str) -> Column:
    """Normalised text of the first element, NULL if there is none."""
    return F.get(dc[element], 0)["value"]


def creators(dc: Column) -> Column:
    """Each creator with its name type; one ``Unknown`` creator when there is none."""
    listed = F.transform(dc["creator"], lambda e: model.agent(e["value"], name_type(e["value"])))
    unknown = F.array(model.agent(F.lit("Unknown")))
    return F.when(F.size(dc["creator"]) > 0, listed).otherwise(unknown)


def dates(dc: Column) -> Column:
    """Labelled dates kept when their value is exactly 10 characters long."""
    parsed = F.transform(dc["date"], lambda e: labelled_date(e["value"]))
    kept = F.filter(parsed, lambda d: F.length(d["value"]) == 10)
    return F.transform(kept, lambda d: model.strings(("value", d["value"]), ("type", d["date_type"]), ("info", None)))


def related_identifiers(dc: Column) -> Column:
    """Relations (References) then sources (IsPartOf), typed by their text."""
    rel = F.transform(
        dc["relation"], lambda e: model.strings(("value", e["value"]), ("type", classify_identifier(e["value"])), ("relation", "References"))
    )
    src = F.transform(
        dc["source"], lambda e: model.strings(("value", e["value"]), ("type", classify_identifier(e["value"])), ("relation", "IsPartOf"))
    )
    return F.concat(rel, src)


def to_datacite(df: DataFrame) -> DataFrame:
    """Add ``header`` and ``resource`` (14 DataCite properties) to DC records."""
    # The condition is always true, but not fixed by the row. It keeps Spark from cleaning the
    # texts of an element again for each property that reads them.
    df = df.withColumn("dc", F.when(F.spark_partition_id() >= 0, F.col("dc")))
    return df.withColumn(
        "header", model.header(F.col("oai_id"), F.col("datestamp"), F.col("set_specs"), F.when(F.col("is_deleted"), "deleted"))
    ).withColumn("resource", resource_of(F.col("dc")))


def resource_of(dc: Column) -> Column:
    """The DataCite resource of a ``dc`` struct."""
    ident = dc_primary_identifier(first_value(dc, "identifier"))
    titles = F.transform(dc["title"], lambda e: model.strings(("value", e["value"]), ("lang", e["lang"]), ("type", None)))
    publisher = F.when(F.size(dc["publisher"]) > 0, first_value(dc, "publisher")).otherwise(F.lit("Unknown Publisher"))
    type_text = F.coalesce(first_value(dc, "type"), F.lit(""))
    subjects = F.transform(
        dc["subject"], lambda e: model.strings(("value", e["value"]), ("lang", e["lang"]), ("scheme", None), ("scheme_uri", None))
    )
    contributors = F.transform(
        dc["contributor"], lambda e: model.agent(e["value"], name_type(e["value"]), role="Other")
    )
    alt = alternate_identifiers(
        F.transform(dc["identifier"], lambda e: e["raw"]), values(dc, "identifier")
    )
    rights = F.transform(
        dc["rights"], lambda e: model.strings(("value", e["value"]), ("lang", e["lang"]), ("uri", dc_rights_uri(e["value"])), ("identifier", None))
    )
    descriptions = F.transform(
        F.filter(dc["description"], lambda e: e["value"] != ""),
        lambda e: model.strings(("value", e["value"]), ("lang", e["lang"]), ("type", "Abstract")),
    )
    res = model.resource(
        identifier=F.struct(ident["value"].alias("value"), ident["id_type"].alias("type")),
        creators=creators(dc),
        titles=titles,
        publisher=publisher,
        publication_year=publication_year(first_value(dc, "date")),
        resource_type=F.struct(type_text.alias("value"), classify_resource_type(type_text).alias("general")),
        subjects=model.nonempty(subjects),
        contributors=model.nonempty(contributors),
        dates=F.when(F.size(dc["date"]) > 0, dates(dc)),
        language=first_value(dc, "language"),
        alternate_identifiers=F.when(
            F.size(dc["identifier"]) > 0,
            alt.cast(model.RESOURCE["alternate_identifiers"].dataType),
        ),
        related_identifiers=model.nonempty(related_identifiers(dc)),
        rights=model.nonempty(rights),
        descriptions=model.nonempty(descriptions),
    )
    return res
