"""Parsing of landed OAI-PMH records.

Each landed row holds one ``<record>`` as cut from a ListRecords page. The
header is read with ``from_xml`` against a narrow schema, in the JVM, and
callers may add payload fields to the same schema so that a record is
parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaweave.functions.dates import utc_instant
from metaweave.functions.text import trim_space
from metaweave.functions.xmltext import (
    XML_OPTIONS,
    has_element,
    protect_escaped_lt,
    well_formed,
    wrapped,
)

HEADER_FIELDS = (
    "header: STRUCT<_status: STRING, identifier: STRING, datestamp: STRING, setSpec: ARRAY<STRING>>"
)

ENVELOPE_COLUMNS = (
    "well_formed",
    "oai_id",
    "local_id",
    "datestamp",
    "set_specs",
    "is_deleted",
    "has_metadata",
    "datestamp_ts",
)


def record_schema(*payload_fields: str) -> str:
    """DDL of a parsed record: the header and extra fields."""
    fields = [HEADER_FIELDS, *payload_fields]
    return "STRUCT<" + ", ".join(fields) + ">"


def local_id(oai_id: Column) -> Column:
    """Text after the last ':' of an identifier (the whole id if it has none)."""
    return F.substring_index(oai_id, ":", -1)


def parse_envelope(
    records: DataFrame, *payload_fields: str, source: Column | None = None, xml_col: str = "xml", parsed_col: str = "_rec"
) -> DataFrame:
    """Add the header columns of each landed record.

    Adds ``well_formed``, ``oai_id`` (trimmed header identifier, NULL if
    absent), ``local_id``, ``datestamp`` (trimmed text), ``set_specs``
    (document order, empty if none), ``is_deleted`` (header status
    'deleted'), ``has_metadata`` and ``datestamp_ts`` (the datestamp as a
    UTC instant, a bare date meaning midnight). With payload fields, the
    parsed struct is kept in ``parsed_col`` for the caller; ``source`` is the
    record's text prepared for reading them, kept in ``_source``.
    """
    xml = F.col(xml_col)
    # Escaped '<' is protected only when payload text is read (see xmltext).
    if source is None:
        source = protect_escaped_lt(xml) if payload_fields else xml
    schema = f"STRUCT<record: ARRAY<{record_schema(*payload_fields)}>, _corrupt_record: STRING>"
    if payload_fields:
        records, source = records.withColumn("_source", source), F.col("_source")
    df = records.withColumn("_envelope", F.from_xml(wrapped(source), schema, XML_OPTIONS))
    envelope = F.col("_envelope")
    df = df.withColumn(parsed_col, F.get(envelope["record"], F.lit(0)))
    rec = F.col(parsed_col)
    is_record = well_formed(xml, envelope["_corrupt_record"]) & (F.coalesce(F.size(envelope["record"]), F.lit(0)) <= 1)
    # A value that is not fixed by the row, though always true, keeps Spark from copying the
    # parse into every filter on a parsed column.
    df = df.withColumn("well_formed", is_record & (F.spark_partition_id() >= 0))
    ok = F.col("well_formed")
    ident = trim_space(rec["header"]["identifier"])
    ident = F.when(ok & (ident != ""), ident)
    stamp = F.when(ok, trim_space(rec["header"]["datestamp"]))
    sets = F.when(
        ok, F.coalesce(F.transform(rec["header"]["setSpec"], trim_space), F.array().cast("array<string>"))
    )
    df = (
        df.withColumn("oai_id", ident)
        .withColumn("local_id", local_id(F.col("oai_id")))
        .withColumn("datestamp", stamp)
        .withColumn("set_specs", sets)
        .withColumn("is_deleted", ok & F.coalesce(trim_space(rec["header"]["_status"]) == "deleted", F.lit(False)))
        .withColumn("has_metadata", ok & has_element(xml, "metadata"))
        .withColumn("datestamp_ts", utc_instant(F.col("datestamp")))
    )
    df = df.drop("_envelope")
    return df if payload_fields else df.drop(parsed_col)


def distinct_landings(df: DataFrame) -> DataFrame:
    """One row per landing: exact repeated landings share their ``landing_id``."""
    return df.dropDuplicates(["landing_id"])


def valid_records(
    records: DataFrame, *payload_fields: str, columns: list[str] | None = None, source: Column | None = None
) -> DataFrame:
    """Distinct, well-formed landed records that carry a header identifier.

    Repeats are removed where it moves least: after parsing, so that only the narrow parsed
    columns are shuffled, or before it if the caller keeps the XML in ``columns``. The shuffle
    then also spreads the parsing, however few files the records were read from. With payload
    fields, the text they were read from stays beside the XML as ``_source``.
    """
    if "xml" in (columns or ()):
        records = distinct_landings(records)
    parsed = parse_envelope(records, *payload_fields, source=source)
    keep = columns or [c for c in records.columns if c != "xml"]
    payload = ["_rec", *(["_source"] if "xml" in keep else [])] if payload_fields else []
    keep = list(dict.fromkeys([*keep, *ENVELOPE_COLUMNS, *payload]))
    parsed = parsed.select(*keep)
    if "xml" not in keep:
        parsed = distinct_landings(parsed)
    return parsed.where(F.col("well_formed") & F.col("oai_id").isNotNull())
