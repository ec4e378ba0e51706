"""Routing of landed OAI records: skip, tombstones, format routes and rejects.

``landing_outcomes`` decides, once per distinct landing, what happens to it:
its route by metadata prefix, whether it is skipped for lacking a set, the
first reason it fails (if any) and, for DataCite records, the side
document its endpoint's lookup attaches. The other operators are
projections of that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaweave.functions.dates import utc_instant
from metaweave.functions.text import trim_space
from metaweave.operators.envelope import distinct_landings, parse_envelope
from metaweave.sources.lookups import is_json, latest_per_key

DC_PREFIX = "oai_dc"
DDI_PREFIX = "oai_ddi25"
# Prefixes whose payload is already DataCite and is passed through.
DATACITE_PREFIXES = ("oai_datacite", "oai_datacite4", "datacite")

# Lookup protocol of an endpoint -> recorded lookup kind.
LOOKUP_KINDS = {
    "DATAVERSE_API": "dataverse",
    "OAI-PMH": "oai_format",
    "HAL_API": "hal",
    "ZENODO_API": "zenodo_files",
}
# Protocols whose answers must be JSON; a 200 answer that is not fails the record.
JSON_LOOKUPS = ("DATAVERSE_API", "HAL_API", "ZENODO_API")

REASONS = ("no xml", "malformed xml", "no identifier", "lookup config incomplete", "lookup body not json")


def route_of(prefix: Column) -> Column:
    """dc, ddi, datacite or passthrough, by exact metadata prefix."""
    return (
        F.when(prefix == DC_PREFIX, F.lit("dc"))
        .when(prefix == DDI_PREFIX, F.lit("ddi"))
        .when(prefix.isin(*DATACITE_PREFIXES), F.lit("datacite"))
        .otherwise(F.lit("passthrough"))
    )


def hal_key(local: Column) -> Column:
    """Local id without one trailing version suffix ``v<digits>``."""
    return F.regexp_replace(local, r"v[0-9]+$", "")


def _lenient(xml: Column, pattern: str) -> Column:
    v = trim_space(F.regexp_extract(xml, pattern, 1))
    return F.when(v != "", v)


def endpoint_config(endpoints: DataFrame) -> DataFrame:
    """Endpoint columns used by routing, keyed by ``endpoint_code``."""
    return endpoints.select(
        F.col("code").alias("endpoint_code"),
        "harvest_url",
        "protocol",
        "require_set",
        F.col("sets").alias("configured_sets"),
        "lookup_protocol",
        "lookup_endpoint",
        "lookup_format",
    )


def lookup_answers(lookups: DataFrame) -> DataFrame:
    """200 answers of the record lookups, one per request key, newest first."""
    kinds = list(LOOKUP_KINDS.values())
    ok = lookups.where(F.col("kind").isin(*kinds) & (F.col("http_status") == 200)).withColumn(
        "match_extra", F.when(F.col("kind").isin("dataverse", "oai_format"), F.col("key_extra"))
    )
    latest = latest_per_key(ok, ["kind", "lookup_endpoint", "lookup_key", "match_extra"])
    return latest.select(
        F.col("kind").alias("_l_kind"),
        F.col("lookup_endpoint").alias("_l_endpoint"),
        F.col("lookup_key").alias("_l_key"),
        F.col("match_extra").alias("_l_extra"),
        F.col("body").alias("_l_body"),
        is_json(F.col("body")).alias("_l_json"),
    )


def _with_answers(df: DataFrame, answers: DataFrame) -> DataFrame:
    """With the recorded answer to each record's lookup, if there is one."""
    # One left join for all records. Records that ask for no lookup get a
    # key that cannot match (kind '' and their own landing id), so they
    # spread over partitions like the others instead of gathering on a NULL
    # key, and the landed records are read and parsed once.
    no_lookup = F.col("lookup_kind").isNull()
    df = (
        df.withColumn("_j_kind", F.coalesce(F.col("lookup_kind"), F.lit("")))
        .withColumn("_j_endpoint", F.when(no_lookup, F.lit("")).otherwise(F.col("lookup_endpoint")))
        .withColumn("_j_key", F.when(no_lookup, F.col("landing_id").cast("string")).otherwise(F.col("lookup_key")))
    )
    cond = (
        (df["_j_kind"] == answers["_l_kind"])
        & (df["_j_endpoint"] == answers["_l_endpoint"])
        & (df["_j_key"] == answers["_l_key"])
        & df["lookup_extra"].eqNullSafe(answers["_l_extra"])
    )
    return df.join(answers, cond, "left").drop("_l_kind", "_l_endpoint", "_l_key", "_l_extra", "_j_kind", "_j_endpoint", "_j_key")


def landing_outcomes(
    records: DataFrame,
    endpoints: DataFrame,
    lookups: DataFrame | None,
    keep_xml: bool = False,
) -> DataFrame:
    """One row per distinct landing with its header, route, skip flag and outcome.

    Columns added to the landing's own: the envelope columns, endpoint
    configuration, ``route``, ``skipped``, ``reason`` (first failing reason
    or NULL), ``outcome`` ('failed', 'skipped' or 'sent'), ``lookup_kind``,
    ``lookup_key``, ``lookup_body`` (the 200 answer attached to DataCite
    records) and ``lookup_ok`` (false when that answer had to be JSON and
    is not). Reports on routes alone pass no ``lookups``; no answer is attached then.
    """
    base_cols = ["landing_id", "endpoint_code", "run_id", "requested_set", "metadata_prefix", "page_no", "fetched_at"]
    xml = F.col("xml")
    # Repeats are removed before parsing where the XML is moved anyway, else after it.
    records = distinct_landings(records) if keep_xml else records
    parsed = parse_envelope(records).select(
        *base_cols,
        "xml",
        "well_formed",
        "oai_id",
        "local_id",
        "datestamp",
        "set_specs",
        "is_deleted",
        "has_metadata",
        "datestamp_ts",
    )
    # Header fields read leniently from text that does not parse; used only
    # for DataCite pass-through records, which are not rejected as malformed.
    lenient_id = _lenient(xml, r"<(?:[\w.-]+:)?identifier>([^<]*)<")
    lenient_stamp = _lenient(xml, r"<(?:[\w.-]+:)?datestamp>([^<]*)<")
    lenient_deleted = xml.rlike(r"<(?:[\w.-]+:)?header\s[^>]*status\s*=\s*[\"']deleted[\"']")
    # The identifier is read this way for DataCite records only, which pass
    # through when malformed. Datestamp and status are read this way for
    # every malformed record, so that a run's summary can place it in the
    # run's window (or drop it as a tombstone of a full run) and count it as
    # a failure of the run that fetched it.
    bad = ~F.col("well_formed")
    passthrough_bad = bad & F.col("metadata_prefix").isin(*DATACITE_PREFIXES)
    parsed = (
        parsed.withColumn("oai_id", F.when(passthrough_bad, lenient_id).otherwise(F.col("oai_id")))
        .withColumn("local_id", F.substring_index(F.col("oai_id"), ":", -1))
        .withColumn("datestamp", F.when(bad, lenient_stamp).otherwise(F.col("datestamp")))
        .withColumn("datestamp_ts", utc_instant(F.col("datestamp")))
        .withColumn("is_deleted", F.when(bad, F.coalesce(lenient_deleted, F.lit(False))).otherwise(F.col("is_deleted")))
    )
    parsed = parsed.withColumn("no_xml", xml.isNull() | (F.length(xml) == 0))
    parsed = parsed if keep_xml else distinct_landings(parsed.drop("xml"))
    df = parsed.join(endpoint_config(endpoints), "endpoint_code", "left")

    route = route_of(F.col("metadata_prefix"))
    live_datacite = F.col("well_formed") & ~F.col("is_deleted") & (route == "datacite") & F.col("oai_id").isNotNull()
    config_broken = F.col("lookup_protocol").isNotNull() & (F.col("lookup_endpoint").isNull() | F.col("lookup_format").isNull())
    wants_lookup = live_datacite & F.col("lookup_protocol").isin(*LOOKUP_KINDS) & ~config_broken
    kind = F.lit(None).cast("string")
    for protocol, k in LOOKUP_KINDS.items():
        kind = F.when(F.col("lookup_protocol") == protocol, F.lit(k)).otherwise(kind)
    key = (
        F.when(F.col("lookup_protocol").isin("DATAVERSE_API", "OAI-PMH"), F.col("oai_id"))
        .when(F.col("lookup_protocol") == "HAL_API", hal_key(F.col("local_id")))
        .when(F.col("lookup_protocol") == "ZENODO_API", F.col("local_id"))
    )
    extra = F.when(F.col("lookup_protocol").isin("DATAVERSE_API", "OAI-PMH"), F.col("lookup_format"))
    df = (
        df.withColumn("route", route)
        .withColumn("lookup_kind", F.when(wants_lookup, kind))
        .withColumn("lookup_key", F.when(wants_lookup, key))
        .withColumn("lookup_extra", F.when(wants_lookup, extra))
    )

    if lookups is None:
        df = df.withColumn("_l_body", F.lit(None).cast("string")).withColumn("_l_json", F.lit(None).cast("boolean"))
    else:
        df = _with_answers(df, lookup_answers(lookups))

    protocol = F.col("lookup_protocol")
    answered = F.col("_l_body").isNotNull()
    json_ok = F.coalesce(F.col("_l_json"), F.lit(False))
    lookup_ok = ~(answered & protocol.isin(*JSON_LOOKUPS) & ~json_ok)
    hal_docs = F.coalesce(F.json_array_length(F.get_json_object(F.col("_l_body"), "$.response.docs")), F.lit(0))
    body = (
        F.when(protocol == "OAI-PMH", F.col("_l_body"))
        .when(protocol == "HAL_API", F.when(json_ok & (hal_docs > 0), F.col("_l_body")))
        .when(protocol.isin("DATAVERSE_API", "ZENODO_API"), F.when(json_ok, F.col("_l_body")))
    )
    df = df.withColumn("lookup_ok", F.when(F.col("lookup_kind").isNotNull(), lookup_ok)).withColumn(
        "lookup_body", F.when(F.col("lookup_kind").isNotNull(), body)
    ).drop("_l_body", "_l_json")

    has_id = F.col("oai_id").isNotNull()
    skipped = F.col("well_formed") & has_id & F.coalesce(F.col("require_set"), F.lit(False)) & (F.size("set_specs") == 0)
    reason = (
        F.when(F.col("no_xml"), F.lit("no xml"))
        .when(~F.col("well_formed") & ~F.col("metadata_prefix").isin(*DATACITE_PREFIXES), F.lit("malformed xml"))
        .when(~has_id, F.lit("no identifier"))
        .when(skipped, F.lit(None).cast("string"))
        .when(live_datacite & config_broken, F.lit("lookup config incomplete"))
        .when(F.col("lookup_ok") == F.lit(False), F.lit("lookup body not json"))
    )
    return (
        df.withColumn("skipped", F.coalesce(skipped, F.lit(False)))
        .withColumn("reason", reason)
        .withColumn(
            "outcome",
            F.when(F.col("reason").isNotNull(), F.lit("failed")).when(F.col("skipped"), F.lit("skipped")).otherwise(F.lit("sent")),
        )
    )


def quarantine(outcomes: DataFrame) -> DataFrame:
    """Records that fail individually, with the first failing reason."""
    return outcomes.where(F.col("outcome") == "failed").select(
        F.col("run_id").alias("harvest_run_id"),
        F.col("endpoint_code").alias("repo_code"),
        "landing_id",
        F.lit("failed").alias("status"),
        "reason",
    )


def skip_setless(outcomes: DataFrame) -> DataFrame:
    """Per well-formed record with an identifier: skipped when its endpoint requires a set and it has none."""
    return outcomes.where(F.col("well_formed") & F.col("oai_id").isNotNull()).select(
        "landing_id", F.col("endpoint_code").alias("repo_code"), "skipped"
    )


def route_tombstones(outcomes: DataFrame) -> DataFrame:
    """Deleted records, emitted with their original XML and no conversion or lookup."""
    return outcomes.where(
        F.col("well_formed") & F.col("oai_id").isNotNull() & ~F.col("skipped") & F.col("is_deleted")
    ).select(
        "landing_id",
        F.col("local_id").alias("record_identifier"),
        F.col("xml").alias("raw_metadata"),
        F.lit(None).cast("string").alias("additional_metadata"),
        F.lit(True).alias("is_deleted"),
    )


def route_by_format(outcomes: DataFrame) -> DataFrame:
    """Route of each live record; the lookup protocol applies to the DataCite route only."""
    return outcomes.where(F.col("well_formed") & F.col("oai_id").isNotNull() & ~F.col("is_deleted")).select(
        "landing_id",
        "metadata_prefix",
        "route",
        F.when(F.col("route") == "datacite", F.col("lookup_protocol")).alias("lookup_protocol"),
    )


def union_sets(records: DataFrame, endpoints: DataFrame) -> DataFrame:
    """One row per run, configured set and record listed in that set (union all).

    ``records`` are distinct well-formed landings with an identifier. A
    record in two configured sets appears twice; the set list of an
    endpoint is small, so it is exploded and matched with
    ``array_contains`` without a join on sets.
    """
    cfg = endpoints.where(F.col("sets").isNotNull()).select(
        F.col("code").alias("endpoint_code"), F.col("sets").alias("configured_sets")
    )
    df = records.join(cfg, "endpoint_code", "inner")
    ex = df.select("run_id", "oai_id", "datestamp", "set_specs", F.explode("configured_sets").alias("set_spec"))
    return ex.where(F.array_contains("set_specs", F.col("set_spec"))).select(
        F.col("run_id").alias("harvest_run_id"), "set_spec", "oai_id", "datestamp"
    )
