"""Record identity across repositories: DOIs, duplicate DOIs and DOI-linked clusters.

A record is one (repository, full header identifier). Its DOIs are the
primary identifier when it is a DOI (Dublin Core by the primary-identifier
rule, DDI by its identifier rule, native DataCite by ``identifierType``)
plus, for Dublin Core, every other identifier element that reads as a DOI.
DOIs compare case-insensitively, so they are lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaweave.crosswalks import dc as dcx
from metaweave.crosswalks import ddi, render
from metaweave.functions.identifiers import dc_primary_identifier
from metaweave.functions.text import normalize_space, trim_space
from metaweave.functions.xmltext import XML_OPTIONS_PLAIN, element_text, metadata_root_name
from metaweave.operators.components import connected_components
from metaweave.operators.enrich import DATACITE_PREFIXES
from metaweave.operators.envelope import distinct_landings, parse_envelope
from metaweave.plans import ddi as ddi_plans
from metaweave.plans import dublin_core
from metaweave.session import cut_lineage
from metaweave.sources.landing import Landing

_ID = "STRUCT<_VALUE: STRING, _identifierType: STRING>"
DATACITE_ID_SCHEMA = (
    f"STRUCT<metadata: STRUCT<resource: STRUCT<identifier: {_ID}>, "
    f"oai_datacite: STRUCT<payload: STRUCT<resource: STRUCT<identifier: {_ID}>>>>>"
)


def normalize_doi(value: Column) -> Column:
    """Lower-cased DOI without surrounding white space; NULL when empty."""
    v = F.lower(trim_space(value))
    return F.when(v != "", v)


def record_dois(spark: SparkSession, base_dir: str) -> DataFrame:
    """(repo_code, oai_id, doi, primary): distinct DOIs carried by live records.

    The landed records are read once. Each payload is parsed only on its
    own route (Dublin Core identifiers, the DDI identifier rule, the native
    DataCite identifier), each parse in a column of its own so it runs once
    per row, and the narrow result is de-duplicated before exploding.
    """
    land = Landing(spark, base_dir)
    parsed = parse_envelope(land.oai_records())
    xml, prefix = F.col("xml"), F.col("metadata_prefix")
    is_dc = (prefix == dcx.DC_PREFIX) & metadata_root_name(xml).isin(*dcx.DC_ROOTS)
    parsed = (
        ddi.with_codebook(parsed, prefix == ddi.DDI_PREFIX, names=("IDNo", "holdings"))
        .withColumn("_dc_text", F.when(is_dc, dcx.text_parse(xml)))
        .withColumn("_native", F.when(prefix.isin(*DATACITE_PREFIXES), F.from_xml(xml, DATACITE_ID_SCHEMA, XML_OPTIONS_PLAIN)["metadata"]))
    )
    dc_ids = F.transform(
        F.coalesce(F.col("_dc_text")[dcx.DC_MARK + "identifier"], F.array().cast("array<string>")),
        lambda x, i: F.struct(dc_primary_identifier(normalize_space(element_text(x))).alias("i"), (i == 0).alias("primary")),
    )
    ddi_id = ddi.identifier(F.col("_cb"), F.when(ddi.in_oai_envelope(xml), F.col("oai_id")).otherwise(F.lit("")))
    native = F.col("_native")
    native_id = F.coalesce(native["resource"]["identifier"], native["oai_datacite"]["payload"]["resource"]["identifier"])
    candidates = (
        F.when(is_dc, F.transform(F.filter(dc_ids, lambda d: d["i"]["id_type"] == "DOI"), lambda d: F.struct(d["i"]["value"].alias("doi"), d["primary"].alias("primary"))))
        .when(
            (prefix == ddi.DDI_PREFIX) & (ddi_id["type"] == "DOI"),
            F.array(F.struct(ddi_id["value"].alias("doi"), F.lit(True).alias("primary"))),
        )
        .when(
            prefix.isin(*DATACITE_PREFIXES) & (native_id["_identifierType"] == "DOI"),
            F.array(F.struct(native_id["_VALUE"].alias("doi"), F.lit(True).alias("primary"))),
        )
    )
    narrow = parsed.select("landing_id", "endpoint_code", "oai_id", "is_deleted", "well_formed", candidates.alias("dois"))
    live = distinct_landings(narrow).where(F.col("well_formed") & F.col("oai_id").isNotNull() & ~F.col("is_deleted"))
    exploded = live.select(F.col("endpoint_code").alias("repo_code"), "oai_id", F.explode("dois").alias("d"))
    dois = exploded.select("repo_code", "oai_id", normalize_doi(F.col("d.doi")).alias("doi"), F.col("d.primary").alias("primary"))
    return dois.where(F.col("doi").isNotNull()).groupBy("repo_code", "oai_id", "doi").agg(F.max("primary").alias("primary"))


def cross_repository_doi_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """DOIs that are the primary identifier of records in more than one repository."""
    prim = record_dois(spark, base_dir).where("primary")
    grouped = prim.groupBy("doi").agg(
        F.count_distinct("repo_code").alias("n_repositories"),
        F.array_sort(F.collect_set("repo_code")).alias("repo_codes"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return grouped.where(F.col("n_repositories") > 1)


def duplicate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records linked by shared DOIs, directly or through chains, grouped into clusters.

    One row per record of a cluster with two or more records: cluster_id
    (the smallest member key), repo_code, oai_id, the cluster's size and
    its number of repositories. Records and DOIs are the nodes of one graph,
    known by 64-bit hashes.
    """
    records = cut_lineage(
        record_dois(spark, base_dir).select(
            F.concat_ws("\u0000", "repo_code", "oai_id").alias("key"), F.xxhash64(F.lit("doi"), "doi").alias("doi_node")
        )
    ).withColumn("node", F.xxhash64(F.lit("record"), "key"))
    component = connected_components(records, "node", "doi_node")
    nodes = records.select("key", "node").distinct().join(component, "node")
    smallest = nodes.groupBy("component").agg(F.min("key").alias("cluster_id"))
    members = nodes.join(smallest, "component").select(
        "cluster_id",
        F.split_part("key", F.lit("\u0000"), F.lit(1)).alias("repo_code"),
        F.split_part("key", F.lit("\u0000"), F.lit(2)).alias("oai_id"),
    )
    sizes = members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.count_distinct("repo_code").alias("n_repositories")
    )
    out = members.join(sizes.where(F.col("cluster_size") > 1), "cluster_id")
    return out.select(F.replace("cluster_id", F.lit("\u0000"), F.lit(":")).alias("cluster_id"), "repo_code", "oai_id", "cluster_size", "n_repositories")


def render_datacite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dublin Core and DDI records rendered as OAI record XML with their DataCite resource.

    ``about`` elements of a record are copied. A DDI payload that is no codebook gives empty ``metadata``.
    """
    columns = ["landing_id", "endpoint_code", "run_id", "xml", "header", "resource"]
    dc = dcx.to_datacite(dublin_core.dc_landings(spark, base_dir)).select(columns)
    dd = ddi.to_datacite(ddi_plans.ddi_records(spark, base_dir)).select(columns)
    dd = dd.withColumn("resource", F.when(ddi.has_codebook(F.col("xml")), F.col("resource")))
    both = dc.unionByName(dd).withColumn("about", render.about_elements(F.col("xml")))
    xml = render.record_xml(F.col("header"), F.col("resource"), F.col("about"))
    return both.select("landing_id", F.col("endpoint_code").alias("repo_code"), "run_id", xml.alias("xml"))
