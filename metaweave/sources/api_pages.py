"""Typed scans of landed JSON catalogue pages.

``api_pages`` holds one row per fetched page. Pages are decoded with
``from_json`` against explicit schemas, in the JVM, and exploded into one
row per catalogue record. A record seen on two fetched pages of one run is
kept once (the copy on the earliest page).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGISTRY = "TAXA"
MICROSCOPY = "EMPX"
SIMULATIONS = "SIMDB"

JSON_OPTIONS = {"mode": "PERMISSIVE"}

REGISTRY_DATASET = (
    "STRUCT<key: STRING, doi: STRING, title: STRING, description: STRING, created: STRING, modified: STRING, "
    "contacts: ARRAY<STRUCT<type: STRING, firstName: STRING, lastName: STRING>>, "
    "endpoints: ARRAY<STRUCT<type: STRING, url: STRING>>, type: STRING>"
)
# Elements read as text keep all their fields, known or not.
REGISTRY_PAGE = "STRUCT<results: ARRAY<STRING>>"

_PERSON = "STRUCT<first_name: STRING, last_name: STRING, author_orcid: STRING, organization: STRING>"
IMAGESET = "STRUCT<name: STRING, details: STRING, header_format: STRING, data_format: STRING>"
MICROSCOPY_ENTRY = (
    "STRUCT<title: STRING, entry_doi: STRING, deposition_date: STRING, release_date: STRING, update_date: STRING, "
    "obsolete_date: STRING, dataset_size: STRING, "
    "authors: ARRAY<STRUCT<author: STRUCT<name: STRING, author_orcid: STRING, organization: STRING>>>, "
    f"principal_investigator: ARRAY<{_PERSON}>, corresponding_author: STRUCT<author: {_PERSON}>, "
    "citation: ARRAY<STRUCT<doi: STRING, pubmedid: STRING, language: STRING, "
    "authors: ARRAY<STRUCT<name: STRING, author_orcid: STRING>>>>, "
    "cross_references: ARRAY<STRING>, "
    f"imagesets: ARRAY<{IMAGESET}>, "
    "grant_references: ARRAY<STRUCT<funding_body: STRING, code: STRING>>>"
)
MICROSCOPY_PAGE = f"MAP<STRING, {MICROSCOPY_ENTRY}>"

SIMULATION_PROJECT = (
    "STRUCT<accession: STRING, creationDate: STRING, updateDate: STRING, files: ARRAY<STRING>, "
    "analyses: ARRAY<STRING>, metadata: STRUCT<NAME: STRING, DESCRIPTION: STRING, AUTHORS: ARRAY<STRING>, "
    "CONTACT: STRING, METHOD: STRING, SYSKEYS: ARRAY<STRING>, DOMAINS: ARRAY<STRING>, PDBIDS: ARRAY<STRING>, "
    "REFERENCES: ARRAY<STRING>, CITATION: STRING, LICENSE: STRING, LINKCENSE: STRING>>"
)
SIMULATION_PAGE = (
    f"STRUCT<projectsCount: BIGINT, filteredCount: BIGINT, projects: ARRAY<{SIMULATION_PROJECT}>>"
)


def without_control_characters(body: Column) -> Column:
    """A JSON text without escapes of characters that XML 1.0 forbids, which would fail the rendering of a record."""
    return F.regexp_replace(body, r"(?<!\\)((?:\\\\)*)\\u(?:00(?:0[0-8bBcCeEfF]|1[0-9a-fA-F])|[fF]{3}[eEfF])", "$1")


def ok_pages(pages: DataFrame, endpoint_code: str) -> DataFrame:
    """Pages of one endpoint answered with HTTP 200."""
    return pages.where((F.col("endpoint_code") == endpoint_code) & (F.col("http_status") == 200))


def _first_copy(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per key: the value from the page with the smallest page_id."""
    return df.groupBy(*keys).agg(F.min_by(F.col(value), F.col("page_id")).alias(value))


def registry_datasets(pages: DataFrame) -> DataFrame:
    """(run_id, endpoint_code, dataset_key, ds, document) per run and dataset of registry result pages.

    ``ds`` holds the fields that are converted, ``document`` the whole dataset as
    fetched. Callers that do not use the document do not shuffle it.
    """
    ex = ok_pages(pages, REGISTRY).select(
        "run_id", "endpoint_code", "page_id", F.explode(F.from_json("body", REGISTRY_PAGE, JSON_OPTIONS)["results"]).alias("document")
    )
    ex = ex.withColumn("ds", F.from_json(without_control_characters(F.col("document")), REGISTRY_DATASET, JSON_OPTIONS))
    return ex.groupBy("run_id", "endpoint_code", F.col("ds.key").alias("dataset_key")).agg(
        F.min_by("ds", "page_id").alias("ds"), F.min_by("document", "page_id").alias("document")
    )


def archive_urls(endpoints: Column) -> Column:
    """URLs of the DWC_ARCHIVE endpoints, in array order."""
    return F.transform(F.filter(F.coalesce(endpoints, F.array()), lambda e: e["type"] == "DWC_ARCHIVE"), lambda e: e["url"])


def finbif_scan(pages: DataFrame) -> DataFrame:
    """One typed row per run and registry dataset."""
    ds = registry_datasets(pages)
    return ds.select(
        "run_id",
        "dataset_key",
        F.col("ds.doi").alias("doi"),
        F.col("ds.title").alias("title"),
        F.col("ds.created").alias("created"),
        F.col("ds.modified").alias("modified"),
        F.col("ds.modified").try_cast("timestamp").alias("modified_at"),
        F.coalesce(F.size("ds.contacts"), F.lit(0)).cast("int").alias("n_contacts"),
        archive_urls(F.col("ds.endpoints")).cast("array<string>").alias("archive_urls"),
    ).withColumn("n_contacts", F.when(F.col("n_contacts") < 0, 0).otherwise(F.col("n_contacts")))


def microscopy_entries(pages: DataFrame) -> DataFrame:
    """(run_id, endpoint_code, entry_key, entry) per run and microscopy entry."""
    page = F.from_json(without_control_characters(F.col("body")), MICROSCOPY_PAGE, JSON_OPTIONS)
    ex = ok_pages(pages, MICROSCOPY).select(
        "run_id", "endpoint_code", "page_id", F.explode(page).alias("entry_key", "entry")
    )
    return _first_copy(ex, ["run_id", "endpoint_code", "entry_key"], "entry")


def empiar_scan(pages: DataFrame) -> DataFrame:
    """One row per run and microscopy entry with its dates."""
    e = microscopy_entries(pages)
    return e.select(
        "run_id",
        "entry_key",
        F.regexp_replace("entry_key", r"^EMPIAR-", "").alias("entry_id"),
        F.col("entry.title").alias("title"),
        F.col("entry.deposition_date").alias("deposition_date"),
        F.col("entry.release_date").alias("release_date"),
        F.col("entry.update_date").alias("update_date"),
        F.col("entry.obsolete_date").alias("obsolete_date"),
        F.size("entry.imagesets").cast("int").alias("n_imagesets"),
    ).withColumn("n_imagesets", F.when(F.col("n_imagesets") >= 0, F.col("n_imagesets")))


def simulation_pages(pages: DataFrame) -> DataFrame:
    """Simulation database pages with their decoded body."""
    return pages.where(F.col("endpoint_code") == SIMULATIONS).withColumn(
        "page", F.when(F.col("http_status") == 200, F.from_json(without_control_characters(F.col("body")), SIMULATION_PAGE, JSON_OPTIONS))
    )


def simulation_projects(pages: DataFrame) -> DataFrame:
    """(run_id, endpoint_code, accession, project) per run and simulation project."""
    sp = simulation_pages(pages).where(F.col("page.projects").isNotNull())
    ex = sp.select("run_id", "endpoint_code", "page_id", F.explode("page.projects").alias("project")).withColumn(
        "accession", F.col("project.accession")
    )
    return _first_copy(ex, ["run_id", "endpoint_code", "accession"], "project")


def simulation_run_checks(pages: DataFrame) -> DataFrame:
    """Per run of the simulation database: the announced count and whether any page failed."""
    sp = simulation_pages(pages)
    return sp.groupBy("run_id").agg(
        F.max(F.coalesce(F.col("page.projectsCount"), F.col("page.filteredCount"))).alias("announced"),
        F.count_if(F.col("http_status") != 200).alias("failed_pages"),
    )


def mdposit_scan(pages: DataFrame) -> DataFrame:
    """One row per run and project, with the run's announced count and completeness."""
    proj = simulation_projects(pages)
    checks = simulation_run_checks(pages)
    counts = proj.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_projects"))
    df = proj.join(checks, "run_id", "left").join(counts, "run_id", "left")
    complete = (F.coalesce(F.col("failed_pages"), F.lit(0)) == 0) & F.coalesce(F.col("n_projects") == F.col("announced"), F.lit(False))
    return df.select(
        "run_id",
        "accession",
        F.col("project.creationDate").alias("creation_date"),
        F.col("project.updateDate").alias("update_date"),
        F.size("project.files").cast("int").alias("n_files"),
        "announced",
        complete.alias("complete"),
    ).withColumn("n_files", F.when(F.col("n_files") >= 0, F.col("n_files")))
