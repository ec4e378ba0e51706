"""Jobs over the DDI Codebook records of OAI-PMH endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaweave.crosswalks import ddi
from metaweave.operators.envelope import valid_records
from metaweave.sources.landing import Landing

_KEEP = ["landing_id", "endpoint_code", "run_id", "metadata_prefix", "xml"]


def ddi_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct, live, well-formed DDI records with an identifier, raw XML kept."""
    recs = Landing(spark, base_dir).oai_records().where(F.col("metadata_prefix") == ddi.DDI_PREFIX)
    return valid_records(recs, columns=_KEEP).where(~F.col("is_deleted"))


def ddi_to_datacite(spark: SparkSession, base_dir: str) -> DataFrame:
    """DDI records as typed DataCite resources."""
    df = ddi.to_datacite(ddi_records(spark, base_dir))
    return df.select("landing_id", F.col("endpoint_code").alias("repo_code"), "run_id", "header", "resource")


def ddi_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed dates of each DDI record, one row per date in output order."""
    df = ddi_to_datacite(spark, base_dir).select("landing_id", F.posexplode("resource.dates").alias("pos", "d"))
    return df.select(
        "landing_id", F.col("pos").cast("int"), F.col("d.type").alias("date_type"), F.col("d.value").alias("value"), F.col("d.info").alias("info")
    )


def ddi_funding_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funders of each DDI record with their neighbouring grant numbers; lone grants too."""
    df = ddi_to_datacite(spark, base_dir).select("landing_id", F.posexplode("resource.funding").alias("pos", "f"))
    return df.select(
        "landing_id",
        F.col("pos").cast("int"),
        F.col("f.funder_name").alias("funder_name"),
        F.col("f.funder_id").alias("funder_id"),
        F.col("f.award_numbers").alias("award_numbers"),
    )
