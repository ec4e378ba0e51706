"""Access to the landing tables of a harvest.

A landing folder holds one Parquet table per landed feed: ``endpoints``,
``harvest_runs``, ``oai_records``, ``api_pages``, ``lookup_responses``,
``taxon_occurrences`` and ``media_types``. Each reader returns a lazy
DataFrame, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "endpoints",
    "media_types",
    "harvest_runs",
    "oai_records",
    "api_pages",
    "lookup_responses",
    "taxon_occurrences",
)


def table_path(base_dir: str, name: str) -> str:
    """Location of one landing table below ``base_dir``."""
    path = os.path.join(base_dir, f"{name}.parquet")
    return path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landing table; how it is split is up to its files and ``spark.sql.files.maxPartitionBytes``."""
    return spark.read.parquet(table_path(base_dir, name))


class Landing:
    """The landing tables of one folder, read on demand."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def endpoints(self) -> DataFrame:
        return self.table("endpoints")

    def media_types(self) -> DataFrame:
        return self.table("media_types")

    def harvest_runs(self) -> DataFrame:
        return self.table("harvest_runs")

    def oai_records(self) -> DataFrame:
        return self.table("oai_records")

    def api_pages(self) -> DataFrame:
        return self.table("api_pages")

    def lookup_responses(self) -> DataFrame:
        return self.table("lookup_responses")

    def taxon_occurrences(self) -> DataFrame:
        return self.table("taxon_occurrences")
