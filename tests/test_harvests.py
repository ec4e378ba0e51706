"""Harvests: events, delivery idempotence, rendering round trips and run bookkeeping."""

from __future__ import annotations

import json
import shutil
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from metaweave.plans import identity, oai_records


def test_rendered_xml_parses_back(spark, small_dir):
    xml_rows = identity.render_datacite(spark, small_dir).limit(50).collect()
    assert xml_rows
    for r in xml_rows:
        root = ET.fromstring(r["xml"])
        resource = root.find("{*}metadata/{*}resource")
        assert resource is not None and resource.find("{*}identifier") is not None


@pytest.fixture(scope="module")
def due_runs(spark, small_dir, tmp_path_factory):
    """Landing tables with made-up open runs for every source, and made-up landings for the id run."""
    folder = tmp_path_factory.mktemp("landing")
    for name in ("endpoints", "media_types", "api_pages", "taxon_occurrences"):
        shutil.copy(f"{small_dir}/{name}.parquet", folder)

    def extend(name, rows, change=lambda df: df):
        table = change(spark.read.parquet(f"{small_dir}/{name}.parquet"))
        whole = [{c: r.get(c) for c in table.columns} for r in rows]
        extra = spark.createDataFrame([tuple(r.values()) for r in whole], table.schema)
        table.unionByName(extra).write.parquet(f"{folder}/{name}.parquet")

    stamp = spark.sql("select timestamp '2040-01-01 00:00:00' t").first()["t"]
    new_run = {"harvest_url": "https://repo.example.org/oai", "status": "open", "started_at": stamp, "until_date": stamp}
    newest = F.col("run_id").isin(
        [r[0] for r in spark.read.parquet(f"{small_dir}/harvest_runs.parquet").where("endpoint_code in ('TAXA', 'EMPX', 'SIMDB')").groupBy("endpoint_code").agg(F.max("run_id")).select("max(run_id)").collect()]
    )
    extend(
        "harvest_runs",
        [
            new_run | {"run_id": 9001, "endpoint_code": "GAIA", "id_list": ["10.1/a", "10.1/a", "10.1/b", "10.1/c"]},
            new_run | {"run_id": 9002, "endpoint_code": "NOWHERE"},
        ],
        lambda df: df.withColumn("status", F.when(newest, "open").otherwise(F.col("status"))),
    )
    redirect = {"kind": "doi_redirect", "lookup_endpoint": "https://doi.org", "http_status": 200, "fetched_at": stamp}
    extend(
        "lookup_responses",
        [
            redirect | {"lookup_id": 9001, "lookup_key": "10.1/a", "final_url": "https://repo.example.org/records/7/"},
            redirect | {"lookup_id": 9002, "lookup_key": "10.1/b", "final_url": "https://repo.example.org/records/8"},
        ],
    )

    def record(datestamp, end="</record>"):
        head = f"<header><identifier>oai:repo.example.org:7</identifier><datestamp>{datestamp}</datestamp><setSpec>a</setSpec></header>"
        return f'<record xmlns="http://www.openarchives.org/OAI/2.0/">{head}<metadata><x/></metadata>{end}'

    landing = {"endpoint_code": "GAIA", "run_id": 1, "metadata_prefix": "oai_datacite", "page_no": 1, "fetched_at": stamp}
    extend(
        "oai_records",
        [
            landing | {"landing_id": 900001, "xml": record("2030-01-01")},
            landing | {"landing_id": 900002, "xml": record("2030-01-02")},
            landing | {"landing_id": 900003, "xml": record("2030-01-03", end="")},
        ],
    )
    return str(folder)
