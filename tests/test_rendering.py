"""Rendered records: copied elements, order of properties, payloads without a resource. All records are made up for the test."""

from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F
from metaweave.plans import identity

OAI = "{http://www.openarchives.org/OAI/2.0/}"
DATACITE = "{http://datacite.org/schema/kernel-4}"
ROOT = '<record xmlns="http://www.openarchives.org/OAI/2.0/" xmlns:r="urn:rights">'


def canonical(element) -> str:
    return ElementTree.canonicalize(ElementTree.tostring(element, encoding="unicode"), strip_text=True)


def abouts(xml: str) -> list[str]:
    return [canonical(e) for e in ElementTree.fromstring(xml).findall(f"{OAI}about")]


def test_rendered_records_keep_the_about_elements_of_landed_ones(spark, odd_dir):
    landed = spark.read.parquet(f"{odd_dir}/oai_records.parquet").select("landing_id", F.col("xml").alias("landed")).distinct()
    rows = identity.render_datacite(spark, odd_dir).join(landed, "landing_id").collect()
    assert sum(bool(abouts(r["landed"])) for r in rows)
    for r in rows:
        assert abouts(r["xml"]) == abouts(r["landed"])
