"""Dublin Core elements are told by namespace, and their text is kept whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from metaweave.crosswalks import dc

OAI = 'xmlns="http://www.openarchives.org/OAI/2.0/"'
PURL = "http://purl.org/dc/elements/1.1/"
ROOT = 'xmlns:oai_dc="http://www.openarchives.org/OAI/2.0/oai_dc/"'


def record(spark, namespaces, body):
    """A landed record made up for the test."""
    xml = (
        f"<record {OAI}><header><identifier>oai:x:1</identifier><datestamp>2020-01-01</datestamp></header>"
        f"<metadata><oai_dc:dc {ROOT} {namespaces}>{body}</oai_dc:dc></metadata></record>"
    )
    return spark.createDataFrame([(1, "X", 1, "oai_dc", None, xml)], "landing_id long, endpoint_code string, run_id long, metadata_prefix string, fetched_at timestamp, xml string")


def titles(spark, namespaces, body):
    """(value, lang) of the titles of a record."""
    row = dc.dc_records(record(spark, namespaces, body)).first()
    assert row["oai_id"] == "oai:x:1"
    return [(t["value"], t["lang"]) for t in row["dc"]["title"]]


def test_only_elements_of_the_namespace_count(spark):
    both = f'xmlns:dc="{PURL}" xmlns:dcterms="http://purl.org/dc/terms/"'
    assert titles(spark, both, "<dcterms:title>no</dcterms:title><dc:title xml:lang='en'>yes</dc:title>") == [("yes", "en")]


def test_any_prefix_bound_to_the_namespace_counts(spark):
    assert titles(spark, f"xmlns:p.q='{PURL}'", "<p.q:title>a</p.q:title><p.q:title/>") == [("a", None), ("", None)]
    assert titles(spark, f'xmlns="{PURL}"', "<title>b</title>") == [("b", None)]


def test_cdata_text_is_kept(spark):
    body = "<dc:title><![CDATA[p < 0.05 and q > 3 &amp; <b>]]> end</dc:title><dc:title>1 &lt; 2 <i>or</i> &#233;</dc:title>"
    assert titles(spark, f'xmlns:dc="{PURL}"', body) == [("p < 0.05 and q > 3 &amp; <b> end", None), ("1 < 2 or é", None)]


def test_a_prefix_may_be_declared_by_the_root_or_by_each_element(spark):
    each = f'<dc:title xmlns:dc="{PURL}">a</dc:title><dc:title xmlns:dc="http://purl.org/dc/terms/">no</dc:title>'
    assert ("a", None) in titles(spark, "", each)
    landed = record(spark, f'xmlns:dc="{PURL}"', "<dc:title>b &#x3C; c</dc:title>")
    # A root that is itself in the namespace of the elements.
    own_root = landed.withColumn("xml", F.replace("xml", F.lit("oai_dc:dc"), F.lit("dc:dc")))
    assert [t["value"] for t in dc.dc_records(own_root).first()["dc"]["title"]] == ["b < c"]


def test_the_elements_to_read_are_marked_once_for_both_parses(spark, capsys):
    dc.dc_records(record(spark, f'xmlns:dc="{PURL}"', "<dc:title>a</dc:title>")).explain()
    # The search for a default namespace occurs once in what marks the elements.
    assert capsys.readouterr().out.count(r"\sxmlns") == 1
