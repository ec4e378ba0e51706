"""DDI crosswalk rules on a record written for the test."""

from __future__ import annotations

from metaweave.crosswalks import ddi

# A made-up DDI record covering the fallback and ordering rules.
RECORD = (
    '<record xmlns="http://www.openarchives.org/OAI/2.0/"><header><identifier>oai:x:1</identifier>'
    "<datestamp>2020-05-06T00:00:00Z</datestamp></header><metadata>"
    '<codeBook xmlns="ddi:codebook:2_5"><stdyDscr><citation>'
    '<titlStmt><titl xml:lang="en">T1</titl><parTitl xml:lang="de">T2</parTitl><IDNo agency="Local">L-1</IDNo></titlStmt>'
    '<rspStmt><othId affiliation="A">Other Person</othId></rspStmt>'
    '<prodStmt><producer>Prod Org</producer><prodDate date="2019-01-02T00:00:00Z">x</prodDate><grantNo>G0</grantNo>'
    '<fundAg abbr="F1">Fund One</fundAg><grantNo> G1 </grantNo><fundAg abbr="F2">Fund Two</fundAg></prodStmt>'
    "<distStmt><distDate>2021-03-04</distDate></distStmt>"
    '<holdings URI="https://doi.org/10.5/abc"/><holdings URI="https://example.org/h"/>'
    '<verStmt><version version="2.0" date="2022-01-01T00:00:00Z"/><version>  </version></verStmt>'
    "</citation><stdyInfo><sumDscr>"
    '<collDate event="start"/><collDate date="2020-12-31T00:00:00Z" event="end"/>'
    '<timePrd date="2018-01-01T00:00:00Z" event="start"/><timePrd date="2018-12-31T00:00:00Z" event="end"/><timePrd>2017</timePrd>'
    "</sumDscr></stdyInfo></stdyDscr>"
    '<fileDscr><fileTxt><fileName>data.csv</fileName><fileFormat format="csv">CSV</fileFormat><fileSize> 10 KB </fileSize></fileTxt></fileDscr>'
    "</codeBook></metadata></record>"
)


def convert(spark, xml):
    df = spark.createDataFrame([(xml, "oai:x:1", "2020-05-06T00:00:00Z", [], False)], "xml string, oai_id string, datestamp string, set_specs array<string>, is_deleted boolean")
    return ddi.to_datacite(df).first()["resource"]


def test_payload_outside_the_ddi_namespace_takes_fallbacks(spark):
    r = convert(spark, RECORD.replace(' xmlns="ddi:codebook:2_5"', ""))
    assert (r["identifier"]["value"], r["identifier"]["type"]) == ("oai:x:1", "Other")
    assert [c["name"] for c in r["creators"]] == ["Unknown"]
    assert r["titles"] == [] and r["publisher"] == "Unknown Publisher" and r["publication_year"] == "2020"
    assert r["dates"] is None and r["funding"] is None and r["related_identifiers"] is None


def test_nothing_is_lost(spark):
    """Single-quoted namespaces, repeated sections, markup and entities inside texts, the order of sizes."""
    xml = (
        "<record xmlns='http://www.openarchives.org/OAI/2.0/'><header/><metadata><codeBook xmlns='ddi:codebook:2_5'>"
        "<docDscr><citation><prodStmt><grantNo>not of the study</grantNo></prodStmt></citation></docDscr>"
        "<stdyDscr><citation><titlStmt><titl>p <i>q</i> r &lt; s</titl></titlStmt>"
        "<prodStmt><fundAg>A</fundAg><grantNo>G1</grantNo></prodStmt><prodStmt><fundAg>B</fundAg></prodStmt></citation>"
        "<stdyInfo><subject><keyword>k1</keyword></subject><abstract xml:lang='fi'>one</abstract></stdyInfo>"
        "<stdyInfo><subject><keyword vocab='V'>k2</keyword></subject><abstract><![CDATA[x < 2 & y]]></abstract></stdyInfo>"
        "<othrStdyMat><relPubl><citation><biblCit/></citation><bibCit>Caf&#233; &amp; <b>co</b></bibCit></relPubl></othrStdyMat></stdyDscr>"
        "<fileDscr><fileTxt><size>1</size><fileSize>2</fileSize><size unit='B'/><size>3</size></fileTxt></fileDscr>"
        "</codeBook></metadata></record>"
    )
    r = convert(spark, xml)
    assert [t["value"] for t in r["titles"]] == ["p q r < s"]
    assert [(s["value"], s["scheme"]) for s in r["subjects"]] == [("k1", None), ("k2", "V")]
    assert [(d["value"], d["lang"]) for d in r["descriptions"]] == [("one", "fi"), ("x < 2 & y", None)]
    assert [i["value"] for i in r["related_identifiers"]] == ["Café & co"]
    assert r["sizes"] == ["1", "2", "", "3"]
    assert [(f["funder_name"], f["award_numbers"]) for f in r["funding"]] == [("A", ["G1"]), ("B", [])]
