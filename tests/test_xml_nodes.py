"""The element table of a record and the reports on it, against ``xml.etree``."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from metaweave.functions import xmlnodes

OAI = "{http://www.openarchives.org/OAI/2.0/}"

# Made up: one prefix for two namespaces, mixed content, a comment, CDATA, an attribute of each kind.
RECORD = (
    '<record xmlns="http://www.openarchives.org/OAI/2.0/"><header><identifier>a:1</identifier></header><metadata>'
    '<p:r xmlns:p="urn:a"><p:t xml:lang="en" n="1">x <b xmlns="">y</b><!-- no --> z &lt; <![CDATA[<w>]]></p:t>'
    '<p:t xmlns:p="urn:b">other</p:t><p:t n=" "> \n </p:t></p:r></metadata><about><p:t xmlns:p="urn:a">no</p:t></about></record>'
)


def test_elements_keep_namespace_order_and_text(spark):
    rows = [(1, RECORD), (2, None), (3, "<record><metadata><t>"), (4, "<record/>"), (5, RECORD)]
    df = spark.createDataFrame(rows, "id int, xml string").coalesce(1)
    found = {r.id: r.nodes for r in df.select("id", xmlnodes.nodes(F.col("xml"), ["t"]).alias("nodes")).collect()}
    first, second = "{urn:a}r/{urn:a}t", "{urn:a}r/{urn:b}t"
    assert {k: [(n.place, n.parent, n.text, n.attributes) for n in v] for k, v in found[1].items()} == {
        first: [(2, 1, "x y z < <w>", {xmlnodes.XML_LANG: "en", "{}n": "1"}), (5, 1, " \n ", {"{}n": " "})],
        second: [(4, 1, "other", {})],
    }
    assert found[2] is None and found[3] is None and found[4] == {} and found[5] == found[1]


def profile_by_brute_force(records):
    totals = defaultdict(lambda: [0, 0, 0])
    for repo, prefix, xml in records:
        counts = defaultdict(lambda: [0, 0])

        def visit(element, above, counts=counts):
            for child in element:
                name = child.tag if child.tag.startswith("{") else "{}" + child.tag
                where = f"{above}/{name}" if above else name
                texts = {where: "".join(child.itertext())}
                texts |= {f"{where}/@{a if a.startswith('{') else '{}' + a}": v for a, v in child.attrib.items()}
                for path, text in texts.items():
                    counts[path][0] += 1
                    counts[path][1] += text.strip(" \t\r\n") != ""
                visit(child, where)

        metadata = ET.fromstring(xml).find(f"{OAI}metadata")
        visit(metadata if metadata is not None else (), "")
        for path, (n, filled) in counts.items():
            total = totals[repo, prefix, path]
            total[0] += 1
            total[1] += n
            total[2] += filled
    return {k: tuple(v) for k, v in totals.items()}


DC, DDI = "{http://purl.org/dc/elements/1.1/}", "{ddi:codebook:2_5}"


def has_value(xml: str, prefix: str, prop: str) -> bool:
    root = ET.fromstring(xml)
    dc = {"identifier": "identifier", "creators": "creator", "titles": "title", "publisher": "publisher", "publicationYear": "date", "resourceType": "type"}
    ddi = {
        "identifier": ["IDNo", "holdings"],
        "creators": ["AuthEnty", "producer", "distrbtr"],
        "titles": ["titl"],
        "publisher": ["distrbtr", "producer"],
        "publicationYear": ["distDate", "prodDate", "collDate"],
        "resourceType": ["dataKind"],
    }
    datacite = {"creators": "creators/*/creatorName", "titles": "titles/title"}
    if prefix == "oai_dc":
        found = list(root.iter(DC + dc[prop]))
    elif prefix == "oai_ddi25":
        found = []
        for name in ddi[prop]:
            above = "stdyInfo/sumDscr" if name in ("collDate", "dataKind") else "citation"
            for section in root.findall(f".//{DDI}codeBook/{DDI}stdyDscr/" + "/".join(DDI + s for s in above.split("/"))):
                found += section.iter(DDI + name)
    else:
        found = []
        for resource in root.iter():
            namespace, _, local = resource.tag.rpartition("}")
            if local == "resource" and "datacite.org/schema/kernel-" in namespace:
                steps = datacite.get(prop, prop).split("/")
                found += resource.findall("/".join(s if s == "*" else f"{namespace}}}{s}" for s in steps))
    texts = ["".join(e.itertext()) for e in found] + [e.get(a, "") for e in found for a in ("URI", "date") if prefix == "oai_ddi25"]
    return any(t.strip() for t in texts)


def test_elements_are_held_for_a_few_records_at_a_time(monkeypatch):
    sizes = []
    monkeypatch.setattr(xmlnodes, "_nodes", lambda batch, wanted: sizes.append(len(batch)) or batch)
    assert sum(map(len, xmlnodes._in_pieces(iter([pa.array(["x"] * 1000), pa.array([], pa.string())]), frozenset()))) == 1000
    assert max(sizes) == xmlnodes.AT_ONCE


def test_filters_on_elements_do_not_read_a_record_again(spark, capsys):
    found = spark.createDataFrame([(RECORD,), ("<record/>",)], "xml string").select(xmlnodes.nodes(F.col("xml"), ["t"]).alias("nodes"))
    filled = found.where(F.size("nodes") > 0)
    assert filled.count() == 1
    filled.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
