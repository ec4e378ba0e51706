"""Column rules on small rows written for each branch, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from metaweave.functions.dates import before_t, labelled_date, publication_year, utc_instant, utc_text
from metaweave.functions.identifiers import (
    alternate_identifiers,
    classify_identifier,
    dc_primary_identifier,
    extract_citation_doi,
    strip_doi_prefix,
)
from metaweave.functions.people import display_name, name_type, orcid_url
from metaweave.functions.text import normalize_space, strip_html


def one_col(spark, values, expr_fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_clean_text(spark):
    assert one_col(spark, ["  a \t b\r\n c  ", "x  y", "", None], normalize_space) == ["a b c", "x  y", "", None]
    assert one_col(spark, ["<p>a &amp; <b>b</b></p> ", "no tags", "<>x"], strip_html) == ["a &amp; b", "no tags", "<>x"]


def test_primary_identifier(spark):
    out = one_col(
        spark,
        ["https://doi.org/10.1/a", "http://doi.org/10.1/b", "doi:10.1/c", "10.1/d", "hdl:1/2", "", None],
        lambda c: F.concat_ws("|", dc_primary_identifier(c)["value"], dc_primary_identifier(c)["id_type"]),
    )
    assert out == ["10.1/a|DOI", "10.1/b|DOI", "10.1/c|DOI", "10.1/d|DOI", "hdl:1/2|URL", "Unknown|Other", "Unknown|Other"]


def test_classify_identifier(spark):
    vals = ["https://doi.org/x", "see 10.5/x", "http://hdl.handle.net/1", "urn:nbn:1", "https://x.org", "isbn 1", "issn 2", "DOI.ORG", "x"]
    assert one_col(spark, vals, classify_identifier) == ["DOI", "DOI", "Handle", "URN", "URL", "ISBN", "ISSN", "Other", "Other"]


def test_alternate_identifiers(spark):
    df = spark.createDataFrame(
        [
            (1, ["https://x.org/a", "10.1/a", "10.1/b", "urn:x"]),
            (2, ["http://hdl.handle.net/1", "http://hdl.handle.net/2"]),
            (3, ["a", "b", "c"]),
            (4, ["only"]),
        ],
        "k int, ids array<string>",
    )
    out = df.select("k", alternate_identifiers(F.col("ids"), F.col("ids")).alias("a")).orderBy("k").collect()
    as_pairs = {r["k"]: None if r["a"] is None else [(x["value"], x["id_type"]) for x in r["a"]] for r in out}
    assert as_pairs[1] == [("https://x.org/a", "URL"), ("urn:x", "URN"), ("10.1/b", "DOI")]
    assert as_pairs[2] == [("http://hdl.handle.net/2", "Handle")]
    assert as_pairs[3] == [("b", "Other"), ("c", "Other")]
    assert as_pairs[4] is None


def test_doi_prefix_and_citation(spark):
    assert one_col(spark, ["doi:10.1/x", "DOI:10.1/x", "Doi:doi:10.1/y", "10.1/z"], strip_doi_prefix) == [
        "10.1/x",
        "DOI:10.1/x",
        "10.1/y",
        "10.1/z",
    ]
    cites = ["A. https://doi.org/10.1/a https://doi.org/10.2/b ", "B. DOI:10.3/c ", "C. doi:10.4/d", None]
    assert one_col(spark, cites, extract_citation_doi) == ["10.2/b", "B. 10.3/c", None, None]


def test_people(spark):
    df = spark.createDataFrame([("Doe", "Jane"), (None, "Jane"), ("Doe", None), (None, None), (", Doe,", " J ")], "f string, g string")
    assert [r[0] for r in df.select(display_name(F.col("f"), F.col("g"))).collect()] == ["Doe, Jane", "Jane", "Doe", "", "Doe,,  J"]
    assert one_col(spark, ["Doe, J", "Acme Lab"], name_type) == ["Personal", "Organizational"]
    assert one_col(spark, [" 0000-0001 ", "https://orcid.org/1", "", "  ", None], orcid_url) == [
        "https://orcid.org/0000-0001",
        "https://orcid.org/1",
        None,
        None,
        None,
    ]


def test_labelled_dates(spark):
    vals = ["Created 2020-01-02", "Updated 2021-03-04T00:00", "2019-05-06T10:00:00Z", "Submitted", "1999"]
    out = one_col(spark, vals, lambda c: F.concat_ws("|", labelled_date(c)["date_type"], labelled_date(c)["value"]))
    assert out == ["Created|2020-01-02", "Updated|2021-03-04T00:00", "Issued|2019-05-06", "Submitted|", "Issued|1999"]
    assert one_col(spark, ["Created 2020-01-02", "2019-05-06", None], publication_year) == ["2020", "2019", "0000"]
    assert one_col(spark, ["2020-01-02T10:00", "2020-01-02", ""], before_t) == ["2020-01-02", "", ""]


def test_instants(spark):
    out = one_col(spark, ["2024-01-02", "2024-01-02T03:04:05Z", "2024-01-02T03:04:05.5+02:00", "junk"], lambda c: utc_text(utc_instant(c)))
    assert out == ["2024-01-02T00:00:00Z", "2024-01-02T03:04:05Z", "2024-01-02T01:04:05Z", None]
