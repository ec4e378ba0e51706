"""Records with very long runs of white space are read like any others."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metaweave.functions.text import strip_unicode_space
from metaweave.operators.envelope import parse_envelope

RUN = " \n" * 100_000


def record(before="", header="", body="", after=""):
    return (
        f'{before}<record xmlns="http://www.openarchives.org/OAI/2.0/"><header>{header}<identifier>{header}oai:a:1{header}'
        f"</identifier><datestamp>2025-01-01</datestamp></header><metadata>{body}<x>{body}a</x></metadata></record>{after}"
    )


@pytest.mark.parametrize(
    "xml, is_well_formed",
    [
        (record(before=RUN), True),
        (record(header=RUN), True),
        (record(body=RUN), True),
        (record(after=RUN), True),
        (record(before=f"<!--{RUN}-->", after=f"{RUN}<!--{RUN}--><?note {RUN}?>"), True),
        (record(body="<!-- a -->" * 20_000, after="<!-- a -->" * 20_000), True),
        (record(after=RUN + "<record/>"), False),
        (record(after=RUN + "x"), False),
        (RUN, False),
    ],
)
def test_white_space_of_any_length_ends_no_job(spark, xml, is_well_formed):
    found = parse_envelope(spark.createDataFrame([(1, xml)], "landing_id bigint, xml string")).first()
    assert found.well_formed == is_well_formed
    assert found.oai_id == ("oai:a:1" if is_well_formed else None)


def test_unicode_space_inside_a_text_stays(spark):
    text = f" {RUN}a{RUN}b {RUN}"
    assert spark.range(1).select(strip_unicode_space(F.lit(text))).first()[0] == f"a{RUN}b"
