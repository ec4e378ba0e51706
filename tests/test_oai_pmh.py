"""The repository connector, replayed without a network."""

from __future__ import annotations

import pickle
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from metaweave.plans import oai_records, replay
from metaweave.sources import oai_pmh
from metaweave.sources.oai_pmh import Listing, RecordedRepository

DAY = timedelta(days=1)
START = datetime(2025, 1, 1, tzinfo=UTC)


def test_replay_equals_the_window_scan(spark, small_dir):
    columns = ["repo_code", "harvest_run_id", "oai_id", "datestamp", "is_deleted", "set_specs"]

    def counted(df):
        return Counter(str(tuple(r)) for r in df.select(*columns).collect())

    found = counted(replay.replay_windows(spark, small_dir))
    assert found == counted(oai_records.oai_scan_window(spark, small_dir)) and len(found) > 20


def test_a_page_is_cut_into_records_that_stand_alone():
    # A made-up page that declares namespaces around its records.
    page = (
        '<o:OAI-PMH xmlns:o="urn:o" xmlns:d="urn:d"><o:ListRecords><o:record a="é"><d:t>x &gt; <![CDATA[</o:record>]]></d:t></o:record>\n'
        '<o:record xmlns:d="urn:e"/><o:resumptionToken> t&amp;1 </o:resumptionToken></o:ListRecords></o:OAI-PMH>'
    )
    assert oai_pmh.cut_page(page) == (
        [
            '<o:record xmlns:o="urn:o" xmlns:d="urn:d" a="é"><d:t>x &gt; <![CDATA[</o:record>]]></d:t></o:record>',
            '<o:record xmlns:o="urn:o" xmlns:d="urn:e"/>',
        ],
        "t&1",
    )
    assert oai_pmh.cut_page('<OAI-PMH><error code="noRecordsMatch"/></OAI-PMH>') == ([], None)
    with pytest.raises(oai_pmh.RepositoryError, match="badVerb: no"):
        oai_pmh.cut_page('<OAI-PMH><error code="badVerb">no</error></OAI-PMH>')


@pytest.fixture
def repository(spark, tmp_path):
    """Made-up records, one for every six hours of ten days, in one or the other set."""
    head = '<record xmlns="http://www.openarchives.org/OAI/2.0/"><header><identifier>r{}</identifier></header></record>'
    rows = [("ab"[i % 2], int((START + DAY * i / 4).timestamp()), i, head.format(i)) for i in range(40)]
    spark.createDataFrame(rows, "requested_set string, changed bigint, landing_id bigint, xml string").write.parquet(f"{tmp_path}/repo")
    return [Listing("R", f"{tmp_path}/repo", "oai_dc", run_id=n, requested_set=s) for n, s in enumerate("ab")]


def numbers(df):
    return sorted(int(r[0]) for r in df.select(F.regexp_extract("xml", r"r(\d+)<", 1)).collect())


def test_only_the_listings_asked_for_are_planned(spark, repository):
    bounded = [oai_pmh.replace(x, start=START, end=START + 5 * DAY) for x in repository]
    listed = oai_pmh.read_listings(spark, bounded, RecordedRepository(page_size=3), span=2 * DAY)
    assert listed.rdd.getNumPartitions() == 6
    assert numbers(listed) == list(range(21))
    one = listed.where("requested_set = 'b' AND page_no >= 0")
    assert one.rdd.getNumPartitions() == 3
    assert numbers(one) == list(range(1, 21, 2))
    assert numbers(listed.where("run_id IN (7, 8)")) == []


def test_slices_neither_overlap_nor_leave_gaps():
    slices = oai_pmh.time_slices(Listing("R", "u", "p", start=START, end=START + 3 * DAY + timedelta(seconds=5, microseconds=7)), DAY)
    assert len(slices) == 4 and slices[-1].end == START + 3 * DAY + timedelta(seconds=5, microseconds=7)
    assert all(b.start - a.end == timedelta(seconds=1) for a, b in zip(slices, slices[1:], strict=False))


def test_a_stopped_stream_goes_on_where_it_was(spark, repository, tmp_path):
    def run(until):
        stream = oai_pmh.stream_listings(spark, repository, RecordedRepository(page_size=3), since=START, clock=lambda: until, span=2 * DAY)
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start(f"{tmp_path}/out")
        query.awaitTermination()
        return numbers(spark.read.parquet(f"{tmp_path}/out"))

    assert run(START + 3 * DAY) == list(range(13))
    assert run(START + 3 * DAY) == list(range(13))
    assert run(START + 9 * DAY) == list(range(37))


def test_tasks_do_not_carry_the_listings_of_others():
    listings = [Listing("R", f"u/{i}", "oai_dc") for i in range(2500)]
    reader = oai_pmh._Reader(listings, str)
    parts = reader.partitions()
    assert [x for part in parts for x in part.listings] == listings and len(parts) <= oai_pmh.MOST_TASKS
    assert len(pickle.dumps(reader)) < 500
