"""Reports merged from stored summaries against counting the records."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from metaweave.operators.envelope import valid_records
from metaweave.plans import period_report
from metaweave.sources.landing import Landing


def test_merged_summaries_equal_counts_whatever_the_order_of_runs(spark, odd_dir, tmp_path):
    landed = Landing(spark, odd_dir).oai_records()
    undated = landed.limit(1).withColumn("landing_id", F.lit(-1).cast("bigint")).withColumn("endpoint_code", F.lit("UNDATED")).withColumn(
        "xml", F.lit("<record><header><identifier>a:1</identifier></header></record>")
    )
    landed = landed.unionByName(undated)
    store = f"{tmp_path}/summaries"
    # Later runs come first, and one run is added in two steps.
    last = landed.agg(F.max("run_id")).first()[0]
    period_report.add_runs(landed.where((F.col("run_id") > last // 2) & (F.col("landing_id") % 2 == 0)), store)
    period_report.add_runs(landed, store)
    period_report.add_runs(landed, store)
    found = {(r.repo_code, r.period): r for r in period_report.merge_periods(period_report._stored(spark, store)).collect()}

    expected = defaultdict(list)
    rows = valid_records(landed, columns=["landing_id", "endpoint_code", "fetched_at"]).withColumn("month", F.date_format("fetched_at", "yyyy-MM"))
    for r in rows.select("endpoint_code", "month", "oai_id", "datestamp_ts").collect():
        for period in (r.month, r.month[:4], "all"):
            expected[r.endpoint_code, period].append((r.oai_id, r.datestamp_ts))
    assert set(found) == set(expected) and len(found) > 20
    for key, landings in expected.items():
        distinct, stamps = len({i for i, _ in landings}), [s for _, s in landings if s]
        median = found[key].median_datestamp
        assert found[key].n_landings == len(landings)
        assert abs(found[key].n_records - distinct) <= max(1, 0.05 * distinct)
        if stamps:
            assert median in stamps
            assert sum(s <= median for s in stamps) >= 0.48 * len(stamps)
            assert sum(s >= median for s in stamps) >= 0.48 * len(stamps)
        else:
            assert median is None
