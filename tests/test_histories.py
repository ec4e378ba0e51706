"""Version histories of records and gaps in the coverage of endpoints."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from metaweave.plans import oai_records

DAY = [datetime(2024, 1, 1) + timedelta(days=n) for n in range(20)]
RUN = "endpoint_code string, status string, success boolean, from_date timestamp, until_date timestamp, id_list array<string>"


def test_newest_live_versions_are_the_current_state(spark, odd_dir):
    history = oai_records.record_version_history(spark, odd_dir).cache()
    newest = history.where(F.col("valid_to").isNull() & ~F.col("is_deleted")).select("repo_code", "oai_id", "landing_id")
    current = oai_records.record_current_state(spark, odd_dir).select("repo_code", "oai_id", "landing_id")
    assert {tuple(r) for r in newest.collect()} == {tuple(r) for r in current.collect()}
    rows = {(r.repo_code, r.oai_id, r.version): r for r in history.collect()}
    assert len(rows) == history.count()
    for (repo, oai_id, version), row in rows.items():
        following = rows.get((repo, oai_id, version + 1))
        assert row.valid_to == (following.valid_from if following else None)
