"""Fetching lookups through a replay transport: one request per distinct key, errors recorded."""

from __future__ import annotations

from metaweave.sources import lookups as lk
from metaweave.sources.fetch import RecordedTransport, fetch_lookups

# Made-up recorded answers for the test, keyed by (kind, endpoint, key, extra).
RECORDED = {
    ("zenodo_files", "https://repo.example.org/api", "1", None): (200, None, '{"entries": []}'),
    ("zenodo_files", "https://repo.example.org/api", "2", None): (404, None, "not found"),
    ("dataverse", "https://dv.example.org/export", "oai:dv:1", "json"): (200, None, "<html>oops</html>"),
}


def test_fetch_answers_each_distinct_request_once(spark):
    rows = [
        ("zenodo_files", "https://repo.example.org/api", "1", None),
        ("zenodo_files", "https://repo.example.org/api", "1", None),
        ("zenodo_files", "https://repo.example.org/api", "2", None),
        ("zenodo_files", "https://repo.example.org/api", "3", None),
        ("dataverse", "https://dv.example.org/export", "oai:dv:1", "json"),
    ]
    requests = spark.createDataFrame(rows, "kind string, lookup_endpoint string, lookup_key string, key_extra string")
    answered = fetch_lookups(requests, RecordedTransport(RECORDED), tasks_per_host=2)
    got = {(r["lookup_key"], r["http_status"]) for r in answered.collect()}
    assert got == {("1", 200), ("2", 404), ("3", None), ("oai:dv:1", 200)}
    table = {r["lookup_key"]: r["hit"] for r in lk.build_lookup_table(answered).collect()}
    assert table == {"1": True, "2": False, "3": False, "oai:dv:1": False}
