"""Lookup table, identifier classes, cleaned descriptions and endpoint reports against brute-force versions."""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd

from metaweave.plans import  oai_records
from test_landed_tables import as_set, envelopes, norm
from test_oai_reports import instant


def _is_json(body):
    try:
        json.loads(body)
    except (TypeError, ValueError):
        return False
    return True


def _classify(text):
    for cls, hit in (
        ("DOI", "doi.org" in text or "10." in text),
        ("Handle", "hdl.handle.net" in text),
        ("URN", text.startswith("urn:")),
        ("URL", text.startswith(("http://", "https://"))),
        ("ISBN", "isbn" in text),
        ("ISSN", "issn" in text),
    ):
        if hit:
            return cls
    return "Other"


def test_endpoint_freshness_and_collisions(spark, odd_dir):
    env = envelopes(odd_dir)
    eps = pd.read_parquet(f"{odd_dir}/endpoints.parquet").set_index("code")
    runs = pd.read_parquet(f"{odd_dir}/harvest_runs.parquet")
    newest, collisions = {}, defaultdict(set)
    for e in env:
        ts = instant(e["datestamp"])
        if ts is not None and (e["repo"] not in newest or ts > newest[e["repo"]]):
            newest[e["repo"]] = ts
        if e["oai_id"] is not None:
            collisions[(e["repo"], e["oai_id"].split(":")[-1])].add(e["oai_id"])
    expected = set()
    for code, ep in eps.iterrows():
        mine = runs[runs.endpoint_code == code]
        ok = mine[(mine.status == "closed") & mine.success.map(lambda v: v is True)]
        last = ok.until_date.max() if len(ok) else None
        last = None if last is None or pd.isna(last) else last.tz_convert("UTC").tz_localize(None).to_pydatetime()
        nd = newest.get(code) if ep.protocol == "OAI-PMH" else None
        nd = None if nd is None else nd.tz_localize(None).to_pydatetime()
        expected.add((code, last, last, int((mine.status == "open").sum()), nd))
    cols = ["code", "last_success_until", "next_from", "open_runs", "newest_datestamp"]
    assert as_set(oai_records.endpoint_freshness(spark, odd_dir), cols) == expected
    shared = {(r, l, len(s), tuple(sorted(s, key=str.encode))) for (r, l), s in collisions.items() if len(s) > 1}
    assert as_set(oai_records.local_id_collisions(spark, odd_dir), ["repo_code", "local_id", "n_ids", "oai_ids"]) == shared
