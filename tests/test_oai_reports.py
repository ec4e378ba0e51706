"""Reports over landed OAI records compared with a brute-force version in plain Python.

Each landing's outcome (sent, skipped or failed with the first reason) is
decided row by row from ``xml.etree`` parses and dictionaries of the
lookup answers, then the reports are counted from those outcomes.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from metaweave.plans import oai_records
from test_landed_tables import as_set, envelopes

DATACITE = ("oai_datacite", "oai_datacite4", "datacite")
KINDS = {"DATAVERSE_API": "dataverse", "OAI-PMH": "oai_format", "HAL_API": "hal", "ZENODO_API": "zenodo_files"}
DELETED = re.compile(r"<(?:[\w.-]+:)?header\s[^>]*status\s*=\s*[\"']deleted[\"']")


def lenient(xml, tag):
    m = re.search(r"<(?:[\w.-]+:)?" + tag + r">([^<]*)<", xml or "")
    v = m.group(1).strip() if m else ""
    return v or None


def instant(text):
    text = (text or "").strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        text += "T00:00:00Z"
    try:
        ts = pd.Timestamp(text)
    except ValueError:
        return None
    return ts.tz_convert("UTC") if ts.tzinfo else None


def is_json(body):
    try:
        json.loads(body)
    except (TypeError, ValueError):
        return False
    return True


@pytest.fixture(scope="module")
def landed(odd_dir):
    return landing_outcomes(odd_dir)


def landing_outcomes(odd_dir):
    """Parsed landings and each distinct landing's (status, reason)."""
    env = envelopes(odd_dir)
    raw = pd.read_parquet(f"{odd_dir}/oai_records.parquet").drop_duplicates("landing_id")
    eps = pd.read_parquet(f"{odd_dir}/endpoints.parquet").set_index("code")
    runs = pd.read_parquet(f"{odd_dir}/harvest_runs.parquet").set_index("run_id")
    lk = pd.read_parquet(f"{odd_dir}/lookup_responses.parquet").drop_duplicates("lookup_id")
    answers = {}
    for r in lk[lk.http_status == 200].sort_values(["fetched_at", "lookup_id"]).itertuples():
        extra = r.key_extra if r.kind in ("dataverse", "oai_format") else None
        answers[(r.kind, r.lookup_endpoint, r.lookup_key, extra)] = r.body
    by_id = {e["landing_id"]: e for e in env}
    outcome = {}
    for r in raw.itertuples():
        e, ep = by_id.get(r.landing_id), eps.loc[r.endpoint_code]
        if not r.xml:
            outcome[r.landing_id] = ("failed", "no xml")
            continue
        if e is None and r.metadata_prefix not in DATACITE:
            outcome[r.landing_id] = ("failed", "malformed xml")
            continue
        oai_id = e["oai_id"] if e else lenient(r.xml, "identifier")
        if oai_id is None:
            outcome[r.landing_id] = ("failed", "no identifier")
            continue
        deleted = e["is_deleted"] if e else bool(DELETED.search(r.xml))
        if e and bool(ep.require_set) and not e["set_specs"]:
            outcome[r.landing_id] = ("skipped", None)
            continue
        live_datacite = e is not None and not deleted and r.metadata_prefix in DATACITE
        if live_datacite and ep.lookup_protocol is not None and (ep.lookup_endpoint is None or ep.lookup_format is None):
            outcome[r.landing_id] = ("failed", "lookup config incomplete")
            continue
        if live_datacite and ep.lookup_protocol in KINDS:
            local = oai_id.split(":")[-1]
            key = {"DATAVERSE_API": oai_id, "OAI-PMH": oai_id, "HAL_API": re.sub(r"v[0-9]+$", "", local), "ZENODO_API": local}[ep.lookup_protocol]
            extra = ep.lookup_format if ep.lookup_protocol in ("DATAVERSE_API", "OAI-PMH") else None
            body = answers.get((KINDS[ep.lookup_protocol], ep.lookup_endpoint, key, extra))
            if body is not None and ep.lookup_protocol != "OAI-PMH" and not is_json(body):
                outcome[r.landing_id] = ("failed", "lookup body not json")
                continue
        outcome[r.landing_id] = ("sent", None)
    return dict(env=env, by_id=by_id, raw=raw.set_index("landing_id"), eps=eps, runs=runs, outcome=outcome)


def test_quarantine(spark, odd_dir, landed):
    raw, outcome = landed["raw"], landed["outcome"]
    expected = {
        (raw.loc[i, "run_id"], raw.loc[i, "endpoint_code"], i, "failed", reason)
        for i, (status, reason) in outcome.items()
        if status == "failed"
    }
    got = as_set(oai_records.quarantine(spark, odd_dir), ["harvest_run_id", "repo_code", "landing_id", "status", "reason"])
    assert got == expected


def test_run_summary(spark, odd_dir, landed):
    raw, runs, eps, by_id = landed["raw"], landed["runs"], landed["eps"], landed["by_id"]
    counts = defaultdict(lambda: [0, 0, 0])
    for i, (status, _) in landed["outcome"].items():
        r = raw.loc[i]
        run, e = runs.loc[r.run_id], by_id.get(i)
        if eps.loc[r.endpoint_code].protocol != "OAI-PMH":
            continue
        if pd.isna(run.from_date):
            if (e["is_deleted"] if e else bool(DELETED.search(r.xml or ""))):
                continue
        else:
            ts = instant(e["datestamp"] if e else lenient(r.xml, "datestamp"))
            if ts is None or not run.from_date <= ts <= run.until_date:
                continue
        counts[r.run_id][["sent", "skipped", "failed"].index(status)] += 1
    expected = set()
    for run_id, run in runs.iterrows():
        if eps.loc[run.endpoint_code].protocol == "OAI-PMH":
            sent, skipped, failed = counts[run_id]
            expected.add((run_id, run.endpoint_code, sent + skipped + failed, sent, skipped, failed, failed == 0))
    cols = ["harvest_run_id", "repo_code", "processed", "sent", "skipped", "failed", "success"]
    assert as_set(oai_records.run_summary(spark, odd_dir), cols) == expected


def test_late_records_and_deletions(spark, odd_dir, landed):
    raw, runs = landed["raw"], landed["runs"]
    late, seen, per_day = set(), set(), Counter()
    for e in landed["env"]:
        if e["oai_id"] is None:
            continue
        run = runs.loc[raw.loc[e["landing_id"], "run_id"]]
        ts = instant(e["datestamp"])
        if not pd.isna(run.from_date) and ts is not None and ts < run.from_date:
            late.add((e["landing_id"], run.name, e["repo"], e["oai_id"], e["datestamp"], int((run.from_date - ts).total_seconds() // 1)))
        key = (e["repo"], e["oai_id"], e["datestamp"])
        if e["is_deleted"] and key not in seen:
            seen.add(key)
            per_day[(e["repo"], (e["datestamp"] or "")[:10])] += 1
    cols = ["landing_id", "harvest_run_id", "repo_code", "oai_id", "datestamp", "lag_seconds"]
    assert as_set(oai_records.late_records(spark, odd_dir), cols) == late
    assert as_set(oai_records.deletions_by_day(spark, odd_dir), ["repo_code", "day", "n"]) == {(a, b, n) for (a, b), n in per_day.items()}


def test_union_sets_and_current_state(spark, odd_dir, landed):
    raw, eps = landed["raw"], landed["eps"]
    union, state = Counter(), {}
    for e in landed["env"]:
        if e["oai_id"] is None:
            continue
        r = raw.loc[e["landing_id"]]
        for s in eps.loc[e["repo"]].sets if eps.loc[e["repo"]].sets is not None else []:
            if s in e["set_specs"]:
                union[(r.run_id, s, e["oai_id"], e["datestamp"])] += 1
        ts = instant(e["datestamp"])
        order = (ts is not None, ts if ts is not None else pd.Timestamp(0, tz="UTC"), r.fetched_at, e["landing_id"])
        key = (e["repo"], e["oai_id"])
        if key not in state or order > state[key][0]:
            state[key] = (order, e, r)
    got = Counter(tuple(x) for x in oai_records.union_sets(spark, odd_dir).select("harvest_run_id", "set_spec", "oai_id", "datestamp").collect())
    assert got == union
    current = {(k[0], k[1], e["datestamp"], e["landing_id"], r.metadata_prefix) for k, (_, e, r) in state.items() if not e["is_deleted"]}
    cols = ["repo_code", "oai_id", "datestamp", "landing_id", "metadata_prefix"]
    assert as_set(oai_records.record_current_state(spark, odd_dir), cols) == current


def _bag(df, cols):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect())


def test_repository_changes(spark, odd_dir, landed):
    raw = landed["raw"]
    versions = defaultdict(list)
    for e in landed["env"]:
        if e["oai_id"] is None:
            continue
        r = raw.loc[e["landing_id"]]
        versions[(e["repo"], e["oai_id"])].append((r.fetched_at, e["landing_id"], e["datestamp"], e["is_deleted"]))
    counts = Counter()
    for (repo, _), vs in versions.items():
        vs.sort(key=lambda v: (v[0], v[1]))
        for i, (fetched, _, stamp, deleted) in enumerate(vs):
            if i == 0:
                kind = "new"
            elif deleted:
                kind = "deleted"
            elif stamp != vs[i - 1][2]:
                kind = "updated"
            else:
                kind = "unchanged"
            counts[(repo, fetched.tz_convert("UTC").strftime("%Y-%m-%d"), kind)] += 1
    days = {(repo, day) for repo, day, _ in counts}
    expected = {
        (repo, day, counts[(repo, day, "new")], counts[(repo, day, "updated")], counts[(repo, day, "deleted")], counts[(repo, day, "unchanged")])
        for repo, day in days
    }
    cols = ["repo_code", "day", "new", "updated", "deleted", "unchanged"]
    assert as_set(oai_records.repository_changes(spark, odd_dir), cols) == expected
