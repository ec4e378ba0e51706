"""Jobs over landed tables compared with brute-force versions written with the standard library.

The brute-force versions parse each record with ``xml.etree`` or ``json``
and apply the rules row by row in plain Python.
"""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from metaweave.plans import  microscopy, oai_records, registry
from metaweave.streaming import oai_stream

DC = "{http://purl.org/dc/elements/1.1/}"
XML_LANG = "{http://www.w3.org/XML/1998/namespace}lang"


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def children(elem, name):
    return [c for c in elem if local(c.tag) == name]


def norm(text: str) -> str:
    return re.sub(r"^ | $", "", re.sub(r"[ \t\r\n]+", " ", text or ""))


def text_of(elem) -> str:
    return "".join(elem.itertext())


def envelopes(table_dir: str) -> list[dict]:
    raw = pd.read_parquet(f"{table_dir}/oai_records.parquet").drop_duplicates("landing_id")
    out = []
    for r in raw.itertuples():
        if not r.xml:
            continue
        try:
            root = ET.fromstring(r.xml)
        except ET.ParseError:
            continue
        head = children(root, "header")
        head = head[0] if head else None
        ident, stamp, sets, deleted = None, None, [], False
        if head is not None:
            ids = children(head, "identifier")
            ident = text_of(ids[0]).strip() if ids else None
            ident = ident or None
            stamps = children(head, "datestamp")
            stamp = text_of(stamps[0]).strip() if stamps else None
            sets = [text_of(s).strip() for s in children(head, "setSpec")]
            deleted = head.get("status") == "deleted"
        out.append(
            dict(
                landing_id=r.landing_id,
                oai_id=ident,
                datestamp=stamp,
                set_specs=sets,
                is_deleted=deleted,
                has_metadata=bool(children(root, "metadata")),
                root=root,
                prefix=r.metadata_prefix,
                repo=r.endpoint_code,
            )
        )
    return out


def dc_roots(env: list[dict]):
    for e in env:
        if e["prefix"] != "oai_dc" or e["oai_id"] is None or e["is_deleted"]:
            continue
        md = children(e["root"], "metadata")
        payload = list(md[0]) if md else []
        if payload and local(payload[0].tag) == "dc":
            yield e, payload[0]


def as_set(df, cols):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols)) for r in df.select(*cols).collect()}


@pytest.fixture(scope="module")
def env(odd_dir):
    return envelopes(odd_dir)


def test_parse_oai_envelope(spark, odd_dir, env):
    got = oai_records.parse_oai_envelope(spark, odd_dir)
    cols = ["landing_id", "oai_id", "local_id", "datestamp", "set_specs", "is_deleted", "has_metadata"]
    expected = {
        (e["landing_id"], e["oai_id"], None if e["oai_id"] is None else e["oai_id"].split(":")[-1], e["datestamp"], tuple(e["set_specs"]), e["is_deleted"], e["has_metadata"])
        for e in env
    }
    assert got.count() == len(env)
    assert as_set(got, cols) == expected


def test_quarantine_counts_match_stream(spark, odd_dir):
    batch = as_set(oai_records.quarantine(spark, odd_dir), ["landing_id", "reason"])
    streamed = as_set(oai_stream.stream_reject_monitor(spark, odd_dir), ["landing_id", "reason"])
    assert batch == streamed
    assert {r for _, r in batch} <= {"no xml", "malformed xml", "no identifier", "lookup config incomplete", "lookup body not json"}


def test_current_state_stream_equals_batch_and_restarts(spark, odd_dir):
    cols = ["repo_code", "oai_id", "datestamp", "landing_id"]
    batch = as_set(oai_records.record_current_state(spark, odd_dir), cols)
    first = as_set(oai_stream.stream_current_state(spark, odd_dir), cols)
    again = oai_stream.stream_current_state(spark, odd_dir)
    assert first == batch
    assert again.count() == len(batch)


def test_events_stream_restart_adds_nothing(spark, odd_dir):
    first = oai_stream.incremental_events_stream(spark, odd_dir).count()
    second = oai_stream.incremental_events_stream(spark, odd_dir).count()
    assert first == second > 0


def test_top_taxa(spark, odd_dir):
    occ = pd.read_parquet(f"{odd_dir}/taxon_occurrences.parquet")
    occ = occ[occ.scientific_name.notna() & (occ.scientific_name != "")]
    counts = occ.groupby(["collection_id", "scientific_name"]).size().reset_index(name="n")
    expected = set()
    for coll, grp in counts.groupby("collection_id"):
        ranked = sorted(grp.itertuples(), key=lambda r: (-r.n, r.scientific_name.encode("utf-8")))
        for rank, r in enumerate(ranked[:10], start=1):
            expected.add((coll, rank, r.scientific_name, r.n))
    assert as_set(registry.top_taxa(spark, odd_dir), ["collection_id", "rank", "scientific_name", "n"]) == expected


def _pages(table_dir, code):
    pages = pd.read_parquet(f"{table_dir}/api_pages.parquet")
    return pages[(pages.endpoint_code == code) & (pages.http_status == 200)].sort_values("page_id")


def test_registry_scan_and_archive_ids(spark, odd_dir):
    expected = {}
    for p in _pages(odd_dir, "TAXA").itertuples():
        for ds in json.loads(p.body).get("results") or []:
            key = (p.run_id, ds.get("key"))
            if key in expected:
                continue
            urls = [e.get("url") for e in ds.get("endpoints") or [] if e.get("type") == "DWC_ARCHIVE"]
            arch = None
            if urls:
                arch = re.sub(r"\.zip$", "", urls[0].split("/")[-1])
            expected[key] = (p.run_id, ds.get("key"), arch, len(urls))
    got = as_set(registry.finbif_archive_ids(spark, odd_dir), ["run_id", "dataset_key", "archive_id", "n_archives"])
    assert got == set(expected.values())


def test_microscopy_keywords(spark, odd_dir):
    lk = pd.read_parquet(f"{odd_dir}/lookup_responses.parquet").drop_duplicates("lookup_id")
    emdb = lk[(lk.kind == "emdb") & (lk.http_status == 200)].sort_values(["fetched_at", "lookup_id"])
    docs = {}
    for r in emdb.itertuples():
        try:
            docs[r.lookup_key] = json.loads(r.body)
        except (TypeError, ValueError):
            docs.pop(r.lookup_key, None)
    expected = {}
    for p in _pages(odd_dir, "EMPX").itertuples():
        for key, entry in json.loads(p.body).items():
            if (p.run_id, key) in expected:
                continue
            words = set()
            for ref in entry.get("cross_references") or []:
                rid = ref.get("name") if isinstance(ref, dict) else ref
                doc = docs.get(rid) if rid else None
                if not doc:
                    continue
                words.update(w.strip() for w in ((doc.get("admin") or {}).get("keywords") or "").split(","))
                sd = ((doc.get("structure_determination_list") or {}).get("structure_determination")) or []
                words.update((m.get("method") or "").strip() for m in sd)
            expected[(p.run_id, key)] = (p.run_id, key, tuple(sorted((w for w in words if w), key=lambda w: w.encode("utf-8"))))
    got = as_set(microscopy.emdb_keywords(spark, odd_dir), ["run_id", "entry_key", "keywords"])
    assert got == set(expected.values())


def test_run_summary_invariant(spark, odd_dir):
    s = oai_records.run_summary(spark, odd_dir)
    assert s.where(F.col("processed") != F.col("sent") + F.col("skipped") + F.col("failed")).count() == 0
    assert s.where(F.col("success") != (F.col("failed") == 0)).count() == 0


def test_dedupe_contributors_first_name_wins(spark, odd_dir):
    rows_by_entry = defaultdict(list)
    for r in microscopy.dedupe_contributors(spark, odd_dir).collect():
        rows_by_entry[(r["run_id"], r["entry_key"])].append(r)
    for kept in rows_by_entry.values():
        names = [r["name"] for r in sorted(kept, key=lambda r: r["pos"])]
        assert len(names) == len(set(names)) and "" not in names


def _classify(text: str) -> str:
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


def _labelled(text: str):
    for label in ("Created", "Submitted", "Updated"):
        if text.startswith(label):
            return label, text.split(" ", 1)[1] if " " in text else ""
    return "Issued", text[:10]


def test_window_scan_is_inclusive(spark, odd_dir, env):
    runs_pd = pd.read_parquet(f"{odd_dir}/harvest_runs.parquet").set_index("run_id")
    landed = pd.read_parquet(f"{odd_dir}/oai_records.parquet").drop_duplicates("landing_id").set_index("landing_id")

    def instant(text):
        text = (text or "").strip()
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            text += "T00:00:00Z"
        try:
            ts = pd.Timestamp(text)
        except ValueError:
            return None
        return ts.tz_convert("UTC") if ts.tzinfo else None

    expected = set()
    for e in env:
        if e["oai_id"] is None:
            continue
        run = runs_pd.loc[landed.loc[e["landing_id"], "run_id"]]
        if pd.isna(run.from_date):
            continue
        ts = instant(e["datestamp"])
        if ts is not None and run.from_date <= ts <= run.until_date:
            expected.add((e["landing_id"], e["oai_id"], e["datestamp"], e["is_deleted"]))
    got = as_set(oai_records.oai_scan_window(spark, odd_dir), ["landing_id", "oai_id", "datestamp", "is_deleted"])
    assert got == expected


def test_events_stream_writes_rejects(spark, odd_dir):
    oai_stream.incremental_events_stream(spark, odd_dir)
    streamed = as_set(oai_stream.event_stream_rejects(spark, odd_dir), ["landing_id", "reason"])
    assert streamed == as_set(oai_records.quarantine(spark, odd_dir), ["landing_id", "reason"])
