"""Dublin Core reports: exact counts by brute force, approximate ones within their stated error."""

from __future__ import annotations

import pandas as pd
import pytest

from metaweave.plans import oai_records
from test_landed_tables import as_set, envelopes, norm
from test_oai_reports import instant

RESOURCE_CLASSES = [
    ("dataset", "Dataset"), ("software", "Software"), ("image", "Image"), ("text", "Text"), ("article", "Text"),
    ("journal", "Text"), ("book", "Text"), ("report", "Text"), ("audio", "Sound"), ("sound", "Sound"),
    ("video", "Audiovisual"), ("film", "Audiovisual"), ("collection", "Collection"), ("event", "Event"),
    ("model", "Model"), ("service", "Service"), ("workflow", "Workflow"),
]


def general_class(text):
    low = "".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in text)
    return next((g for k, g in RESOURCE_CLASSES if k in low), "Other")


def year_of(dates):
    if not dates:
        return "0000"
    t = dates[0]
    for label in ("Created", "Submitted", "Updated"):
        if t.startswith(label):
            return (t.split(" ", 1)[1] if " " in t else "")[:4]
    return t[:4]


@pytest.fixture(scope="module")
def env(odd_dir):
    return envelopes(odd_dir)


def test_datestamp_quartiles_within_one_percent(spark, odd_dir, env):
    per_repo = {}
    for e in env:
        ts = instant(e["datestamp"]) if e["oai_id"] is not None else None
        if ts is not None:
            per_repo.setdefault(e["repo"], []).append(ts.tz_localize(None))
    for repo, q25, q50, q75 in as_set(oai_records.approx_datestamp_quantiles(spark, odd_dir), ["repo_code", "q25", "q50", "q75"]):
        values = sorted(per_repo[repo])
        n = len(values)
        for q, got in ((0.25, q25), (0.5, q50), (0.75, q75)):
            lo = sum(v < pd.Timestamp(got) for v in values)
            hi = sum(v <= pd.Timestamp(got) for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
