"""Steps of all filter orders against running each order document by document."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import permutations

from metaweave.llm import filter_audit, jobs

WORDS = [f"word{i}" for i in range(300)]

# Made-up documents: (doc_id, text, lang).
DOCUMENTS = [
    (1, " ".join(WORDS), "en"),
    (2, "A b", "en"),
    (3, " ".join(WORDS), "en"),
    (4, "same " * 250, "de"),
    (5, None, "de"),
    (6, "", None),
    (7, " \t\n", None),
    (8, "SHOUTED " * 220, "en"),
    (9, " ".join(WORDS) + " 100%", "en"),
    (10, "same " * 250, "en"),
    (11, " word  " * 3 + "\x1f", ""),
    (12, " ".join(WORDS[:200]) + " É", "en"),
    (13, " ".join([*WORDS[:100], *WORDS[:99]]), "de"),
    (14, " ".join([*WORDS[:100]] * 2), "de"),
]
LABELS = [(1, 1, 0), (3, 1, 1), (4, 0, 1), (5, 1, None), (8, None, 1), (10, 1, 1), (99, 1, 1), (2, 0, 0)]


def failures(text: str, earlier: list[str]) -> set[str]:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    rules = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": text in earlier,
    }
    return {name for name, fails in rules.items() if fails}


def by_brute_force():
    parts, earlier = defaultdict(list), []
    labels = {i: (good == 1, toxic == 1) for i, good, toxic in LABELS}
    for doc_id, text, lang in sorted(DOCUMENTS):
        parts[lang or ""].append((failures(text or "", earlier), *labels.get(doc_id, (False, False))))
        earlier.append(text or "")
    rows, removed_in_all = {}, defaultdict(int)
    for part, documents in parts.items():
        for order in permutations("ABCDE"):
            left = documents
            for step, f in enumerate(order, start=1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                failing = sum(f in d[0] for d in documents)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), failing - len(gone), sum(d[0] == {f} for d in documents), sum(d[1] for d in gone), sum(d[2] for d in gone)
                )
                removed_in_all[part, f] += len(gone)
    return {key: (*row, removed_in_all[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_every_step_equals_running_the_order(spark, tmp_path):
    documents = spark.createDataFrame([(*d, "x", 1) for d in DOCUMENTS], "doc_id bigint, text string, lang string, part string, failed int")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.filter_interactions(spark, str(tmp_path)).drop("filter").collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == by_brute_force()
    assert len(found) == 3 * 120 * 5


def test_no_documents_give_no_steps(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert jobs.filter_interactions(spark, str(tmp_path)).isEmpty()


def test_rows_that_share_or_lack_ids(spark):
    rows = [(2, "a"), (2, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b"), (4, None)]
    found = filter_audit.with_repeats(spark.createDataFrame(rows, "doc_id bigint, digest string"), "digest")
    repeated = sorted((r.doc_id or 0, r.digest or "", r.repeated) for r in found.collect())
    assert repeated == [(0, "a", True), (0, "b", False), (0, "b", False), (2, "a", False), (2, "a", False), (3, "a", True), (4, "", False)]


def test_each_filter_is_in_every_order_once():
    for n in range(1, 7):
        edges = filter_audit.orders_by_edge(n)
        assert all(sum(w for (_, f), w in edges.items() if f == g) == math.factorial(n) for g in range(n))
