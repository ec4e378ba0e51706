"""Collocations against counting all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from metaweave.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, n bigint, phrase string"


def made_up_documents() -> list[tuple]:
    draw = random.Random(5)
    words = ["the", "of", "New", "York", "city", "Ünïcode", "a\x01b", "x", "is", "no-break space", "«»", "Q"]
    rows = []
    for i in range(120):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", "\n", "! ", "\x1f "]) for _ in range(draw.randint(0, 60)))
        rows.append((i, text, draw.choice(["en", "de", None])))
    # One phrase has a large share of all words; some rows repeat, are empty or lack a text.
    rows += [(200 + i, "New York " * 150, "en") for i in range(3)] + [(300, None, "en"), (301, "", "fr"), (302, ".. ,", "es"), (303, "New York", "")]
    return [(*r, 7, "p") for r in rows]


def by_brute_force(rows: list[tuple], most_words: int, least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or ("und" if lang is None else "")] += len(words)
            for size in range(1, most_words + 1):
                counts[lang if lang is not None else "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(
                100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in candidates.items() if len(q) > len(p)
            )
            if not inside:
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], start=1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("budget", [1 << 18, 40], ids=["few groups", "extended prefixes"])
def test_equals_counting_all_phrases(spark, budget):
    rows = made_up_documents()
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), most_words=3, least=4, top=25, budget=budget)
    assert sorted(tuple(r) for r in found.collect()) == by_brute_force(rows, 3, 4, 25)


def test_longer_phrases(spark):
    rows = made_up_documents()
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), most_words=4, least=5, top=1000)
    assert sorted(tuple(r) for r in found.collect()) == by_brute_force(rows, 4, 5, 1000)


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).isEmpty()
