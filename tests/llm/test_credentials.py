"""Places of secrets that lie inside each other; all credentials are made up."""

from __future__ import annotations

import time

from metaweave.llm import credentials


def test_a_part_right_after_a_long_secret_with_a_secret_inside_is_linked():
    text = "token=" + "0123456789abcdef" + "Z" * 300 + " user: bob"
    assert "user: bob" in [text[a:b] for _, a, b in credentials.find(text)]


def test_long_texts_without_spaces_take_linear_time():
    # Made-up rows of a table, and a made-up key in their midst.
    numbers = ",".join(str(n) for n in range(700_000))
    key = "Zk3" + "aB7-" * 6
    start = time.perf_counter()
    found = credentials.find(f"{numbers},{key},https://db.example.org/x {'aB' * 500_000}")
    assert time.perf_counter() - start < 20
    assert ("opaque", len(numbers) + 1, len(numbers) + 1 + len(key)) in found
