"""Secrets in texts, with their parts linked.

A credential often has several parts: an access identifier, a secret and the
endpoint it opens. Some patterns are sure enough to be reported alone (``STRONG``).
Others also match harmless text (``WEAK``) and are reported only where a
complementary part lies within ``reach`` characters, found by an interval join of
the parts of each text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    kind: str
    #: What the part is: "id", "secret" or "endpoint".
    role: str
    regex: re.Pattern
    #: Least length of the last group, or of the match if there is none.
    least: int
    #: One of these strings must be in a text for a match to be possible.
    needs: tuple[str, ...] = ()


_ANY_CASE = re.ASCII | re.IGNORECASE

STRONG = (
    Pattern("assign", "secret", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _ANY_CASE), 12, ("=", ":")),
    Pattern("access", "id", re.compile(r"AKIA[A-Z0-9]+"), 18, ("AKIA",)),
    Pattern("hex", "secret", re.compile(r"[0-9a-f]{16,}"), 16),
)

WEAK = (
    Pattern("user", "id", re.compile(r"""\b(?:user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?([\w.@-]+)""", _ANY_CASE), 3, ("=", ":")),
    Pattern("short", "secret", re.compile(r"""\b(?:password|passwd|pwd|secret|pin)["']?\x20*[:=]\x20*["']?([^\s"',;]{4,})""", _ANY_CASE), 4, ("=", ":")),
    Pattern("opaque", "secret", re.compile(r"(?<![\w+/-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}"), 20),
    Pattern("endpoint", "endpoint", re.compile(r"\b(?:https?|ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+"), 10, ("://",)),
)

#: Parts that make a weak part of the given role worth reporting.
COMPLEMENTS = {"id": ("secret",), "secret": ("id", "endpoint"), "endpoint": ("secret",)}

SPANS = "array<struct<kind: string, start: int, end: int>>"


def find(text: str, reach: int = 200) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in a text by start, then kind as listed; ends are exclusive."""
    strong = _matches(text, STRONG)
    taken = _joined((start, end) for _, _, start, end in strong)
    weak = [m for m in _matches(text, WEAK) if not _overlaps(taken, m[2], m[3])]
    if weak:
        places = {role: _joined((a, b) for _, r, a, b in strong + weak if r == role) for role in COMPLEMENTS}
        weak = [m for m in weak if any(_overlaps(places[role], m[2] - reach, m[3] + reach) for role in COMPLEMENTS[m[1]])]
    order = {p.kind: i for i, p in enumerate(STRONG + WEAK)}
    return sorted(((kind, start, end) for kind, _, start, end in strong + weak), key=lambda x: (x[1], order[x[0]], x[2]))


def _matches(text: str, patterns: tuple[Pattern, ...]) -> list[tuple[str, str, int, int]]:
    return [
        (p.kind, p.role, *m.span())
        for p in patterns
        if not p.needs or any(x in text for x in p.needs)
        for m in p.regex.finditer(text)
        if len(m[m.lastindex or 0]) >= p.least
    ]


def _joined(places: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The places in order, with those that overlap joined into one."""
    apart = []
    for start, end in sorted(places):
        if apart and start < apart[-1][1]:
            apart[-1] = apart[-1][0], max(end, apart[-1][1])
        else:
            apart.append((start, end))
    return apart


def _overlaps(places: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of the places, sorted and apart from each other, has a character from start to end."""
    at = bisect_left(places, (end, 0))
    return at > 0 and places[at - 1][1] > start


def secrets(text: Column, reach: int = 200) -> Column:
    """The spans that ``find`` gives, with offsets in code points; none for null."""

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in find(t.as_py(), reach)] for t in pc.fill_null(texts, "")]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(found, pa.list_(kind))

    return scan(text)


def redacted(text: Column, reach: int = 200, mark: str = "[secret]") -> Column:
    """The text with each stretch that secrets cover replaced by a mark; null stays null."""

    def clean(text: str) -> str:
        done, at = [], 0
        for _, start, end in find(text, reach):
            if start >= at:
                done += [text[at:start], mark]
            at = max(at, end)
        return "".join([*done, text[at:]])

    @F.arrow_udf("string")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([None if (text := t.as_py()) is None else clean(text) for t in texts], pa.string())

    return scan(text)
