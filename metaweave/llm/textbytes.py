"""Columns of text as NumPy arrays of UTF-8 bytes, for functions that run inside Spark tasks.

Arrow hands a batch of texts over as one block of bytes with offsets. The
helpers here work on that block directly, so a batch needs no Python string
per document or per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACES = b" \t\n\x0b\x0c\r"

#: Most bytes handled at once, except where a single text is longer.
BLOCK_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True

#: Bytes that end a word of letters, digits and characters beyond ASCII.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts) and bytes of a batch; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return offsets - offsets[0], body[offsets[0] : offsets[-1]]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES, lower: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes, each as (offsets from 0, bytes).

    A text longer than ``size`` forms a run of its own. With ``lower``, A-Z are lower-cased.
    """
    offsets, body = utf8(texts)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        part = body[offsets[first] : offsets[last]]
        yield offsets[first : last + 1] - offsets[first], _LOWER[part] if lower else part
        first = last


def words(offsets: np.ndarray, body: np.ndarray, separators: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in a run of texts, and the number of words of each text.

    Words are maximal stretches without separators; they never span two texts.
    """
    inside = ~separators[body]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[1:-1][offsets[1:-1] < len(body)]
    starts[cuts] = inside[cuts]
    begin = np.flatnonzero(starts)
    counts = np.diff(np.searchsorted(begin, offsets))
    if len(begin) == 0:
        return np.zeros(0, dtype=np.uint64), counts
    at = np.flatnonzero(inside)
    word = np.cumsum(starts)[at] - 1
    powers = _powers(int(np.diff(np.append(begin, len(body))).max()))
    values = (body[at].astype(np.uint64) + np.uint64(1)) * powers[at - begin[word]]
    return mix(np.add.reduceat(values, np.searchsorted(at, begin))), counts


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of MurmurHash3)."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd multiplier, modulo 2**64."""
    factors = np.full(max(n, 1), 0x9E3779B97F4A7C15, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def joined_words(offsets: np.ndarray, body: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, words per text, and the bytes they refer to.

    In those bytes exactly one space follows each word, so a run of words is one slice.
    """
    inside = ~_IS_SPACE[body]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[1:-1][offsets[1:-1] < len(body)]
    starts[cuts] = inside[cuts]
    begin = np.flatnonzero(starts)
    counts = np.diff(np.searchsorted(begin, offsets))
    at = np.flatnonzero(inside)
    word = np.cumsum(starts)[at] - 1
    joined = np.full(len(at) + len(begin) + 8, SPACES[0], dtype=np.uint8)
    joined[np.arange(len(at)) + word] = body[at]
    start = np.searchsorted(at, begin) + np.arange(len(begin))
    return start, np.append(start[1:], len(at) + len(begin)) - 1, counts, joined


_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def xxh64(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of many slices of ``data``, which must go on for 8 bytes after the last slice."""
    eight = np.ndarray(max(len(data) - 7, 0), dtype="<u8", buffer=data, strides=(1,))
    four = np.ndarray(max(len(data) - 3, 0), dtype="<u4", buffer=data, strides=(1,))
    size, at, seed = end - start, start.copy(), np.uint64(seed)
    out = np.full(len(start), seed + _P5)
    with np.errstate(over="ignore"):
        long = np.flatnonzero(size >= 32)
        if len(long):
            lanes = [np.full(len(long), x) for x in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
            live = np.arange(len(long))
            while len(live):
                rows = long[live]
                for i, lane in enumerate(lanes):
                    lane[live] = _turn(lane[live] + eight[at[rows] + 8 * i] * _P2, 31) * _P1
                at[rows] += 32
                live = live[end[rows] - at[rows] >= 32]
            mixed = sum(_turn(x, by) for x, by in zip(lanes, (1, 7, 12, 18), strict=True))
            for lane in lanes:
                mixed = (mixed ^ (_turn(lane * _P2, 31) * _P1)) * _P1 + _P4
            out[long] = mixed
        out += size.astype(np.uint64)
        while len(rows := np.flatnonzero(end - at >= 8)):
            out[rows] = _turn(out[rows] ^ (_turn(eight[at[rows]] * _P2, 31) * _P1), 27) * _P1 + _P4
            at[rows] += 8
        rows = np.flatnonzero(end - at >= 4)
        out[rows] = _turn(out[rows] ^ (four[at[rows]].astype(np.uint64) * _P1), 23) * _P2 + _P3
        at[rows] += 4
        while len(rows := np.flatnonzero(end > at)):
            out[rows] = _turn(out[rows] ^ (data[at[rows]].astype(np.uint64) * _P5), 11) * _P1
            at[rows] += 1
        out = (out ^ (out >> np.uint64(33))) * _P2
        out = (out ^ (out >> np.uint64(29))) * _P3
    return out ^ (out >> np.uint64(32))
