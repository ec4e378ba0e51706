"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a text in 64 bits; texts that share most of their word
shingles get fingerprints that differ in few bits. Fingerprints within
``max_bits`` of each other are linked, and linked documents form a group.

Links are found with a Gray-order hierarchical index. Fingerprints sorted by
their rank in the Gray code lie next to others that share many bits. Runs of
them form the nodes of a tree; a node holds the bits on which all its members
agree and which its parent does not hold yet. A search adds up the differences
on its way down and drops a node, with everything below it, once they exceed
``max_bits``.

The index is spread over the cluster by the pigeonhole principle: of ``blocks``
groups of bits, two fingerprints within ``max_bits`` agree on at least
``blocks - max_bits``. Each fingerprint therefore goes to one part of the index
for every such choice of blocks, and no link can be missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaweave.llm import textbytes
from metaweave.operators.components import connected_components
from metaweave.session import cut_lineage

#: Children of a node of the index.
FAN_OUT = 8

#: Fingerprints that share a part of the index are compared in one task up to this number; above it the part is split.
PART_ROWS = 8192

#: Rows handed to one call of the search.
TASK_ROWS = 1 << 17

#: Pairs of fingerprint and node followed at once.
FRONTIER = 1 << 20

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """The 64-bit SimHash of a text, as a bigint.

    A-Z are lower-cased. Words are separated by ASCII white space. Each run of
    ``shingle_words`` words, joined by single spaces, is hashed with XXH64 (seed
    42), repeats included; a shorter text counts as one shingle. A bit is set if
    more than half the hashes set it. A null text or one without words gives 0.
    """

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(*block, shingle_words) for block in textbytes.blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64))

    return fingerprint(text)


def _fingerprints(offsets: np.ndarray, body: np.ndarray, shingle_words: int) -> np.ndarray:
    start, end, counts, joined = textbytes.joined_words(offsets, body)
    out = np.zeros(len(counts), dtype=np.int64)
    first = np.append(0, np.cumsum(counts))
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), shingles)
    begin = np.append(0, np.cumsum(shingles))
    word = first[text] + np.arange(begin[-1]) - begin[text]
    last = np.minimum(word + shingle_words, first[text + 1]) - 1
    hashes = textbytes.xxh64(joined, start[word], end[last], seed=42).view(np.uint8).reshape(-1, 8)
    cells = hashes + np.arange(8) * 256
    for i in np.flatnonzero(shingles):
        seen = np.bincount(cells[begin[i] : begin[i + 1]].ravel(), minlength=2048).reshape(8, 256)
        bits = (seen @ _BYTE_BITS).ravel() * 2 > shingles[i]
        out[i] = np.packbits(bits, bitorder="little").view(np.int64)[0]
    return out


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    blocks: int = 6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The fingerprint and the group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that links of at most ``max_bits`` differing bits lead to. There
    is one row per row of ``documents``, whatever other columns it has. Documents
    without words share fingerprint 0 and are linked like others. Rows with a
    null id get the group of their fingerprint (null if no id is in it). An empty
    table gives an empty result.

    ``blocks`` trades copies of each fingerprint, C(blocks, max_bits), against the
    size of the parts of the index, about n / 2**(64 * (blocks - max_bits) / blocks);
    6 suits up to some hundred million distinct fingerprints, 8 more than that.
    """
    prints = cut_lineage(
        documents.select(F.col(id_column).alias("doc_id"), simhash(F.col(text_column), shingle_words).alias("bits"))
    )
    distinct = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct.select("bits"), max_bits, blocks))
    named = distinct.join(groups, distinct.bits == groups.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    named = cut_lineage(named)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(smallest, "component").select("bits", "component_id")
    return prints.join(by_print, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint_links(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints in ``bits``. Of a set of fingerprints
    that are all near each other, only enough links to connect it are returned.
    """
    if blocks <= max_bits:
        raise ValueError("blocks must exceed max_bits")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    rows = prints.count() * len(masks)
    keyed = prints.select(
        "bits",
        F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))).alias("part"),
    )
    # At most 100,000 parts can hold more than a hundred-thousandth of all rows, so this list is small.
    large = keyed.groupBy("part").count().where(F.col("count") > max(PART_ROWS, rows // 100_000))
    pieces = F.coalesce(F.ceil(F.col("count") / (PART_ROWS // 2)), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("pieces"))
    # A split part is searched once for every two of its pieces, so each of its pairs still meets.
    spread = (
        keyed.join(F.broadcast(large), "part", "left")
        .select("bits", "part", pieces.alias("pieces"))
        .select("bits", "part", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other"))
        .select("bits", F.xxhash64("part", F.least("own", "other"), F.greatest("own", "other")).alias("part"))
    )
    task = F.pmod(F.col("part"), F.lit(max(rows // TASK_ROWS, 1) * 2 + 1))

    def search(table: pa.Table) -> pa.Table:
        a, b = linked(table["part"].to_numpy(), table["bits"].to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return spread.groupBy(task.alias("task")).applyInArrow(search, "a bigint, b bigint")


def linked(part: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of one part within ``max_bits`` of each other."""
    order = np.lexsort((_gray_rank(bits), part))
    part, bits = part[order], bits[order]
    new = np.append(True, part[1:] != part[:-1])
    size = np.diff(np.append(np.flatnonzero(new), len(part)))
    shared = np.repeat(size > 1, size)
    part, bits = part[shared], bits[shared]
    if len(bits) == 0:
        return bits, bits
    levels = _index(part, bits)
    label = np.arange(len(bits))
    roots = levels[-1]
    root = np.repeat(np.arange(len(roots["first"])), np.diff(np.append(roots["first"], len(bits))))
    step = max(FRONTIER // (FAN_OUT * min(int(size.max()), FRONTIER // FAN_OUT)), 1)
    for begin in range(0, len(bits), step):
        query = np.arange(begin, min(begin + step, len(bits)))
        near = _search(levels, bits, query, root[query], max_bits)
        _merge(label, *near)
    moved = np.flatnonzero(label != np.arange(len(bits)))
    return bits[moved], bits[label[moved]]


def _gray_rank(bits: np.ndarray) -> np.ndarray:
    """The position of each value in the reflected Gray code."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _index(part: np.ndarray, bits: np.ndarray) -> list[dict[str, np.ndarray]]:
    """The levels of the index, from single fingerprints to one node per part.

    Each node has ``first`` (its first fingerprint), ``child`` (its first node in
    the level below), ``pattern`` and ``agreed``, the bits on which all its members
    agree, and ``own``, those of them that its parent does not hold.
    """
    full = np.full(len(bits), ~np.uint64(0))
    levels = [{"first": np.arange(len(bits)), "pattern": bits, "agreed": full, "part": part}]
    while True:
        below = levels[-1]
        new = np.append(True, below["part"][1:] != below["part"][:-1])
        starts = np.flatnonzero(new)
        if len(levels) > 1 and len(starts) == len(new):
            below["own"] = below["agreed"]
            return levels
        place = np.arange(len(new)) - np.repeat(starts, np.diff(np.append(starts, len(new))))
        child = np.flatnonzero(place % FAN_OUT == 0)
        ones = np.bitwise_and.reduceat(below["pattern"], child)
        some = np.bitwise_or.reduceat(below["pattern"], child)
        agreed = np.bitwise_and.reduceat(below["agreed"], child) & ~(ones ^ some)
        parent = np.repeat(np.arange(len(child)), np.diff(np.append(child, len(new))))
        below["own"] = below["agreed"] & ~agreed[parent]
        levels.append({"first": below["first"][child], "child": child, "pattern": ones, "agreed": agreed, "part": below["part"][child]})


def _search(levels: list, bits: np.ndarray, query: np.ndarray, node: np.ndarray, max_bits: int) -> tuple:
    """Pairs of positions (query, later fingerprint) at most ``max_bits`` apart."""
    top = levels[-1]
    apart = np.bitwise_count((bits[query] ^ top["pattern"][node]) & top["own"][node]).astype(np.int64)
    for upper, lower in zip(levels[:0:-1], levels[-2::-1], strict=True):
        ends = np.append(upper["child"][1:], len(lower["first"]))
        count = ends[node] - upper["child"][node]
        at = np.repeat(np.arange(len(node)), count)
        child = upper["child"][node][at] + np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        query = query[at]
        apart = apart[at] + np.bitwise_count((bits[query] ^ lower["pattern"][child]) & lower["own"][child])
        last = np.append(lower["first"][1:], len(bits))[child] - 1
        keep = (apart <= max_bits) & (last > query)
        query, node, apart = query[keep], child[keep], apart[keep]
    return query, node


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the smallest label among them, in place."""
    while len(a):
        x, y = label[a], label[b]
        differ = x != y
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, up := label[label]):
            label[:] = up
