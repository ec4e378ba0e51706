"""Words that go together: phrases whose words meet more often than chance has it.

Phrases are counted on suffix trees cut off at a few words, in the manner of ERA's
vertical partitioning. Every word of a text begins a suffix. Suffixes are dealt out by
their first words, the prefix, so that all suffixes of a prefix meet in one group and
each group builds its part of the tree alone, in bounded memory:

1. The suffixes below each prefix are counted, prefixes taken together by a hash.
2. Prefixes are packed into groups of about ``GROUP_SUFFIXES``. A prefix too large for a
   group is extended by its next word, and again if need be.
3. A group sorts its suffixes into leaves. The total of a leaf is how often its words
   occur, and that of an inner node, a shorter phrase, is the sum of its leaves.

Suffixes travel as lines of text in order, equal ones of a block of texts as one line,
so the shuffle moves little more than the texts themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaweave.llm import textbytes
from metaweave.session import cut_lineage, landed_copy

#: Suffixes that a group is meant to hold. A group holds at most twice as many, unless one phrase of full length occurs more often.
GROUP_SUFFIXES = 1 << 18

#: Prefixes are counted by a hash with so many values, whatever the number of words.
BUCKETS = 1 << 15

#: Bytes of text worked on at once, except where a single text is longer.
BLOCK_BYTES = 1 << 22

_SPACE, _END = 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[list(b" \t")] = _SPACE
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _END


class _Suffixes:
    """The suffixes of a block of texts, cut off at ``depth`` words and at the end of their piece."""

    def __init__(self, offsets: np.ndarray, body: np.ndarray, language: str, depth: int):
        kind = _KIND[body]
        inside = kind == 0
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        cuts = offsets[1:-1][offsets[1:-1] < len(body)]
        starts[cuts] = inside[cuts]
        begin = np.flatnonzero(starts)
        self.count = len(begin)
        # No word of one piece or text has the number of another.
        piece = np.cumsum(kind == _END)[begin] + np.searchsorted(offsets, begin, side="right")
        letters = np.append(np.cumsum(inside)[begin] - 1, np.count_nonzero(inside))
        spelled = pa.LargeStringArray.from_buffers(self.count, pa.py_buffer(letters), pa.py_buffer(body[inside])).dictionary_encode()
        self.vocabulary = spelled.dictionary
        word = spelled.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # Column d holds each suffix's word d, or -1 beyond its end.
        self.words = np.full((depth, self.count), -1, dtype=np.int64)
        for d in range(depth):
            last = max(self.count - d, 0)
            self.words[d, :last] = np.where(piece[d:] == piece[:last], word[d:], -1)
        letters, spelling = textbytes.utf8(self.vocabulary)
        hashes = textbytes.xxh64(np.append(spelling, np.zeros(8, dtype=np.uint8)), letters[:-1], letters[1:], seed=0)
        self._hashes = np.append(hashes, np.uint64(0))
        self._seed = np.uint64(zlib.crc32(language.encode()))

    def prefix_hashes(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Hashes of the first word, the first two words and so on; the same in all tasks."""
        so_far = np.full(words.shape[1], self._seed)
        for column in words:
            so_far = textbytes.mix(so_far + self._hashes[column])
            yield so_far


class _Groups:
    """Which group a suffix belongs to, given how many suffixes each bucket of prefixes of each length has."""

    def __init__(self, sizes: np.ndarray, budget: int):
        self.parts, self.first = [], []
        self.bounds = [0]
        for size in sizes:
            parts = -(-size // budget)
            fits = parts <= 1
            packed = np.cumsum(np.where(fits, size, 0)) // budget
            self.parts.append(parts)
            self.first.append(self.bounds[-1] + packed)
            self.bounds.append(self.bounds[-1] + int(packed[-1]) + 1)
        # Where all prefixes are too large, whole suffixes are dealt out over as many groups as their bucket needs.
        self.spread = self.bounds[-1] + np.cumsum(self.parts[-1]) - self.parts[-1]

    def of(self, hashes: Iterator[np.ndarray]) -> np.ndarray:
        group = None
        for level, hashed in enumerate(hashes):
            if level < len(self.parts):
                bucket = (hashed % np.uint64(BUCKETS)).astype(np.int64)
                here = self.first[level][bucket]
                group, open_ = (here, self.parts[level][bucket] > 1) if group is None else (np.where(open_, here, group), open_ & (self.parts[level][bucket] > 1))
            else:
                parts = np.maximum(self.parts[-1][bucket], 1).astype(np.uint64)
                group = np.where(open_, self.spread[bucket] + (hashed % parts).astype(np.int64), group)
        return group

    def prefix_words(self, group: int) -> int:
        """How many words all suffixes of a prefix in the group have in common."""
        return int(np.searchsorted(self.bounds, group, side="right"))


def _by_language(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[str, _Suffixes]]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for i, language in enumerate(languages.dictionary.to_pylist()):
            texts = batch["text"].filter(pc.equal(languages.indices, i))
            for offsets, body in textbytes.blocks(texts, BLOCK_BYTES):
                yield language, _Suffixes(offsets, body, language, depth)


def _ranked(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one, two and more leading rows: a number for each distinct column, in order, and where each is first seen."""
    rank = np.zeros(words.shape[1], dtype=np.int64)
    radix = int(words.max(initial=0)) + 2
    for row in words:
        _, first, rank = np.unique(rank * radix + row + 1, return_index=True, return_inverse=True)
        yield rank, first


def _spelled(vocabulary: pa.Array, words: np.ndarray) -> pa.Array:
    """Each column's words joined by spaces."""
    columns = [vocabulary.take(pa.array(row, mask=row < 0)) for row in words]
    return pc.binary_join_element_wise(*columns, " ", null_handling="skip") if len(columns) > 1 else columns[0]


def phrase_counts(documents: DataFrame, depth: int = 3, least: int = 10, budget: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """How often phrases of up to ``depth`` words occur in each language, and how many words it has.

    Reads ``lang`` and ``text``; a null ``lang`` counts as ``und``, a null text as empty.
    A-Z are lower-cased. Texts are split into pieces at ``.,;:!?`` and line ends, pieces
    into words at spaces and tabs. All occurrences within pieces count, overlaps included.

    Returns two tables: ``lang``, ``phrase`` (words joined by spaces), ``words`` and
    ``n``, for phrases that occur ``least`` times or more; and ``lang`` and ``n``, its words.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, int] = {}
        below = np.zeros((depth - 1, BUCKETS), dtype=np.int64)
        for language, suffixes in _by_language(batches, depth):
            totals[language] = totals.get(language, 0) + suffixes.count
            for level, hashed in zip(below, suffixes.prefix_hashes(suffixes.words), strict=False):
                level += np.bincount((hashed % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        level, bucket = np.nonzero(below)
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.array([*totals, *[None] * len(level)], pa.string()),
                "level": pa.array([-1] * len(totals) + level.tolist(), pa.int32()),
                "bucket": pa.array([0] * len(totals) + bucket.tolist(), pa.int32()),
                "n": pa.array([*totals.values(), *below[level, bucket].tolist()], pa.int64()),
            }
        )

    counted = texts.mapInArrow(sizes, "lang string, level int, bucket int, n bigint")
    counted = cut_lineage(counted.groupBy("lang", "level", "bucket").agg(F.sum("n").alias("n")))
    below = np.zeros((depth - 1, BUCKETS), dtype=np.int64)
    # At most BUCKETS rows for each level.
    known = counted.where("level >= 0").select("level", "bucket", "n").toArrow()
    below[known["level"].to_numpy(), known["bucket"].to_numpy()] = known["n"].to_numpy()
    groups = _Groups(below, budget)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, suffixes in _by_language(batches, depth):
            if suffixes.count == 0:
                continue
            *_, (rank, first) = _ranked(suffixes.words)
            leaves = suffixes.words[:, first]
            group = groups.of(suffixes.prefix_hashes(leaves))
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            cuts = pa.array(np.append(starts, len(order)).astype(np.int32))
            lines = _spelled(suffixes.vocabulary.cast(pa.string()), leaves[:, order])
            counts = pa.array(np.bincount(rank)[order], pa.int64())
            yield pa.RecordBatch.from_pydict(
                {
                    "group": pa.array(group[order][starts], pa.int64()),
                    "lang": pa.array([language] * len(starts), pa.string()),
                    "suffixes": pc.binary_join(pa.ListArray.from_arrays(cuts, lines), "\n"),
                    "counts": pa.ListArray.from_arrays(cuts, counts.cast(pa.int32())),
                }
            )

    def subtree(key: tuple, table: pa.Table) -> pa.Table:
        return _node_totals(table.combine_chunks(), depth, least, groups.prefix_words(key[0].as_py()))

    dealt = texts.mapInArrow(deal, "group bigint, lang string, suffixes string, counts array<int>")
    nodes = dealt.groupBy("group").applyInArrow(subtree, "lang string, phrase string, words int, n bigint")
    # Nodes above an extended prefix have a part of their total in each of its groups.
    phrases = nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return phrases, counted.where("level < 0").select("lang", "n")


def _node_totals(table: pa.Table, depth: int, least: int, prefix_words: int) -> pa.Table:
    """Totals of a group's nodes: all above its prefixes, and from there on those of ``least`` or more."""
    lines = pc.split_pattern(table["suffixes"].combine_chunks(), "\n")
    row = pc.list_parent_indices(lines).to_numpy()
    counts = pc.list_flatten(table["counts"]).to_numpy()
    languages = table["lang"].combine_chunks().dictionary_encode()
    words = pc.split_pattern(lines.flatten(), " ")
    leaf = pc.list_parent_indices(words).to_numpy()
    spelled = words.flatten().dictionary_encode()
    place = np.arange(len(leaf)) - np.searchsorted(leaf, leaf)
    tree = np.full((depth + 1, len(row)), -1, dtype=np.int64)
    tree[0] = languages.indices.to_numpy()[row]
    tree[place + 1, leaf] = spelled.indices.to_numpy()
    found = []
    for level, (node, first) in enumerate(_ranked(tree)):
        if level == 0:
            continue
        # Sums below 2**53 are exact here.
        total = np.bincount(node, weights=counts).astype(np.int64)
        keep = (tree[level, first] >= 0) & ((total >= least) | (level < prefix_words))
        at = first[keep]
        found.append(
            pa.table(
                {
                    "lang": languages.dictionary.take(pa.array(tree[0, at])),
                    "phrase": _spelled(spelled.dictionary, tree[1 : level + 1, at]),
                    "words": pa.array(np.full(len(at), level, dtype=np.int32)),
                    "n": pa.array(total[keep]),
                }
            )
        )
    return pa.concat_tables(found)


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(documents: DataFrame, most_words: int = 3, least: int = 10, top: int = 2000, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of two to ``most_words`` words of each language whose parts attract each other most.

    A phrase that occurs a times, cut into parts that occur l and r times, scores
    floor(1,000,000 * a * a / (l * r)); its worst cut counts, the earliest of equals.
    Phrases that occur less than ``least`` times don't take part, nor do those that are
    part of a longer one at least half of the time.

    Returns ``lang``, ``rank`` (from 1, by score, then frequency, then phrase), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``. Texts are read as in
    ``phrase_counts``. An empty table gives an empty result.
    """
    counts, totals = phrase_counts(documents, most_words, least, budget)
    counts = landed_copy(counts)
    split = counts.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), "words", F.split("phrase", " ").alias("each"))
    each, size = F.col("each"), F.col("words")
    cuts = split.select("lang", "phrase", "a", "words", "each", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut", _joined(each, F.lit(1), F.col("cut")).alias("left"), _joined(each, F.col("cut") + 1, size - F.col("cut")).alias("right")
    )
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Decimals hold the products exactly.
    score = F.expr("(1000000 * cast(a AS decimal(16)) * cast(a AS decimal(16))) div (cast(l AS decimal(19)) * cast(r AS decimal(19)))")
    scored = (
        cuts.join(lefts, ["lang", "left"])
        .join(rights, ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))
    )
    # Every shorter phrase inside a longer one, with the frequency of the most frequent such phrase.
    inside = F.flatten(
        F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: _joined(each, i, n)))
    )
    longer = split.where("words > 2").select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a")
    by_score = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score"
    )
