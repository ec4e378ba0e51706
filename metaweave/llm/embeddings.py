"""Near-duplicate vectors, found through randomly rotated binary codes.

A code keeps one bit for each dimension of a vector after a random rotation, the sign,
and a correction factor, how well those signs stand for the vector. The signs of one
vector and the other's values, rounded to 16 steps, then give an estimate of the cosine
of two vectors that is right on average, and the factor gives a bound on its error.
Only where the bound leaves a link possible are vectors compared exactly.

Codes take a fraction of the room of vectors, so they are what is dealt out to find
candidates: vectors meet in buckets, by the signs of further random projections, in as
many tables as ``recall`` asks for. Vectors that may be linked, directly or through
others, form a group, and each vector is sent to its group once. Large buckets and
groups are split, so that every two of their pieces meet in a task of their own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaweave.operators.components import connected_components
from metaweave.session import landed_copy

#: Vectors that a bucket holds on average in the largest part.
BUCKET_ROWS = 128

#: Most vectors that are compared at once; a larger bucket or group is split.
PIECE_ROWS = 2048

#: Rows handed to one call.
TASK_ROWS = 1 << 15

#: Standard errors by which an estimate may be off.
CONFIDENCE = 3.0

#: Steps to which the values of a rotated vector are rounded.
LEVELS = 16


def near_duplicates(
    vectors: DataFrame, least: float = 0.98, recall: float = 0.995, id_column: str = "vec_id", vector_column: str = "embedding", part_column: str = "label"
) -> DataFrame:
    """The near duplicates of every vector among those with the same ``part_column``.

    Two vectors are linked if their cosine, in double precision, is at least ``least``. No
    others are; of isolated pairs right at that limit about ``recall`` are found, of
    closer ones and of those in larger groups more.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id that links lead to) and ``kept`` (whether
    that is its own). Vectors that are null, empty or zero or hold null, infinite or NaN
    values link with nothing, nor do those without a part or of different lengths. Rows
    may share or lack an id; each still counts as a vector, and a group without any id has
    a null ``component_id``. An empty table gives an empty result.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(part_column).alias("part"), vector.alias("vector"), _digest(vector).alias("digest"))
    # Copies of a vector are compared once.
    distinct = (
        rows.where("part IS NOT NULL AND digest IS NOT NULL")
        .groupBy("part", "digest")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").cast(vectors.schema[vector_column].dataType).alias("vector"))
    )
    distinct = landed_copy(distinct.withColumn("key", F.monotonically_increasing_id()))
    groups = connected_components(_possible_links(distinct, least, recall))
    members = distinct.join(groups, distinct.key == groups.node).select("key", "copies", "vector", F.col("component").alias("part"))
    links = landed_copy(_exact_links(members, least))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    joined = connected_components(links.select("key", "near"), "key", "near")
    known = distinct.select("key", "part", "digest", "first_id", "copies").join(counts, "key", "left")
    known = known.where("links > 0 OR copies > 1").join(joined, known.key == joined.node, "left")
    known = landed_copy(
        known.select("part", "digest", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("component"))
    )
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = known.join(smallest, "component").select("part", "digest", "n_links", "component_id")
    found = rows.select("vec_id", "part", "digest").join(named, ["part", "digest"], "left")
    linked = F.col("n_links").isNotNull()
    component = F.when(linked, F.col("component_id")).otherwise(F.col("vec_id"))
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def _matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors by length: their places and a matrix of their values; null values become NaN."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        values = pc.list_flatten(vectors.take(pa.array(at))).cast(pa.float64())
        yield at, values.to_numpy(zero_copy_only=False).reshape(-1, length)


def _unit(values: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, without overflow on the way."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _digest(vector: Column) -> Column:
    """A digest of a vector's values; null for vectors that have no direction."""

    @F.arrow_udf("binary")
    def digest(vectors: pa.Array) -> pa.Array:
        out = [None] * len(vectors)
        for at, values in _matrices(vectors):
            for i in np.flatnonzero(np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)):
                out[at[i]] = hashlib.blake2b(values[i].tobytes(), digest_size=16).digest()
        return pa.array(out, pa.binary())

    return digest(vector)


@lru_cache(maxsize=8)
def _rotation(length: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation and, for each dimension, what is added before rounding down. Both are the same in all tasks."""
    draw = np.random.default_rng(length)
    return np.linalg.qr(draw.standard_normal((length, length)))[0], draw.random(length)


def _codes(units: np.ndarray) -> list[bytes]:
    """Signs, rounded values, their least value and step, and the correction factor of each vector."""
    short = -units.shape[1] % 8
    rotation, dither = _rotation(units.shape[1] + short)
    turned = np.pad(units, ((0, 0), (0, short))) @ rotation
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (LEVELS - 1), 1e-12)
    levels = np.minimum(((turned - low) / step + dither).astype(np.uint8), LEVELS - 1)
    factor = np.abs(turned).sum(axis=1, keepdims=True) / math.sqrt(turned.shape[1])
    numbers = np.hstack([low, step, factor]).astype("<f4").view(np.uint8)
    packed = np.hstack([np.packbits(turned > 0, axis=1), levels[:, ::2] << 4 | levels[:, 1::2], numbers])
    return [row.tobytes() for row in packed]


def _may_be_linked(codes: np.ndarray, least: float) -> np.ndarray:
    """Which of the vectors behind some codes may have a cosine of ``least`` or more, as a matrix."""
    length = (codes.shape[1] - 12) * 8 // 5
    signs = np.unpackbits(codes[:, : length // 8], axis=1).astype(np.float32) * 2 - 1
    halves = codes[:, length // 8 : -12]
    levels = np.stack([halves >> 4, halves & 15], axis=2).reshape(len(codes), length).astype(np.float32)
    low, step, factor = np.ascontiguousarray(codes[:, -12:]).view("<f4").T
    values = levels * step[:, None] + low[:, None]
    estimate = signs @ values.T / (math.sqrt(length) * factor[:, None])
    error = np.sqrt(np.maximum(1 - factor**2, 0) / (length - 1)) / factor
    possible = estimate + CONFIDENCE * error[:, None] >= least
    return possible & possible.T


def _possible_links(distinct: DataFrame, least: float, recall: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all vectors of a part that may be linked."""
    largest = distinct.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    bits = max(math.ceil(math.log2(max(largest, 1) / BUCKET_ROWS)), 0)
    # Two vectors at the limit agree in all signs of a table with this probability.
    agree = (1 - math.acos(least) / math.pi) ** bits
    tables = 1 if bits == 0 else math.ceil(math.log(1 - recall) / math.log(1 - agree))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, values in _matrices(batch["vector"]):
                units = _unit(values)
                directions = np.random.default_rng(values.shape[1] + 1).standard_normal((values.shape[1], tables * bits))
                signs = (units @ directions > 0).reshape(len(at), tables, bits)
                bucket = (signs * (1 << np.arange(bits, dtype=np.int64))).sum(axis=2)
                rows = pa.array(np.repeat(at, tables))
                yield pa.RecordBatch.from_pydict(
                    {
                        "of": batch["part"].take(rows),
                        "length": pa.array(np.full(len(rows), values.shape[1], dtype=np.int32)),
                        "table": pa.array(np.tile(np.arange(tables, dtype=np.int32), len(at))),
                        "bucket": pa.array(bucket.ravel()),
                        "key": batch["key"].take(rows),
                        "code": pa.array(_codes(units), pa.binary()).take(pa.array(np.repeat(np.arange(len(at)), tables))),
                    }
                )

    schema = f"of {distinct.schema['part'].dataType.simpleString()}, length int, table int, bucket bigint, key bigint, code binary"
    dealt = distinct.select("part", "key", "vector").mapInArrow(deal, schema)
    dealt = dealt.select(F.xxhash64("of", "length", "table", "bucket").alias("part"), "key", "code")

    def search(table: pa.Table) -> pa.Table:
        key, code = table["key"].to_numpy(), table["code"].combine_chunks()
        found = [np.zeros((2, 0), dtype=np.int64)]
        for rows, _ in _parts(table):
            codes = code.take(pa.array(rows))
            if len(set(pc.binary_length(codes).to_pylist())) == 1:
                near = _may_be_linked(np.frombuffer(b"".join(codes.to_pylist()), dtype=np.uint8).reshape(len(rows), -1), least)
                first = _first_linked(near)
                moved = np.flatnonzero(first != np.arange(len(rows)))
                found.append(np.stack([key[rows[moved]], key[rows[first[moved]]]]))
        a, b = np.hstack(found)
        return pa.table({"a": a, "b": b})

    return _meeting(dealt).applyInArrow(search, "a bigint, b bigint")


def _exact_links(members: DataFrame, least: float) -> DataFrame:
    """For each vector and task: how many others are linked to it there, and one that the links lead to.

    ``part`` holds the group of each vector; others are not compared with it.
    """

    def compare(table: pa.Table) -> pa.Table:
        key, copies = table["key"].to_numpy(), table["copies"].to_numpy()
        vectors = table["vector"].combine_chunks()
        found = [np.zeros((3, 0), dtype=np.int64)]
        for rows, apart in _parts(table):
            for at, values in _matrices(vectors.take(pa.array(rows))):
                units, here = _unit(values), rows[at]
                near = units @ units.T >= least
                near &= apart[np.ix_(at, at)]
                links = near @ copies[here]
                some = links > 0
                found.append(np.stack([key[here], links, key[here[_first_linked(near)]]])[:, some])
        keys, links, first = np.hstack(found)
        return pa.table({"key": keys, "links": links, "near": first})

    return _meeting(members).applyInArrow(compare, "key bigint, links bigint, near bigint")


def _meeting(rows: DataFrame):
    """Rows grouped by task so that every two with the same ``part`` meet once.

    A part of more than ``PIECE_ROWS`` rows is split, and each two of its pieces meet.
    """
    n = rows.count()
    large = landed_copy(rows.groupBy(F.col("part").alias("large")).count().where(F.col("count") > PIECE_ROWS))
    pieces = F.coalesce(F.ceil(F.col("count") / (PIECE_ROWS // 2)), F.lit(1)).cast("int")
    dealt = rows.join(large, F.col("part") == F.col("large"), "left").withColumn("pieces", pieces).drop("large", "count")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("key"), F.col("pieces")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).drop("pieces")
    low, high = F.least("own", "other"), F.greatest("own", "other")
    dealt = dealt.withColumn("part", F.xxhash64("part", low, high)).withColumn("inside", low == high).drop("other")
    return dealt.groupBy(F.pmod(F.col("part"), F.lit(max(n // TASK_ROWS, 1) * 2 + 1)))


def _parts(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each part of a task with two rows or more, and which of them are to be compared, as a matrix."""
    part, own, inside = (table[c].to_numpy() for c in ("part", "own", "inside"))
    order = np.argsort(part, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(rows) > 1:
            compared = ~np.eye(len(rows), dtype=bool) if inside[rows[0]] else own[rows][:, None] != own[rows][None, :]
            yield rows, compared


def _first_linked(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row that it is linked to, directly or through others."""
    first = np.arange(len(near))
    while True:
        lowest = np.minimum(np.where(near, first[None, :], len(near)).min(axis=1), first)
        lowest = lowest[lowest]
        if np.array_equal(lowest, first):
            return first
        first = lowest
