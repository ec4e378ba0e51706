"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from metaweave.llm import embeddings

SCHEMA = "vec_id bigint, embedding array<float>, label int, part string, key int, digest string"


def made_up_vectors(size: int) -> list[tuple]:
    draw = np.random.default_rng(3)
    rows = []
    for i in range(size):
        rows.append((draw.standard_normal(40), i % 3))
    # Pairs around the limit, a chain, and a group in which some pairs are too far apart.
    for i in range(0, size, 10):
        rows.append((rows[i][0] + draw.standard_normal(40) * draw.choice([0.05, 0.15, 0.2]), i % 3))
    at = draw.standard_normal(40)
    for _ in range(8):
        rows.append((at, 1))
        at = at + draw.standard_normal(40) * 0.17
    center = draw.standard_normal(40)
    rows += [(center + draw.standard_normal(40) * 0.12, 0) for _ in range(60)]
    rows += [(center, 0)] * 5 + [(center * 7, 0), (-center, 0), (center, 1), (center[:39], 0), (center, None)]
    nan, null = center.copy(), [*map(float, center[:39]), None]
    nan[3] = math.nan
    rows += [(nan, 0), (nan, 0), (null, 0), (null, 0), ([], 0), ([], 0), (None, 0), (None, 0), (np.zeros(40), 0), (np.zeros(40), 0), ([math.inf] * 40, 0)]
    order = draw.permutation(len(rows))
    return [
        (int(i), None if (v := rows[j][0]) is None else [None if x is None else float(np.float32(x)) for x in v], rows[j][1], "x", 1, "y")
        for i, j in enumerate(order)
    ]


def by_brute_force(rows: list[tuple], least: float) -> dict:
    def direction(v):
        if not v or None in v or not all(map(math.isfinite, v)) or not any(v):
            return None
        return np.array(v) / np.linalg.norm(v)

    units = [direction(r[1]) for r in rows]
    near = [
        [
            j
            for j, b in enumerate(units)
            if i != j and a is not None and b is not None and len(a) == len(b) and rows[i][2] is not None and rows[i][2] == rows[j][2] and a @ b >= least
        ]
        for i, a in enumerate(units)
    ]
    group = list(range(len(rows)))
    changed = True
    while changed:
        lower = [min([group[i], *(group[j] for j in near[i])]) for i in range(len(rows))]
        changed, group = lower != group, lower
    return {i: (len(near[i]), group[i], group[i] == i) for i in range(len(rows))}


@pytest.mark.parametrize("bucket, piece", [(128, 2048), (8, 16)], ids=["whole groups", "split groups"])
def test_equals_comparing_all_pairs(spark, monkeypatch, bucket, piece):
    monkeypatch.setattr(embeddings, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(embeddings, "PIECE_ROWS", piece)
    rows = made_up_vectors(400)
    found = {r[0]: tuple(r[1:]) for r in embeddings.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = by_brute_force(rows, 0.98)
    assert len(found) == len(rows)
    if bucket == 128:
        assert found == expected
    links = sum(n for n, *_ in expected.values())
    assert links > 3000
    assert 0.99 * links <= sum(n for n, *_ in found.values()) <= links
    assert all(found[i][0] <= expected[i][0] for i in found)


def test_estimates_are_right_on_average_and_within_their_bound():
    draw = np.random.default_rng(1)
    a = embeddings._unit(draw.standard_normal((500, 64)))
    b = embeddings._unit(a + draw.standard_normal((500, 64)) * 0.02)
    codes = np.frombuffer(b"".join(embeddings._codes(np.vstack([a, b]))), dtype=np.uint8).reshape(1000, -1)
    possible = embeddings._may_be_linked(codes, 0.98)
    pairs = np.arange(500)
    assert possible[pairs, pairs + 500].mean() > 0.99
    assert possible.sum() < 1000 + 2 * 500 + 50


def test_rows_that_share_or_lack_an_id(spark):
    rows = [(4, [1.0, 2.0], 1), (4, [1.0, 2.0], 1), (None, [2.0, 4.0], 1), (None, [5.0, -1.0], 1), (None, [5.0, -1.0], 1), (9, [0.0, 1.0], 1)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(
        map(str, [(4, 2, 4, True), (4, 2, 4, True), (None, 2, 4, False), (None, 1, None, False), (None, 1, None, False), (9, 0, 9, True)])
    )


def test_no_vectors(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], SCHEMA)).isEmpty()
