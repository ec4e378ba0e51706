"""Text quality by ordinal regression on graded ratings.

One set of weights over hashed runs of three bytes gives each text a value; ordered
thresholds cut the values into grades (a cumulative-link model):

    P(grade >= k) = sigmoid(value - threshold_k)

The expected grade ranks texts, and one of the tail probabilities selects them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaweave.llm import sampling, textbytes

BUCKET_BITS = 13


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    #: One less than there are grades, in ascending order.
    thresholds: np.ndarray


def fit(rated: DataFrame, per_grade: int = 1000, max_chars: int = 20_000, id_column: str = "doc_id") -> QualityModel:
    """Train on about ``per_grade`` texts of each ``grade`` (0, 1, 2, ...) of a table with ``text``."""
    sample = sampling.labelled_sample(rated, "grade", per_grade, max_chars, id_column)
    return train([text for _, text in sample], np.array([grade for grade, _ in sample], dtype=int))


def train(texts: list[str], grades: np.ndarray, epochs: int = 30, rate: float = 200.0) -> QualityModel:
    """The model learnt from rated texts; without any, all texts have grade 0."""
    top = int(grades.max()) if len(grades) else 0
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    thresholds = np.linspace(-1, 1, top) if top > 1 else np.zeros(top)
    if top == 0:
        return QualityModel(weights, thresholds)
    shares = np.concatenate([_shares(*block) for block in textbytes.blocks(pa.array(texts, pa.string()), lower=False)])
    reached = grades[:, None] >= np.arange(1, top + 1)
    balance = len(grades) / (top + 1) / np.maximum(np.bincount(grades, minlength=top + 1), 1)
    random = np.random.default_rng(7)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(len(grades)), max(len(grades) // 32, 1)):
            error = (_sigmoid((shares[batch] @ weights)[:, None] - thresholds) - reached[batch]) * balance[grades[batch], None]
            weights -= step * (shares[batch].T @ error.sum(1) / len(batch) + 1e-7 * weights)
            thresholds = np.sort(thresholds + 0.05 * error.mean(0))
    return QualityModel(weights.astype(np.float32), thresholds)


def grade(text: Column, model: QualityModel) -> Column:
    """A struct of ``expected`` (grade) and ``tails``, the probabilities of grade 1 or more, 2 or more, and so on.

    Null and empty texts have expected grade 0.
    """

    @F.arrow_udf("expected double, tails array<double>")
    def rate(texts: pa.Array) -> pa.Array:
        tails = [np.zeros((0, len(model.thresholds)))]
        for offsets, body in textbytes.blocks(texts, lower=False):
            size, value = np.diff(offsets), np.full(len(offsets) - 1, -np.inf)
            filled = np.flatnonzero(size)
            if len(filled):
                total = np.add.reduceat(model.weights[_buckets(offsets, body)], offsets[:-1][filled], dtype=np.float64)
                value[filled] = total / size[filled]
            tails.append(np.where(size[:, None] > 0, _sigmoid(value[:, None] - model.thresholds), 0.0))
        tails = np.concatenate(tails)
        return pa.StructArray.from_arrays([pa.array(tails.sum(1)), pa.array(list(tails), pa.list_(pa.float64()))], ["expected", "tails"])

    return rate(text)


def _buckets(offsets: np.ndarray, body: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes from each position on; beyond a text's end there are spaces."""
    last = offsets[1:][np.diff(offsets) > 0] - 1
    second = np.append(body[1:], np.uint8(32))
    second[last] = 32
    third = np.append(second[1:], np.uint8(32))
    third[last] = 32
    run = body.astype(np.uint32) | (second.astype(np.uint32) << 8) | (third.astype(np.uint32) << 16)
    return ((run * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)


def _shares(offsets: np.ndarray, body: np.ndarray) -> np.ndarray:
    found = _buckets(offsets, body) if len(body) else np.zeros(0, int)
    pairs = zip(offsets[:-1], offsets[1:], strict=True)
    return np.array([np.bincount(found[a:b], minlength=1 << BUCKET_BITS) / max(b - a, 1) for a, b in pairs], np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
