"""What the language model learns from; texts are made up for these tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from metaweave.llm import language_model

WORDS = [f"w{i}" for i in range(20)]


def test_the_network_learns_from_all_training_documents(spark):
    texts = [" ".join(WORDS[(i + j) % 20] for j in range(200)) for i in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    # No text is short enough for the sample on the driver.
    found = language_model.score_documents(table, table.where("doc_id < 380"), max_chars=100).where("doc_id >= 380")
    score, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.8 * base


def test_frequent_words_grow_with_the_corpus(spark, monkeypatch):
    asked = []
    most_frequent = language_model.most_frequent
    monkeypatch.setattr(language_model, "LEAST_SIDE", 2)
    monkeypatch.setattr(language_model, "most_frequent", lambda counts, most: asked.append(most) or most_frequent(counts, most))
    for n in (2, 400):
        table = spark.createDataFrame([(i, " ".join(WORDS)) for i in range(n)], "doc_id bigint, text string")
        assert language_model.score_documents(table, table).where("score < 0").count() == n
    assert asked[0] < asked[1]


def test_the_most_frequent_words_are_chosen(spark):
    counts = spark.createDataFrame([(i * 7919, 5 if i < 3 else 2) for i in range(40)], "word bigint, count bigint")
    assert [r["word"] for r in language_model.most_frequent(counts, 3)] == [0, 7919, 15838]
    assert len(language_model.most_frequent(counts, 100)) == 40
    assert len(language_model.most_frequent(counts, 20)) <= 20


def test_slopes_are_those_of_the_loss():
    random = np.random.default_rng(1)
    model = language_model.start([], np.arange(16, dtype=np.uint64), np.arange(16, 0, -1.0), 5, side=4)
    for name, weights in model.weights.items():
        model.weights[name] = weights + random.normal(0, 0.3, weights.shape)
    # Words 0 to 15, 16 for all others; 17 starts a document.
    before, after = random.integers(0, 18, (5, 6)), random.integers(0, 17, (5, 6))
    state = random.normal(0, 0.3, (6, language_model.HIDDEN))

    def loss() -> float:
        now, total = state, 0.0
        for word, following in zip(before, after, strict=True):
            now = language_model._step(model.weights, word, now * (word != 17)[:, None])[0]
            total -= language_model._next_words(model.weights, now, following).sum(dtype=float)
        return total / after.size

    _, slopes = language_model._gradients(model.weights, before, after, state)
    for name, (rows, _, slope) in slopes.items():
        weights, direction = model.weights[name], random.normal(size=slope.shape)
        kept, losses = weights.copy(), []
        for step in (0.003, -0.003):
            weights[rows] = kept[rows] + step * direction
            losses.append(loss())
        weights[:] = kept
        assert np.isclose((losses[0] - losses[1]) / 0.006, (slope * direction).sum(), rtol=0.02, atol=1e-3), name


def test_words_of_a_long_text_are_scored_together(monkeypatch):
    asked = []
    next_words = language_model._next_words
    monkeypatch.setattr(language_model, "_next_words", lambda *a: asked.append(len(a[2])) or next_words(*a), raising=False)
    model = language_model.start([], np.arange(16, dtype=np.uint64), np.ones(16), 1, side=4)
    assert language_model._log10(model, np.arange(3000) % 17, np.array([2000, 1000])).shape == (2,)
    assert asked == [3000]
