"""Language identification by averaged subword embeddings.

Every run of two and three bytes of a text selects, through a hash, a row of an
embedding table. The average of those rows feeds a linear softmax over the
languages. Both are trained together by stochastic gradient descent. Because
everything behind the average is linear, embeddings and softmax weights are
multiplied once after training, and a prediction only averages language scores.

A sample gives the model a start on the driver; then tasks read all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaweave.llm import averaging, sampling, textbytes

BUCKET_BITS = 13

#: Predicted for texts without a letter.
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Score of each language for each bucket.
    scores: np.ndarray
    bias: np.ndarray
    #: Confidence below which a prediction is rejected.
    threshold: float


def fit(
    documents: DataFrame,
    label: str = "lang",
    per_language: int = 1000,
    max_chars: int = 20_000,
    rejected_share: float = 0.001,
    id_column: str = "doc_id",
) -> LanguageModel:
    """Train on all documents with a text and a language.

    About ``per_language`` documents of each language, of at most ``max_chars`` characters,
    give the model a start. A fifth of all documents is kept out of training; on it the
    confidence is calibrated and the rejection threshold is set, so that about
    ``rejected_share`` of documents like these are rejected.
    """
    known = documents.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    languages = sorted(r[0] for r in known.select(label).distinct().collect())
    sample = sampling.labelled_sample(known, label, per_language, max_chars, id_column)
    start = train([text for _, text in sample], [name for name, _ in sample], rejected_share)
    if not languages:
        return start
    # Languages that the sample lacks start without any preference.
    place = np.searchsorted(languages, start.languages)
    scores, bias = np.zeros((1 << BUCKET_BITS, len(languages)), np.float32), np.zeros(len(languages))
    scores[:, place], bias[place] = start.scores, start.bias
    start = LanguageModel(languages, scores, bias, start.threshold)
    is_check = F.pmod(F.xxhash64(id_column, F.lit("check")), F.lit(5)) == 0
    rows = known.select("text", F.col(label).alias("name"), is_check.alias("is_check"))
    weights = averaging.changed({"scores": start.scores, "bias": start.bias}, rows.where("NOT is_check"), _changes(start))
    model = replace(start, scores=weights["scores"], bias=weights["bias"])
    losses = rows.where("is_check").mapInArrow(_losses(model), "scale int, loss double").groupBy("scale").agg(F.sum("loss")).collect()
    if not losses:  # too few documents to keep some out
        return model
    scale = SCALES[min(losses, key=lambda r: (r[1], r[0]))[0]]
    model = replace(model, scores=(model.scores * scale).astype(np.float32), bias=model.bias * scale)
    sure = rows.where("is_check").select(identify(F.col("text"), model)["score"].alias("sure")).where("sure > 0")
    least = sure.agg(F.percentile_approx("sure", rejected_share, 100_000)).first()[0]
    return replace(model, threshold=(least or 0.0) * 0.99)


#: Factors that the confidence is tried with.
SCALES = np.geomspace(0.25, 4, 17)


def _examples(model: LanguageModel, batches: Iterator[pa.RecordBatch], size: int = 32) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket shares of up to ``size`` texts at a time, and the places of their languages."""
    for batch in batches:
        truth = np.searchsorted(model.languages, batch.column("name").to_pylist())
        shares, at = [], 0
        for block in textbytes.blocks(batch.column("text")):
            shares += _bucket_shares(*block)
            while len(shares) >= size or (shares and at + len(shares) == len(truth)):
                some, shares = shares[:size], shares[size:]
                yield _table(some, range(len(some))), truth[at : at + len(some)]
                at += len(some)


def _changes(model: LanguageModel, rate: float = 200.0):
    """A function that learns from the texts of a task and gives the changes this makes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, bias = model.scores.copy(), model.bias.copy()
        used, texts = np.zeros(len(scores), np.float32), 0
        for x, truth in _examples(model, batches):
            found = np.flatnonzero(x.any(0))
            x = x[:, found]
            error = _softmax(x @ scores[found] + bias)
            error[np.arange(len(truth)), truth] -= 1
            error /= len(truth)
            scores[found] -= rate * x.T @ error
            bias -= 0.01 * error.sum(0)
            used[found] += 1
            texts += len(truth)
        if texts:
            changes = {"scores": (used, scores - model.scores), "bias": (np.full(len(bias), texts), bias - model.bias)}
            yield averaging.packed(changes)

    return read


def _losses(model: LanguageModel):
    """A function that gives the loss of a task's texts with each factor."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(SCALES))
        for x, truth in _examples(model, batches, 256):
            raw = x @ model.scores + model.bias
            losses += [-np.log(_softmax(raw * s)[np.arange(len(truth)), truth] + 1e-12).sum() for s in SCALES]
        if losses.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(len(SCALES)), pa.int32()), pa.array(losses)], ["scale", "loss"])

    return read


def train(
    texts: list[str], names: list[str], rejected_share: float = 0.001, width: int = 16, epochs: int = 12, rate: float = 20.0
) -> LanguageModel:
    """The model learnt from texts with the names of their languages; without any it knows no language."""
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0), 0.0)
    random = np.random.default_rng(7)
    shares = [row for block in textbytes.blocks(pa.array(texts, pa.string())) for row in _bucket_shares(*block)]
    truth = np.searchsorted(languages, names)
    order = random.permutation(len(texts))
    check, learn = np.split(order, [len(order) // 5]) if len(order) >= 20 * len(languages) else (order, order)
    table = random.uniform(-1, 1, (1 << BUCKET_BITS, width)).astype(np.float32)
    weights, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(learn), max(len(learn) // 32, 1)):
            x = _table(shares, batch)
            mean = x @ table
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= len(batch)
            change = error @ weights.T
            weights -= step * mean.T @ error
            bias -= 0.1 * error.sum(0)
            table -= step * x.T @ change
    scores = table @ weights
    raw = np.concatenate([_table(shares, part) @ scores for part in np.array_split(check, len(check) // 256 + 1)]) + bias
    losses = [-np.log(_softmax(raw * s)[np.arange(len(check)), truth[check]] + 1e-12).mean() for s in SCALES]
    scale = SCALES[int(np.argmin(losses))]
    sure = _softmax(raw * scale).max(1)
    return LanguageModel(languages, (scores * scale).astype(np.float32), bias * scale, float(np.quantile(sure, rejected_share)) * 0.99)


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (confidence, 0 to 1) and ``accepted``.

    Texts that are null or have no letter get ``und``, score 0 and are not accepted.
    Others get the likeliest language the model knows and are accepted if the
    confidence reaches the model's threshold.
    """

    @F.arrow_udf("lang string, score double, accepted boolean")
    def predict(texts: pa.Array) -> pa.Array:
        best, sure = [np.zeros(0, np.int64)], [np.zeros(0)]
        for offsets, body in textbytes.blocks(texts):
            found, confidence = _predict(model, offsets, body)
            best.append(found)
            sure.append(confidence)
        best, sure = np.concatenate(best), np.concatenate(sure)
        names = pa.array([*model.languages, UNDETERMINED], pa.string()).take(pa.array(best))
        known = best < len(model.languages)
        return pa.StructArray.from_arrays([names, pa.array(sure), pa.array(known & (sure >= model.threshold))], ["lang", "score", "accepted"])

    return predict(text)


def _predict(model: LanguageModel, offsets: np.ndarray, body: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n, size = len(offsets) - 1, np.diff(offsets)
    best, sure = np.full(n, len(model.languages)), np.zeros(n)
    rows = np.flatnonzero(_has_letter(offsets, body)) if model.languages else np.zeros(0, int)
    if len(rows):
        filled = np.flatnonzero(size)
        if n == 1:  # a text of any length
            total = (_bucket_counts(body) @ model.scores.astype(np.float64))[None]
        else:
            two, three = _buckets(offsets, body)
            total = np.add.reduceat(model.scores[two] + model.scores[three], offsets[:-1][filled], axis=0, dtype=np.float64)
        chance = np.zeros((n, len(model.languages)))
        chance[filled] = _softmax(total / (2 * size[filled, None]) + model.bias)
        best[rows], sure[rows] = chance[rows].argmax(1), chance[rows].max(1)
    return best, sure


def _buckets(offsets: np.ndarray, body: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the two and three bytes from each position on; beyond a text's end there are spaces."""
    last = offsets[1:][np.diff(offsets) > 0] - 1
    second = np.append(body[1:], np.uint8(32))
    second[last] = 32
    third = np.append(second[1:], np.uint8(32))
    third[last] = 32
    pair = body.astype(np.uint32) | (second.astype(np.uint32) << 8)
    triple = pair | (third.astype(np.uint32) << 16) | np.uint32(1 << 24)
    return tuple(((x * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32) for x in (pair, triple))


def _bucket_counts(body: np.ndarray) -> np.ndarray:
    """How often one text selects each bucket; the text is read in pieces."""
    padded = np.append(body, np.full(2, 32, np.uint8))
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for start in range(0, len(body), textbytes.BLOCK_BYTES):
        piece = padded[start : start + textbytes.BLOCK_BYTES + 2]
        # The last two bytes of a piece only complete the runs before them.
        for found in _buckets(np.array([0, len(piece)]), piece):
            counts += np.bincount(found[:-2], minlength=len(counts))
    return counts


def _bucket_shares(offsets: np.ndarray, body: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text the buckets it selects and the share of its runs in each."""
    out = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        counts = _bucket_counts(body[a:b])
        found = np.flatnonzero(counts)
        out.append((found.astype(np.uint16), (counts[found] / max(2 * (b - a), 1)).astype(np.float32)))
    return out


def _table(shares: list[tuple[np.ndarray, np.ndarray]], rows: np.ndarray) -> np.ndarray:
    """The shares of some texts, with a column for each bucket."""
    out = np.zeros((len(rows), 1 << BUCKET_BITS), np.float32)
    for line, row in zip(out, rows, strict=True):
        found, share = shares[row]
        line[found] = share
    return out


def _has_letter(offsets: np.ndarray, body: np.ndarray) -> np.ndarray:
    latin = np.append(0, np.cumsum((body >= 97) & (body <= 122)))
    found = latin[offsets[1:]] > latin[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(c.isalpha() for c in body[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace"))
    return found


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)
