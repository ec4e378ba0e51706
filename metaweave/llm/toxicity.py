"""Toxic language, found by a convolutional text classifier.

Words are looked up by hash in an embedding table. Filters of several widths slide
over the embeddings, the best match of each filter in the text is kept, and a
logistic layer combines them, so one insult in a long text counts as much as in a
short one. Each language has its own threshold, moved to a score of 0.5.

Words are counted in all rated texts. A sample of them gives the model a start on the
driver; then tasks read all of them, but for a quarter that sets the thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaweave.llm import averaging, sampling, textbytes
from metaweave.session import landed_copy

WIDTHS = (1, 2, 3)
FILTERS = 4
DIMENSIONS = 8
#: Most words that get an embedding of their own: those that tell the labels apart best.
MOST_WORDS = 1 << 17
#: Rounds in which the rated texts are read; each is read in one of them.
ROUNDS = 2
#: Values are told apart to a hundredth when thresholds are set.
STEPS = 100


@dataclass
class ToxicityModel:
    #: Sorted hashes of the known words; the embedding after the last one is that of all others.
    known: np.ndarray
    table: np.ndarray
    kernels: list[np.ndarray]
    offsets: np.ndarray
    output: np.ndarray
    bias: float
    #: Value at which a text counts as toxic, by language; "" holds for languages not listed.
    thresholds: dict[str, float] = field(default_factory=lambda: {"": 0.0})


def fit(rated: DataFrame, language: Column, per_label: int = 2000, max_chars: int = 20_000, id_column: str = "doc_id") -> ToxicityModel:
    """Train on all texts with a value (0, 1) of ``toxic``; ``language`` gives a text's language.

    About ``per_label`` texts with each value, of at most ``max_chars`` characters, give the model a start.
    """
    part = F.pmod(F.xxhash64(id_column, F.lit("part")), F.lit(4 * ROUNDS)).alias("part")
    known = rated.where("toxic in (0, 1) AND text IS NOT NULL")
    rows = landed_copy(known.select(F.col(id_column).alias("id"), "text", F.col("toxic").cast("int").alias("toxic"), language.alias("language"), part))
    counts = {(r["is_check"], r["toxic"]): r["count"] for r in rows.groupBy((F.col("part") % 4 == 0).alias("is_check"), "toxic").count().collect()}
    # A quarter of the texts is kept for the thresholds, unless there are few.
    enough = min(counts.get((True, label), 0) for label in (0, 1)) >= 50
    learn, check = (rows.where("part % 4 != 0"), rows.where("part % 4 = 0")) if enough else (rows, rows)
    clean, toxic = (sum(n for (is_check, y), n in counts.items() if y == label and not (enough and is_check)) for label in (0, 1))
    sample = sampling.labelled_sample(learn, "toxic", per_label, max_chars, "id", extra="language")
    words = _telling_words(learn, clean, toxic) if sample else None
    model = train([t for _, t, _ in sample], np.array([y for y, _, _ in sample], int), [x for _, _, x in sample], words=words)
    if not (clean and toxic):
        return model
    for number in range(ROUNDS):
        part = learn.where(F.floor(F.col("part") / 4) == number).select("text", "toxic")
        weights = averaging.changed(_weights(model), part, _changes(model, min(1.0, clean / toxic), min(1.0, toxic / clean)))
        model = _with_weights(model, weights)
    return replace(model, thresholds=_thresholds(check, model))


def _telling_words(rows: DataFrame, clean: int, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of words that stand in five texts or more, and how much likelier each is in toxic ones (log odds)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, at = batch.column("toxic").to_numpy(), 0
            for offsets, body in textbytes.blocks(batch.column("text")):
                hashes, counts = textbytes.words(offsets, body, textbytes.PUNCTUATION)
                seen = [np.unique(x) for x in np.split(hashes, np.cumsum(counts)[:-1])]
                words, place, total = np.unique(np.concatenate(seen), return_inverse=True, return_counts=True)
                bad = np.bincount(place, np.repeat(labels[at : at + len(seen)], [len(x) for x in seen]), len(words)).astype(np.int64)
                at += len(seen)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(total), pa.array(bad)], ["word", "total", "bad"])

    counted = rows.select("text", "toxic").mapInArrow(count, "word bigint, total bigint, bad bigint")
    counted = counted.groupBy("word").agg(F.sum("total").alias("total"), F.sum("bad").alias("bad")).where("total >= 5")
    odds = F.log((F.col("bad") + 3) / max(toxic, 1)) - F.log((F.col("total") - F.col("bad") + 3) / max(clean, 1))
    best = counted.select("word", odds.alias("odds"), (F.abs(odds) * F.sqrt("total")).alias("weight"))
    found = best.orderBy(F.desc("weight"), "word").limit(MOST_WORDS).select("word", "odds").toArrow()
    words = found.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], found.column("odds").to_numpy()[order]


def _weights(model: ToxicityModel) -> dict[str, np.ndarray]:
    kernels = {f"kernel {i}": kernel for i, kernel in enumerate(model.kernels)}
    return {"table": model.table, **kernels, "offsets": model.offsets, "output": model.output, "bias": np.array([model.bias])}


def _with_weights(model: ToxicityModel, weights: dict[str, np.ndarray]) -> ToxicityModel:
    kernels = [weights[f"kernel {i}"].copy() for i in range(len(WIDTHS))]
    return ToxicityModel(
        model.known, weights["table"].copy(), kernels, weights["offsets"].copy(), weights["output"].copy(), float(weights["bias"][0]), model.thresholds
    )


def _changes(model: ToxicityModel, clean_share: float, toxic_share: float, rate: float = 0.02):
    """A function that learns from a task's texts and gives the changes this makes; the rarer label counts more, so that both weigh the same."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, used, texts = _with_weights(model, _weights(model)), np.zeros(len(model.table), np.float32), 0
        for batch in batches:
            labels, at = batch.column("toxic").to_numpy(), 0
            for offsets, body in textbytes.blocks(batch.column("text")):
                hashes, counts = textbytes.words(offsets, body, textbytes.PUNCTUATION)
                for rows in np.split(_rows(own, hashes), np.cumsum(counts)[:-1]):
                    _learn(own, rows, labels[at], rate * (clean_share if labels[at] else toxic_share))
                    used[rows] += 1
                    at += 1
            texts += at
        if texts:
            before = _weights(model)
            uses = {name: used if name == "table" else np.full(len(x), texts, np.float32) for name, x in before.items()}
            yield averaging.packed({name: (uses[name], (x - before[name]).reshape(len(x), -1)) for name, x in _weights(own).items()})

    return read


def _thresholds(rows: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """The threshold of each language whose texts have both labels, and that of all texts."""

    @F.arrow_udf("double")
    def value(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(_values(model, *textbytes.words(*x, textbytes.PUNCTUATION)) for x in textbytes.blocks(texts))]))

    step = F.round(value(F.col("text")) * STEPS).cast("long").alias("step")
    valued = rows.select(F.coalesce("language", F.lit("")).alias("language"), step, "toxic")
    found = valued.groupBy("language", "step").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas()
    thresholds = {}
    for name, part in [("", found), *found[found["language"] != ""].groupby("language")]:
        toxic, clean = part["toxic"].to_numpy(), (part["n"] - part["toxic"]).to_numpy()
        if name == "" or (toxic.any() and clean.any()):
            thresholds[name] = _threshold(part["step"].to_numpy() / STEPS, toxic, clean)
    return thresholds


def train(
    texts: list[str],
    labels: np.ndarray,
    languages: list[str],
    epochs: int = 6,
    rate: float = 0.05,
    words: tuple[np.ndarray, np.ndarray] | None = None,
) -> ToxicityModel:
    """The model learnt from labelled texts; without both labels every text scores low.

    ``words`` gives the hashes of the known words and their log odds, where these come from more texts.
    """
    random = np.random.default_rng(7)
    documents, check = [], np.arange(len(texts)) % 4 == 0
    for offsets, body in textbytes.blocks(pa.array(texts, pa.string())):
        hashes, counts = textbytes.words(offsets, body, textbytes.PUNCTUATION)
        documents += np.split(hashes, np.cumsum(counts)[:-1])
    # A quarter of the texts is kept for the thresholds, unless there are few.
    check = check if min(labels[check].sum(), (1 - labels[check]).sum()) >= 50 else np.ones(len(texts), bool)
    learn = np.flatnonzero(~check) if not check.all() else np.arange(len(texts))
    toxic = max(int(labels[learn].sum()), 1)
    seen = [np.unique(documents[i]) for i in learn]
    known, place, total = np.unique(np.concatenate([*seen, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    bad = np.bincount(place, np.repeat(labels[learn], [len(s) for s in seen]), len(known)) if len(known) else total
    odds = np.log((bad + 3) / toxic) - np.log((total - bad + 3) / max(len(learn) - toxic, 1))
    keep = total >= 5
    known, odds = words or (known[keep], odds[keep])
    # The first dimension starts from how much more often a word stands in toxic texts.
    table = random.normal(0, 0.1, (len(known) + 1, DIMENSIONS)).astype(np.float32)
    table[:-1, 0], table[-1] = odds, 0
    kernels = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in kernels:
        kernel[0, 0] += 0.5
    model = ToxicityModel(known, table, kernels, np.full((len(WIDTHS), FILTERS), -0.5), np.full((len(WIDTHS), FILTERS), 0.2), -1.0)
    if not 0 < labels.sum() < len(labels):
        model.output[:], model.bias = 0, -5.0
        return model
    rows = [_rows(model, d) for d in documents]
    for epoch in range(epochs):
        for i in random.permutation(learn):
            _learn(model, rows[i], labels[i], rate * (1 - epoch / epochs))
    values = _values(model, np.concatenate(documents), np.array([len(d) for d in documents]))[check]
    names, labels = np.array([x or "" for x in languages])[check], labels[check]
    model.thresholds = {"": _threshold(values, labels, 1 - labels)} | {
        name: _threshold(values[names == name], labels[names == name], 1 - labels[names == name])
        for name in set(names)
        if name and len(set(labels[names == name])) == 2
    }
    return model


def score(text: Column, language: Column, model: ToxicityModel) -> Column:
    """How likely a text is toxic, 0 to 1; from 0.5 on it counts as toxic. Null and empty texts score low."""

    @F.arrow_udf("double")
    def rate(texts: pa.Array, languages: pa.Array) -> pa.Array:
        values = [np.zeros(0)]
        for offsets, body in textbytes.blocks(texts):
            values.append(_values(model, *textbytes.words(offsets, body, textbytes.PUNCTUATION)))
        least = np.array([model.thresholds.get(x or "", model.thresholds[""]) for x in languages.to_pylist()])
        return pa.array(1 / (1 + np.exp(np.clip(least - np.concatenate(values), -40, 40))))

    return rate(text, language)


def _rows(model: ToxicityModel, hashes: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(model.known, hashes), max(len(model.known) - 1, 0))
    found = model.known[at] == hashes if len(model.known) else np.zeros(len(hashes), bool)
    return np.where(found, at, len(model.known))


def _values(model: ToxicityModel, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The value before the logistic function of each of several texts, given the hashes of all their words."""
    gap = max(WIDTHS)
    begin = np.append(0, np.cumsum(counts + gap))
    rows = np.full(begin[-1], len(model.known))
    rows[np.arange(len(hashes)) + gap * np.repeat(np.arange(len(counts)), counts)] = _rows(model, hashes)
    out = np.full(len(counts), model.bias)
    for kernel, offset, output in zip(model.kernels, model.offsets, model.output, strict=True):
        match = (model.table @ kernel[0])[rows]
        for i in range(1, len(kernel)):
            match[:-i] += (model.table @ kernel[i])[rows[i:]]
        out += np.maximum(np.maximum.reduceat(match, begin[:-1]) + offset, 0) @ output
    return out


def _learn(model: ToxicityModel, rows: np.ndarray, label: int, rate: float) -> None:
    """One step of gradient descent on one text."""
    rows = np.append(rows, np.full(max(WIDTHS), len(model.known)))
    words, best, pooled = model.table[rows], [], []
    for kernel, offset in zip(model.kernels, model.offsets, strict=True):
        n = len(rows) - len(kernel) + 1
        match = sum(words[i : i + n] @ kernel[i] for i in range(len(kernel)))
        best.append(match.argmax(0))
        pooled.append(np.maximum(match.max(0) + offset, 0))
    pooled = np.array(pooled)
    error = 1 / (1 + np.exp(-np.clip((pooled * model.output).sum() + model.bias, -40, 40))) - label
    back = error * model.output * (pooled > 0)
    model.output -= rate * error * pooled
    model.bias -= rate * error
    model.offsets -= rate * back
    for kernel, places, slopes in zip(model.kernels, best, back, strict=True):
        for f in np.flatnonzero(slopes):
            at = rows[places[f] : places[f] + len(kernel)]
            change = rate * slopes[f] * kernel[:, :, f]
            kernel[:, :, f] -= rate * slopes[f] * model.table[at]
            real = at < len(model.known)
            np.subtract.at(model.table, at[real], change[real])


def _threshold(values: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The value that separates the labels with the least cost, a false alarm counting three times; the middle of the gap.

    ``toxic`` and ``clean`` are the numbers of texts with each value.
    """
    order = np.argsort(values)
    values, toxic, clean = values[order], toxic[order], clean[order]
    missed = np.append(0, np.cumsum(toxic)) / max(toxic.sum(), 1)
    alarms = 1 - np.append(0, np.cumsum(clean)) / max(clean.sum(), 1)
    cost = missed + 3 * alarms
    best = np.flatnonzero(cost <= cost.min() + 1e-12)
    at = best[len(best) // 2]
    ends = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
    return float((ends[at] + ends[at + 1]) / 2)
