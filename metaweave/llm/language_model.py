"""Log-likelihood of documents under a gated recurrent language model.

The model reads a text word by word. Its state, a gated recurrent unit, is carried
over the whole document. The output is factored: first a class is drawn, then a
word of that class. The most frequent words are dealt to classes; all other words form one
more class, within which words have their smoothed share in the corpus. How many words
count as frequent grows with the corpus.

The network is trained by truncated backpropagation. A sample gives it a start on the
driver; then it reads all training documents in a few rounds. In a round each task
goes on from the same weights with its own documents, and the changes are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaweave.llm import averaging, textbytes
from metaweave.session import cut_lineage

#: Fewest classes of frequent words, and fewest words in each. Both are ``GROWTH`` times the sixth root of the corpus's
#: tokens if that is more: tasks send each other changes of all weights, which would outgrow the texts if words grew faster.
LEAST_SIDE = 64
GROWTH = 4
HIDDEN = 24
#: Steps in a window: as far as gradients reach.
WINDOW = 16
#: Documents scored side by side.
SIDE_BY_SIDE = 2048
#: States whose next words are scored at once.
SCORED = WINDOW * SIDE_BY_SIDE
#: States whose chances of all outputs are held at once; so few that they stay in a core's cache.
BLOCK = 1024
#: Rounds in which the training documents are read; each is read in one of them.
ROUNDS = 3
#: Stretches of text that a training task reads side by side, and tokens it reads at once.
STREAMS = 512
READ_TOKENS = 1 << 19
#: Added to each count, so that words outside the training documents have a probability.
SMOOTHING = 0.1
#: Stands for the end of a document, which counts as a word.
END = np.uint64(1)


@dataclass
class RecurrentModel:
    #: Sorted hashes of the frequent words, and the output (class * words of a class + place) of each.
    known: np.ndarray
    output: np.ndarray
    #: Those of outputs have a last row that is added whatever the state.
    weights: dict[str, np.ndarray]
    #: Sums of squared slopes, by which steps get smaller.
    squares: dict[str, np.ndarray]

    @property
    def others(self) -> int:
        """The output of words that are not frequent, one past the last."""
        return len(self.weights["input"]) - 2


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of runs of texts, with an end after each text, and the number of tokens of each."""
    for offsets, body in textbytes.blocks(texts):
        hashes, counts = textbytes.words(offsets, body)
        yield np.insert(hashes, np.cumsum(counts), END), counts + 1


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash) and ``count`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t for t, _ in tokens(batch.column(0))]
            words, counts = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    counted = texts.select("text").mapInArrow(count, "word bigint, count bigint")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def score_documents(documents: DataFrame, training: DataFrame, sample_texts: int = 2000, max_chars: int = 20_000) -> DataFrame:
    """Score every row of ``documents`` (``doc_id``, ``text``) with a model learnt from the rows of ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts alone) and ``score`` (that of the model). Rows that share an
    id, null included, are scored as texts of one document. Null and empty texts are an
    end alone. The network learns from all of ``training``; about ``sample_texts`` of its
    texts, of at most ``max_chars`` characters, give it a start on the driver.
    """
    counts = cut_lineage(word_counts(training))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    side = max(LEAST_SIDE, math.ceil(GROWTH * total ** (1 / 6)))
    top = most_frequent(counts, side * side)
    words = np.array([r["word"] for r in top], np.int64).view(np.uint64)
    often = np.array([r["count"] for r in top], np.float64)
    rest = (total - int(often.sum()), distinct - len(top))
    share = min(1.0, 1.25 * sample_texts / max(training.count(), 1))
    drawn = training.where((F.length("text") <= max_chars) & (F.pmod(F.xxhash64("doc_id", F.lit("lm")), F.lit(1 << 24)) < share * (1 << 24)))
    texts = [r[0] for r in drawn.where("text is not null").select("text").collect()]
    model = read_all(start(sorted(texts), words, often, rest[0], side), training)
    log_all = np.log10(total + SMOOTHING * (distinct + 1))
    log_rest = np.log10(rest[0] + SMOOTHING * (rest[1] + 1))
    order = np.argsort(words)
    base = np.log10(often[order] + SMOOTHING)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(tokens(batch.column(1)))
            size = np.concatenate([np.zeros(0, int), *(n for _, n in found)])
            outputs = [_outputs(model, t) for t, _ in found]
            outputs = np.concatenate([*outputs, np.zeros(0, int)])
            text = np.repeat(np.arange(len(size)), size)
            frequent = outputs < model.others
            place = np.zeros(model.others + 1)
            place[model.output] = base
            sums = np.bincount(text, place[outputs], len(size)) if len(size) else np.zeros(0)
            known = np.bincount(text[frequent], minlength=len(size)) if len(size) else size
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size), pa.array(known), pa.array(sums), pa.array(_log10(model, outputs, size))],
                ["doc_id", "n_tokens", "n_known", "base", "model"],
            )

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found, size in tokens(batch.column(1)):
                text = np.repeat(np.arange(len(size)), size) + at
                other = _outputs(model, found) == model.others
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text[other])), pa.array(found[other].view(np.int64))], ["doc_id", "word"])
                at += len(size)

    texts = documents.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = texts.mapInArrow(score, f"doc_id {kind}, n_tokens bigint, n_known bigint, base double, model double")
    scored = scored.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in scored.columns[1:]))
    others = (
        texts.mapInArrow(rare, f"doc_id {kind}, word bigint")
        .join(counts, "word", "left")
        .groupBy(F.col("doc_id").alias("same_id"))
        .agg(F.count("count").alias("also_known"), F.count("*").alias("n_rare"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("rare"))
    )
    joined = scored.join(others, scored.doc_id.eqNullSafe(others.same_id), "left").fillna(0, ["also_known", "n_rare", "rare"])
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("also_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare") - F.col("n_tokens") * float(log_all)).alias("base_score"),
        (F.col("model") + F.col("rare") - F.col("n_rare") * float(log_rest)).alias("score"),
    )


def most_frequent(counts: DataFrame, most: int) -> list:
    """Up to ``most`` rows with the highest counts, in that order; of equal counts at the end, a part chosen by hash."""
    sizes = sorted(counts.groupBy("count").agg(F.count("*").alias("words")).collect(), reverse=True)
    above, least, share = 0, 0, 1.0
    for count, found in sizes:
        if above + found > most:
            least, share = count, (most - above) / found
            break
        above += found
    drawn = F.pmod("word", F.lit(1 << 24)) < share * (1 << 24)
    rows = counts.where((F.col("count") > least) | ((F.col("count") == least) & drawn)).select("word", "count").collect()
    return sorted(rows, key=lambda r: (-r["count"], r["word"]))[:most]


def start(texts: list[str], words: np.ndarray, often: np.ndarray, rest: int, side: int = LEAST_SIDE, epochs: int = 2) -> RecurrentModel:
    """A model of the given frequent words, with their counts and that of all other words together, that has read some texts."""
    random = np.random.default_rng(7)
    n, width = side * side, 3 * HIDDEN
    order = np.argsort(words)
    output = np.arange(len(words))[order]
    counts = np.zeros(n)
    counts[: len(often)] = often
    counts = counts.reshape(side, side) + 1e-3

    def small(*shape: int) -> np.ndarray:
        return random.normal(0, 0.1, shape).astype(np.float32)

    weights = {
        "input": small(n + 2, width),
        "gates": small(HIDDEN, width),
        "class": np.zeros((HIDDEN + 1, side + 1), np.float32),
        "word": np.zeros((side, HIDDEN + 1, side), np.float32),
    }
    weights["class"][-1] = np.log(np.append(counts.sum(1), rest + 1.0) / (counts.sum() + rest + 1))
    weights["word"][:, -1] = np.log(counts / counts.sum(1, keepdims=True))
    model = RecurrentModel(words[order], output, weights, {k: np.zeros_like(v) for k, v in weights.items()})
    found = [_outputs(model, t) for t, _ in tokens(pa.array(texts, pa.string()))]
    for _ in range(epochs if found else 0):
        _read(model, np.concatenate(found), 64)
    return model


def read_all(model: RecurrentModel, training: DataFrame) -> RecurrentModel:
    """The model after reading every text of ``training`` once, in Spark tasks.

    A weight's change is the mean of its changes in all tasks, by how often each task
    used it. So a word that few tasks saw learns as much as others.
    """
    for number in range(ROUNDS):
        part = training.where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(ROUNDS)) == number).select("text")
        model = RecurrentModel(model.known, model.output, averaging.changed(model.weights, part, _changes(model)), model.squares)
    return model


def _changes(model: RecurrentModel):
    """A function that reads the texts of a task and gives the changes they make."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = RecurrentModel(model.known, model.output, *({k: v.copy() for k, v in x.items()} for x in (model.weights, model.squares)))
        used = {k: np.zeros(len(v), np.float32) for k, v in own.weights.items()}
        waiting, size = [], 0
        for batch in batches:
            for found, _ in tokens(batch.column(0)):
                waiting.append(_outputs(own, found))
                size += len(found)
                if size >= READ_TOKENS:
                    _read(own, np.concatenate(waiting), STREAMS, used)
                    waiting, size = [], 0
        if waiting:
            _read(own, np.concatenate(waiting), STREAMS, used)
        if used["gates"].any():
            yield averaging.packed({k: (n, own.weights[k] - model.weights[k]) for k, n in used.items()})

    return read


def _read(model: RecurrentModel, stream: np.ndarray, streams: int, used: dict[str, np.ndarray] | None = None, rate: float = 0.1) -> None:
    """Learn from a run of outputs, cut into stretches that are read side by side; ``used`` counts how often each row of weights was."""
    streams = max(1, min(streams, len(stream) // (16 * WINDOW)))
    length = -(-len(stream) // (streams * WINDOW)) * WINDOW
    # The last stretch is filled up from the beginning, so that no token is left out.
    end = _outputs(model, np.array([END]))[0]
    before = np.where(stream == end, model.others + 1, stream)
    before = np.resize(np.append(model.others + 1, before[:-1]), streams * length).reshape(streams, length).T
    after = np.resize(stream, streams * length).reshape(streams, length).T
    state = np.zeros((streams, HIDDEN), np.float32)
    for at in range(0, length, WINDOW):
        state, slopes = _gradients(model.weights, before[at : at + WINDOW], after[at : at + WINDOW], state)
        for name, (rows, times, slope) in slopes.items():
            squares = model.squares[name][rows] + slope**2
            model.squares[name][rows] = squares
            np.sqrt(squares, out=squares)
            squares += 1e-8
            slope *= rate
            slope /= squares
            model.weights[name][rows] -= slope
            if used is not None:
                used[name][rows] += times


def _outputs(model: RecurrentModel, hashes: np.ndarray) -> np.ndarray:
    """The output of each word."""
    if len(model.known) == 0:
        return np.full(len(hashes), model.others)
    at = np.minimum(np.searchsorted(model.known, hashes), len(model.known) - 1)
    return np.where(model.known[at] == hashes, model.output[at], model.others)


def _step(weights: dict, word: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state after reading a word (rows past the outputs: other words, start of a document), and the gates."""
    given, own = weights["input"].take(word, 0), state @ weights["gates"]
    gates = given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = reset * own[:, 2 * HIDDEN :]
    new += given[:, 2 * HIDDEN :]
    np.tanh(new, out=new)
    after = new - state
    after *= update
    after += state
    return after, update, reset, new, own[:, 2 * HIDDEN :]


def _may_overflow(weights: np.ndarray) -> bool:
    """Whether exponents of outputs could leave the range of 32-bit floats; no part of a state is above one."""
    return bool(np.abs(weights).sum(-2).max() > 80)


def _chances(states: np.ndarray, weights: np.ndarray, target: np.ndarray, shift: bool) -> np.ndarray:
    """The log chance of each state's target; states end with a one."""
    chances, ones = np.empty(len(states), np.float32), np.ones(weights.shape[1], np.float32)
    for at in range(0, len(states), BLOCK):
        found = states[at : at + BLOCK] @ weights
        if shift:
            found -= found.max(1, keepdims=True)
        own = found[np.arange(len(found)), target[at : at + BLOCK]]
        chances[at : at + BLOCK] = own - np.log(np.exp(found, out=found) @ ones)
    return chances


def _add_slopes(states: np.ndarray, weights: np.ndarray, target: np.ndarray, shift: bool, on_weights: np.ndarray, on_states: np.ndarray) -> None:
    """Add the slopes of the summed loss by the weights, and set those by the states, which end with a one."""
    ones, back = np.ones(weights.shape[1], np.float32), weights[:-1].T
    for at in range(0, len(states), BLOCK):
        part = states[at : at + BLOCK]
        error = part @ weights
        if shift:
            error -= error.max(1, keepdims=True)
        total = np.exp(error, out=error) @ ones
        error[np.arange(len(error)), target[at : at + BLOCK]] -= total
        # Dividing the narrow factors is the same as dividing the errors.
        total = total[:, None]
        on_weights += (part / total).T @ error
        np.divide(error @ back, total, out=on_states[at : at + BLOCK])


def _in_order(numbers: np.ndarray, most: int) -> np.ndarray:
    """Positions that sort numbers up to ``most``; small types are sorted much faster."""
    return np.argsort(numbers.astype(np.min_scalar_type(most)), kind="stable")


def _by_class(outputs: np.ndarray, side: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Positions that sort outputs by class, and where each class of frequent words is among them."""
    group = outputs // side
    order = _in_order(group, side)
    edges = np.searchsorted(group[order], np.arange(side + 1))
    return order, [(c, slice(edges[c], edges[c + 1])) for c in np.flatnonzero(np.diff(edges))]


def _gradients(weights: dict, before: np.ndarray, after: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, dict]:
    """The state after a window of several streams, and the slopes of the mean loss; before a document it is zero.

    Slopes are given for the rows of weights that the window used, after those rows and how often each was.
    """
    start, side = len(weights["input"]) - 1, len(weights["word"])
    kept, flat = [], np.ones((before.size, HIDDEN + 1), np.float32)
    for i, word in enumerate(before):
        state = state * (word != start)[:, None]
        state, *gates = _step(weights, word, (old := state))
        kept.append((old, *gates))
        flat[i * len(word) : (i + 1) * len(word), :-1] = state
    target = after.ravel()
    everything = slice(None), len(target)
    on_class, back = np.zeros_like(weights["class"]), np.empty((len(target), HIDDEN), np.float32)
    _add_slopes(flat, weights["class"], target // side, _may_overflow(weights["class"]), on_class, back)
    slopes = {"class": (*everything, on_class / len(target))}
    order, classes = _by_class(target, side)
    flat, within, shift = flat[order], target[order] % side, _may_overflow(weights["word"])
    on_word, on_states = np.zeros((len(classes), HIDDEN + 1, side), np.float32), np.zeros_like(back)
    for slope, (c, rows) in zip(on_word, classes, strict=True):
        _add_slopes(flat[rows], weights["word"][c], within[rows], shift, slope, on_states[rows])
    if classes:
        on_word /= len(target)
        slopes["word"] = [c for c, _ in classes], [rows.stop - rows.start for _, rows in classes], on_word
    back[order] += on_states
    back /= len(target)
    back = back.reshape(*before.shape, HIDDEN)
    # All factors that do not depend on later steps, for the whole window.
    old, update, reset, new, own = (np.stack(x) for x in zip(*kept, strict=True))
    stays = 1 - update
    by_update, by_new, by_reset = update * stays * (new - old), update * (1 - new * new), own * reset * (1 - reset)
    stays *= (before != start)[:, :, None]
    goes_on = (before != start).astype(np.float32)[:, :, None]
    later, to_state = np.zeros_like(state), np.ascontiguousarray(weights["gates"].T)
    on_new, on_input = np.empty_like(back), np.empty((*before.shape, 3 * HIDDEN), np.float32)
    for i in range(len(before) - 1, -1, -1):
        later += back[i]
        np.multiply(later, by_new[i], out=on_new[i])
        np.multiply(later, by_update[i], out=on_input[i, :, :HIDDEN])
        np.multiply(on_new[i], by_reset[i], out=on_input[i, :, HIDDEN : 2 * HIDDEN])
        np.multiply(on_new[i], reset[i], out=on_input[i, :, 2 * HIDDEN :])
        later *= stays[i]
        later += (on_input[i] @ to_state) * goes_on[i]
    on_gates = old.reshape(-1, HIDDEN).T @ on_input.reshape(-1, 3 * HIDDEN)
    # What a word gives to the new state is not held back by the reset gate.
    on_input[:, :, 2 * HIDDEN :] = on_new
    read = before.ravel()
    order = _in_order(read, start)
    words, first, times = np.unique(read[order], return_index=True, return_counts=True)
    slopes |= {"gates": (*everything, on_gates), "input": (words, times, np.add.reduceat(on_input.reshape(-1, 3 * HIDDEN).take(order, 0), first))}
    return state, slopes


def _log10(model: RecurrentModel, outputs: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The log10 probability of each text; of words that are not frequent, only that of their class."""
    total = np.zeros(len(size))
    begin = np.cumsum(size) - size
    longest_first = np.argsort(-size, kind="stable")
    start = len(model.weights["input"]) - 1
    for group in np.split(longest_first, np.arange(SIDE_BY_SIDE, len(size), SIDE_BY_SIDE)):
        state = np.zeros((len(group), HIDDEN), np.float32)
        word = np.full(len(group), start)
        steps = int(size[group].max(initial=0))
        # How many texts have a word at each step.
        live = np.searchsorted(-size[group], -np.arange(steps), side="left")
        states, targets, waiting = [], [], 0
        for i in range(steps):
            state, word = _step(model.weights, word[: live[i]], state[: live[i]])[0], outputs[begin[group[: live[i]]] + i]
            states.append(state)
            targets.append(word)
            waiting += len(word)
            if waiting >= SCORED or i == steps - 1:
                texts = np.concatenate([group[: len(t)] for t in targets])
                total += np.bincount(texts, _next_words(model.weights, np.concatenate(states), np.concatenate(targets)), len(total))
                states, targets, waiting = [], [], 0
    return total / np.log(10)


def _next_words(weights: dict, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The log chance of the word after each state; of words that are not frequent, that of their class."""
    side = len(weights["word"])
    order, classes = _by_class(targets, side)
    states = np.hstack([states, np.ones((len(states), 1), np.float32)])[order]
    targets = targets[order]
    sorted_chances = _chances(states, weights["class"], targets // side, _may_overflow(weights["class"]))
    shift = _may_overflow(weights["word"])
    for c, rows in classes:
        sorted_chances[rows] += _chances(states[rows], weights["word"][c], targets[rows] % side, shift)
    chances = np.empty_like(sorted_chances)
    chances[order] = sorted_chances
    return chances
