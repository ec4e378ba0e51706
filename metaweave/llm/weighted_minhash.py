"""Document fingerprints by consistent weighted sampling.

A text is a set of words with weights, ``1 + ln(count)``. Each of ``samples`` draws
picks one word and a level of its weight: with r and c from a gamma distribution
and b uniform, all three fixed by word and draw,

    level = floor(ln(weight) / r + b)        a = c * exp(-r * (level - b + 1))

and the word with the least a wins. Two texts pick the same word and level with a
probability equal to their generalised Jaccard similarity, the sum of the smaller
over the sum of the larger weights.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaweave.llm import words

SAMPLES = 48

#: Draws computed in one row. More of them make code that the JVM no longer compiles.
TOGETHER = 8

#: Equal steps of probability in which the gamma distribution is drawn.
STEPS = 1 << 10


def fingerprints(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and the ``fingerprint`` of the ``text`` of each combination of them.

    A fingerprint has four hex digits for each draw; ``samples`` is a multiple of ``TOGETHER``. A null text or one without words
    gives an empty string. Rows that share their keys count as one text.
    """
    cut = texts.select(*keys, words.pieces(words.ascii_lower(F.col("text")), words.PUNCTUATION).alias("pieces"))
    # One empty piece stands for the text itself, so that texts without words keep a row.
    terms = cut.select(*keys, F.explode("pieces").alias("word")).select(
        *keys, F.when(F.col("word") != "", F.xxhash64("word")).alias("term")
    )
    counted = terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*").cast("double"))).alias("weight"))
    weighted = counted.select(*keys, "term", F.log("weight").alias("level"))
    blocks = weighted.select("*", F.explode(F.sequence(F.lit(0), F.lit(samples - 1), F.lit(TOGETHER))).alias("first"))
    drawn = blocks.groupBy(*keys, "first").agg(*(F.min(_draw(i)).alias(f"draw_{i}") for i in range(TOGETHER)))
    digits = F.concat(*(F.substring(F.hex(f"draw_{i}"), -4, 4) for i in range(TOGETHER)))
    parts = F.array_sort(F.collect_list(F.struct("first", F.coalesce(digits, F.lit("")).alias("digits"))))
    joined = F.array_join(F.transform(parts, lambda x: x["digits"]), "")
    return drawn.groupBy(*keys).agg(joined.alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of equal draws of two fingerprints, an estimate of the similarity of their texts.

    Two texts without words have likeness 1, one of them and any other text 0.
    """
    same = F.aggregate(
        F.sequence(F.lit(0), F.lit(samples - 1)),
        F.lit(0),
        lambda n, i: n + (F.substr(a, i * 4 + 1, F.lit(4)) == F.substr(b, i * 4 + 1, F.lit(4))).cast("int"),
    )
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(same / samples)


def _draw(number: int) -> Column:
    """Orders words by ``ln(a)`` in the upper half; the lower half tells word and level apart. Null without a word."""
    r, ln_c = _tables()
    random = F.xxhash64("term", F.col("first") + number)
    scale = F.get(r, random.bitwiseAND(STEPS - 1).cast("int"))
    shift = F.shiftrightunsigned(random, 20).bitwiseAND((1 << 20) - 1) / float(1 << 20)
    level = F.floor(F.col("level") / scale + shift)
    ln_a = F.get(ln_c, F.shiftrightunsigned(random, 10).bitwiseAND(STEPS - 1).cast("int")) - scale * (level - shift + 1)
    rank = F.shiftleft(((ln_a + 200) * float(1 << 22)).cast("long"), 32)
    return rank.bitwiseOR(F.shiftrightunsigned(random, 32).bitwiseXOR(level * 40503).bitwiseAND((1 << 32) - 1))


def _tables() -> tuple[Column, Column]:
    """Quantiles of the gamma distribution with shape 2, and their logarithms."""
    chance = (np.arange(STEPS) + 0.5) / STEPS
    low, high = np.zeros(STEPS), np.full(STEPS, 40.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < chance
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    # As one text each, since an array of literals takes long to plan.
    return tuple(F.split(F.lit(",".join(map(repr, x.tolist()))), ",").cast("array<double>") for x in (low, np.log(low)))
