"""Language identification on texts made up for the test."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metaweave.llm import language_id, textbytes

SYLLABLES = {"aa": ("ka", "lo", "mi", "tu"), "bb": ("sch", "ein", "über", "nd")}


def _texts(language: str, count: int, words: int = 30) -> list[str]:
    random = np.random.default_rng(len(language) + ord(language[0]))
    return [" ".join("".join(random.choice(SYLLABLES[language], 3)) for _ in range(words)) for _ in range(count)]


@pytest.fixture(scope="module")
def model():
    texts = [(text, language) for language in SYLLABLES for text in _texts(language, 60)]
    return language_id.train([t for t, _ in texts], [name for _, name in texts])


def test_languages_of_short_long_and_odd_texts(spark, model):
    short, long = _texts("bb", 1)[0], " ".join(_texts("aa", 1, 40_000))
    assert len(long) > textbytes.BLOCK_BYTES // 2
    rows = [(1, short, "bb"), (2, long * 3, "aa"), (3, None, "und"), (4, "", "und"), (5, "12 + 3", "und"), (6, short, "bb")]
    found = spark.createDataFrame(rows, "id int, text string, lang string").withColumn("found", language_id.identify(F.col("text"), model))
    for row in found.collect():
        assert row["found"]["lang"] == row["lang"], row["id"]
        assert 0 <= row["found"]["score"] <= 1


def test_a_text_read_in_pieces_selects_the_same_buckets():
    text = "ab cü" * (textbytes.BLOCK_BYTES // 4)
    ((offsets, body),) = textbytes.blocks(pa.array([text]))
    whole = sum(np.bincount(found, minlength=1 << language_id.BUCKET_BITS) for found in language_id._buckets(offsets, body))
    assert (language_id._bucket_counts(body) == whole).all()


def test_without_labelled_texts_no_language_is_known(spark):
    model = language_id.train([], [])
    row = spark.createDataFrame([("some text",)], "text string").select(language_id.identify(F.col("text"), model).alias("x")).first()
    assert (row.x["lang"], row.x["score"], row.x["accepted"]) == ("und", 0.0, False)
