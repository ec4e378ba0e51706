"""Licences of documents, by digests of whole texts.

A text and a known licence are the same if they agree after normalising: letter
case, punctuation, layout, copyright lines and equivalent spellings do not count.
Both are reduced to a SHA-256 digest of what is left and joined on it. A licence may be a
whole document, a paragraph or several that follow each other, or a line (a notice).
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaweave.llm import license_texts

#: A line that names a holder: "Copyright (c) 2020 A. Person".
_COPYRIGHT_LINE = r"(?im)^[ \t#*/;-]*(?:(?:copyright\b|\(c\)|©)[^\n]*(?:\d{4}|\(c\)|©)[^\n]*|all rights reserved\.?[ \t\r]*)$\n?"


#: A line without letters and digits, such as an empty comment line, parts paragraphs.
_BETWEEN_PARAGRAPHS = r"\n \n"


def _respelled(words: Column, spellings: dict[str, str]) -> Column:
    for other, usual in sorted(spellings.items(), key=lambda x: -len(x[0])):
        words = F.replace(words, F.lit(f" {other} "), F.lit(f" {usual} "))
    return words


def _lines(text: Column) -> Column:
    """The words by which licences are compared, with a space before and after each word and line end."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}\n]+", " ")
    spaced = F.concat(F.lit(" "), F.replace(plain, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    return _respelled(F.regexp_replace(spaced, "  +", " "), license_texts.SPELLINGS)


def _joined(lines: Column) -> Column:
    """The words of some lines; spellings of several words may have been parted by a line end."""
    several = {other: usual for other, usual in license_texts.SPELLINGS.items() if " " in other}
    return F.trim(_respelled(F.replace(lines, F.lit("\n "), F.lit("")), several))


def canonical(text: Column) -> Column:
    """The words of a text by which licences are compared."""
    return _joined(_lines(text))


def _opening(words: Column) -> Column:
    return F.substring_index(words, " ", 2)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``digest`` and ``license`` of the texts in ``license_texts``, with their first two words (``opening``) and ``length``."""
    texts = spark.createDataFrame(license_texts.KNOWN, "license string, text string").withColumn("words", canonical(F.col("text")))
    return texts.select(F.sha2("words", 256).alias("digest"), "license", _opening(F.col("words")).alias("opening"), F.length("words").alias("length")).distinct()


def _passages(paragraphs: Column, known: DataFrame) -> Column:
    """Digests of several neighbouring paragraphs that open like a known licence and together are as long as one."""
    lengths = {r["opening"]: sorted(r["lengths"]) for r in known.groupBy("opening").agg(F.collect_set("length").alias("lengths")).collect()}
    if not lengths:
        return F.array().cast("array<string>")
    by_opening = F.from_json(F.lit(json.dumps(lengths)), "map<string, array<int>>")
    longest = max(n[-1] for n in lengths.values())

    def digests(first: Column, i: Column) -> Column:
        fitting = F.try_element_at(by_opening, _opening(first))
        # Each paragraph has a character at least, so the longest licence has no more paragraphs than characters.
        following = F.substring(F.array_join(F.slice(paragraphs, i + 1, F.lit(longest)), "\n"), 1, longest + 1)

        def of_lengths(text: Column) -> Column:
            # A licence ends where a paragraph does.
            ends = F.filter(fitting, lambda n: (n > F.length(first)) & (n <= F.length(text)) & F.substring(text, n + 1, F.lit(1)).isin("", "\n"))
            return F.transform(ends, lambda n: F.sha2(F.translate(F.substring(text, F.lit(1), n), "\n", " "), 256))

        return F.when(fitting.isNotNull(), F.flatten(F.transform(F.array(following), of_lengths))).otherwise(F.array().cast("array<string>"))

    return F.flatten(F.transform(paragraphs, digests))


def find_licenses(documents: DataFrame, known: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``doc_id``, ``licenses`` (sorted, each once), ``whole`` (the document is nothing but a licence) and ``n_notices``.

    There is one row for each id. Rows that share an id, null included, are reported
    as one document. Null and empty texts have no licence. Of a text that is nothing but
    a licence, the notices it gives as examples do not count; inside other text they do.

    ``known`` is a table of licences, small enough for every task, with the columns of
    ``known_licenses``. Without ``opening`` and ``length``, licences of several paragraphs
    are found only where they are the whole text.
    """
    lines = _lines(F.coalesce("text", F.lit("")))
    read = documents.select(F.col(id_column).alias("doc_id"), F.xxhash64("text").alias("of"), lines.alias("lines"))
    paragraphs = F.filter(F.transform(F.split("lines", _BETWEEN_PARAGRAPHS), _joined), lambda x: x != "")
    read = read.withColumn("paragraphs", paragraphs)

    def unit(number: int, digests: Column) -> Column:
        return F.transform(digests, lambda x: F.struct(F.lit(number).alias("unit"), x.alias("digest")))

    def digest(words: Column) -> Column:
        return F.when(words != "", F.sha2(words, 256))

    units = [
        unit(0, F.array(digest(_joined(F.col("lines"))))),
        unit(1, F.transform("paragraphs", digest)),
        unit(2, F.transform(F.split("lines", r"\n"), lambda x: digest(F.trim(x)))),
    ]
    if {"opening", "length"} <= set(known.columns):
        units.append(unit(3, _passages(F.col("paragraphs"), known)))
    digests = read.select("doc_id", "of", F.inline(F.concat(*units)))
    found = F.collect_set(F.when(F.col("license").isNotNull(), F.struct("of", (F.col("unit") == 0).alias("whole"), "license")))
    own = F.filter("found", lambda x: x["whole"] | ~F.exists("found", lambda y: y["whole"] & (y["of"] == x["of"])))
    return (
        digests.join(F.broadcast(known.select("digest", "license").distinct()), "digest", "left")
        .groupBy("doc_id")
        .agg(
            found.alias("found"),
            F.count(F.when(F.col("unit") == 2, F.col("license"))).alias("n_notices"),
        )
        .select("doc_id", F.array_sort(F.array_distinct(F.transform(own, lambda x: x["license"]))).alias("licenses"), F.exists("found", lambda x: x["whole"]).alias("whole"), "n_notices")
    )
