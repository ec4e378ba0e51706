"""Stages of the corpus pipeline on rows with missing and repeated ids; texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [f"w{i}" for i in range(500)]


def prose(seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=60))


def kept(spark, stage, rows, folder=""):
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    return sorted((tuple(r) for r in stage(spark, table, str(folder)).collect()), key=repr)


def test_near_copies_go_row_by_row(spark):
    a, b, c, d = (prose(i) for i in range(4))
    rows = [(5, a), (2, a), (None, a), (None, b), (None, b), (7, c), (7, c), (5, d)]
    expected = [(2, a), (None, b), (7, c), (5, d)]
    assert kept(spark, corpus_pipeline.without_near_duplicates, rows) == sorted(expected, key=repr)


def benchmark(spark, folder, texts):
    spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_benchmark_passages_go_row_by_row(spark, tmp_path):
    a, b = prose(1), prose(2)
    benchmark(spark, tmp_path, [a])
    assert kept(spark, corpus_pipeline.without_benchmark, [(None, a), (1, a), (1, b), (None, b)], tmp_path) == sorted([(1, b), (None, b)], key=repr)


def test_short_items_remove_only_documents_that_are_nothing_else(spark, tmp_path):
    benchmark(spark, tmp_path, ["yes", "Not at all", prose(3)])
    rows = [(1, "Yes!"), (2, "yes " + prose(1)), (3, "not at all"), (4, "not at all yes"), (5, prose(3) + " yes"), (6, ""), (7, None)]
    assert [r[0] for r in kept(spark, corpus_pipeline.without_benchmark, rows, tmp_path)] == [2, 4, 6, 7]


def test_columns_of_documents_stay_whatever_their_names(spark, tmp_path):
    benchmark(spark, tmp_path, [prose(9)])
    rows = [(i, prose(i), "s", 777 + i, 5, 6) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, row_key bigint, copies bigint, mixed_id int")
    for stage in (corpus_pipeline.without_near_duplicates, corpus_pipeline.without_benchmark):
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns and sorted(tuple(r) for r in found.collect()) == rows
    mixed = corpus_pipeline.mixed_sources(spark, docs, str(tmp_path))
    assert mixed.columns == [*docs.columns, "mix_copies"]
    assert {tuple(r)[:-1] for r in mixed.collect()} <= set(rows)
