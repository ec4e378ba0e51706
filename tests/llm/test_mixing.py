"""Budgets of sources that are met at different depths; rows are made up."""

from __future__ import annotations

from metaweave.llm import mixing


def test_a_source_that_fits_whole_is_taken_beside_one_that_needs_several_passes(spark):
    rows = [("fits", 2, i << 50) for i in range(5)] + [("splits", 1, i) for i in range(10)]
    documents = spark.createDataFrame(rows, "source string, size bigint, number bigint")
    budgets = spark.createDataFrame([("fits", 100.0), ("splits", 5.0)], "source string, budget double")
    cuts = dict(mixing.thresholds(documents, budgets).collect())
    assert cuts == {"fits": (1 << 63) - 1, "splits": 5}
