"""Harvest reports for any period, merged from small stored summaries of the runs.

Each run is summarised once, by month of fetching: the number of landings, a sketch of the
distinct identifiers and one of the datestamps. Sketches of any runs and months can be merged, so a new run is
added without reading earlier records, and a report reads no records at all.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaweave.functions.dates import utc_text
from metaweave.operators.envelope import valid_records
from metaweave.session import checkpoint_folder, cut_lineage
from metaweave.sources.landing import Landing

# 2**14 registers: a standard error of 0.8 % of the number of distinct identifiers.
IDENTIFIER_BITS = 14
# Places in the order of datestamps are off by at most about 0.5 %.
DATESTAMP_ITEMS = 800

SUMMARIES = (
    "repo_code string, month string, landed_rows bigint, n_landings bigint, identifiers binary, datestamps binary, run_id bigint"
)


def summarize(landed: DataFrame) -> DataFrame:
    """One row per repository, run and month with the count and both sketches."""
    found = valid_records(landed, columns=["landing_id", "endpoint_code", "run_id", "fetched_at"])
    return found.groupBy(F.col("endpoint_code").alias("repo_code"), "run_id", F.substring(utc_text(F.col("fetched_at")), 1, 7).alias("month")).agg(
        F.count("*").alias("n_landings"),
        F.hll_sketch_agg("oai_id", IDENTIFIER_BITS).alias("identifiers"),
        F.kll_sketch_agg_bigint(F.unix_micros("datestamp_ts"), DATESTAMP_ITEMS).alias("datestamps"),
    )


def _stored(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(SUMMARIES).parquet(store)
    except AnalysisException:  # nothing was stored yet
        return spark.createDataFrame([], SUMMARIES)


def add_runs(landed: DataFrame, store: str) -> None:
    """Summarise the runs that ``store`` lacks, and those that landed rows since they were stored.

    Which runs these are is told by a count that reads one column; only their records are
    parsed. A run that is summarised again replaces its own partition.
    """
    spark = landed.sparkSession
    known = _stored(spark, store).groupBy("run_id").agg(F.max("landed_rows").alias("landed_rows"))
    counts = landed.groupBy("run_id").agg(F.count("*").alias("landed_rows"))
    due = cut_lineage(counts.join(known, ["run_id", "landed_rows"], "left_anti"))
    rows = summarize(landed.join(due, "run_id", "left_semi")).join(due, "run_id")
    writer = rows.hint("rebalance", "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_id").parquet(store)


def merge_periods(summaries: DataFrame) -> DataFrame:
    """Landings, records and the median datestamp of each repository by month, by year and in all."""
    periods = F.array(F.col("month"), F.substring("month", 1, 4), F.lit("all"))
    merged = summaries.withColumn("period", F.explode(periods)).groupBy("repo_code", "period").agg(
        F.sum("n_landings").alias("n_landings"),
        F.hll_sketch_estimate(F.hll_union_agg("identifiers")).alias("n_records"),
        F.kll_merge_agg_bigint("datestamps").alias("datestamps"),
    )
    median = F.when(F.kll_sketch_get_n_bigint("datestamps") > 0, F.kll_sketch_get_quantile_bigint("datestamps", F.lit(0.5)))
    return merged.select("repo_code", "period", "n_landings", "n_records", F.timestamp_micros(median).alias("median_datestamp"))


def harvest_period_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each repository delivered in every month and year, and in all; new runs are added to the stored summaries first."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    store = os.path.join(checkpoint_folder(spark), "tables", tag, "run_summaries")
    add_runs(Landing(spark, base_dir).oai_records(), store)
    return merge_periods(_stored(spark, store))
