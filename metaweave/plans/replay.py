"""Harvests repeated from landed records, through the same connector that asks repositories."""

from __future__ import annotations

import uuid
from datetime import UTC

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaweave.operators.envelope import parse_envelope, valid_records
from metaweave.plans.oai_records import in_window
from metaweave.session import checkpoint_folder
from metaweave.sources.landing import Landing
from metaweave.sources.oai_pmh import Listing, RecordedRepository, read_listings


def record_runs(records: DataFrame, folder: str) -> None:
    """Write what each run landed, well-formed and dated records only, as a repository of its own below ``folder``."""
    found = valid_records(records, columns=["landing_id", "run_id", "requested_set", "xml"]).where("datestamp_ts IS NOT NULL")
    rows = found.select("run_id", "requested_set", F.unix_seconds("datestamp_ts").alias("changed"), "landing_id", "xml")
    rows.hint("rebalance", "run_id").write.partitionBy("run_id").parquet(folder)


def window_listings(runs: DataFrame, landed: DataFrame, folder: str) -> list[Listing]:
    """What to ask for in each windowed run that landed anything: one listing per requested set."""
    asked = landed.select("run_id", "endpoint_code", "metadata_prefix", "requested_set").distinct()
    rows = runs.where("from_date IS NOT NULL").select("run_id", "from_date", "until_date").join(asked, "run_id").collect()
    return [
        Listing(
            endpoint_code=r["endpoint_code"],
            url=f"{folder}/run_id={r['run_id']}",
            metadata_prefix=r["metadata_prefix"],
            run_id=r["run_id"],
            requested_set=r["requested_set"],
            start=r["from_date"].astimezone(UTC),
            end=r["until_date"].astimezone(UTC),
        )
        for r in rows
    ]


def replay_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All windowed runs listed once more, from what they landed, without a network.

    Repositories know whole seconds only, so the windows are applied again to what was listed.
    """
    land = Landing(spark, base_dir)
    folder = f"{checkpoint_folder(spark)}/recorded/{uuid.uuid4().hex}"
    windowed = land.harvest_runs().where("from_date IS NOT NULL")
    landed = land.oai_records().join(windowed.select("run_id"), "run_id", "left_semi")
    record_runs(landed, folder)
    recorded = spark.read.parquet(folder).select("run_id", "requested_set").distinct()
    prefixes = landed.select("run_id", "endpoint_code", "metadata_prefix").distinct()
    listed = read_listings(spark, window_listings(windowed, recorded.join(prefixes, "run_id"), folder), RecordedRepository())
    found = parse_envelope(listed).join(windowed.select("run_id", "from_date", "until_date"), "run_id")
    found = found.where("well_formed AND oai_id IS NOT NULL").where(in_window(F.col("datestamp_ts"), F.col("from_date"), F.col("until_date")))
    return found.select(
        F.col("endpoint_code").alias("repo_code"), F.col("run_id").alias("harvest_run_id"), "requested_set", "oai_id", "datestamp", "is_deleted", "set_specs"
    )
