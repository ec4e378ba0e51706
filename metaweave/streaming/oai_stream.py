"""Checkpointed streams of landed OAI records: events, rejects, run counts, current state."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaweave.operators import events as ev
from metaweave.operators import routing
from metaweave.operators.envelope import parse_envelope
from metaweave.session import checkpoint_folder
from metaweave.sources.landing import Landing, table_path

BatchFn = Callable[[DataFrame], DataFrame]

# Version of the streams' state and sink layout. A change to a stream's
# stateful operators or sink columns bumps it, so the changed query starts
# from a fresh checkpoint instead of resuming state it cannot read.
STREAM_LAYOUT = "v6"


# How long a landing is remembered to drop its repeats. A page that is delivered twice is
# landed twice within hours.
REPEATS_WITHIN = "30 days"

# Landed files read in one micro-batch, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000


def stream_folder(spark: SparkSession, base_dir: str, name: str) -> str:
    """Shared folder of one stream job: its checkpoint and its sink."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(checkpoint_folder(spark), "streams", STREAM_LAYOUT, tag, name)


def stream_pattern(path: str) -> str:
    """A glob matching exactly ``path``; the file source accepts it for a file or a folder."""
    head, name = os.path.split(path)
    return os.path.join(head, f"[{name[0]}]{name[1:]}")


def landed_records(spark: SparkSession, base_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """``oai_records`` as a stream, in landing (file) order."""
    path = table_path(base_dir, "oai_records")
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(stream_pattern(path))


def run_to_sink(
    stream: DataFrame,
    folder: str,
    process: BatchFn,
    empty: DataFrame,
    output_mode: str = "append",
    side: dict[str, BatchFn] | None = None,
    prepare: BatchFn = lambda batch: batch,
) -> DataFrame:
    """Run ``stream`` until its available input is processed; return the sink as a table.

    ``process`` turns one micro-batch into sink rows. ``side`` names further
    sinks, each fed by its own function of the same micro-batch and written
    beside the main one (``<folder>/<name>``). All of them get what ``prepare``
    makes of the micro-batch. ``empty`` is the stream's
    input with no rows, used to lay out the sinks' schemas before the first
    batch. Every sink is partitioned by ``batch_id`` and a batch overwrites
    only its own partition. With side sinks the prepared micro-batch is
    persisted while it is written, so it is prepared once; should an executor
    be lost, its part is prepared again.
    """
    spark = stream.sparkSession
    outputs = {"sink": process, **(side or {})}
    schemas = {}
    for name, fn in outputs.items():
        rows = fn(prepare(empty)).withColumn("batch_id", F.lit(0).cast("bigint"))
        rows.write.mode("append").partitionBy("batch_id").parquet(os.path.join(folder, name))
        schemas[name] = rows.schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = prepare(batch)
        if len(outputs) > 1:
            batch = batch.persist()
        try:
            for name, fn in outputs.items():
                out = fn(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
                    os.path.join(folder, name)
                )
        finally:
            if len(outputs) > 1:
                batch.unpersist()

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schemas["sink"]).parquet(os.path.join(folder, "sink"))


def without_repeats(stream: DataFrame, within: str = REPEATS_WITHIN) -> DataFrame:
    """Each landing once, as long as its repeats arrive ``within`` some time after it.

    The time that counts is that of arrival in the stream, not of fetching, so a landing is
    never taken for late and dropped, however old it is. Landings are forgotten once the time
    is over, so the state grows with what arrives in that time and not with the stream's age.
    """
    arrived = stream.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", within)
    return arrived.dropDuplicatesWithinWatermark(["landing_id"]).drop("_arrived")


def _distinct_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return without_repeats(landed_records(spark, base_dir))


def _empty(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "oai_records")).limit(0)


def _outcomes(batch: DataFrame, land: Landing, keep_xml: bool) -> DataFrame:
    return routing.landing_outcomes(batch, land.endpoints(), land.lookup_responses(), keep_xml=keep_xml)


def stream_events(outcomes: DataFrame) -> DataFrame:
    """Events of one routed micro-batch: well-formed, identified, not skipped; tombstones carried."""
    kept = outcomes.where(F.col("well_formed") & F.col("oai_id").isNotNull() & ~F.col("skipped"))
    return ev.oai_events(kept).select(*ev.HARVEST_COLUMNS, "landing_id")


def incremental_events_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of all landed OAI records, produced by a restartable stream.

    The same stream writes the micro-batch's rejects beside the events
    (``<folder>/rejects``).
    """
    land = Landing(spark, base_dir)
    folder = stream_folder(spark, base_dir, "events")
    sink = run_to_sink(
        _distinct_stream(spark, base_dir),
        folder,
        stream_events,
        _empty(spark, base_dir),
        side={"rejects": routing.quarantine},
        prepare=lambda batch: _outcomes(batch, land, keep_xml=True),
    )
    return sink.select(*ev.HARVEST_COLUMNS)


def event_stream_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejects written by ``incremental_events_stream`` (run it first)."""
    folder = stream_folder(spark, base_dir, "events")
    return spark.read.parquet(os.path.join(folder, "rejects")).drop("batch_id")


def stream_reject_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined OAI records with reasons, written by a restartable stream."""
    land = Landing(spark, base_dir)
    folder = stream_folder(spark, base_dir, "rejects")
    sink = run_to_sink(
        _distinct_stream(spark, base_dir), folder, lambda b: routing.quarantine(_outcomes(b, land, False)), _empty(spark, base_dir)
    )
    return sink.drop("batch_id")


def batch_run_counts(batch: DataFrame, land: Landing) -> DataFrame:
    """Per run in one micro-batch: events, tombstones and rejects."""
    out = _outcomes(batch, land, keep_xml=False)
    event = F.col("well_formed") & F.col("oai_id").isNotNull() & ~F.col("skipped")
    return out.groupBy(F.col("run_id").alias("harvest_run_id")).agg(
        F.count_if(event).alias("events"),
        F.count_if(event & F.col("is_deleted")).alias("tombstones"),
        F.count_if(F.col("outcome") == "failed").alias("rejected"),
    )


def stream_run_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run counts of events, tombstones and rejects, summed over micro-batches.

    Repeats are removed by the stream before counting, so each landing is
    counted in exactly one batch and the per-batch counts add up.
    """
    land = Landing(spark, base_dir)
    folder = stream_folder(spark, base_dir, "run_counts")
    sink = run_to_sink(_distinct_stream(spark, base_dir), folder, lambda b: batch_run_counts(b, land), _empty(spark, base_dir))
    return sink.groupBy("harvest_run_id").agg(
        F.sum("events").alias("events"), F.sum("tombstones").alias("tombstones"), F.sum("rejected").alias("rejected")
    )


STATE_ORDER = ("datestamp_ts", "fetched_at", "landing_id")
STATE_VALUE = ("datestamp", "datestamp_ts", "fetched_at", "landing_id", "metadata_prefix", "is_deleted")


def merged_state(stream: DataFrame) -> DataFrame:
    """Streaming merge: the newest version per (repository, full id), tombstones kept.

    A ``max_by`` aggregation whose per-key state lives in the query's state
    store; in update mode each micro-batch emits only the keys whose current
    version changed.
    """
    parsed = parse_envelope(stream).where(F.col("well_formed") & F.col("oai_id").isNotNull())
    order = F.struct(*[F.col(c) for c in STATE_ORDER])
    latest = parsed.groupBy(F.col("endpoint_code").alias("repo_code"), "oai_id").agg(
        F.max_by(F.struct(*STATE_VALUE), order).alias("v")
    )
    return latest


def _flatten_state(batch: DataFrame) -> DataFrame:
    return batch.select("repo_code", "oai_id", *[F.col("v")[c].alias(c) for c in STATE_VALUE])


def stream_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state table merged per micro-batch by a restartable stream.

    The merge runs in the stream's state store (see ``merged_state``); each
    micro-batch writes the keys it changed to its own sink partition, and a
    replayed batch overwrites that partition. Reading takes each key's row
    from its latest batch and drops keys whose current version is a
    tombstone. The merge is a maximum, so batch order and replays do not
    change the table.
    """
    folder = stream_folder(spark, base_dir, "current_state")
    empty = merged_state(_empty(spark, base_dir))
    sink = run_to_sink(merged_state(landed_records(spark, base_dir)), folder, _flatten_state, empty, output_mode="update")
    latest = sink.groupBy("repo_code", "oai_id").agg(F.max_by(F.struct(*STATE_VALUE), F.col("batch_id")).alias("v"))
    current = latest.where(~F.col("v.is_deleted"))
    return current.select("repo_code", "oai_id", "v.datestamp", "v.fetched_at", "v.landing_id", "v.metadata_prefix")
