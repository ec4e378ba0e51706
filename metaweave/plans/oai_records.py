"""Jobs over landed OAI-PMH records: envelopes, scans, routing and reports.

Records are parsed in the JVM with ``from_xml``; repeats of a landing
(same ``landing_id``) are removed after parsing so that the shuffle moves
narrow header columns, not raw XML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metaweave.operators import routing
from metaweave.operators.envelope import parse_envelope, valid_records
from metaweave.sources.landing import Landing

_HEAD = ["landing_id", "endpoint_code", "run_id", "requested_set", "metadata_prefix", "fetched_at"]


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_records(Landing(spark, base_dir).oai_records(), columns=_HEAD)


def _outcomes(spark: SparkSession, base_dir: str, keep_xml: bool = False) -> DataFrame:
    land = Landing(spark, base_dir)
    return routing.landing_outcomes(land.oai_records(), land.endpoints(), land.lookup_responses(), keep_xml=keep_xml)


def parse_oai_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header of each distinct well-formed landing: identifier, local id, datestamp, sets, flags."""
    parsed = parse_envelope(Landing(spark, base_dir).oai_records())
    cols = ["landing_id", "oai_id", "local_id", "datestamp", "set_specs", "is_deleted", "has_metadata"]
    return parsed.select(*cols, "well_formed").dropDuplicates(["landing_id"]).where(F.col("well_formed")).select(*cols)


def _scan_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "landing_id",
        F.col("endpoint_code").alias("repo_code"),
        F.col("run_id").alias("harvest_run_id"),
        "oai_id",
        "datestamp",
        "is_deleted",
        "set_specs",
    )


def oai_scan_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records a full scan yields: live records of runs without a lower bound."""
    runs = Landing(spark, base_dir).harvest_runs().where(F.col("from_date").isNull()).select("run_id")
    recs = _valid(spark, base_dir).join(runs, "run_id", "left_semi").where(~F.col("is_deleted"))
    return _scan_columns(recs)


def in_window(ts, lo, hi):
    """Inclusive window test on instants."""
    return (ts >= lo) & (ts <= hi)


def oai_scan_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records a windowed scan yields: datestamp inside the run's inclusive window, tombstones kept."""
    runs = Landing(spark, base_dir).harvest_runs().where(F.col("from_date").isNotNull()).select(
        "run_id", "from_date", "until_date"
    )
    recs = _valid(spark, base_dir).join(runs, "run_id", "inner")
    recs = recs.where(in_window(F.col("datestamp_ts"), F.col("from_date"), F.col("until_date")))
    return _scan_columns(recs)


def _routes(spark: SparkSession, base_dir: str, keep_xml: bool = False) -> DataFrame:
    """Outcomes without the answers of side lookups, which do not change a record's route."""
    land = Landing(spark, base_dir)
    return routing.landing_outcomes(land.oai_records(), land.endpoints(), None, keep_xml=keep_xml)


def skip_setless(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records marked skipped because their endpoint requires a set and they list none."""
    return routing.skip_setless(_routes(spark, base_dir))


def route_tombstones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deleted records with their original XML, bypassing conversion and lookups."""
    return routing.route_tombstones(_routes(spark, base_dir, keep_xml=True))


def route_by_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route of each live record by metadata prefix."""
    return routing.route_by_format(_routes(spark, base_dir))


def quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records that fail individually, with the first failing reason."""
    return routing.quarantine(_outcomes(spark, base_dir))


def union_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run, configured set and record in that set; tombstones included."""
    return routing.union_sets(_valid(spark, base_dir), Landing(spark, base_dir).endpoints())


def local_id_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local ids shared by two or more distinct full identifiers within a repository."""
    recs = _valid(spark, base_dir).select(F.col("endpoint_code").alias("repo_code"), "local_id", "oai_id")
    pairs = recs.dropDuplicates(["repo_code", "local_id", "oai_id"])
    grouped = pairs.groupBy("repo_code", "local_id").agg(
        F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("oai_id")).alias("oai_ids")
    )
    return grouped.where(F.col("n_ids") >= 2)


def duplicate_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers landed more than once within a run, with repeat and set-overlap counts."""
    # oai_id is NULL for malformed records; the NULL group is dropped by a
    # predicate that also reads an aggregate, so it is not pushed below the
    # parse (which would inline from_xml into the filter).
    parsed = parse_envelope(Landing(spark, base_dir).oai_records())
    agg = parsed.groupBy("run_id", "oai_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("landing_id").alias("n_distinct"),
        F.count_distinct("requested_set").alias("n_sets"),
    )
    return agg.where(F.when(F.col("oai_id").isNull(), F.lit(False)).otherwise(F.col("n_rows") > 1)).select(
        F.col("run_id").alias("harvest_run_id"), "oai_id", "n_rows", "n_distinct", "n_sets"
    )


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landings of windowed runs dated strictly before the window's lower bound."""
    runs = Landing(spark, base_dir).harvest_runs().where(F.col("from_date").isNotNull()).select("run_id", "from_date")
    recs = _valid(spark, base_dir).join(runs, "run_id", "inner").where(F.col("datestamp_ts") < F.col("from_date"))
    lag = F.floor((F.unix_micros("from_date") - F.unix_micros("datestamp_ts")) / F.lit(1_000_000)).cast("long")
    return recs.select(
        "landing_id",
        F.col("run_id").alias("harvest_run_id"),
        F.col("endpoint_code").alias("repo_code"),
        "oai_id",
        "datestamp",
        lag.alias("lag_seconds"),
    )


def deletions_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tombstones per repository and day of their datestamp."""
    recs = _valid(spark, base_dir).where(F.col("is_deleted")).select(
        F.col("endpoint_code").alias("repo_code"), "oai_id", "datestamp"
    )
    distinct = recs.dropDuplicates(["repo_code", "oai_id", "datestamp"])
    return distinct.groupBy("repo_code", F.substring("datestamp", 1, 10).alias("day")).agg(F.count(F.lit(1)).alias("n"))


def current_state(records: DataFrame) -> DataFrame:
    """Latest version of each record per repository; a tombstone removes the key.

    The version with the greatest datestamp instant wins, ties by the greater
    fetched_at, then landing_id. ``max_by`` is a plain aggregate, so each key
    is reduced map-side before the shuffle, and applying runs in any order
    or twice gives the same table.
    """
    order = F.struct(F.col("datestamp_ts"), F.col("fetched_at"), F.col("landing_id"))
    value = F.struct("datestamp", "fetched_at", "landing_id", "metadata_prefix", "is_deleted")
    latest = records.groupBy(F.col("endpoint_code").alias("repo_code"), "oai_id").agg(F.max_by(value, order).alias("v"))
    return latest.where(~F.col("v.is_deleted")).select(
        "repo_code", "oai_id", "v.datestamp", "v.fetched_at", "v.landing_id", "v.metadata_prefix"
    )


def record_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every record per repository and full identifier."""
    return current_state(_valid(spark, base_dir))


def endpoint_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint: last successful run end, next lower bound, open runs and newest datestamp."""
    land = Landing(spark, base_dir)
    runs = land.harvest_runs().groupBy("endpoint_code").agg(
        F.max(F.when((F.col("status") == "closed") & F.coalesce(F.col("success"), F.lit(False)), F.col("until_date"))).alias(
            "last_success_until"
        ),
        F.count_if(F.col("status") == "open").alias("open_runs"),
    )
    newest = (
        parse_envelope(land.oai_records())
        .groupBy("endpoint_code")
        .agg(F.max(F.when(F.col("well_formed"), F.col("datestamp_ts"))).alias("newest_datestamp"))
    )
    eps = land.endpoints().select(F.col("code"), "protocol")
    df = eps.join(runs, eps["code"] == runs["endpoint_code"], "left").drop("endpoint_code")
    df = df.join(newest, df["code"] == newest["endpoint_code"], "left")
    return df.select(
        "code",
        "last_success_until",
        F.col("last_success_until").alias("next_from"),
        F.coalesce("open_runs", F.lit(0)).cast("long").alias("open_runs"),
        F.when(F.col("protocol") == "OAI-PMH", F.col("newest_datestamp")).alias("newest_datestamp"),
    )


def approx_datestamp_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of datestamps per repository (relative rank error 1/10000)."""
    recs = _valid(spark, base_dir).where(F.col("datestamp_ts").isNotNull())
    q = recs.groupBy(F.col("endpoint_code").alias("repo_code")).agg(
        F.percentile_approx("datestamp_ts", [0.25, 0.5, 0.75], 10000).alias("q")
    )
    return q.select("repo_code", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def reject_reasons_by_repository(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined records per repository, run and reason."""
    rej = routing.quarantine(_outcomes(spark, base_dir))
    return rej.groupBy("repo_code", "harvest_run_id", "reason").agg(F.count(F.lit(1)).alias("n"))


def run_population(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """The landings a run accounts for.

    Full runs (no lower bound) drop tombstones; windowed runs keep records
    whose datestamp lies in the inclusive window.
    """
    r = runs.select("run_id", "from_date", "until_date")
    df = outcomes.join(r, "run_id", "inner")
    full = F.col("from_date").isNull() & ~F.col("is_deleted")
    window = F.col("from_date").isNotNull() & F.coalesce(in_window(F.col("datestamp_ts"), F.col("from_date"), F.col("until_date")), F.lit(False))
    return df.where(full | window)


def summarize_runs(outcomes: DataFrame, runs: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per OAI-PMH run: processed, sent, skipped, failed and success.

    Every run of an OAI-PMH endpoint appears, an empty one with zero counts
    and success true.
    """
    oai = endpoints.where(F.col("protocol") == "OAI-PMH").select(F.col("code").alias("endpoint_code"))
    oai_runs = runs.join(oai, "endpoint_code", "left_semi")
    counts = run_population(outcomes, oai_runs).groupBy("run_id").agg(
        F.count_if(F.col("outcome") == "sent").alias("sent"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )
    df = oai_runs.select("run_id", "endpoint_code").join(counts, "run_id", "left")
    zero = F.lit(0).cast("long")
    sent, skipped, failed = (F.coalesce(F.col(c), zero) for c in ("sent", "skipped", "failed"))
    return df.select(
        F.col("run_id").alias("harvest_run_id"),
        F.col("endpoint_code").alias("repo_code"),
        (sent + skipped + failed).alias("processed"),
        sent.alias("sent"),
        skipped.alias("skipped"),
        failed.alias("failed"),
        (failed == 0).alias("success"),
    )


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per OAI run: records processed, sent, skipped and failed, and success."""
    land = Landing(spark, base_dir)
    return summarize_runs(_outcomes(spark, base_dir), land.harvest_runs(), land.endpoints())


def classify_changes(records: DataFrame) -> DataFrame:
    """Each distinct landing classified against the previous landing of its record.

    Landings of one (repository, full identifier) are ordered by fetch time,
    ties by landing id. The first is ``new``; a tombstone is ``deleted``; a
    landing whose datestamp text differs from the previous one is
    ``updated``; anything else is ``unchanged``.
    """
    from metaweave.functions.dates import utc_text

    w = Window.partitionBy("endpoint_code", "oai_id").orderBy("fetched_at", "landing_id")
    prev = F.lag("datestamp").over(w)
    first = F.row_number().over(w) == 1
    change = (
        F.when(first, F.lit("new"))
        .when(F.col("is_deleted"), F.lit("deleted"))
        .when(~F.col("datestamp").eqNullSafe(prev), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return records.select(
        "landing_id",
        F.col("endpoint_code").alias("repo_code"),
        "oai_id",
        F.substring(utc_text(F.col("fetched_at")), 1, 10).alias("day"),
        change.alias("change"),
    )


def repository_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository and UTC day of fetching: landings that were new, updated, deleted or unchanged.

    Shows how much of each harvest day was fresh content and how much was
    re-fetched without change, the measure that decides harvest windows.
    """
    heads = _valid(spark, base_dir)
    changes = classify_changes(heads)
    return changes.groupBy("repo_code", "day").agg(
        F.count_if(F.col("change") == "new").alias("new"),
        F.count_if(F.col("change") == "updated").alias("updated"),
        F.count_if(F.col("change") == "deleted").alias("deleted"),
        F.count_if(F.col("change") == "unchanged").alias("unchanged"),
    )


def version_history(landed: DataFrame) -> DataFrame:
    """Versions of each record, from its distinct, valid landings.

    A version is one datestamp instant of a repository's record; of several landings with
    the same instant the last fetched stands for it. It is valid until the next one.
    """
    dated = landed.where(F.col("datestamp_ts").isNotNull())
    versions = dated.groupBy("endpoint_code", "oai_id", "datestamp_ts").agg(
        F.max_by(F.struct("is_deleted", "landing_id"), F.struct("fetched_at", "landing_id")).alias("v")
    )
    in_time = Window.partitionBy("endpoint_code", "oai_id").orderBy("datestamp_ts")
    return versions.select(
        F.col("endpoint_code").alias("repo_code"),
        "oai_id",
        F.row_number().over(in_time).cast("bigint").alias("version"),
        F.col("datestamp_ts").alias("valid_from"),
        F.lead("datestamp_ts").over(in_time).alias("valid_to"),
        "v.is_deleted",
        "v.landing_id",
    )


def record_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every harvested record with the period in which it was valid, deletions included."""
    landed = Landing(spark, base_dir).oai_records()
    return version_history(valid_records(landed, columns=["landing_id", "endpoint_code", "fetched_at"]))
