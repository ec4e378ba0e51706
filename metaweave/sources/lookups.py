"""Recorded side lookups as a keyed table.

Each lookup kind answers one question per key: the export of a Dataverse
dataset, a record in a second OAI format, archive files, a DOI redirect, a
registry collection, an EMDB entry, the image sets of an entry or one
image-set listing. Responses are landed with their HTTP status; a NULL
status is a network error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOOKUP_KEY = ["kind", "lookup_endpoint", "lookup_key", "key_extra"]

# Kinds whose successful answers are not JSON documents.
NON_JSON_KINDS = ("oai_format", "doi_redirect")


def is_json(body: Column) -> Column:
    """True when the text is a valid JSON document."""
    # As the only element of an array, text after the document does not go unnoticed.
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def latest_per_key(lookups: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One response per key: the newest fetch wins, ties by the greater ``lookup_id``.

    Exact repeats share their ``lookup_id``, so they collapse into one. A
    NULL ``key_extra`` counts as a value of its own. ``max_by`` is a plain
    aggregate, so each task keeps one candidate per key before the shuffle.
    """
    key = key or LOOKUP_KEY
    rest = [c for c in lookups.columns if c not in key]
    order = F.struct(F.col("fetched_at"), F.col("lookup_id"))
    latest = lookups.groupBy(*key).agg(F.max_by(F.struct(*rest), order).alias("_v"))
    return latest.select(*key, *[F.col("_v")[c].alias(c) for c in rest])


def build_lookup_table(lookups: DataFrame) -> DataFrame:
    """One usable row per lookup key with a hit flag.

    A hit is a 200 answer whose body is JSON, or any 200 answer for kinds
    that do not answer in JSON. Body and final URL are kept for hits only.
    """
    latest = latest_per_key(lookups)
    hit = (F.col("http_status") == 200) & (F.col("kind").isin(*NON_JSON_KINDS) | is_json(F.col("body")))
    hit = F.coalesce(hit, F.lit(False))
    return latest.select(
        *LOOKUP_KEY,
        "http_status",
        hit.alias("hit"),
        F.when(hit, F.col("body")).alias("body"),
        F.when(hit, F.col("final_url")).alias("final_url"),
    )


def successful_answers(lookups: DataFrame, kind: str) -> DataFrame:
    """The 200 answers of one kind, one per key (exact repeats once, newest wins).

    Adds ``body_is_json``.
    """
    ok = lookups.where((F.col("kind") == kind) & (F.col("http_status") == 200))
    return latest_per_key(ok).withColumn("body_is_json", is_json(F.col("body")))


def lookup_outcome(status: Column) -> Column:
    """hit, not_found, network_error or http_error from an HTTP status."""
    return (
        F.when(status.isNull(), F.lit("network_error"))
        .when(status == 200, F.lit("hit"))
        .when(status == 404, F.lit("not_found"))
        .otherwise(F.lit("http_error"))
    )


def hit_rates(lookups: DataFrame) -> DataFrame:
    """Per kind and lookup endpoint, how many distinct keys hit, missed or failed."""
    latest = latest_per_key(lookups).withColumn("outcome", lookup_outcome(F.col("http_status")))
    counts = latest.groupBy("kind", "lookup_endpoint").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("outcome") == "hit").alias("hits"),
        F.count_if(F.col("outcome") == "not_found").alias("not_found"),
        F.count_if(F.col("outcome") == "http_error").alias("http_errors"),
        F.count_if(F.col("outcome") == "network_error").alias("network_errors"),
    )
    return counts.withColumn("hit_rate", F.col("hits").cast("double") / F.col("n_keys").cast("double"))
