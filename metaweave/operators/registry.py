"""Biodiversity registry datasets: archive ids, collections and top taxa.

Datasets come from ``sources.api_pages.registry_datasets``: one row per run
and dataset key. Collections are recorded lookups keyed by archive id, and
taxa are ranked from the occurrence table, so every pairing is an equi-join
on the archive id rather than a pairing by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaweave.sources.api_pages import archive_urls
from metaweave.sources.lookups import is_json, latest_per_key

# Keys a dataset must carry to be converted.
REQUIRED_DATASET_KEYS = ("doi", "title", "description", "created", "modified", "contacts")

COLLECTION_DOCUMENT = (
    "STRUCT<intellectualOwner: STRING, intellectualRights: STRING, taxonomicCoverage: STRING, "
    "geographicCoverage: STRING, coverageBasis: STRING, longNameMultiLang: MAP<STRING, STRING>, "
    "descriptionMultiLang: MAP<STRING, STRING>, publisherShortname: STRING>"
)

TOP_TAXA = 10


def archive_id(url: Column) -> Column:
    """Last '/'-separated segment of an archive URL without one trailing '.zip'."""
    return F.regexp_replace(F.substring_index(url, "/", -1), r"\.zip$", "")


def with_archive_id(datasets: DataFrame) -> DataFrame:
    """Add ``archive_id`` (from the first DWC_ARCHIVE endpoint) and ``n_archives``."""
    urls = archive_urls(F.col("ds.endpoints"))
    return datasets.withColumn("archive_id", archive_id(F.get(urls, 0))).withColumn(
        "n_archives", F.size(urls).cast("int")
    )


def collections(lookups: DataFrame) -> DataFrame:
    """(archive_id, collection, collection_body) from 200 answers with a JSON body, one per key."""
    ok = lookups.where((F.col("kind") == "finbif_collection") & (F.col("http_status") == 200))
    docs = latest_per_key(ok, ["lookup_key"]).where(is_json(F.col("body")))
    return docs.select(
        F.col("lookup_key").alias("archive_id"),
        F.from_json("body", COLLECTION_DOCUMENT).alias("collection"),
        F.col("body").alias("collection_body"),
    )


def _with_own(datasets: DataFrame, found: DataFrame) -> DataFrame:
    """Datasets with what was found for their archive.

    Those without an archive get a key that matches nothing and differs between datasets,
    so that they do not meet in one task.
    """
    nothing = F.concat(F.lit("\u0000"), F.coalesce("ds.key", "ds.doi", F.lit("")))
    df = datasets.withColumn("_archive", F.coalesce("archive_id", nothing))
    return df.join(found.withColumnRenamed("archive_id", "_archive"), "_archive", "left").drop("_archive")


def join_collections(datasets: DataFrame, lookups: DataFrame) -> DataFrame:
    """Datasets with their collection (NULL when unmatched) and a ``matched`` flag."""
    coll = collections(lookups)
    df = _with_own(with_archive_id(datasets), coll)
    return df.withColumn("matched", F.col("archive_id").isNotNull() & F.col("collection").isNotNull())


def top_taxa(occurrences: DataFrame, k: int = TOP_TAXA) -> DataFrame:
    """(collection_id, rank, scientific_name, n): the ``k`` most frequent names per collection.

    Counts are partial-aggregated before the shuffle, so a collection that
    holds most occurrences still arrives as one row per name. The rank
    filter on ``row_number`` lets Spark insert a group limit below the
    window, so only ``k`` candidates per collection and partition cross
    the second shuffle. Ties go by name in binary order.
    """
    named = occurrences.where(F.col("scientific_name").isNotNull() & (F.col("scientific_name") != ""))
    counts = named.groupBy("collection_id", "scientific_name").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("collection_id").orderBy(F.desc("n"), F.asc("scientific_name"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("collection_id", F.col("rank").cast("int"), "scientific_name", "n")


def taxa_lists(occurrences: DataFrame, k: int = TOP_TAXA) -> DataFrame:
    """(archive_id, taxa): the top names of each collection in rank order."""
    top = top_taxa(occurrences, k)
    grouped = top.groupBy("collection_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "scientific_name"))).alias("ranked")
    )
    return grouped.select(
        F.col("collection_id").alias("archive_id"),
        F.transform("ranked", lambda r: r["scientific_name"]).alias("taxa"),
    )


def join_taxa(datasets: DataFrame, occurrences: DataFrame, k: int = TOP_TAXA) -> DataFrame:
    """Datasets with ``taxa``: the collection's top names, empty when it has none."""
    df = datasets if "archive_id" in datasets.columns else with_archive_id(datasets)
    joined = _with_own(df, taxa_lists(occurrences, k))
    return joined.withColumn("taxa", F.coalesce("taxa", F.array().cast("array<string>")))


def missing_required(ds: Column) -> Column:
    """Name of the first required key the dataset lacks, else NULL."""
    expr = None
    for key in REQUIRED_DATASET_KEYS:
        cond = ds[key].isNull()
        expr = F.when(cond, F.lit(f"missing {key}")) if expr is None else expr.when(cond, F.lit(f"missing {key}"))
    return expr


def modified_since(modified_at: Column, from_date: Column) -> Column:
    """Kept when there is no lower bound, or the instant is strictly later than it."""
    return modified_at.isNotNull() & (from_date.isNull() | (modified_at > from_date))
