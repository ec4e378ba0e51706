"""Jobs over the biodiversity registry: datasets, collections, taxa.

Datasets are the ``results[]`` of the registry's landed result pages, one
row per run and dataset key. Every page is read; nothing caps the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaweave.functions.people import display_name
from metaweave.functions.text import strip_html
from metaweave.operators import registry as reg
from metaweave.sources import api_pages
from metaweave.sources.landing import Landing


def _datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    return api_pages.registry_datasets(Landing(spark, base_dir).api_pages())


def finbif_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per run and registry dataset."""
    return api_pages.finbif_scan(Landing(spark, base_dir).api_pages())


def finbif_archive_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive id of each dataset from its first archive endpoint, with the archive count."""
    df = reg.with_archive_id(_datasets(spark, base_dir))
    return df.select("run_id", "dataset_key", "archive_id", "n_archives")


def filter_modified_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Datasets modified strictly after their run's lower bound (no bound keeps all)."""
    runs = Landing(spark, base_dir).harvest_runs().select("run_id", "from_date")
    df = _datasets(spark, base_dir).join(runs, "run_id", "left")
    modified_at = F.col("ds.modified").try_cast("timestamp")
    return df.where(reg.modified_since(modified_at, F.col("from_date"))).select(
        "run_id", "dataset_key", F.col("ds.modified").alias("modified")
    )


def join_finbif_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Datasets paired with their collection by archive id, and whether one was found."""
    land = Landing(spark, base_dir)
    df = reg.join_collections(_datasets(spark, base_dir), land.lookup_responses())
    return df.select(
        "run_id",
        "dataset_key",
        "archive_id",
        F.col("collection.intellectualOwner").alias("intellectual_owner"),
        "matched",
    )


def join_finbif_taxa(spark: SparkSession, base_dir: str) -> DataFrame:
    """Datasets with their collection's top scientific names in rank order."""
    land = Landing(spark, base_dir)
    df = reg.join_taxa(_datasets(spark, base_dir), land.taxon_occurrences())
    return df.select("run_id", "dataset_key", "taxa")


def top_taxa(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent scientific names per collection."""
    return reg.top_taxa(Landing(spark, base_dir).taxon_occurrences())


def normalize_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display name and name type of each dataset's first contact."""
    df = _datasets(spark, base_dir).where(F.size("ds.contacts") > 0)
    c = F.get(F.col("ds.contacts"), 0)
    return df.select(
        "run_id",
        "dataset_key",
        display_name(c["lastName"], c["firstName"]).alias("name"),
        c["firstName"].alias("given_name"),
        c["lastName"].alias("family_name"),
        F.lit("Personal").alias("name_type"),
    )


def registry_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(key_text, run_id, pos, value): dataset descriptions without HTML tags."""
    return _datasets(spark, base_dir).select(
        F.col("dataset_key").alias("key_text"),
        "run_id",
        F.lit(0).alias("pos"),
        strip_html(F.col("ds.description")).alias("value"),
    )


# The ten most frequent names per collection, as DuckDB SQL over the landing tables.
TOP_TAXA_SQL = """
WITH counts AS (
    SELECT collection_id, scientific_name, count(*) AS n
    FROM taxon_occurrences
    WHERE scientific_name IS NOT NULL AND scientific_name <> ''
    GROUP BY collection_id, scientific_name
), ranked AS (
    SELECT collection_id,
           CAST(row_number() OVER (PARTITION BY collection_id ORDER BY n DESC, scientific_name) AS INTEGER) AS rank,
           scientific_name, n
    FROM counts
)
SELECT collection_id, rank, scientific_name, n FROM ranked WHERE rank <= 10
"""

# Licence entries of each collection's rights code, as DuckDB SQL.
NORMALIZE_RIGHTS_SQL = """
WITH answers AS (
    SELECT DISTINCT lookup_id, lookup_key, body, fetched_at
    FROM lookup_responses WHERE kind = 'finbif_collection' AND http_status = 200
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at DESC, lookup_id DESC) AS rk FROM answers
), codes AS (
    SELECT lookup_key AS archive_id, json_extract_string(body, '$.intellectualRights') AS code
    FROM latest WHERE rk = 1 AND json_valid(body)
)
SELECT archive_id, CAST(0 AS INTEGER) AS pos, CAST(NULL AS VARCHAR) AS value, 'info:eu-repo/semantics/openAccess' AS uri
FROM codes WHERE code IN ('MY.intellectualRightsCC-BY', 'MY.intellectualRightsCC0')
UNION ALL
SELECT archive_id, CAST(1 AS INTEGER) AS pos,
       CASE code WHEN 'MY.intellectualRightsCC-BY' THEN 'CC-BY-4.0' ELSE 'CC0-1.0' END AS value,
       CASE code WHEN 'MY.intellectualRightsCC-BY' THEN 'http://creativecommons.org/licenses/by/4.0/'
                 ELSE 'http://creativecommons.org/publicdomain/zero/1.0/' END AS uri
FROM codes WHERE code IN ('MY.intellectualRightsCC-BY', 'MY.intellectualRightsCC0')
"""

# Archive id of each dataset from its first archive endpoint, as DuckDB SQL over the landed pages.
FINBIF_ARCHIVE_IDS_SQL = r"""WITH pages AS (
    SELECT page_id, run_id, body FROM api_pages WHERE endpoint_code = 'TAXA' AND http_status = 200
), datasets AS (
    SELECT page_id, run_id, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS d FROM pages
), firsts AS (
    SELECT run_id, json_extract_string(d, '$.key') AS dataset_key, d,
           row_number() OVER (PARTITION BY run_id, json_extract_string(d, '$.key') ORDER BY page_id) AS rk
    FROM datasets
), archives AS (
    SELECT run_id, dataset_key,
           list_filter(coalesce(CAST(json_extract(d, '$.endpoints') AS JSON[]), []),
                       lambda e: json_extract_string(e, '$.type') = 'DWC_ARCHIVE') AS a
    FROM firsts WHERE rk = 1
)
SELECT run_id, dataset_key,
       CASE WHEN len(a) > 0 THEN regexp_replace(string_split(json_extract_string(a[1], '$.url'), '/')[-1], '\.zip$', '') END AS archive_id,
       CAST(len(a) AS INTEGER) AS n_archives
FROM archives
"""


# Datasets modified strictly after their run's lower bound, as DuckDB SQL.
FILTER_MODIFIED_SINCE_SQL = r"""WITH pages AS (
    SELECT page_id, run_id, body FROM api_pages WHERE endpoint_code = 'TAXA' AND http_status = 200
), datasets AS (
    SELECT page_id, run_id, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS d FROM pages
), firsts AS (
    SELECT run_id, json_extract_string(d, '$.key') AS dataset_key, d,
           row_number() OVER (PARTITION BY run_id, json_extract_string(d, '$.key') ORDER BY page_id) AS rk
    FROM datasets
)
SELECT f.run_id, f.dataset_key, json_extract_string(f.d, '$.modified') AS modified
FROM firsts f LEFT JOIN harvest_runs r ON f.run_id = r.run_id
WHERE f.rk = 1
  AND TRY_CAST(json_extract_string(f.d, '$.modified') AS TIMESTAMPTZ) IS NOT NULL
  AND (r.from_date IS NULL OR TRY_CAST(json_extract_string(f.d, '$.modified') AS TIMESTAMPTZ) > r.from_date)
"""


# One typed row per run and registry dataset, as DuckDB SQL.
FINBIF_SCAN_SQL = r"""WITH pages AS (
    SELECT page_id, run_id, body FROM api_pages WHERE endpoint_code = 'TAXA' AND http_status = 200
), datasets AS (
    SELECT page_id, run_id, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS d FROM pages
), firsts AS (
    SELECT run_id, json_extract_string(d, '$.key') AS dataset_key, d,
           row_number() OVER (PARTITION BY run_id, json_extract_string(d, '$.key') ORDER BY page_id) AS rk
    FROM datasets
), archives AS (
    SELECT run_id, dataset_key, d,
           list_filter(coalesce(CAST(json_extract(d, '$.endpoints') AS JSON[]), []),
                       lambda e: json_extract_string(e, '$.type') = 'DWC_ARCHIVE') AS a
    FROM firsts WHERE rk = 1
)
SELECT run_id, dataset_key,
       json_extract_string(d, '$.doi') AS doi, json_extract_string(d, '$.title') AS title,
       json_extract_string(d, '$.created') AS created, json_extract_string(d, '$.modified') AS modified,
       TRY_CAST(json_extract_string(d, '$.modified') AS TIMESTAMPTZ) AS modified_at,
       CAST(coalesce(json_array_length(d, '$.contacts'), 0) AS INTEGER) AS n_contacts,
       list_transform(a, lambda e: json_extract_string(e, '$.url')) AS archive_urls
FROM archives
"""


# Datasets paired with their collection by archive id, as DuckDB SQL.
JOIN_FINBIF_COLLECTIONS_SQL = r"""WITH pages AS (
    SELECT page_id, run_id, body FROM api_pages WHERE endpoint_code = 'TAXA' AND http_status = 200
), datasets AS (
    SELECT page_id, run_id, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS d FROM pages
), firsts AS (
    SELECT run_id, json_extract_string(d, '$.key') AS dataset_key, d,
           row_number() OVER (PARTITION BY run_id, json_extract_string(d, '$.key') ORDER BY page_id) AS rk
    FROM datasets
), archives AS (
    SELECT run_id, dataset_key, d,
           list_filter(coalesce(CAST(json_extract(d, '$.endpoints') AS JSON[]), []),
                       lambda e: json_extract_string(e, '$.type') = 'DWC_ARCHIVE') AS a
    FROM firsts WHERE rk = 1
), answers AS (
    SELECT DISTINCT lookup_id, lookup_key, body, fetched_at FROM lookup_responses WHERE kind = 'finbif_collection' AND http_status = 200
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at DESC, lookup_id DESC) AS lrk FROM answers
), collections AS (
    SELECT lookup_key AS archive_id, json_extract_string(body, '$.intellectualOwner') AS owner FROM latest WHERE lrk = 1 AND json_valid(body)
), ids AS (
    SELECT run_id, dataset_key,
           CASE WHEN len(a) > 0 THEN regexp_replace(string_split(json_extract_string(a[1], '$.url'), '/')[-1], '\.zip$', '') END AS archive_id
    FROM archives
)
SELECT i.run_id, i.dataset_key, i.archive_id, c.owner AS intellectual_owner, c.archive_id IS NOT NULL AS matched
FROM ids i LEFT JOIN collections c ON i.archive_id = c.archive_id
"""


# Display name of each dataset's first contact, as DuckDB SQL.
NORMALIZE_PEOPLE_SQL = r"""WITH pages AS (
    SELECT page_id, run_id, body FROM api_pages WHERE endpoint_code = 'TAXA' AND http_status = 200
), datasets AS (
    SELECT page_id, run_id, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS d FROM pages
), firsts AS (
    SELECT run_id, json_extract_string(d, '$.key') AS dataset_key, d,
           row_number() OVER (PARTITION BY run_id, json_extract_string(d, '$.key') ORDER BY page_id) AS rk
    FROM datasets
), archives AS (
    SELECT run_id, dataset_key, d,
           list_filter(coalesce(CAST(json_extract(d, '$.endpoints') AS JSON[]), []),
                       lambda e: json_extract_string(e, '$.type') = 'DWC_ARCHIVE') AS a
    FROM firsts WHERE rk = 1
), firstc AS (
    SELECT run_id, dataset_key, CAST(json_extract(d, '$.contacts') AS JSON[])[1] AS c
    FROM archives WHERE json_array_length(d, '$.contacts') > 0
)
SELECT run_id, dataset_key,
       regexp_replace(coalesce(json_extract_string(c, '$.lastName'), '') || ', ' || coalesce(json_extract_string(c, '$.firstName'), ''), '^[, ]+|[, ]+$', '', 'g') AS name,
       json_extract_string(c, '$.firstName') AS given_name,
       json_extract_string(c, '$.lastName') AS family_name,
       'Personal' AS name_type
FROM firstc
"""


# Top ten names of each dataset's collection in rank order, as DuckDB SQL.
JOIN_FINBIF_TAXA_SQL = r"""WITH pages AS (
    SELECT page_id, run_id, body FROM api_pages WHERE endpoint_code = 'TAXA' AND http_status = 200
), datasets AS (
    SELECT page_id, run_id, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS d FROM pages
), firsts AS (
    SELECT run_id, json_extract_string(d, '$.key') AS dataset_key, d,
           row_number() OVER (PARTITION BY run_id, json_extract_string(d, '$.key') ORDER BY page_id) AS rk
    FROM datasets
), archives AS (
    SELECT run_id, dataset_key,
           list_filter(coalesce(CAST(json_extract(d, '$.endpoints') AS JSON[]), []),
                       lambda e: json_extract_string(e, '$.type') = 'DWC_ARCHIVE') AS a
    FROM firsts WHERE rk = 1
), counts AS (
    SELECT collection_id, scientific_name, count(*) AS n FROM taxon_occurrences
    WHERE scientific_name IS NOT NULL AND scientific_name <> '' GROUP BY collection_id, scientific_name
), ranked AS (
    SELECT collection_id, scientific_name, row_number() OVER (PARTITION BY collection_id ORDER BY n DESC, scientific_name) AS rnk FROM counts
), tops AS (
    SELECT collection_id, list(scientific_name ORDER BY rnk) AS taxa FROM ranked WHERE rnk <= 10 GROUP BY collection_id
), ids AS (
    SELECT run_id, dataset_key,
           CASE WHEN len(a) > 0 THEN regexp_replace(string_split(json_extract_string(a[1], '$.url'), '/')[-1], '\.zip$', '') END AS archive_id
    FROM archives
)
SELECT i.run_id, i.dataset_key, coalesce(t.taxa, []) AS taxa FROM ids i LEFT JOIN tops t ON i.archive_id = t.collection_id
"""
