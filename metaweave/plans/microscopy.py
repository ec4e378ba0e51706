"""Jobs over the microscopy archive: entries, keywords, image sets, people.

Entries are the members of the archive's landed map pages, one row per run
and entry key. Landing URLs are derived from the endpoint's own address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaweave.crosswalks import empiar
from metaweave.operators import microscopy as mic
from metaweave.sources import api_pages
from metaweave.sources.landing import Landing


def site_root(url: Column) -> Column:
    """``scheme://host/`` of a URL."""
    return F.concat(F.try_parse_url(url, F.lit("PROTOCOL")), F.lit("://"), F.try_parse_url(url, F.lit("HOST")), F.lit("/"))


def endpoint_root(endpoints: DataFrame, code: str) -> DataFrame:
    """(endpoint_code, landing_base) of one endpoint."""
    return endpoints.where(F.col("code") == code).select(
        F.col("code").alias("endpoint_code"), site_root(F.col("harvest_url")).alias("landing_base")
    )


def entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """(run_id, endpoint_code, entry_key, entry) per run and entry."""
    return api_pages.microscopy_entries(Landing(spark, base_dir).api_pages())


def entries_with_base(spark: SparkSession, base_dir: str) -> DataFrame:
    land = Landing(spark, base_dir)
    roots = endpoint_root(land.endpoints(), api_pages.MICROSCOPY)
    return entries(spark, base_dir).join(F.broadcast(roots), "endpoint_code", "left")


def empiar_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run and entry with its dates and image-set count."""
    return api_pages.empiar_scan(Landing(spark, base_dir).api_pages())


def emdb_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct keywords of each entry from its EMDB references."""
    return mic.emdb_keywords(entries(spark, base_dir), Landing(spark, base_dir).lookup_responses())


def distinct_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct image-set formats of each entry."""
    return entries(spark, base_dir).select("run_id", "entry_key", mic.distinct_formats(F.col("entry.imagesets")).alias("formats"))


def dedupe_contributors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Investigators then the corresponding author; the first occurrence of a name wins."""
    df = entries(spark, base_dir).select("run_id", "entry_key", F.posexplode(mic.dedupe_contributors(F.col("entry"))).alias("pos", "c"))
    return df.select("run_id", "entry_key", F.col("pos").cast("int"), F.col("c.name").alias("name"), F.col("c.role").alias("role"))


def normalize_identifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry DOI without a lower-case ``doi:`` prefix, else the entry's landing URL."""
    df = entries_with_base(spark, base_dir)
    ident = empiar.identifier(F.col("entry"), F.col("entry_key"), F.col("landing_base"))
    return df.select("run_id", "entry_key", ident["value"].alias("value"), ident["id_type"].alias("id_type"))


def join_emdb_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per entry and referenced EMDB id, with the EMDB document when found."""
    return mic.join_emdb_entries(entries(spark, base_dir), Landing(spark, base_dir).lookup_responses())


def join_imagesets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image-set count of each entry from the entry lookup."""
    return mic.join_imagesets(entries(spark, base_dir), Landing(spark, base_dir).lookup_responses())


def join_imageset_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each looked-up image set with the size of its listing's first file."""
    return mic.imageset_sizes(Landing(spark, base_dir).lookup_responses())


def orcid_person_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ORCID URLs across entries with the number of entries naming each."""
    df = entries(spark, base_dir).select("entry_key", F.explode(mic.persons_with_orcid(F.col("entry"))).alias("orcid"))
    return df.groupBy("orcid").agg(F.count_distinct("entry_key").alias("n_entries"))


def funder_award_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (funder, award) pairs with the number of entries citing each."""
    grants = entries(spark, base_dir).select("entry_key", F.explode("entry.grant_references").alias("g"))
    named = grants.where(F.col("g.funding_body").isNotNull() & (F.col("g.funding_body") != ""))
    return named.groupBy(F.col("g.funding_body").alias("funder_name"), F.col("g.code").alias("award")).agg(
        F.count_distinct("entry_key").alias("n_entries")
    )


def empiar_to_datacite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries with their EMDB keywords as DataCite resources."""
    land = Landing(spark, base_dir)
    ents = entries_with_base(spark, base_dir)
    kw = mic.emdb_keywords(ents, land.lookup_responses())
    df = ents.join(kw, ["run_id", "entry_key"], "left")
    return empiar.to_datacite(df).select("run_id", "entry_key", "header", "resource")


# One row per run and entry of the archive's map pages with its dates, as DuckDB SQL.
EMPIAR_SCAN_SQL = r"""WITH pages AS (
    SELECT page_id, run_id, body FROM api_pages WHERE endpoint_code = 'EMPX' AND http_status = 200
), entries AS (
    SELECT page_id, run_id, k AS entry_key, json_extract(body, '$."' || k || '"') AS e
    FROM (SELECT page_id, run_id, body, unnest(json_keys(body)) AS k FROM pages)
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, entry_key ORDER BY page_id) AS rk FROM entries
)
SELECT run_id, entry_key,
       CASE WHEN starts_with(entry_key, 'EMPIAR-') THEN substr(entry_key, 8) ELSE entry_key END AS entry_id,
       json_extract_string(e, '$.title') AS title,
       json_extract_string(e, '$.deposition_date') AS deposition_date,
       json_extract_string(e, '$.release_date') AS release_date,
       json_extract_string(e, '$.update_date') AS update_date,
       json_extract_string(e, '$.obsolete_date') AS obsolete_date,
       CAST(json_array_length(e, '$.imagesets') AS INTEGER) AS n_imagesets
FROM firsts WHERE rk = 1
"""


# Distinct funder and award pairs with the entries citing them, as DuckDB SQL.
FUNDER_AWARD_INDEX_SQL = r"""WITH pages AS (
    SELECT page_id, run_id, body FROM api_pages WHERE endpoint_code = 'EMPX' AND http_status = 200
), entries AS (
    SELECT page_id, run_id, k AS entry_key, json_extract(body, '$."' || k || '"') AS e
    FROM (SELECT page_id, run_id, body, unnest(json_keys(body)) AS k FROM pages)
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, entry_key ORDER BY page_id) AS rk FROM entries
), grants AS (
    SELECT entry_key, unnest(CAST(json_extract(e, '$.grant_references') AS JSON[])) AS g FROM firsts
)
SELECT json_extract_string(g, '$.funding_body') AS funder_name, json_extract_string(g, '$.code') AS award,
       count(DISTINCT entry_key) AS n_entries
FROM grants
WHERE json_extract_string(g, '$.funding_body') IS NOT NULL AND json_extract_string(g, '$.funding_body') <> ''
GROUP BY 1, 2
"""


# Image-set count of each entry from its newest entry lookup, as DuckDB SQL.
JOIN_IMAGESETS_SQL = r"""WITH pages AS (
    SELECT page_id, run_id, body FROM api_pages WHERE endpoint_code = 'EMPX' AND http_status = 200
), entries AS (
    SELECT page_id, run_id, k AS entry_key, json_extract(body, '$."' || k || '"') AS e
    FROM (SELECT page_id, run_id, body, unnest(json_keys(body)) AS k FROM pages)
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, entry_key ORDER BY page_id) AS rk FROM entries
), answers AS (
    SELECT DISTINCT lookup_id, kind, lookup_key, key_extra, body, fetched_at FROM lookup_responses WHERE kind = 'empiar_imagesets' AND http_status = 200
), latest_empiar_imagesets AS (
    SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at DESC, lookup_id DESC) AS lrk FROM answers
)
SELECT f.run_id, f.entry_key,
       CASE WHEN json_valid(l.body) THEN CAST(json_array_length(json_extract(l.body, '$."' || l.lookup_key || '".imagesets')) AS INTEGER) END AS n_imagesets
FROM firsts f LEFT JOIN latest_empiar_imagesets l ON l.lookup_key = f.entry_key AND l.lrk = 1
WHERE f.rk = 1
"""


# Looked-up image sets with the size of their listing's first file, as DuckDB SQL.
JOIN_IMAGESET_SIZES_SQL = r"""WITH answers AS (
    SELECT DISTINCT lookup_id, kind, lookup_key, key_extra, body, fetched_at FROM lookup_responses WHERE kind = 'empiar_imagesets' AND http_status = 200
), latest_empiar_imagesets AS (
    SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at DESC, lookup_id DESC) AS lrk FROM answers
), sets AS (
    SELECT lookup_key AS entry_key, CAST(json_extract(body, '$."' || lookup_key || '".imagesets') AS JSON[]) AS s
    FROM latest_empiar_imagesets WHERE lrk = 1 AND json_valid(body)
), positioned AS (
    SELECT entry_key, CAST(i - 1 AS INTEGER) AS pos, json_extract_string(s[i], '$.name') AS name
    FROM sets, range(1, coalesce(len(s), 0) + 1) AS r(i)
), listing AS (
    SELECT DISTINCT lookup_id, lookup_key, key_extra, body, fetched_at FROM lookup_responses WHERE kind = 'empiar_listing' AND http_status = 200
), latest_listing AS (
    SELECT *, row_number() OVER (PARTITION BY lookup_key, key_extra ORDER BY fetched_at DESC, lookup_id DESC) AS lrk FROM listing
)
SELECT p.entry_key, p.pos, p.name, CASE WHEN json_valid(l.body) THEN TRY_CAST(json_extract(l.body, '$[0].size') AS BIGINT) END AS byte_size
FROM positioned p LEFT JOIN latest_listing l ON l.lookup_key = p.entry_key AND l.key_extra = CAST(p.pos AS VARCHAR) AND l.lrk = 1
"""


# Sorted distinct image-set formats of each entry, as DuckDB SQL.
DISTINCT_FORMATS_SQL = r"""WITH pages AS (
    SELECT page_id, run_id, body FROM api_pages WHERE endpoint_code = 'EMPX' AND http_status = 200
), entries AS (
    SELECT page_id, run_id, k AS entry_key, json_extract(body, '$."' || k || '"') AS e
    FROM (SELECT page_id, run_id, body, unnest(json_keys(body)) AS k FROM pages)
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, entry_key ORDER BY page_id) AS rk FROM entries
), sets AS (
    SELECT run_id, entry_key, coalesce(CAST(json_extract(e, '$.imagesets') AS JSON[]), []) AS s FROM firsts WHERE rk = 1
)
SELECT run_id, entry_key,
       list_sort(list_distinct(list_filter(
           flatten(list_transform(s, lambda x: [json_extract_string(x, '$.header_format'), json_extract_string(x, '$.data_format')])),
           lambda f: f IS NOT NULL AND f <> ''))) AS formats
FROM sets
"""


# Referenced EMDB ids of each entry with the EMDB document when found, as DuckDB SQL.
JOIN_EMDB_ENTRIES_SQL = r"""WITH pages AS (
    SELECT page_id, run_id, body FROM api_pages WHERE endpoint_code = 'EMPX' AND http_status = 200
), entries AS (
    SELECT page_id, run_id, k AS entry_key, json_extract(body, '$."' || k || '"') AS e
    FROM (SELECT page_id, run_id, body, unnest(json_keys(body)) AS k FROM pages)
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, entry_key ORDER BY page_id) AS rk FROM entries
), refs AS (
    SELECT run_id, entry_key, unnest(coalesce(CAST(json_extract(e, '$.cross_references') AS JSON[]), [])) AS r FROM firsts WHERE rk = 1
), ids AS (
    SELECT DISTINCT run_id, entry_key,
           CASE WHEN json_type(r) = 'OBJECT' THEN json_extract_string(r, '$.name') ELSE json_extract_string(r, '$') END AS emdb_id
    FROM refs
), answers AS (
    SELECT DISTINCT lookup_id, lookup_key, body, fetched_at FROM lookup_responses WHERE kind = 'emdb' AND http_status = 200
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at DESC, lookup_id DESC) AS lrk FROM answers
)
SELECT i.run_id, i.entry_key, i.emdb_id, l.body
FROM ids i LEFT JOIN latest l ON l.lookup_key = i.emdb_id AND l.lrk = 1
WHERE i.emdb_id IS NOT NULL AND i.emdb_id <> ''
"""


# Entry DOI without a lower-case doi: prefix, else the landing URL, as DuckDB SQL.
NORMALIZE_IDENTIFIER_SQL = r"""WITH pages AS (
    SELECT page_id, run_id, body FROM api_pages WHERE endpoint_code = 'EMPX' AND http_status = 200
), entries AS (
    SELECT page_id, run_id, k AS entry_key, json_extract(body, '$."' || k || '"') AS e
    FROM (SELECT page_id, run_id, body, unnest(json_keys(body)) AS k FROM pages)
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, entry_key ORDER BY page_id) AS rk FROM entries
), roots AS (
    SELECT regexp_extract(harvest_url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) || '/' AS base FROM endpoints WHERE code = 'EMPX'
), dois AS (
    SELECT run_id, entry_key, coalesce(json_extract_string(e, '$.entry_doi'), '') AS d FROM firsts WHERE rk = 1
), stripped AS (
    SELECT run_id, entry_key,
           CASE WHEN lower(substr(d, 1, 4)) = 'doi:' AND contains(d, 'doi:') THEN string_split(d, 'doi:')[-1] ELSE d END AS v
    FROM dois
)
SELECT s.run_id, s.entry_key,
       CASE WHEN s.v <> '' THEN s.v ELSE (SELECT base FROM roots) || s.entry_key || '/' END AS value,
       CASE WHEN s.v <> '' THEN 'DOI' ELSE 'URL' END AS id_type
FROM stripped s
"""


# Investigators then the corresponding author, first occurrence of a name kept, as DuckDB SQL.
DEDUPE_CONTRIBUTORS_SQL = r"""WITH pages AS (
    SELECT page_id, run_id, body FROM api_pages WHERE endpoint_code = 'EMPX' AND http_status = 200
), entries AS (
    SELECT page_id, run_id, k AS entry_key, json_extract(body, '$."' || k || '"') AS e
    FROM (SELECT page_id, run_id, body, unnest(json_keys(body)) AS k FROM pages)
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, entry_key ORDER BY page_id) AS rk FROM entries
), people AS (
    SELECT run_id, entry_key,
           list_concat(
               list_transform(coalesce(CAST(json_extract(e, '$.principal_investigator') AS JSON[]), []),
                              lambda p: {'name': json_extract_string(p, '$.last_name') , 'given': json_extract_string(p, '$.first_name'), 'role': 'ProjectLeader'}),
               CASE WHEN json_type(e, '$.corresponding_author.author') = 'OBJECT'
                    THEN [{'name': json_extract_string(e, '$.corresponding_author.author.last_name'),
                           'given': json_extract_string(e, '$.corresponding_author.author.first_name'), 'role': 'ContactPerson'}]
                    ELSE [] END
           ) AS raw
    FROM firsts WHERE rk = 1
), named AS (
    SELECT run_id, entry_key,
           list_filter(list_transform(raw, lambda c: {'name': regexp_replace(coalesce(c.name, '') || ', ' || coalesce(c.given, ''), '^[, ]+|[, ]+$', '', 'g'), 'role': c.role}),
                       lambda c: c.name <> '') AS cands
    FROM people
), kept AS (
    SELECT run_id, entry_key,
           list_filter(cands, lambda c, i: list_position(list_transform(cands, lambda x: x.name), c.name) = i) AS k
    FROM named
)
SELECT run_id, entry_key, CAST(i - 1 AS INTEGER) AS pos, k[i].name AS name, k[i].role AS role
FROM kept, range(1, len(k) + 1) AS r(i)
"""
