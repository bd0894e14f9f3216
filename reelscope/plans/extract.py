"""Extraction jobs over the archived crawl responses of a tables folder.

The API path: ``listing_pages`` -> listed edges -> paired ``title_details`` ->
typed items. The web path: ``grid_pages`` -> links -> paired ``title_pages`` ->
text fields. Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import extract as X
from reelscope.operators import web as W
from reelscope.operators.joins import dimension
from reelscope.sources.tables import Tables

# Origin of the archived site; paths and listing URLs are relative to it.
SITE = "https://www.vitrine.example"


def listing_seeds(spark: SparkSession, tables_dir: str, site: str = SITE) -> DataFrame:
    """Every provider and category as a first listing request at offset 0."""
    return X.listing_seeds(Tables(spark, tables_dir).providers(), base_url=site)


def explode_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed title with a usable path."""
    return X.explode_listings(Tables(spark, tables_dir).listing_pages())


def listing_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl and seed pair, whether the listing ended and where it resumes."""
    t = Tables(spark, tables_dir)
    seeds = dimension(X.listing_seeds(t.providers()))
    return X.listing_frontier(t.listing_pages(), seeds)


def _paired(t: Tables) -> DataFrame:
    return X.attach_details(X.explode_listings(t.listing_pages()), t.title_details())


def attach_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed title with its crawl's detail response."""
    return _paired(Tables(spark, tables_dir))


def flatten_details(spark: SparkSession, tables_dir: str, site: str = SITE) -> DataFrame:
    """Each paired detail response as a typed API item with its full URL."""
    t = Tables(spark, tables_dir)
    return X.details_for_listings(X.explode_listings(t.listing_pages()), t.title_details(), base_url=site)


def rejected_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived detail responses that cannot become items, with the reason."""
    return X.rejected_details(Tables(spark, tables_dir).title_details())


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first link of each grid item, as an absolute title URL."""
    return W.extract_links(Tables(spark, tables_dir).grid_pages())


def _title_pages(t: Tables) -> DataFrame:
    return W.attach_title_pages(W.extract_links(t.grid_pages()), t.title_pages())


def attach_title_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each grid link with its crawl's archived title page."""
    return _title_pages(Tables(spark, tables_dir))


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, year, runtime, rating, age rating and synopsis text of each paired page."""
    t = Tables(spark, tables_dir)
    return W.fields_for_links(W.extract_links(t.grid_pages()), t.title_pages())


def listing_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl, provider and category: listed edges and distinct listed paths."""
    return X.listing_sizes(Tables(spark, tables_dir).listing_pages())


# ---- Plain-SQL statements of the JSON extraction jobs.

LISTING_SEEDS_SQL = f"""
SELECT p.provider_id, c.category, p.provider,
       '{SITE}/br/provedor/' || p.provider || '/' || c.category AS url,
       CASE WHEN c.category = 'filmes' THEN 'MOVIE' ELSE 'SHOW' END AS object_type,
       CAST(0 AS INTEGER) AS page_offset
FROM providers p CROSS JOIN (VALUES ('filmes'), ('series')) c(category)
"""

_LATEST_PAGES = """
SELECT * FROM listing_pages
QUALIFY row_number() OVER (PARTITION BY crawl_id, provider_id, category, page_offset
                           ORDER BY fetched_at DESC, body DESC) = 1
"""

EXPLODE_LISTINGS_SQL = f"""
WITH pages AS ({_LATEST_PAGES}),
valid AS (SELECT *, json_extract(body, '$.data.popularTitles.edges') AS arr FROM pages WHERE json_valid(body)),
arrays AS (SELECT * FROM valid WHERE json_type(arr) = 'ARRAY'),
edges AS (
  SELECT crawl_id, provider_id, category, page_offset, i AS edge_index,
         json_extract(arr, '$[' || i || ']') AS edge
  FROM (SELECT *, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM arrays) x
)
SELECT crawl_id, provider_id, category, page_offset, CAST(edge_index AS INTEGER) AS edge_index,
       json_extract_string(edge, '$.node.id') AS node_id,
       json_extract_string(edge, '$.node.content.title') AS title,
       json_extract_string(edge, '$.node.content.fullPath') AS path
FROM edges
WHERE json_extract_string(edge, '$.node.content.fullPath') <> ''
"""

LISTING_SIZES_SQL = f"""
SELECT crawl_id, provider_id, category, count(*) AS n_listed, count(DISTINCT path) AS n_paths
FROM ({EXPLODE_LISTINGS_SQL}) e GROUP BY crawl_id, provider_id, category
"""

_REASON = """CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
            WHEN json_type(body, '$.data') = 'NULL' THEN 'null_data'
            WHEN json_type(body, '$.data.urlV2') = 'NULL' THEN 'null_urlV2'
            WHEN json_type(body, '$.data.urlV2.node') = 'NULL' THEN 'null_node'
            WHEN json_type(body, '$.data.urlV2.node.content') = 'NULL' THEN 'null_content'
            WHEN json_type(body, '$.data.urlV2.node.content.scoring') = 'NULL' THEN 'null_scoring' END"""

REJECTED_DETAILS_SQL = f"""
SELECT crawl_id, path, fetched_at, reason
FROM (SELECT crawl_id, path, fetched_at, {_REASON} AS reason FROM title_details) d
WHERE reason IS NOT NULL
"""

ATTACH_DETAILS_SQL = f"""
SELECT e.crawl_id, e.provider_id, e.category, e.page_offset, e.edge_index, e.path, d.body
FROM ({EXPLODE_LISTINGS_SQL}) e
JOIN (SELECT * FROM title_details
      QUALIFY row_number() OVER (PARTITION BY crawl_id, path ORDER BY fetched_at DESC, body DESC) = 1) d
  ON d.crawl_id = e.crawl_id AND d.path = e.path
"""

_C = "$.data.urlV2.node.content"


def _typed(path: str, kind: str) -> str:
    t = f"json_type(body, '{path}')"
    v = f"json_extract_string(body, '{path}')"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {v} END"
    if kind == "int":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({v} AS INTEGER) END"
    return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({v} AS DOUBLE) END"


FLATTEN_DETAILS_SQL = f"""
SELECT crawl_id, provider_id, category, page_offset, edge_index,
       {_typed("$.data.urlV2.heading1", "string")} AS title,
       {_typed(f"{_C}.originalReleaseYear", "int")} AS release_year,
       {_typed(f"{_C}.runtime", "int")} AS runtime_min,
       {_typed(f"{_C}.scoring.imdbScore", "number")} AS imdb_score,
       CASE WHEN {_typed(f"{_C}.scoring.imdbVotes", "number")} > -2147483649
             AND {_typed(f"{_C}.scoring.imdbVotes", "number")} < 2147483648
            THEN CAST(trunc({_typed(f"{_C}.scoring.imdbVotes", "number")}) AS INTEGER) END AS imdb_votes,
       {_typed(f"{_C}.ageCertification", "string")} AS age_rating,
       {_typed(f"{_C}.shortDescription", "string")} AS synopsis,
       '{SITE}' || path AS url
FROM (SELECT * FROM ({ATTACH_DETAILS_SQL}) a WHERE json_valid(body)) v
WHERE ({_REASON}) IS NULL
"""


def crawl_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles added, removed and kept between consecutive complete crawls, per provider and category."""
    t = Tables(spark, tables_dir)
    seeds = dimension(X.listing_seeds(t.providers()))
    return X.crawl_changes(t.listing_pages(), seeds)

_SEEDS = "SELECT provider_id, category FROM providers CROSS JOIN (VALUES ('filmes'), ('series')) c(category)"

LISTING_FRONTIER_SQL = f"""
WITH pages AS ({_LATEST_PAGES}),
kinds AS (
  SELECT crawl_id, provider_id, category, page_offset // 40 AS step,
         CASE WHEN NOT json_valid(body) THEN 'failed'
              WHEN json_type(body, '$.data.popularTitles.edges') = 'ARRAY'
                   AND json_array_length(body, '$.data.popularTitles.edges') > 0 THEN 'more'
              ELSE 'ended' END AS kind
  FROM pages WHERE page_offset >= 0 AND page_offset % 40 = 0
),
prefix AS (
  SELECT crawl_id, provider_id, category, count(*) FILTER (WHERE rn = step) AS pages_read
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, provider_id, category ORDER BY step) - 1 AS rn
        FROM kinds WHERE kind = 'more') m
  GROUP BY crawl_id, provider_id, category
),
grid AS (
  SELECT c.crawl_id, s.provider_id, s.category
  FROM (SELECT DISTINCT crawl_id FROM listing_pages) c CROSS JOIN ({_SEEDS}) s
),
walked AS (
  SELECT g.crawl_id, g.provider_id, g.category, COALESCE(p.pages_read, 0) AS pages_read
  FROM grid g LEFT JOIN prefix p
    ON p.crawl_id = g.crawl_id AND p.provider_id = g.provider_id AND p.category = g.category
)
SELECT w.crawl_id, w.provider_id, w.category, COALESCE(k.kind, 'open') AS status,
       CASE WHEN COALESCE(k.kind, 'open') <> 'ended' THEN CAST(w.pages_read * 40 AS INTEGER) END AS next_offset,
       CAST(w.pages_read AS INTEGER) AS pages_read
FROM walked w LEFT JOIN kinds k
  ON k.crawl_id = w.crawl_id AND k.provider_id = w.provider_id AND k.category = w.category
 AND k.step = w.pages_read AND k.kind <> 'more'
"""

CRAWL_CHANGES_SQL = f"""
WITH complete AS (SELECT crawl_id, provider_id, category FROM ({LISTING_FRONTIER_SQL}) f WHERE status = 'ended'),
steps AS (
  SELECT provider_id, category, crawl_id AS from_crawl,
         lead(crawl_id) OVER (PARTITION BY provider_id, category ORDER BY crawl_id) AS to_crawl
  FROM complete
),
paths AS (SELECT DISTINCT crawl_id, provider_id, category, path FROM ({EXPLODE_LISTINGS_SQL}) e)
SELECT s.provider_id, s.category, s.from_crawl, s.to_crawl,
       (SELECT count(*) FROM paths b WHERE b.crawl_id = s.to_crawl AND b.provider_id = s.provider_id
          AND b.category = s.category AND b.path NOT IN (SELECT a.path FROM paths a WHERE a.crawl_id = s.from_crawl
          AND a.provider_id = s.provider_id AND a.category = s.category)) AS n_added,
       (SELECT count(*) FROM paths a WHERE a.crawl_id = s.from_crawl AND a.provider_id = s.provider_id
          AND a.category = s.category AND a.path NOT IN (SELECT b.path FROM paths b WHERE b.crawl_id = s.to_crawl
          AND b.provider_id = s.provider_id AND b.category = s.category)) AS n_removed,
       (SELECT count(*) FROM paths a WHERE a.crawl_id = s.from_crawl AND a.provider_id = s.provider_id
          AND a.category = s.category AND a.path IN (SELECT b.path FROM paths b WHERE b.crawl_id = s.to_crawl
          AND b.provider_id = s.provider_id AND b.category = s.category)) AS n_kept
FROM steps s WHERE s.to_crawl IS NOT NULL
"""


def refetch_title_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived title pages whose latest copy yields no fields, to be fetched again."""
    return W.refetch_title_pages(Tables(spark, tables_dir).title_pages())
