"""Jobs that follow titles from crawl to load to stored catalog, and where they get lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import extract as X
from reelscope.operators import history as H
from reelscope.operators import web as W
from reelscope.operators.joins import dimension
from reelscope.plans import extract, ingest, reports
from reelscope.plans.extract import SITE
from reelscope.session import stored
from reelscope.sources.tables import Tables


def trace_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog row's load, crawl and archived responses."""
    t = Tables(spark, tables_dir)
    return H.trace_catalog_rows(t.catalog(), t.crawl_loads(), t.title_details(), t.title_pages(), SITE)


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each provider's catalog changes from load to load."""
    t = Tables(spark, tables_dir)
    return H.load_history(t.catalog(), t.crawl_loads(), dimension(t.providers()))


def crawl_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each crawl loses titles on their way from a listing to a valid catalog row."""
    t = Tables(spark, tables_dir)
    return H.crawl_losses(t.listing_pages(), t.title_details(), SITE)


def source_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the API and the web page of a crawled title give the same catalog values."""
    t = Tables(spark, tables_dir)
    api = X.details_for_listings(X.explode_listings(t.listing_pages()), t.title_details(), SITE)
    web = W.fields_for_links(W.extract_links(t.grid_pages()), t.title_pages())
    return H.source_agreement(api, web, dimension(t.providers()))


def score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of scores and runtimes per service, for each load and all together.

    The summaries are stored first, and everything is answered from them.
    """
    t = Tables(spark, tables_dir)
    summaries = stored(H.score_summaries(t.catalog(), t.crawl_loads()), "score-summaries")
    return H.score_quantiles(summaries, dimension(t.providers()))


_TRACED = """
SELECT c.*, l.load_id, l.crawl_id FROM catalog c
LEFT JOIN crawl_loads l ON l.finished_at IS NOT NULL AND c.id BETWEEN l.first_id AND l.last_id
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY l.load_id DESC NULLS LAST) = 1
"""

TRACE_CATALOG_ROWS_SQL = f"""
SELECT t.id, t.load_id, t.crawl_id, t.url, d.at AS detail_fetched_at, p.at AS page_fetched_at
FROM ({_TRACED}) t
LEFT JOIN (SELECT crawl_id, '{SITE}' || path AS url, max(fetched_at) AS at FROM title_details GROUP BY ALL) d
  ON d.crawl_id = t.crawl_id AND d.url = t.url
LEFT JOIN (SELECT crawl_id, url, max(fetched_at) AS at FROM title_pages GROUP BY ALL) p
  ON p.crawl_id = t.crawl_id AND p.url = t.url
"""

_SCORED = "FILTER (imdb_votes > 1000 AND imdb_score IS NOT NULL)"
LOAD_HISTORY_SQL = f"""
WITH counts AS (
  SELECT load_id, p.provider_id, crawl_id, p.provider, count(*) AS n_titles,
         count(*) FILTER (category = 'filmes') AS n_films, count(*) FILTER (category = 'series') AS n_series,
         {reports.half_up(f"coalesce(sum(CAST(round(imdb_score * 1000000) AS BIGINT)) {_SCORED}, 0)",
                          f"1000000 * count(*) {_SCORED}", 2)} AS avg_score
  FROM ({_TRACED}) t JOIN providers p ON p.provider_id = t.provider_id
  WHERE load_id IS NOT NULL GROUP BY ALL)
SELECT *, n_titles - lag(n_titles) OVER (PARTITION BY provider_id ORDER BY load_id) AS titles_change FROM counts
"""

_PER_LISTING = "SELECT crawl_id, provider_id, category, count(*) AS n FROM ({}) x GROUP BY ALL"
_KEYS = "(crawl_id, provider_id, category)"
CRAWL_LOSSES_SQL = f"""
WITH valid AS (
  SELECT * FROM ({extract.FLATTEN_DETAILS_SQL}) f
  WHERE {ingest.VALID_ROW_SQL}),
counts AS (
  SELECT crawl_id, provider_id, category, coalesce(l.n, 0) AS n_listed, coalesce(a.n, 0) AS n_answered,
         coalesce(u.n, 0) AS n_usable, coalesce(v.n, 0) AS n_valid
  FROM (SELECT DISTINCT crawl_id, provider_id, category FROM listing_pages) p
  LEFT JOIN ({_PER_LISTING.format(extract.EXPLODE_LISTINGS_SQL)}) l USING {_KEYS}
  LEFT JOIN ({_PER_LISTING.format(extract.ATTACH_DETAILS_SQL)}) a USING {_KEYS}
  LEFT JOIN ({_PER_LISTING.format(extract.FLATTEN_DETAILS_SQL)}) u USING {_KEYS}
  LEFT JOIN ({_PER_LISTING.format("SELECT * FROM valid")}) v USING {_KEYS})
SELECT *, {reports.half_up("100 * n_valid", "n_listed", 1)} AS pct_valid FROM counts
"""

REMOVE_REPEATED_LOADS_SQL = f"""
WITH traced AS ({_TRACED})
SELECT * EXCLUDE (load_id, crawl_id) FROM traced t
WHERE load_id IS NULL OR load_id = (SELECT max(load_id) FROM traced o WHERE o.crawl_id = t.crawl_id)
"""
