"""Jobs about what is on offer when and where, over the archived crawls of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import availability as A
from reelscope.operators.extract import listing_seeds
from reelscope.operators.joins import dimension
from reelscope.plans.extract import EXPLODE_LISTINGS_SQL, FLATTEN_DETAILS_SQL, LISTING_FRONTIER_SQL, SITE
from reelscope.sources.tables import Tables


def title_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From which crawl to which each service offered each title, and whether it still does."""
    t = Tables(spark, tables_dir)
    return A.title_availability(t.listing_pages(), dimension(listing_seeds(t.providers())))


def title_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The estimated share of each listing's titles that stay for so many crawls."""
    return A.title_stay(title_availability(spark, tables_dir))


def crawl_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that a crawl brought back suspiciously small or not at all."""
    t = Tables(spark, tables_dir)
    return A.crawl_anomalies(t.listing_pages(), t.crawl_loads())


def where_to_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which services have each title now, which is the cheapest, and how the title is rated."""
    t = Tables(spark, tables_dir)
    return A.where_to_watch(t.listing_pages(), t.title_details(), t.providers())


_OFFERED = f"""
complete AS (
  SELECT crawl_id, provider_id, category, row_number() OVER (PARTITION BY provider_id, category ORDER BY crawl_id) AS step,
         count(*) OVER (PARTITION BY provider_id, category) AS last_step
  FROM ({LISTING_FRONTIER_SQL}) f WHERE status = 'ended'),
offered AS (
  SELECT provider_id, category, crawl_id, path, step, last_step, max(title) AS title
  FROM ({EXPLODE_LISTINGS_SQL}) e JOIN complete USING (crawl_id, provider_id, category) GROUP BY ALL)
"""

TITLE_AVAILABILITY_SQL = f"""
WITH {_OFFERED},
runs AS (SELECT *, step - row_number() OVER (PARTITION BY provider_id, category, path ORDER BY step) AS run FROM offered)
SELECT provider_id, category, path, min(crawl_id) AS first_crawl_id, max(crawl_id) AS last_crawl_id, count(*) AS n_crawls,
       min(step) = 1 AS is_first, max(step) = max(last_step) AS is_current, arg_max_null(title, step) AS title
FROM runs GROUP BY provider_id, category, path, run
"""

TITLE_STAY_SQL = f"""
WITH span AS (SELECT * FROM ({TITLE_AVAILABILITY_SQL}) s WHERE NOT is_first),
length AS (
  SELECT provider_id, category, n_crawls, count(*) FILTER (NOT is_current) AS n_left,
         (SELECT count(*) FROM span o WHERE o.provider_id = s.provider_id AND o.category = s.category
          AND o.n_crawls >= s.n_crawls) AS n_reached
  FROM span s GROUP BY ALL)
SELECT provider_id, category, n_crawls, n_reached, n_left,
       100 * product(1 - n_left / n_reached) OVER (PARTITION BY provider_id, category ORDER BY n_crawls) AS pct_staying
FROM length
"""

CRAWL_ANOMALIES_SQL = f"""
WITH listing AS (SELECT provider_id, category, min(crawl_id) AS first FROM listing_pages GROUP BY ALL),
counted AS (
  SELECT c.crawl_id, l.provider_id, l.category, count(DISTINCT e.path) AS n_listed
  FROM (SELECT DISTINCT crawl_id FROM listing_pages) c JOIN listing l ON c.crawl_id >= l.first
  LEFT JOIN ({EXPLODE_LISTINGS_SQL}) e
    ON e.crawl_id = c.crawl_id AND e.provider_id = l.provider_id AND e.category = l.category
  GROUP BY ALL),
usual AS (
  SELECT a.*, (SELECT median(b.n_listed) FROM counted b WHERE b.provider_id = a.provider_id AND b.category = a.category
               AND b.crawl_id < a.crawl_id) AS usual
  FROM counted a)
SELECT crawl_id, provider_id, category, n_listed, usual, coalesce(20 * n_listed < 7 * CAST(2 * usual AS BIGINT), false) AS is_small,
       crawl_id IN (SELECT crawl_id FROM crawl_loads WHERE finished_at IS NOT NULL) AS is_loaded
FROM usual
"""

WHERE_TO_WATCH_SQL = f"""
WITH {_OFFERED},
now AS (
  SELECT o.category, o.path, count(DISTINCT p.provider) AS n_providers, list_sort(list(DISTINCT p.provider)) AS providers,
         min(p.monthly_fee) AS lowest_fee
  FROM offered o JOIN providers p USING (provider_id) WHERE step = last_step GROUP BY ALL),
details AS (
  SELECT url, title, release_year, imdb_score, imdb_votes FROM ({FLATTEN_DETAILS_SQL}) d
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY crawl_id DESC) = 1)
SELECT category, path, title, release_year, imdb_score, imdb_votes, n_providers, providers,
       (SELECT min(provider) FROM providers p WHERE p.monthly_fee = lowest_fee AND list_contains(now.providers, p.provider))
         AS cheapest_provider, lowest_fee
FROM now LEFT JOIN details ON url = '{SITE}' || path
"""
