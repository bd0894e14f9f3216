"""Jobs about what has been loaded: crawls still to load, and titles instead of crawled rows."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope import schemas
from reelscope.operators import reports as R
from reelscope.operators.joins import dimension
from reelscope.operators.repair import with_provider_ids
from reelscope.sources.tables import Tables

ARCHIVES = ("listing_pages", "title_details", "grid_pages", "title_pages")


def pending_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`not_loaded` of the archives and the record of loads in a tables folder."""
    tables = Tables(spark, tables_dir)
    return not_loaded({name: tables.read(name) for name in ARCHIVES}, tables.crawl_loads())


def not_loaded(archives: dict[str, DataFrame], loads: DataFrame) -> DataFrame:
    """Archived crawls that no finished load contains yet, with what the archive holds of each.

    A load that broke off leaves its crawl pending. Each archive is counted on its own, so the
    rows combined are one for each crawl and archive.
    """
    def held(name: str) -> DataFrame:
        counts = [F.count("*" if name == other else F.lit(None)).alias(f"n_{other}") for other in ARCHIVES]
        return archives[name].groupBy("crawl_id").agg(
            *counts, F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))

    archived = (reduce(DataFrame.unionByName, [held(name) for name in ARCHIVES]).groupBy("crawl_id")
                .agg(*[F.sum(f"n_{name}").alias(f"n_{name}") for name in ARCHIVES],
                     F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at")))
    return archived.join(loads.where("finished_at is not null").select("crawl_id"), "crawl_id", "left_anti")


def title_key(title: Column) -> Column:
    """The title in composed Unicode and lower case, with single spaces inside and none around."""
    @F.pandas_udf("string")
    def composed(titles: pd.Series) -> pd.Series:
        return titles.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    return F.trim(F.regexp_replace(F.lower(composed(title)), r"(?U)\s+", " "))


def title_dedup_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each provider, category and title, with the values of the latest load.

    Provider slugs stored in place of ids are mapped to ids. The row with the greatest id counts as
    the latest; a title crawled very many times is reduced to one row in every task before the shuffle.
    """
    tables = Tables(spark, tables_dir)
    rows = (with_provider_ids(tables.catalog(), tables.providers())
            .withColumn("title_key", title_key(F.col("title"))).where(F.col("title_key") != ""))
    others = [c for c in schemas.CATALOG_COLUMNS if c not in ("provider_id", "category")]
    latest = rows.groupBy("provider_id", "category", "title_key").agg(F.max_by(F.struct(*others), "id").alias("_row"))
    return latest.select("provider_id", "category", "title_key", "_row.*")


def top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated titles per service and decade."""
    return R.top_titles(title_dedup_view(spark, tables_dir), dimension(Tables(spark, tables_dir).providers()))


PENDING_CRAWLS_SQL = """
WITH archived AS (
  SELECT crawl_id, 'l' AS kind, fetched_at FROM listing_pages UNION ALL
  SELECT crawl_id, 'd', fetched_at FROM title_details UNION ALL
  SELECT crawl_id, 'g', fetched_at FROM grid_pages UNION ALL
  SELECT crawl_id, 't', fetched_at FROM title_pages)
SELECT crawl_id, count(*) FILTER (kind = 'l') AS n_listing_pages, count(*) FILTER (kind = 'd') AS n_title_details,
       count(*) FILTER (kind = 'g') AS n_grid_pages, count(*) FILTER (kind = 't') AS n_title_pages,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM archived
WHERE crawl_id NOT IN (SELECT crawl_id FROM crawl_loads WHERE finished_at IS NOT NULL)
GROUP BY crawl_id
"""

TITLE_DEDUP_VIEW_SQL = """
WITH keyed AS (
  SELECT c.* REPLACE (CASE WHEN c.provider_id IN (SELECT provider_id FROM providers) THEN c.provider_id
                      ELSE coalesce((SELECT min(p.provider_id) FROM providers p WHERE p.provider = c.provider_id),
                                    c.provider_id) END AS provider_id),
         trim(regexp_replace(lower(nfc_normalize(title)), '[\\s\\p{Z}\\x{85}]+', ' ', 'g')) AS title_key
  FROM catalog c)
SELECT provider_id, category, title_key, id, title, release_year, runtime_text, runtime_min, imdb_score, imdb_votes,
       age_rating, synopsis, url, extracted_at
FROM keyed WHERE title_key <> ''
QUALIFY row_number() OVER (PARTITION BY provider_id, category, title_key ORDER BY id DESC) = 1
"""

TOP_TITLES_SQL = f"""
WITH rated AS (
  SELECT p.provider, t.* FROM ({TITLE_DEDUP_VIEW_SQL}) t JOIN providers p USING (provider_id)
  WHERE release_year IS NOT NULL AND imdb_score IS NOT NULL AND imdb_votes >= 0),
scored AS (
  SELECT *, CASE WHEN release_year < 1980 THEN 'pre_1980'
                 ELSE 'y' || least(release_year // 10 * 10, 2020) || 's' END AS decade,
         (imdb_votes * imdb_score + 1000 * (SELECT avg(imdb_score) FROM rated)) / (imdb_votes + 1000) AS weighted_score
  FROM rated)
SELECT provider, decade, row_number() OVER (PARTITION BY provider, decade ORDER BY round(weighted_score, 12) DESC, title_key, category)
         AS rank, category, title_key, title, release_year, imdb_score, imdb_votes, weighted_score
FROM scored QUALIFY rank <= 10
"""
