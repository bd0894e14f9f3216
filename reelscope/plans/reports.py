"""Report jobs over a folder of tables: read, aggregate once, join the dimension.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. ``ReportSet``
shares one ``provider_measures`` aggregate between the reports it returns, so a
page that joins several reports scans the catalog once (Spark reuses the
identical exchange).

Recency is counted back from ``AS_OF_YEAR``, so the same titles give the same
figures on every run. Pass another ``as_of_year``, or None for the year of the
newest ``extracted_at`` in the catalog.

Each ``*_SQL`` constant states the same report in plain SQL over tables named
``catalog`` and ``providers``, with integer arithmetic for exact half-up rounding;
the tests compare the jobs with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import matches as M
from reelscope.operators import reports as R
from reelscope.operators import similar
from reelscope.operators.joins import dimension
from reelscope.session import stored
from reelscope.sources.tables import Tables


AS_OF_YEAR = 2025


def as_of_year_column(catalog: DataFrame) -> Column:
    """The year of the newest load stamp (the current year if none), as a scalar subquery.

    Reports that do not look at recency drop it during column pruning, so it
    costs nothing there; no value travels through the Python driver.
    """
    year = F.coalesce(F.year(F.max("extracted_at")), F.year(F.current_date()))
    return catalog.select(year).scalar()


class ReportSet:
    """The per-provider reports of one dashboard run, sharing one catalog scan.

    With ``materialize=True`` (for pages that combine several reports) the
    per-provider aggregate and the exclusivity counts are computed once and
    written as small tables in the shared work folder (``spark.checkpoint.dir``):
    every report then reads those few rows instead of re-planning its own scan
    of the catalog, since each report prunes the aggregate differently and Spark
    could not reuse the exchange between them. The written table also cuts the
    lineage, so a lost executor never re-runs the catalog scan for a page.
    """

    def __init__(self, catalog: DataFrame, providers: DataFrame, as_of_year: int | None = None,
                 min_votes: int = 1000, cost_scale: int = 2, materialize: bool = False):
        self.catalog = catalog
        self.providers = dimension(providers)
        self._as_of_year = as_of_year
        self.min_votes = min_votes
        self.cost_scale = cost_scale
        self.materialize = materialize
        self._measures: DataFrame | None = None
        self._exclusivity: DataFrame | None = None

    def _keep(self, df: DataFrame) -> DataFrame:
        """Write a small aggregate once to the shared work folder and read it back."""
        if not self.materialize:
            return df
        return stored(df, "report-aggregate")

    @property
    def as_of_year(self) -> int | Column:
        """The pinned year, or the newest load stamp's year as a scalar subquery."""
        if self._as_of_year is None:
            return as_of_year_column(self.catalog)
        return self._as_of_year

    @property
    def measures(self) -> DataFrame:
        """The shared per-provider aggregate, built once per report set."""
        if self._measures is None:
            measures = R.provider_measures(self.catalog, self.as_of_year, self.min_votes)
            if self.materialize:
                measures = self._keep(R.with_provider(measures, self.providers))
            self._measures = measures
        return self._measures

    @property
    def _dim(self) -> DataFrame | None:
        """The dimension to join, or None when the stored measures already carry it."""
        return None if self.materialize else self.providers

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, as_of_year: int | None = AS_OF_YEAR,
                    **kw) -> "ReportSet":
        t = Tables(spark, tables_dir)
        return cls(t.catalog(), t.providers(), as_of_year=as_of_year, **kw)

    @classmethod
    def from_measures(cls, measures: DataFrame, providers: DataFrame) -> "ReportSet":
        """Reports of measures that already carry ``n_exclusive`` and the provider's columns."""
        reports = cls(measures, providers, materialize=True)
        reports._measures, reports._exclusivity = measures, R.exclusive_share(measures)
        return reports

    def size(self) -> DataFrame:
        return R.catalog_size(self.measures, self._dim)

    def quality(self) -> DataFrame:
        return R.catalog_quality(self.measures, self._dim)

    def recency(self) -> DataFrame:
        return R.catalog_recency(self.measures, self._dim)

    def decades(self) -> DataFrame:
        return R.decade_histogram(self.measures, self._dim)

    def cost(self) -> DataFrame:
        return R.cost_benefit(self.measures, self._dim, self.cost_scale)

    def runtime(self) -> DataFrame:
        return R.runtime_profile(self.measures, self._dim)

    def exclusivity(self) -> DataFrame:
        if self._exclusivity is None:
            self._exclusivity = self._keep(R.exclusivity(self.catalog, self.measures, self._dim))
        return self._exclusivity

    def all(self) -> dict[str, DataFrame]:
        """The seven reports by name, in dashboard order."""
        return {
            "catalog_size": self.size(),
            "catalog_quality": self.quality(),
            "catalog_recency": self.recency(),
            "decade_histogram": self.decades(),
            "cost_benefit": self.cost(),
            "runtime_profile": self.runtime(),
            "exclusivity": self.exclusivity(),
        }


def catalog_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: title count, film and series counts and shares, monthly fee."""
    return ReportSet.from_tables(spark, tables_dir).size()


def catalog_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: mean score and 7+ / 8+ counts and shares among well-voted rows."""
    return ReportSet.from_tables(spark, tables_dir).quality()


def catalog_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: mean release year and shares of the last five and two years."""
    return ReportSet.from_tables(spark, tables_dir).recency()


def decade_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: six release-decade counts in wide form."""
    return ReportSet.from_tables(spark, tables_dir).decades()


def cost_benefit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: monthly fee per title, per 7+ title, per film and per series."""
    return ReportSet.from_tables(spark, tables_dir).cost()


def runtime_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: mean film and episode runtime; short, medium and long films."""
    return ReportSet.from_tables(spark, tables_dir).runtime()


def exclusivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: rows whose title no other provider_id carries, and their share."""
    return ReportSet.from_tables(spark, tables_dir).exclusivity()


def title_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct title text: number of distinct provider_id values carrying it."""
    return R.title_reach(Tables(spark, tables_dir).catalog())


def with_title_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every titled catalog row with its title's provider count."""
    return R.with_title_reach(Tables(spark, tables_dir).catalog())


def with_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog row with a known provider id, plus slug, fee and display name."""
    t = Tables(spark, tables_dir)
    return R.with_provider(t.catalog(), dimension(t.providers()))


def with_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size report with each provider's display name (the slug when unknown)."""
    rs = ReportSet.from_tables(spark, tables_dir)
    return R.with_display_names(rs.size(), rs.providers)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored catalog, every row and value as stored, with its fixed schema."""
    return Tables(spark, tables_dir).catalog()


# ---- Plain-SQL statements of the reports (integer arithmetic, exact half-up rounding).

def half_up(num: str, den: str, places: int) -> str:
    """SQL for num / den (num >= 0 integer, den > 0) rounded half up; NULL when den = 0."""
    scale = 10 ** places
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST((2 * CAST({num} AS HUGEINT) * {scale} + ({den})) // (2 * CAST({den} AS HUGEINT)) "
            f"AS DOUBLE) / {scale} END")


def _signed_half_up(num: str, den: str, places: int) -> str:
    """Like ``half_up`` but for a numerator of either sign (away from zero)."""
    return f"(sign({num}) * ({half_up(f'abs({num})', den, places)}))"


def _pct(a: str, b: str) -> str:
    return half_up(f"100 * ({a})", b, 1)


_JOINED = "catalog c JOIN providers p ON c.provider_id = p.provider_id"
_VOTED = "c.imdb_votes > 1000"

CATALOG_SIZE_SQL = f"""
SELECT p.provider, p.monthly_fee,
       count(*) AS n_titles,
       count(*) FILTER (WHERE c.category = 'filmes') AS n_films,
       count(*) FILTER (WHERE c.category = 'series') AS n_series,
       {_pct("count(*) FILTER (WHERE c.category = 'filmes')", "count(*)")} AS pct_films,
       {_pct("count(*) FILTER (WHERE c.category = 'series')", "count(*)")} AS pct_series
FROM {_JOINED}
GROUP BY p.provider, p.monthly_fee
"""

CATALOG_QUALITY_SQL = f"""
SELECT p.provider,
       {half_up(f"sum(CAST(round(c.imdb_score * 1000000) AS HUGEINT)) FILTER (WHERE {_VOTED})",
                 f"1000000 * count(c.imdb_score) FILTER (WHERE {_VOTED})", 2)} AS avg_score,
       count(*) FILTER (WHERE {_VOTED} AND c.imdb_score >= 7) AS n_7plus,
       count(*) FILTER (WHERE {_VOTED} AND c.imdb_score >= 8) AS n_8plus,
       {_pct(f"count(*) FILTER (WHERE {_VOTED} AND c.imdb_score >= 7)",
             f"count(*) FILTER (WHERE {_VOTED})")} AS pct_7plus,
       {_pct(f"count(*) FILTER (WHERE {_VOTED} AND c.imdb_score >= 8)",
             f"count(*) FILTER (WHERE {_VOTED})")} AS pct_8plus
FROM {_JOINED}
GROUP BY p.provider
"""

CATALOG_RECENCY_SQL = f"""
SELECT p.provider,
       {half_up("sum(c.release_year)", "count(c.release_year)", 1)} AS avg_year,
       count(*) FILTER (WHERE c.release_year >= 2020) AS n_last5,
       count(*) FILTER (WHERE c.release_year >= 2023) AS n_last2,
       {_pct("count(*) FILTER (WHERE c.release_year >= 2020)", "count(c.release_year)")} AS pct_last5,
       {_pct("count(*) FILTER (WHERE c.release_year >= 2023)", "count(c.release_year)")} AS pct_last2
FROM {_JOINED}
GROUP BY p.provider
"""

DECADE_HISTOGRAM_SQL = f"""
SELECT p.provider,
       count(*) FILTER (WHERE c.release_year < 1980) AS pre_1980,
       count(*) FILTER (WHERE c.release_year >= 1980 AND c.release_year < 1990) AS y1980s,
       count(*) FILTER (WHERE c.release_year >= 1990 AND c.release_year < 2000) AS y1990s,
       count(*) FILTER (WHERE c.release_year >= 2000 AND c.release_year < 2010) AS y2000s,
       count(*) FILTER (WHERE c.release_year >= 2010 AND c.release_year < 2020) AS y2010s,
       count(*) FILTER (WHERE c.release_year >= 2020) AS y2020s
FROM {_JOINED}
GROUP BY p.provider
"""

_CENTS = "CAST(round(p.monthly_fee * 100) AS HUGEINT)"


def _cost(count_sql: str) -> str:
    return half_up(f"{_CENTS}", f"100 * ({count_sql})", 2)


COST_BENEFIT_SQL = f"""
SELECT p.provider, p.monthly_fee,
       count(*) AS n_titles,
       {_cost("count(*)")} AS cost_per_title,
       count(*) FILTER (WHERE {_VOTED} AND c.imdb_score >= 7) AS n_7plus,
       {_cost(f"count(*) FILTER (WHERE {_VOTED} AND c.imdb_score >= 7)")} AS cost_per_7plus,
       {_cost("count(*) FILTER (WHERE c.category = 'filmes')")} AS cost_per_film,
       {_cost("count(*) FILTER (WHERE c.category = 'series')")} AS cost_per_series
FROM {_JOINED}
GROUP BY p.provider, p.monthly_fee
"""

RUNTIME_PROFILE_SQL = f"""
SELECT p.provider,
       {_signed_half_up("sum(c.runtime_min) FILTER (WHERE c.category = 'filmes')",
                        "count(c.runtime_min) FILTER (WHERE c.category = 'filmes')", 0)} AS avg_film_min,
       {_signed_half_up("sum(c.runtime_min) FILTER (WHERE c.category = 'series')",
                        "count(c.runtime_min) FILTER (WHERE c.category = 'series')", 0)} AS avg_episode_min,
       count(*) FILTER (WHERE c.category = 'filmes' AND c.runtime_min < 90) AS n_short,
       count(*) FILTER (WHERE c.category = 'filmes' AND c.runtime_min BETWEEN 90 AND 120) AS n_medium,
       count(*) FILTER (WHERE c.category = 'filmes' AND c.runtime_min > 120) AS n_long
FROM {_JOINED}
GROUP BY p.provider
"""

TITLE_REACH_SQL = """
SELECT title, count(DISTINCT provider_id) AS n_providers
FROM catalog WHERE title IS NOT NULL
GROUP BY title
"""

WITH_TITLE_REACH_SQL = f"""
SELECT c.id, c.provider_id, c.category, c.title, r.n_providers
FROM catalog c JOIN ({TITLE_REACH_SQL}) r ON c.title = r.title
"""

EXCLUSIVITY_SQL = f"""
SELECT p.provider,
       count(*) FILTER (WHERE r.n_providers = 1) AS n_exclusive,
       count(*) AS n_titles,
       {_pct("count(*) FILTER (WHERE r.n_providers = 1)", "count(*)")} AS pct_exclusive
FROM catalog c
JOIN ({TITLE_REACH_SQL}) r ON c.title = r.title
JOIN providers p ON c.provider_id = p.provider_id
GROUP BY p.provider
"""

WITH_PROVIDER_SQL = """
SELECT c.*, p.provider, p.monthly_fee, p.display_name
FROM catalog c JOIN providers p ON c.provider_id = p.provider_id
"""

WITH_DISPLAY_NAMES_SQL = f"""
SELECT s.*, coalesce(p.display_name, s.provider) AS display_name
FROM ({CATALOG_SIZE_SQL}) s LEFT JOIN providers p ON s.provider = p.provider
"""

READ_CATALOG_SQL = "SELECT * FROM catalog"


def age_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider and age rating: rows and their share of the provider's rows."""
    t = Tables(spark, tables_dir)
    return R.age_rating_profile(t.catalog(), dimension(t.providers()))


AGE_RATING_PROFILE_SQL = f"""
SELECT p.provider, c.age_rating, count(*) AS n_titles,
       {_pct("count(*)", "sum(count(*)) OVER (PARTITION BY c.provider_id)")} AS pct_titles
FROM {_JOINED}
GROUP BY p.provider, c.provider_id, c.age_rating
"""


def subscription_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every two services cost together, and how many titles they offer and share."""
    t = Tables(spark, tables_dir)
    return R.subscription_pairs(t.catalog(), dimension(t.providers()))


SUBSCRIPTION_PAIRS_SQL = f"""
WITH offers AS (SELECT DISTINCT p.provider_id, p.provider, p.monthly_fee, c.title FROM {_JOINED} WHERE c.title IS NOT NULL),
each AS (SELECT provider_id, provider, monthly_fee, count(*) AS n FROM offers GROUP BY ALL),
pairs AS (
  SELECT a.provider_id AS provider_id_a, b.provider_id AS provider_id_b, a.provider AS provider_a, b.provider AS provider_b,
         a.n AS n_titles_a, b.n AS n_titles_b,
         (SELECT count(*) FROM offers x JOIN offers y ON x.title = y.title
          WHERE x.provider_id = a.provider_id AND y.provider_id = b.provider_id) AS n_shared,
         a.monthly_fee + b.monthly_fee AS monthly_fee
  FROM each a JOIN each b ON a.provider_id < b.provider_id),
counted AS (SELECT *, n_titles_a + n_titles_b - n_shared AS n_titles FROM pairs)
SELECT provider_id_a, provider_id_b, provider_a, provider_b, n_titles_a, n_titles_b, n_shared, n_titles,
       {_pct("n_shared", "n_titles")} AS pct_shared, monthly_fee,
       {half_up("CAST(monthly_fee * 100 AS BIGINT)", "100 * n_titles", 2)} AS cost_per_title
FROM counted
"""


def service_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sets of services that no other set beats on both fee and titles."""
    t = Tables(spark, tables_dir)
    return R.service_bundles(t.catalog(), t.providers())


def title_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title with the group of differently written titles that are the same film or series."""
    t = Tables(spark, tables_dir)
    return M.title_matches(t.catalog(), t.providers())


def similar_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five titles with the most similar synopsis for every title, and who offers them."""
    t = Tables(spark, tables_dir)
    return similar.similar_titles(t.catalog(), t.providers())


SERVICE_BUNDLES_SQL = f"""
WITH offers AS (
  SELECT DISTINCT p.provider, p.monthly_fee, c.title FROM {_JOINED} WHERE c.title IS NOT NULL AND p.monthly_fee IS NOT NULL),
service AS (
  SELECT provider, monthly_fee, 1 << (row_number() OVER (ORDER BY provider) - 1)::INTEGER AS bit
  FROM (SELECT DISTINCT provider, monthly_fee FROM offers)),
mask AS (
  SELECT m, count(*) AS n FROM (SELECT title, sum(bit)::INTEGER AS m FROM offers JOIN service USING (provider) GROUP BY title)
  GROUP BY m),
bundle AS (SELECT unnest(range(1, (SELECT sum(bit) + 1 FROM service)::BIGINT))::INTEGER AS b),
priced AS (
  SELECT string_agg(provider, ',' ORDER BY provider) AS providers, count(*) AS n_providers,
         CAST(sum(monthly_fee) AS DECIMAL(12,2)) AS monthly_fee, (SELECT sum(n)::BIGINT FROM mask WHERE m & b <> 0) AS n_titles
  FROM bundle JOIN service ON b & bit <> 0 GROUP BY b)
SELECT * FROM priced p WHERE NOT EXISTS (
  SELECT 1 FROM priced o WHERE o.monthly_fee <= p.monthly_fee AND o.n_titles >= p.n_titles
    AND (o.monthly_fee < p.monthly_fee OR o.n_titles > p.n_titles))
"""
