"""Dashboard jobs: long-form series, scores, rankings, leaders and whole pages.

Each job takes ``(spark, tables_dir)`` (plus a provider selection where the page
has one) and builds on one ``ReportSet``, so every page scans the catalog at most
twice: for the shared per-provider aggregate and for title reach.
``selected=None`` means every provider, as the dashboard starts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import reshape as RS
from reelscope.operators import scores as SC
from reelscope.operators.reports import with_display_names
from reelscope.plans import reports as _R
from reelscope.plans.reports import ReportSet


def _rs(spark: SparkSession, tables_dir: str) -> ReportSet:
    return ReportSet.from_tables(spark, tables_dir)


def _shared(spark: SparkSession, tables_dir: str) -> ReportSet:
    """A report set whose aggregates are computed once, for jobs combining several reports."""
    return ReportSet.from_tables(spark, tables_dir, materialize=True)


def _inputs(rs: ReportSet) -> DataFrame:
    return SC.score_inputs(rs.size(), rs.quality(), rs.cost(), rs.recency(), rs.exclusivity())


def _select(df: DataFrame, selected: Sequence[str] | None) -> DataFrame:
    return df if selected is None else RS.select_providers(df, selected)


# ---- Long-form series.

def category_counts_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film and series counts per provider, one row per category label."""
    return RS.category_counts_long(_rs(spark, tables_dir).size())


def quality_shares_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of well-voted titles scoring 7+ and 8+, one row per label."""
    return RS.quality_shares_long(_rs(spark, tables_dir).quality())


def quality_counts_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of well-voted titles scoring 7+ and 8+, one row per label."""
    return RS.quality_counts_long(_rs(spark, tables_dir).quality())


def recency_shares_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of titles from the last five and two years, one row per label."""
    return RS.recency_shares_long(_rs(spark, tables_dir).recency())


def decades_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release-decade counts per provider, one row per decade label."""
    return RS.decades_long(_rs(spark, tables_dir).decades())


def cost_by_quality_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee per title and per 7+ title, one row per label."""
    return RS.cost_by_quality_long(_rs(spark, tables_dir).cost())


def cost_by_category_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee per film and per series, one row per label."""
    return RS.cost_by_category_long(_rs(spark, tables_dir).cost())


def runtime_bands_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short, medium and long film counts, one row per band label."""
    return RS.runtime_bands_long(_rs(spark, tables_dir).runtime())


def _shares(rs: ReportSet) -> DataFrame:
    category = RS.share_within_provider(RS.category_counts_long(rs.size()), "category")
    bands = RS.share_within_provider(RS.runtime_bands_long(rs.runtime()), "runtime_band")
    return category.unionByName(bands)


def share_within_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each slice's share of its provider's total, for the category split and runtime bands."""
    return _shares(_shared(spark, tables_dir)).select("series", "provider", "metric", "value", "share")


def provider_slices(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """One provider's runtime-band rows, as drawn in that provider's chart.

    With no name, the distinct providers that have a chart.
    """
    return RS.provider_slices(RS.runtime_bands_long(_rs(spark, tables_dir).runtime()), name)


def select_providers(spark: SparkSession, tables_dir: str,
                     selected: Sequence[str] | None = None) -> DataFrame:
    """The quality report restricted to the chosen providers."""
    return _select(_rs(spark, tables_dir).quality(), selected)


# ---- Scores and comparisons.

def overview_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five scores per provider: quantity, quality, cost, recency, exclusivity."""
    return SC.overview_scores(_inputs(_shared(spark, tables_dir)))


def comparison_scores(spark: SparkSession, tables_dir: str,
                      selected: Sequence[str] | None = None) -> DataFrame:
    """Overview scores plus diversity for the chosen providers (maxima over all)."""
    return SC.comparison_scores(_inputs(_shared(spark, tables_dir)), selected)


def value_index(spark: SparkSession, tables_dir: str,
                selected: Sequence[str] | None = None) -> DataFrame:
    """Weighted value index and index per unit of fee for the chosen providers."""
    return SC.value_index(_inputs(_shared(spark, tables_dir)), selected)


def _comparison(rs: ReportSet, selected: Sequence[str] | None) -> DataFrame:
    return SC.comparison_table(rs.size(), rs.quality(), rs.cost(), rs.recency(), rs.runtime(),
                               rs.exclusivity(), selected)


def comparison_table(spark: SparkSession, tables_dir: str,
                     selected: Sequence[str] | None = None) -> DataFrame:
    """Eleven headline columns per chosen provider, matched on provider."""
    return _comparison(_shared(spark, tables_dir), selected)


def best_in_column(spark: SparkSession, tables_dir: str,
                   selected: Sequence[str] | None = None) -> DataFrame:
    """Flags for the best of seven comparison columns among the chosen providers."""
    return SC.best_in_column(_comparison(_shared(spark, tables_dir), selected))


def min_max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, film and series counts of the size report rescaled to 0-10."""
    return SC.min_max_scale(_rs(spark, tables_dir).size(), ["n_titles", "n_films", "n_series"])


def price_vs_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee, title count and mean score per provider, side by side."""
    rs = _shared(spark, tables_dir)
    return SC.price_vs_quality(rs.cost(), rs.quality())


# ---- Rankings and leaders.

def ordered_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row positions of the six sorted reports, NULL placement and ties fixed."""
    return SC.report_positions(_shared(spark, tables_dir).all())


def size_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers by title count, largest first."""
    return SC.size_ranking(_rs(spark, tables_dir).size())


def _leaders(rs: ReportSet) -> DataFrame:
    leaders = SC.headline_leaders(rs.all())
    names = rs.providers.select(F.col("provider").alias("_p"), F.col("display_name").alias("_dn"))
    out = leaders.join(names, leaders["leader"] == names["_p"], "left")
    return out.select("metric", "leader", F.coalesce("_dn", "leader").alias("display_name"), "value")


def headline_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leader of the four headline cards, computed from the reports."""
    return _leaders(_shared(spark, tables_dir))


def dashboard_report_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven reports of one dashboard run as (report, provider, metric, value) rows."""
    rs = _shared(spark, tables_dir)
    named = with_display_names(report_rows(rs), rs.providers)
    return named.select("report", "provider", "display_name", "metric", "value")


def report_rows(rs: ReportSet) -> DataFrame:
    """All seven reports as (report, provider, metric, value) rows."""
    parts = []
    for name, report in rs.all().items():
        metrics = {c: c for c in report.columns if c != "provider"}
        typed = report.select("provider", *[F.col(c).cast("double").alias(c) for c in metrics])
        parts.append(RS.to_long(typed, metrics).select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, parts)


# ---- Pages.

def overview_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size ranking, five scores and the headline cards each provider leads."""
    rs = _shared(spark, tables_dir)
    ranking = SC.size_ranking(rs.size())
    scores = SC.overview_scores(_inputs(rs))
    leads = (_leaders(rs).groupBy(F.col("leader").alias("provider"))
             .agg(F.array_sort(F.collect_list("metric")).alias("leads")))
    page = ranking.join(scores, "provider", "left").join(leads, "provider", "left")
    page = with_display_names(page, rs.providers)
    empty = F.array().cast("array<string>")
    return page.select("provider", "display_name", "n_titles", "position", "quantity", "quality",
                       "cost", "recency", "exclusivity", F.coalesce("leads", empty).alias("leads"))


def comparison_page(spark: SparkSession, tables_dir: str,
                    selected: Sequence[str] | None = None) -> DataFrame:
    """Headline table, six scores, value index and best-value flags for the chosen providers."""
    rs = _shared(spark, tables_dir)
    table = _comparison(rs, selected)
    inputs = _inputs(rs)
    scores = SC.comparison_scores(inputs, selected)
    index = SC.value_index(inputs, selected).drop("monthly_fee")
    best = SC.best_in_column(table)
    page = table.join(scores, "provider", "left").join(index, "provider", "left").join(best, "provider", "left")
    page = with_display_names(page, rs.providers)
    cols = ["provider", "display_name"] + [c for c in table.columns if c != "provider"] + \
        ["quantity", "quality", "cost", "recency", "exclusivity", "diversity", "value_index",
         "value_per_fee"] + [c for c in best.columns if c != "provider"]
    return page.select(*cols)


def size_diversity_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title counts with each provider's film and series split and shares."""
    rs = _rs(spark, tables_dir)
    size = rs.size()
    split = RS.share_within_provider(RS.category_counts_long(size), "category")
    page = size.select("provider", "n_titles", "pct_series").join(split, "provider", "inner")
    page = with_display_names(page, rs.providers)
    return page.select("provider", "display_name", "n_titles", "pct_series", "metric", "value", "share")


def quality_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score and, per threshold, counts and shares of well-voted titles."""
    rs = _shared(spark, tables_dir)
    q = rs.quality()
    counts = RS.quality_counts_long(q).withColumnRenamed("value", "n")
    shares = RS.quality_shares_long(q).withColumnRenamed("value", "pct")
    page = (q.select("provider", "avg_score").join(counts, "provider", "inner")
            .join(shares, ["provider", "metric"], "inner"))
    page = with_display_names(page, rs.providers)
    return page.select("provider", "display_name", "avg_score", "metric", "n", "pct")


def recency_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean year, recent shares and the release-decade distribution per provider."""
    rs = _shared(spark, tables_dir)
    decades = RS.decades_long(rs.decades())
    page = decades.join(rs.recency().select("provider", "avg_year", "pct_last5", "pct_last2"),
                        "provider", "left")
    page = with_display_names(page, rs.providers)
    return page.select("provider", "display_name", "avg_year", "pct_last5", "pct_last2", "metric", "value")


def cost_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fees, cost per title group and the price-versus-quality pairing per provider."""
    rs = _shared(spark, tables_dir)
    cost = rs.cost()
    series = (RS.cost_by_quality_long(cost).select(F.lit("quality").alias("chart"), "*")
              .unionByName(RS.cost_by_category_long(cost).select(F.lit("category").alias("chart"), "*")))
    pvq = SC.price_vs_quality(cost, rs.quality()).select("provider", "avg_score")
    page = (cost.select("provider", "monthly_fee", "n_titles").join(series, "provider", "inner")
            .join(pvq, "provider", "left"))
    page = with_display_names(page, rs.providers)
    return page.select("provider", "display_name", "monthly_fee", "n_titles", "avg_score", "chart",
                       "metric", F.col("value").alias("cost"))


def technical_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runtime means, film runtime bands with shares, and exclusivity per provider."""
    rs = _shared(spark, tables_dir)
    runtime = rs.runtime()
    bands = RS.share_within_provider(RS.runtime_bands_long(runtime), "runtime_band")
    page = (runtime.select("provider", "avg_film_min", "avg_episode_min")
            .join(bands, "provider", "inner")
            .join(rs.exclusivity().select("provider", "n_exclusive", "pct_exclusive"), "provider", "left"))
    page = with_display_names(page, rs.providers)
    return page.select("provider", "display_name", "avg_film_min", "avg_episode_min", "metric", "value",
                       "share", "n_exclusive", "pct_exclusive")


# ---- Plain-SQL statements of the dashboard jobs, built on the report statements.


def _long_sql(report_sql: str, labels: dict[str, str]) -> str:
    parts = [f"SELECT provider, '{label}' AS metric, {col} AS value FROM ({report_sql}) r"
             for col, label in labels.items()]
    return "\nUNION ALL\n".join(parts)


CATEGORY_COUNTS_LONG_SQL = _long_sql(_R.CATALOG_SIZE_SQL, RS.CATEGORY_LABELS)
QUALITY_SHARES_LONG_SQL = _long_sql(_R.CATALOG_QUALITY_SQL, RS.QUALITY_LABELS_PCT)
QUALITY_COUNTS_LONG_SQL = _long_sql(_R.CATALOG_QUALITY_SQL, RS.QUALITY_LABELS_N)
RECENCY_SHARES_LONG_SQL = _long_sql(_R.CATALOG_RECENCY_SQL, RS.RECENCY_LABELS)
DECADES_LONG_SQL = _long_sql(_R.DECADE_HISTOGRAM_SQL, RS.DECADE_LABELS)
COST_BY_QUALITY_LONG_SQL = _long_sql(_R.COST_BENEFIT_SQL, RS.COST_QUALITY_LABELS)
COST_BY_CATEGORY_LONG_SQL = _long_sql(_R.COST_BENEFIT_SQL, RS.COST_CATEGORY_LABELS)
RUNTIME_BANDS_LONG_SQL = _long_sql(_R.RUNTIME_PROFILE_SQL, RS.RUNTIME_BAND_LABELS)


def _share_sql(series: str, long_sql: str) -> str:
    return (f"SELECT '{series}' AS series, provider, metric, value, "
            f"CAST(100 * value AS DOUBLE) / NULLIF(CAST(SUM(COALESCE(value, 0)) OVER (PARTITION BY provider) "
            f"AS DOUBLE), 0) AS share FROM ({long_sql}) l")


SHARE_WITHIN_PROVIDER_SQL = (_share_sql("category", CATEGORY_COUNTS_LONG_SQL) + "\nUNION ALL\n"
                             + _share_sql("runtime_band", RUNTIME_BANDS_LONG_SQL))

SCORE_INPUTS_SQL = f"""
SELECT s.provider, s.monthly_fee, s.n_titles, s.pct_series, q.avg_score, c.cost_per_title, r.pct_last5,
       e.pct_exclusive,
       MAX(CAST(s.n_titles AS DOUBLE)) OVER () AS max_titles,
       MAX(c.cost_per_title) OVER () AS max_cost
FROM ({_R.CATALOG_SIZE_SQL}) s
LEFT JOIN ({_R.CATALOG_QUALITY_SQL}) q ON q.provider = s.provider
LEFT JOIN ({_R.COST_BENEFIT_SQL}) c ON c.provider = s.provider
LEFT JOIN ({_R.CATALOG_RECENCY_SQL}) r ON r.provider = s.provider
LEFT JOIN ({_R.EXCLUSIVITY_SQL}) e ON e.provider = s.provider
"""

_SCORES = """CAST(n_titles AS DOUBLE) / max_titles * 10 AS quantity,
       (avg_score - 6) / 2 * 10 AS quality,
       CASE WHEN max_cost <> 0 THEN 10.0 - cost_per_title / max_cost * 10 END AS cost,
       pct_last5 / 10 AS recency,
       pct_exclusive / 10 AS exclusivity"""

OVERVIEW_SCORES_SQL = f"SELECT provider, {_SCORES} FROM ({SCORE_INPUTS_SQL}) i"

COMPARISON_SCORES_ALL_SQL = (f"SELECT provider, {_SCORES}, 5.0 + (pct_series - 50) / 10 AS diversity "
                             f"FROM ({SCORE_INPUTS_SQL}) i")

VALUE_INDEX_ALL_SQL = f"""
SELECT provider, monthly_fee, value_index,
       CASE WHEN monthly_fee <> 0 THEN value_index / CAST(monthly_fee AS DOUBLE) END AS value_per_fee
FROM (SELECT provider, monthly_fee,
             CAST(n_titles AS DOUBLE) / max_titles * 3 + (avg_score - 6) / 2 * 3
             + pct_last5 / 100 * 2 + pct_exclusive / 100 * 2 AS value_index
      FROM ({SCORE_INPUTS_SQL}) i) v
"""

COMPARISON_TABLE_ALL_SQL = f"""
SELECT s.provider, c.monthly_fee, s.n_titles, s.pct_films, s.pct_series, q.avg_score, q.pct_7plus,
       r.pct_last5, t.avg_film_min, e.pct_exclusive, c.cost_per_title
FROM ({_R.CATALOG_SIZE_SQL}) s
LEFT JOIN ({_R.COST_BENEFIT_SQL}) c ON c.provider = s.provider
LEFT JOIN ({_R.CATALOG_QUALITY_SQL}) q ON q.provider = s.provider
LEFT JOIN ({_R.CATALOG_RECENCY_SQL}) r ON r.provider = s.provider
LEFT JOIN ({_R.RUNTIME_PROFILE_SQL}) t ON t.provider = s.provider
LEFT JOIN ({_R.EXCLUSIVITY_SQL}) e ON e.provider = s.provider
"""


def best_in_column_sql(comparison_sql: str) -> str:
    """Best-value flags over the rows of a comparison-table statement."""
    high = [f"COALESCE({c} = MAX({c}) OVER (), FALSE) AS best_{c}" for c in SC.BEST_HIGH]
    low = [f"COALESCE({c} = MIN({c}) OVER (), FALSE) AS best_{c}" for c in SC.BEST_LOW]
    return f"SELECT provider, {', '.join(high + low)} FROM ({comparison_sql}) t"


MIN_MAX_SCALE_SQL = f"""
SELECT provider,
       {", ".join(f"CASE WHEN MAX({c}) OVER () <> MIN({c}) OVER () THEN CAST({c} - MIN({c}) OVER () AS DOUBLE) / "
                  f"(MAX({c}) OVER () - MIN({c}) OVER ()) * 10 END AS scaled_{c}"
                  for c in ("n_titles", "n_films", "n_series"))}
FROM ({_R.CATALOG_SIZE_SQL}) s
"""

PRICE_VS_QUALITY_SQL = f"""
SELECT c.provider, c.monthly_fee, c.n_titles, q.avg_score
FROM ({_R.COST_BENEFIT_SQL}) c JOIN ({_R.CATALOG_QUALITY_SQL}) q ON q.provider = c.provider
"""

SIZE_RANKING_SQL = f"""
SELECT provider, n_titles, CAST(ROW_NUMBER() OVER (ORDER BY n_titles DESC NULLS FIRST, provider) AS INT) AS position
FROM ({_R.CATALOG_SIZE_SQL}) s
"""


def _positions_sql(name: str, report_sql: str, order: str) -> str:
    return (f"SELECT '{name}' AS report, provider, CAST(ROW_NUMBER() OVER (ORDER BY {order}provider) AS INT) "
            f"AS position FROM ({report_sql}) r")


ORDERED_REPORTS_SQL = "\nUNION ALL\n".join([
    _positions_sql("catalog_size", _R.CATALOG_SIZE_SQL, "n_titles DESC NULLS FIRST, "),
    _positions_sql("catalog_quality", _R.CATALOG_QUALITY_SQL, "avg_score DESC NULLS FIRST, "),
    _positions_sql("catalog_recency", _R.CATALOG_RECENCY_SQL, "avg_year DESC NULLS FIRST, "),
    _positions_sql("cost_benefit", _R.COST_BENEFIT_SQL, "cost_per_title ASC NULLS LAST, "),
    _positions_sql("runtime_profile", _R.RUNTIME_PROFILE_SQL, ""),
    _positions_sql("exclusivity", _R.EXCLUSIVITY_SQL, "pct_exclusive DESC NULLS FIRST, "),
])

HEADLINE_LEADERS_SQL = f"""
WITH v AS (
  SELECT 'n_titles' AS metric, provider, CAST(n_titles AS DOUBLE) AS value, -CAST(n_titles AS DOUBLE) AS k
    FROM ({_R.CATALOG_SIZE_SQL}) a
  UNION ALL SELECT 'cost_per_title', provider, cost_per_title, cost_per_title FROM ({_R.COST_BENEFIT_SQL}) b
  UNION ALL SELECT 'avg_score', provider, avg_score, -avg_score FROM ({_R.CATALOG_QUALITY_SQL}) c
  UNION ALL SELECT 'pct_last5', provider, pct_last5, -pct_last5 FROM ({_R.CATALOG_RECENCY_SQL}) d
), top AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY metric ORDER BY k ASC NULLS LAST, provider) AS rn FROM v
)
SELECT metric, top.provider AS leader, COALESCE(p.display_name, top.provider) AS display_name, value
FROM top LEFT JOIN providers p ON p.provider = top.provider
WHERE rn = 1
"""


def _named(sql: str) -> str:
    """Add the display name (the slug when unknown) to a statement with a provider column."""
    return (f"SELECT x.*, COALESCE(p.display_name, x.provider) AS display_name FROM ({sql}) x "
            f"LEFT JOIN providers p ON p.provider = x.provider")


SIZE_DIVERSITY_PAGE_SQL = f"""
SELECT s.provider, s.display_name, s.n_titles, s.pct_series, l.metric, l.value, l.share
FROM ({_named(_R.CATALOG_SIZE_SQL)}) s
JOIN ({_share_sql("category", CATEGORY_COUNTS_LONG_SQL)}) l ON l.provider = s.provider
"""

QUALITY_PAGE_SQL = f"""
SELECT q.provider, q.display_name, q.avg_score, n.metric, n.value AS n, p.value AS pct
FROM ({_named(_R.CATALOG_QUALITY_SQL)}) q
JOIN ({QUALITY_COUNTS_LONG_SQL}) n ON n.provider = q.provider
JOIN ({QUALITY_SHARES_LONG_SQL}) p ON p.provider = q.provider AND p.metric = n.metric
"""

RECENCY_PAGE_SQL = f"""
SELECT d.provider, COALESCE(pr.display_name, d.provider) AS display_name, r.avg_year, r.pct_last5, r.pct_last2,
       d.metric, d.value
FROM ({DECADES_LONG_SQL}) d
LEFT JOIN ({_R.CATALOG_RECENCY_SQL}) r ON r.provider = d.provider
LEFT JOIN providers pr ON pr.provider = d.provider
"""

COST_PAGE_SQL = f"""
SELECT c.provider, c.display_name, c.monthly_fee, c.n_titles, v.avg_score, l.chart, l.metric, l.value AS cost
FROM ({_named(_R.COST_BENEFIT_SQL)}) c
JOIN (SELECT 'quality' AS chart, * FROM ({COST_BY_QUALITY_LONG_SQL}) a
      UNION ALL SELECT 'category' AS chart, * FROM ({COST_BY_CATEGORY_LONG_SQL}) b) l ON l.provider = c.provider
LEFT JOIN ({PRICE_VS_QUALITY_SQL}) v ON v.provider = c.provider
"""

TECHNICAL_PAGE_SQL = f"""
SELECT r.provider, r.display_name, r.avg_film_min, r.avg_episode_min, b.metric, b.value, b.share,
       e.n_exclusive, e.pct_exclusive
FROM ({_named(_R.RUNTIME_PROFILE_SQL)}) r
JOIN ({_share_sql("runtime_band", RUNTIME_BANDS_LONG_SQL)}) b ON b.provider = r.provider
LEFT JOIN ({_R.EXCLUSIVITY_SQL}) e ON e.provider = r.provider
"""

# Report statements and their columns after provider, in dashboard order.
_REPORT_STATEMENTS = {
    "catalog_size": (_R.CATALOG_SIZE_SQL, ["monthly_fee", "n_titles", "n_films", "n_series", "pct_films",
                                           "pct_series"]),
    "catalog_quality": (_R.CATALOG_QUALITY_SQL, ["avg_score", "n_7plus", "n_8plus", "pct_7plus", "pct_8plus"]),
    "catalog_recency": (_R.CATALOG_RECENCY_SQL, ["avg_year", "n_last5", "n_last2", "pct_last5", "pct_last2"]),
    "decade_histogram": (_R.DECADE_HISTOGRAM_SQL, ["pre_1980", "y1980s", "y1990s", "y2000s", "y2010s",
                                                   "y2020s"]),
    "cost_benefit": (_R.COST_BENEFIT_SQL, ["monthly_fee", "n_titles", "cost_per_title", "n_7plus",
                                           "cost_per_7plus", "cost_per_film", "cost_per_series"]),
    "runtime_profile": (_R.RUNTIME_PROFILE_SQL, ["avg_film_min", "avg_episode_min", "n_short", "n_medium",
                                                 "n_long"]),
    "exclusivity": (_R.EXCLUSIVITY_SQL, ["n_exclusive", "n_titles", "pct_exclusive"]),
}

DASHBOARD_REPORT_SET_SQL = _named("\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, provider, '{col}' AS metric, CAST({col} AS DOUBLE) AS value FROM ({sql}) r{i}"
    for i, (name, (sql, cols)) in enumerate(_REPORT_STATEMENTS.items()) for col in cols))
DASHBOARD_REPORT_SET_SQL = (f"SELECT report, provider, display_name, metric, value "
                            f"FROM ({DASHBOARD_REPORT_SET_SQL}) s")

OVERVIEW_PAGE_SQL = f"""
SELECT r.provider, COALESCE(p.display_name, r.provider) AS display_name, r.n_titles, r.position,
       s.quantity, s.quality, s.cost, s.recency, s.exclusivity,
       COALESCE(l.leads, CAST([] AS VARCHAR[])) AS leads
FROM ({SIZE_RANKING_SQL}) r
LEFT JOIN ({OVERVIEW_SCORES_SQL}) s ON s.provider = r.provider
LEFT JOIN (SELECT leader, list_sort(list(metric)) AS leads FROM ({HEADLINE_LEADERS_SQL}) h GROUP BY leader) l
  ON l.leader = r.provider
LEFT JOIN providers p ON p.provider = r.provider
"""


def comparison_page_sql(selected_where: str) -> str:
    """The comparison page over the providers a ``provider IN (...)`` condition keeps."""
    chosen = f"WHERE t.provider IN {selected_where}"
    table = f"SELECT * FROM ({COMPARISON_TABLE_ALL_SQL}) t {chosen}"
    return f"""
SELECT t.provider, COALESCE(p.display_name, t.provider) AS display_name, t.monthly_fee, t.n_titles, t.pct_films,
       t.pct_series, t.avg_score, t.pct_7plus, t.pct_last5, t.avg_film_min, t.pct_exclusive, t.cost_per_title,
       s.quantity, s.quality, s.cost, s.recency, s.exclusivity, s.diversity, v.value_index, v.value_per_fee,
       b.best_n_titles, b.best_avg_score, b.best_pct_7plus, b.best_pct_last5, b.best_pct_exclusive,
       b.best_monthly_fee, b.best_cost_per_title
FROM ({table}) t
LEFT JOIN ({COMPARISON_SCORES_ALL_SQL}) s ON s.provider = t.provider
LEFT JOIN ({VALUE_INDEX_ALL_SQL}) v ON v.provider = t.provider
LEFT JOIN ({best_in_column_sql(table)}) b ON b.provider = t.provider
LEFT JOIN providers p ON p.provider = t.provider
"""
