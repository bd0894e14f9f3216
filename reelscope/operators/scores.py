"""Scorecards, comparisons, rankings and leaders built from the reports.

Every combination of reports is a join on ``provider``, never a match by row
position, so each provider keeps its own numbers whatever order a report is in.
Maxima and minima that compare providers are windows over the per-provider rows:
there is one row per provider, bounded by the size-checked provider dimension,
so gathering them in one window partition is cheap.

Scores use the already rounded report values as doubles and are neither rounded
nor clamped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.numeric import safe_div
from reelscope.operators.reshape import select_providers


def _all() -> Window:
    """A window over all given rows (one row per provider here)."""
    return Window.partitionBy()

# Weights of the value index: quantity, quality, recency, exclusivity.
VALUE_WEIGHTS = (3, 3, 2, 2)


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def score_inputs(size: DataFrame, quality: DataFrame, cost: DataFrame,
                 recency: DataFrame, exclusivity: DataFrame) -> DataFrame:
    """One row per provider of the size report with every score input, matched on provider.

    A provider missing from a report gets NULL inputs from it.
    """
    return (size.select("provider", "monthly_fee", "n_titles", "pct_series")
            .join(quality.select("provider", "avg_score"), "provider", "left")
            .join(cost.select("provider", "cost_per_title"), "provider", "left")
            .join(recency.select("provider", "pct_last5"), "provider", "left")
            .join(exclusivity.select("provider", "pct_exclusive"), "provider", "left"))


def _with_maxima(inputs: DataFrame) -> DataFrame:
    return (inputs.withColumn("_max_titles", F.max(_d("n_titles")).over(_all()))
            .withColumn("_max_cost", F.max(_d("cost_per_title")).over(_all())))


def _scores(df: DataFrame) -> list[Column]:
    max_cost = F.col("_max_cost")
    cost = F.when(max_cost != 0, F.lit(10.0) - _d("cost_per_title") / max_cost * 10)
    return [
        (safe_div(_d("n_titles"), F.col("_max_titles")) * 10).alias("quantity"),
        ((_d("avg_score") - 6) / 2 * 10).alias("quality"),
        cost.alias("cost"),
        (_d("pct_last5") / 10).alias("recency"),
        (_d("pct_exclusive") / 10).alias("exclusivity"),
    ]


def overview_scores(inputs: DataFrame) -> DataFrame:
    """Quantity, quality, cost, recency and exclusivity scores for every provider."""
    df = _with_maxima(inputs)
    return df.select("provider", *_scores(df))


def _keep(df: DataFrame, selected: Sequence[str] | None) -> DataFrame:
    return df if selected is None else select_providers(df, selected)


def comparison_scores(inputs: DataFrame, selected: Sequence[str] | None = None) -> DataFrame:
    """The overview scores plus diversity, for the selected providers.

    Maxima come from all providers: the window runs before the selection.
    """
    df = _with_maxima(inputs)
    scored = df.select("provider", *_scores(df),
                       (F.lit(5.0) + (_d("pct_series") - 50) / 10).alias("diversity"))
    return _keep(scored, selected)


def value_index(inputs: DataFrame, selected: Sequence[str] | None = None,
                weights: tuple[int, int, int, int] = VALUE_WEIGHTS) -> DataFrame:
    """Weighted value index and index per unit of monthly fee, for the selected providers."""
    wq, wl, wr, we = weights
    df = _with_maxima(inputs)
    index = (safe_div(_d("n_titles"), F.col("_max_titles")) * wq
             + (_d("avg_score") - 6) / 2 * wl
             + _d("pct_last5") / 100 * wr
             + _d("pct_exclusive") / 100 * we)
    out = df.select("provider", "monthly_fee", index.alias("value_index"))
    out = out.withColumn("value_per_fee", safe_div(F.col("value_index"), F.col("monthly_fee")))
    return _keep(out, selected)


def comparison_table(size: DataFrame, quality: DataFrame, cost: DataFrame, recency: DataFrame,
                     runtime: DataFrame, exclusivity: DataFrame,
                     selected: Sequence[str] | None = None) -> DataFrame:
    """Eleven headline columns per provider of the size report, matched on provider."""
    base = _keep(size, selected)
    return (base.select("provider", "n_titles", "pct_films", "pct_series")
            .join(cost.select("provider", "monthly_fee", "cost_per_title"), "provider", "left")
            .join(quality.select("provider", "avg_score", "pct_7plus"), "provider", "left")
            .join(recency.select("provider", "pct_last5"), "provider", "left")
            .join(runtime.select("provider", "avg_film_min"), "provider", "left")
            .join(exclusivity.select("provider", "pct_exclusive"), "provider", "left")
            .select("provider", "monthly_fee", "n_titles", "pct_films", "pct_series", "avg_score",
                    "pct_7plus", "pct_last5", "avg_film_min", "pct_exclusive", "cost_per_title"))


# Columns where the highest value is best, and where the lowest is.
BEST_HIGH = ("n_titles", "avg_score", "pct_7plus", "pct_last5", "pct_exclusive")
BEST_LOW = ("monthly_fee", "cost_per_title")


def best_in_column(comparison: DataFrame) -> DataFrame:
    """Flag each column's best value among the given rows; all ties flagged, NULL never."""
    flags = []
    for c in BEST_HIGH:
        flags.append(F.coalesce(F.col(c) == F.max(c).over(_all()), F.lit(False)).alias(f"best_{c}"))
    for c in BEST_LOW:
        flags.append(F.coalesce(F.col(c) == F.min(c).over(_all()), F.lit(False)).alias(f"best_{c}"))
    return comparison.select("provider", *flags)


def min_max_scale(df: DataFrame, cols: Sequence[str], key: str = "provider") -> DataFrame:
    """``(c - min) / (max - min) * 10`` per column; a constant column gives NULL."""
    out = []
    for c in cols:
        lo, hi = F.min(_d(c)).over(_all()), F.max(_d(c)).over(_all())
        out.append((safe_div(_d(c) - lo, hi - lo) * 10).alias(f"scaled_{c}"))
    return df.select(key, *out)


def price_vs_quality(cost: DataFrame, quality: DataFrame) -> DataFrame:
    """Fee, title count and mean score of the providers present in both reports."""
    return (cost.select("provider", "monthly_fee", "n_titles")
            .join(quality.select("provider", "avg_score"), "provider", "inner"))


def rank_by(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """1-based positions in ``order``, ties broken by provider (code-point order)."""
    w = Window.orderBy(*order, F.col("provider").asc())
    return df.withColumn(position, F.row_number().over(w))


# Sort order of each report (the dashboard's, with its NULL placement made explicit).
# Descending keys put NULLs first and ascending keys put them last.
REPORT_ORDER = {
    "catalog_size": [("n_titles", "desc")],
    "catalog_quality": [("avg_score", "desc")],
    "catalog_recency": [("avg_year", "desc")],
    "cost_benefit": [("cost_per_title", "asc")],
    "runtime_profile": [],
    "exclusivity": [("pct_exclusive", "desc")],
}


def report_order(name: str) -> list[Column]:
    """Sort keys of a report, without the provider tie-break."""
    return [F.col(c).desc_nulls_first() if d == "desc" else F.col(c).asc_nulls_last()
            for c, d in REPORT_ORDER[name]]


def order_report(report: DataFrame, name: str) -> DataFrame:
    """The report sorted as the dashboard sorts it, ties by provider."""
    return report.orderBy(*report_order(name), F.col("provider").asc())


def report_positions(reports: dict[str, DataFrame]) -> DataFrame:
    """(report, provider, position) for each sorted report."""
    parts = [rank_by(reports[name], report_order(name))
             .select(F.lit(name).alias("report"), "provider", F.col("position").cast("int"))
             for name in REPORT_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def size_ranking(size: DataFrame) -> DataFrame:
    """Provider and title count, largest first, with 1-based positions."""
    ranked = rank_by(size.select("provider", "n_titles"), [F.col("n_titles").desc_nulls_first()])
    return ranked.withColumn("position", F.col("position").cast("int"))


# The four headline cards: metric, source report, whether the highest value wins.
HEADLINES = (
    ("n_titles", "catalog_size", True),
    ("cost_per_title", "cost_benefit", False),
    ("avg_score", "catalog_quality", True),
    ("pct_last5", "catalog_recency", True),
)


def headline_leaders(reports: dict[str, DataFrame]) -> DataFrame:
    """The leading provider and its value for each headline card.

    NULL values rank after all others; ties go to the first provider in code-point order.
    """
    parts = []
    for metric, report, highest in HEADLINES:
        value = _d(metric)
        parts.append(reports[report].select(
            F.lit(metric).alias("metric"), "provider", value.alias("value"),
            (-value if highest else value).alias("_key")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    w = Window.partitionBy("metric").orderBy(F.col("_key").asc_nulls_last(), F.col("provider").asc())
    top = union.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return top.select("metric", F.col("provider").alias("leader"), "value")
