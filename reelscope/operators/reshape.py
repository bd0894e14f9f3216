"""Long-form series of the reports, their within-provider shares and slices.

``to_long`` turns chosen metric columns of a per-provider report into one row per
(provider, metric label), keeping NULL values as rows. It is a projection with
``inline`` of an array of structs, so it runs inside the same stage as the
report and never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Display labels of the long-form series (metric column -> chart label), as the
# dashboard shows them.
CATEGORY_LABELS = {"n_films": "Filmes", "n_series": "Séries"}
QUALITY_LABELS_PCT = {"pct_7plus": "Nota IMDb >= 7", "pct_8plus": "Nota IMDb >= 8"}
QUALITY_LABELS_N = {"n_7plus": "Nota IMDb >= 7", "n_8plus": "Nota IMDb >= 8"}
RECENCY_LABELS = {"pct_last5": "Últimos 5 anos", "pct_last2": "Últimos 2 anos"}
DECADE_LABELS = {
    "pre_1980": "Pré-1980",
    "y1980s": "Anos 1980",
    "y1990s": "Anos 1990",
    "y2000s": "Anos 2000",
    "y2010s": "Anos 2010",
    "y2020s": "Anos 2020",
}
COST_QUALITY_LABELS = {"cost_per_title": "Todos os títulos", "cost_per_7plus": "Títulos com IMDb >= 7"}
COST_CATEGORY_LABELS = {"cost_per_film": "Filmes", "cost_per_series": "Séries"}
RUNTIME_BAND_LABELS = {
    "n_short": "Curtos (<90 min)",
    "n_medium": "Médios (90-120 min)",
    "n_long": "Longos (>120 min)",
}


def to_long(report: DataFrame, labels: dict[str, str], var_name: str = "metric",
            value_name: str = "value", id_cols: Sequence[str] = ("provider",)) -> DataFrame:
    """Unpivot ``labels``' columns into (``*id_cols``, ``var_name``, ``value_name``) rows.

    Rows come out in label order per report row; NULL values are kept.
    """
    entries = [F.struct(F.lit(label).alias(var_name), F.col(col).alias(value_name))
               for col, label in labels.items()]
    return report.select(*id_cols, F.inline(F.array(*entries)))


def category_counts_long(size: DataFrame) -> DataFrame:
    return to_long(size, CATEGORY_LABELS)


def quality_shares_long(quality: DataFrame) -> DataFrame:
    return to_long(quality, QUALITY_LABELS_PCT)


def quality_counts_long(quality: DataFrame) -> DataFrame:
    return to_long(quality, QUALITY_LABELS_N)


def recency_shares_long(recency: DataFrame) -> DataFrame:
    return to_long(recency, RECENCY_LABELS)


def decades_long(decades: DataFrame) -> DataFrame:
    return to_long(decades, DECADE_LABELS)


def cost_by_quality_long(cost: DataFrame) -> DataFrame:
    return to_long(cost, COST_QUALITY_LABELS)


def cost_by_category_long(cost: DataFrame) -> DataFrame:
    return to_long(cost, COST_CATEGORY_LABELS)


def runtime_bands_long(runtime: DataFrame) -> DataFrame:
    return to_long(runtime, RUNTIME_BAND_LABELS)


def share_within_provider(long_df: DataFrame, series: str | None = None) -> DataFrame:
    """Add ``share = 100 * value / total``, total summed per (series, provider).

    A NULL value counts as 0 in the total and has a NULL share; a zero total
    gives NULL shares. Pass ``series`` to label a frame that has no ``series``
    column yet. The window is partitioned by provider, so it never gathers rows
    into one task.
    """
    if series is not None:
        long_df = long_df.select(F.lit(series).alias("series"), *long_df.columns)
    w = Window.partitionBy("series", "provider")
    total = F.sum(F.coalesce(F.col("value"), F.lit(0))).over(w)
    share = F.try_divide((F.col("value") * 100).cast("double"), total.cast("double"))
    return long_df.withColumn("share", share)


def select_providers(report: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the rows of the chosen provider slugs; an empty choice keeps none."""
    names = list(names)
    if not names:
        return report.where(F.lit(False))
    return report.where(F.col("provider").isin(names))


def provider_slices(long_df: DataFrame, name: str | None = None) -> DataFrame:
    """One provider's rows of a long-form series, or the distinct providers when no name."""
    if name is None:
        return long_df.select("provider").distinct()
    return long_df.where(F.col("provider") == F.lit(name))
