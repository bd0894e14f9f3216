"""Mend stored catalog rows that reports would pass over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.operators.cleanse import INT_MAX
from reelscope.operators.joins import dimension

# A whole runtime text: hours, hours and minutes, or minutes.
RUNTIME = r"^(?:([0-9]+)h(?: ([0-9]+)min)?|([0-9]+)min)\z"


def with_provider_ids(rows: DataFrame, providers: DataFrame) -> DataFrame:
    """``provider_id`` with slugs replaced by the (smallest) id of that name; other values stay."""
    known = dimension(providers.select(F.col("provider_id").alias("_known")).distinct())
    slugs = dimension(providers.groupBy(F.col("provider").alias("_slug")).agg(F.min("provider_id").alias("_named")))
    return (rows.join(known, rows["provider_id"] == known["_known"], "left")
            .join(slugs, rows["provider_id"] == slugs["_slug"], "left")
            .withColumn("provider_id", F.coalesce("_known", "_named", "provider_id")).select(rows.columns))


def stated_minutes(text: Column) -> Column:
    """The minutes of a text such as ``2h 30min``, ``2h`` or ``45min``; NULL for any other text."""
    def part(group: int) -> Column:
        digits = F.regexp_extract(text, RUNTIME, group)
        return F.when(digits == "", F.lit(0).cast("long")).otherwise(digits.try_cast("long"))

    total = F.try_add(F.try_add(F.try_multiply(part(1), F.lit(60)), part(2)), part(3))
    return F.when(text.rlike(RUNTIME) & (total <= INT_MAX), total.cast("int"))


def repair_rows(catalog: DataFrame, providers: DataFrame) -> DataFrame:
    """The same rows, with ids for provider slugs and the minutes that only their text states."""
    return with_provider_ids(catalog, providers).withColumn(
        "runtime_min", F.coalesce("runtime_min", stated_minutes(F.col("runtime_text"))))
