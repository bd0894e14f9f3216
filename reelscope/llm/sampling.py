"""Bounded, repeatable samples for fitting classifiers and partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """The rows of at most ``limit`` keys, chosen by their hash, so every run picks the same ones.

    Only keys are sorted and sent to all tasks; texts and vectors stay where they are read. Rows
    without a key are never chosen.
    """
    chosen = (rows.select(F.col(key).alias("_chosen")).where(F.col(key).isNotNull())
              .orderBy(F.xxhash64("_chosen"), "_chosen").limit(limit))
    return rows.join(F.broadcast(chosen), rows[key] == chosen["_chosen"], "left_semi")
