"""Join helpers: size-checked broadcasts and a skew-splitting equi-join.

A dimension is broadcast only after counting that it is below a row bound; a
larger one joins by shuffle. The skew-splitting join handles keys that hold a
large share of the rows (one title can be a third of a crawl): the hot keys are
found from an exact per-key count, which is bounded in number by construction,
and each is spread over several salted tasks while the small side is copied to
every salt of that key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension is broadcast to every executor.
DIMENSION_MAX_ROWS = 200_000


def dimension(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned as is, and joins with it shuffle both sides.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def splittable_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join whose hot keys adaptive execution can split over several tasks.

    Spark splits only sides that it shuffles for the join. A side just aggregated by the same
    keys would be joined where it lies, so a key computed from the others is added, for which
    both sides are shuffled.
    """
    spread = F.xxhash64(*keys).alias("_spread")
    return left.select("*", spread).join(right.select("*", spread), [*keys, "_spread"], how).drop("_spread")


def skew_split_join(big: DataFrame, small: DataFrame, key: str, key_rows: DataFrame,
                    how: str = "inner", hot_share: float = 0.001,
                    salt_of: Column | None = None) -> DataFrame:
    """Equi-join ``big`` to ``small`` (unique on ``key``), splitting hot keys.

    ``key_rows`` has one row per key with its row count in ``big`` as ``rows``.
    A key is hot when it holds more than ``hot_share`` of all rows, so there are
    at most ``1 / hot_share`` hot keys and their table is safe to broadcast. A hot
    key with ``r`` rows is split over ``ceil(r / (hot_share * total))`` salts.
    ``salt_of`` picks a row's salt bucket from a deterministic hash, so a
    recomputed task routes every row the same way.
    """
    total = key_rows.agg(F.sum("rows").alias("t")).first()["t"] or 0
    per_task = max(1, int(math.ceil(hot_share * total)))
    hot = (key_rows.where(F.col("rows") > per_task)
           .select(key, F.ceil(F.col("rows") / F.lit(per_task)).cast("int").alias("_salts")))
    hot = F.broadcast(hot)
    bucket = salt_of if salt_of is not None else F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = (big.join(hot, key, "left")
                  .withColumn("_salt", F.pmod(bucket, F.coalesce(F.col("_salts"), F.lit(1))))
                  .drop("_salts"))
    salted_small = (small.join(hot, key, "left")
                    .withColumn("_salt", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                    .drop("_salts"))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
