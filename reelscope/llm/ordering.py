"""Order-based helpers that never bring a whole table, or a whole group, into one task.

`with_neighbours` gives every row its neighbour in a global order. `running_total` gives
every row the sum of all earlier rows of its group, however large the group is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sampled keys for each range bucket; only their order matters, so 20 keep the buckets even.
SAMPLED_PER_BUCKET = 20


def _bucket(key: Column, cuts: list) -> Column:
    """How many of the ascending ``cuts`` are at most ``key``, by binary search."""
    if not cuts:
        return F.lit(0)
    table = F.array(*[F.lit(c) for c in cuts])
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at))


def with_neighbours(df: DataFrame, key: Column, carry: list[str],
                    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                    circular: bool = False, preceding: bool = False) -> DataFrame:
    """Add ``following`` (and ``preceding``): the ``carry`` columns of the adjacent row.

    Rows are ordered by ``key``, an atomic, non-null expression; equal keys are ordered by a
    hash of the columns carried. The table is cut into ranges of that order, and each range also
    gets a copy of the first row of the next one (and the last row of the previous one), so
    every range is a window of its own and the rows are shuffled once. ``prepare`` adds columns
    before that shuffle. The last row has no following row unless ``circular``, when it gets
    the first. An empty table gives an empty result.
    """
    spark = df.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_key", key)
    sample = (keyed.select("_key").orderBy(F.xxhash64("_key"), "_key")
              .limit(SAMPLED_PER_BUCKET * buckets).collect())
    cuts = sorted({row[0] for row in sample})[SAMPLED_PER_BUCKET::SAMPLED_PER_BUCKET]
    keyed = keyed.withColumn("_bucket", _bucket(F.col("_key"), cuts))

    # One row for each bucket reaches the driver: its first and last key.
    ends = sorted(keyed.groupBy("_bucket").agg(F.min("_key"), F.max("_key")).collect())
    edge = [(first, ends[i - 1][0], 1) for i, (_, first, _) in enumerate(ends) if i or circular]
    if preceding:
        edge += [(last, ends[i + 1][0], -1) for i, (_, _, last) in enumerate(ends[:-1])]
    rows = keyed.withColumn("_side", F.lit(0))
    if edge:
        kind = keyed.schema["_key"].dataType.simpleString()
        beside = spark.createDataFrame(edge, f"_key {kind}, _to int, _side int")
        copies = (keyed.join(F.broadcast(beside), "_key").withColumn("_bucket", F.col("_to"))
                  .drop("_to").dropDuplicates(["_bucket", "_side"]))
        rows = rows.unionByName(copies)
    rows = prepare(rows)
    order = Window.partitionBy("_bucket").orderBy("_side", "_key", F.xxhash64(*carry))

    def beside_it(move):
        # Column by column: a struct would be made, and shuffled, beside the columns that it holds.
        return F.when(move("_side").over(order).isNotNull(), F.struct(*[move(c).over(order).alias(c) for c in carry]))

    out = rows.withColumn("following", beside_it(F.lead))
    if preceding:
        out = out.withColumn("preceding", beside_it(F.lag))
    return out.where("_side = 0").drop("_key", "_bucket", "_side")


def running_total(df: DataFrame, group: list[str], cell: Column, order: list[Column],
                  value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same group.

    ``cell`` cuts each group's order into stretches and must rise with it. Sums are taken inside
    a stretch, and the stretches' own totals, one row for each, are summed before them, so a
    group with a third of all rows is spread over as many tasks as it has stretches.
    """
    rows = df.withColumn("_cell", cell)
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    base = (rows.groupBy(*group, "_cell").agg(F.sum(value).alias("_sum"))
            .withColumn("_base", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    base = base.select(*[F.col(c).alias(f"_of_{c}") for c in group],
                       F.col("_cell").alias("_of_cell"), "_base")
    inside = (Window.partitionBy(*group, "_cell").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    same = F.col("_cell") == F.col("_of_cell")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return (rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(base, same)
            .withColumn(out, F.col("_base") + F.col("_inside"))
            .drop("_cell", "_inside", "_base", "_of_cell", *[f"_of_{c}" for c in group]))
