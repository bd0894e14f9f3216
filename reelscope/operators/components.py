"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and the smallest ``root`` it can reach, for every node but the roots themselves.

    ``links`` has the columns ``node`` and ``root``, in any order. In each round, a node's links are
    moved to its smallest neighbour, and links to a node that has a smaller neighbour itself go on
    to that one. The number of links never grows, and no node's links are gathered in one place.
    """
    now = cut_lineage(links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
                      .where("node <> root").distinct())
    while True:
        lowest = now.groupBy("node").agg(F.min("root").alias("lowest"))
        near = now.join(lowest, "node")
        # Every other root of the node is linked to its lowest one.
        moved = (near.select(F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(F.col("root")).alias("node"),
                             F.col("lowest").alias("root"), (F.col("root") != F.col("lowest")).alias("changed")))
        further = lowest.select(F.col("node").alias("root"), F.col("lowest").alias("beyond"))
        following = cut_lineage(
            moved.join(further, "root", "left")
            .select("node", F.coalesce("beyond", "root").alias("root"),
                    (F.col("changed") | F.col("beyond").isNotNull()).alias("changed"))
            .groupBy("node", "root").agg(F.max("changed").alias("changed")))
        if not following.where("changed").limit(1).count():
            return following.select("node", "root")
        now = following.select("node", "root")
