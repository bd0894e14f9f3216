"""Mix sources to target weights along a low-discrepancy schedule.

Each source's documents form a stream of words in hash order, cut into blocks of equal length. A
source's target is its weighted share of the mix, but no more than ``most`` times its own words;
what that leaves over goes to the others by weight. The schedule has a slot for each block to take.
Multiples of the golden ratio, which spread evenly over (0, 1), are mapped through the cumulative
targets to a source each, so every stretch of the schedule holds the sources in their proportions.
A source's slots are ranked, and the slot of rank r takes the source's r-th block, starting over
after the last. The last slot of a source takes only what is missing to its target.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.compressed import compress, expand
from reelscope.llm.ordering import running_total
from reelscope.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 256
# Rows of a group that are summed or ranked in one task, about.
STRETCH = 1 << 12
_GOLDEN = 0x9E3779B97F4A7C15


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; the excess is reshared."""
    result, open_to = [0.0] * len(sizes), [i for i, w in enumerate(weights) if w > 0]
    while open_to:
        left = total - sum(result)
        weight = sum(weights[i] for i in open_to)
        share = {i: left * weights[i] / weight for i in open_to}
        full = [i for i in open_to if share[i] > most * sizes[i]]
        if not full:
            for i in open_to:
                result[i] = share[i]
            break
        for i in full:
            result[i] = float(most * sizes[i])
        open_to = [i for i in open_to if i not in full]
    return result


@dataclass
class Mix:
    """``documents``: one row for each document, with its size, its source's and the target.
    ``spans``: what each slot takes of a document: ``words`` words after the first ``skip``, in
    the ``turn``-th reading of the source. Both name a document by ``source_no`` and ``place``."""

    documents: DataFrame
    spans: DataFrame


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0,
        key: str = "doc_id", text: str = "text", source: str = "source", block: int = BLOCK) -> Mix:
    """Take ``share`` times all words, from sources that weigh ``weights`` in turn.

    Sources are in code point order, null last; weights repeat from the first when they run out.
    No document is taken more than ``most`` times, rounded up. Texts that are NULL or have no word
    are listed and never taken; rows that repeat a key or a whole row count as documents of their
    own. The driver holds one row for each source, so sources have to be named feeds, not hosts.
    """
    spark = docs.sparkSession
    sized = cut_lineage(docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(key, text).alias("mark")))
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], share * sum(sizes), most)
    plan = []
    for i, (row, size, target) in enumerate(zip(sources, sizes, goal)):
        blocks = -(-size // block)
        turns, rest = divmod(int(target), size) if size else (0, 0)
        plan.append((i, row["source"], size, float(target), blocks, int(turns * blocks - (-rest // block))))
    plans = F.broadcast(spark.createDataFrame(
        plan, f"source_no int, source {docs.schema[source].dataType.simpleString()}, source_size long, "
              "target double, blocks long, slots long"))

    # The top bits of the hash cut each source's order into stretches of some thousand documents.
    bits = max(1, (max([r["rows"] for r in sources], default=1) // STRETCH).bit_length())
    known = sized.join(plans.select("source_no", F.col("source").alias("_source"), "source_size", "target"),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = cut_lineage(running_total(known, ["source_no"], F.shiftright("mark", 64 - bits),
                                       [F.col("mark"), F.col("key"), F.col("size")], "size", "place"))
    inside = placed.where("size > 0").select(
        "source_no", "key", "mark", "place", "size",
        F.explode(F.expr(f"sequence(place div {block}, (place + size - 1) div {block})")).alias("block"))
    taken = (_schedule(spark, plan).join(plans.drop("source"), "source_no")
             .withColumn("block", F.expr("rank % blocks")).withColumn("turn", F.expr("rank div blocks"))
             .withColumn("until", F.expr(f"least(block * {block} + {block}, source_size, "
                                         "cast(floor(target) as long) - turn * source_size)"))
             .select("position", "source_no", "block", "turn", "until"))
    spans = (inside.join(taken, ["source_no", "block"])
             .withColumn("from", F.expr(f"greatest(place, block * {block})"))
             .withColumn("words", F.expr("least(place + size, until) - from"))
             .where("words > 0")
             .select("position", "source_no", "place", "key", "mark", "size", "turn",
                     F.expr("from - place").alias("skip"), "words"))
    return Mix(placed, spans)


def mixed_documents(docs: DataFrame, mixed: Mix, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    Texts stay whole: where a source's target ends inside a document, it is taken if at least half
    of it is wanted, which comes nearest to the target. Equal rows are taken from one of them, so
    none is counted twice. Rows come in the order of the schedule, each at the first slot that takes
    of it, so any stretch of them holds the sources in their proportions.
    """
    takes = (mixed.spans.groupBy("source_no", "place", "turn", "key", "mark", "size")
             .agg(F.sum("words").alias("words"), F.min("position").alias("position"))
             .where("2 * words >= size").select(F.struct("key", "mark").alias("id"), "position"))
    # Texts are compressed for the shuffles, and whole rows lie in a struct, out of reach of other names.
    carried = [(compress(docs[c]) if c == text else docs[c]).alias(c) for c in docs.columns]
    once = (docs.select(F.struct(docs[key].alias("key"), F.xxhash64(docs[key], docs[text]).alias("mark")).alias("id"),
                        F.struct(*carried).alias("row")).dropDuplicates(["id"]))
    taken = once.join(takes, "id").orderBy("position").select("row.*")
    return taken.withColumn(text, expand(F.col(text)))


def _schedule(spark, plan: list[tuple]) -> DataFrame:
    """``position``, ``source_no`` and ``rank``, from 0 to the source's number of slots.

    A source gets its share of the points up to a few; those it lacks follow at the end.
    """
    slots = np.array([p[-1] for p in plan], np.float64)
    total = int(slots.sum())
    upper = np.cumsum(slots) / max(total, 1)

    @F.pandas_udf("int")
    def source_at(position: pd.Series) -> pd.Series:
        point = (position.to_numpy().astype(np.uint64) + np.uint64(1)) * np.uint64(_GOLDEN)
        return pd.Series(np.minimum(np.searchsorted(upper, point / 2.0 ** 64, "right"), len(upper) - 1)
                         .astype(np.int32))

    points = (spark.range(total).select(F.col("id").alias("position"))
              .withColumn("source_no", source_at("position")).withColumn("one", F.lit(1).cast("long")))
    points = cut_lineage(points)
    got = {r["source_no"]: r["n"] for r in points.groupBy("source_no").agg(F.count("*").alias("n")).collect()}
    ranked = running_total(points, ["source_no"], F.expr(f"position div {STRETCH}"), [F.col("position")],
                           "one", "rank")
    wanted = F.broadcast(spark.createDataFrame([(p[0], p[-1]) for p in plan], "source_no int, slots long"))
    ranked = ranked.join(wanted, "source_no").where("rank < slots").select("position", "source_no", "rank")
    lacking = spark.createDataFrame([(p[0], got.get(p[0], 0), p[-1]) for p in plan if p[-1] > got.get(p[0], 0)],
                                    "source_no int, first long, slots long")
    return ranked.unionByName(
        lacking.withColumn("rank", F.explode(F.expr("sequence(first, slots - 1)")))
        .select((F.col("rank") - F.col("first") + total).alias("position"), "source_no", "rank"))
