"""Hard negatives for contrastive training: rows of another label that score nearly as high.

For each anchor, the highest-scoring rows of its own label are positives; a positive's hard negatives
are the highest-scoring rows of other labels whose scores lie in a window below the positive's. Both
are found by threshold joins. Dimensions are ordered so that the largest come last. A row's first
dimensions are left out of the index as long as their norm, times that of any anchor's, stays below the
threshold; the others are added up from the last one on, and rows leave once their sum and the norms
of what remains can't reach any anchor's threshold. Thresholds start high and are lowered, for the
anchors that still lack rows, until their windows are full.

Anchors are taken in rounds of bounded size that every task gets; tasks read all rows and pass on
the few that fill their windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import stored

POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these percentages of its positive's.
LOWEST, HIGHEST = 30, 90
# Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
# Anchors in a round, anchors and rows that are joined at a time, and dimensions that are added at once.
ROUND, ANCHORS, ROWS, SPAN = 1 << 14, 256, 1 << 13, 8
# By how much thresholds are lowered, and below what part of the first one they are given up.
STEP, LEAST = 0.8, 0.2


class Vectors:
    """Vectors of whole numbers with the norms of their first spans of dimensions."""

    def __init__(self, values: np.ndarray):
        self.values = values
        squares = [(values[:, at:at + SPAN] ** 2).sum(axis=1) for at in range(0, values.shape[1], SPAN)]
        self.norms = np.sqrt(np.cumsum([np.zeros(len(values)), *squares], axis=0)).T

    def __getitem__(self, which) -> Vectors:
        part = object.__new__(Vectors)
        part.values, part.norms = self.values[which], self.norms[which]
        return part


def pairs_at_least(asked: Vectors, rows: Vectors, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs whose inner product is at least ``least`` of the asked one: both positions, and the score.

    Sums are exact up to 2^53 as they are; vectors long enough to exceed that are multiplied as integers.
    """
    if len(rows.values) and len(asked.values) and asked.norms[:, -1].max() * rows.norms[:, -1].max() >= 2.0 ** 53:
        scores = asked.values.astype(np.int64) @ rows.values.astype(np.int64).T
        one, other = np.nonzero(scores >= least[:, None])
        return one, other, scores[one, other]
    spans = asked.norms.shape[1] - 1
    with np.errstate(divide="ignore", invalid="ignore"):
        reach = np.where(least > 0, 1 / least, np.inf)[:, None] * asked.norms
        left_out = (rows.norms[:, 1:] * reach.max(axis=0, initial=0)[1:] < 1 - 1e-9).sum(axis=1)
    order = np.argsort(left_out, kind="stable")
    left_out, rows = left_out[order], rows[order]
    summed = np.zeros((len(least), len(order)))

    def add(span: int, of: slice) -> None:
        at = slice(span * SPAN, (span + 1) * SPAN)
        summed[:, of] += asked.values[:, at] @ rows.values[of, at].T

    for span in reversed(range(spans)):
        add(span, slice(0, int(np.searchsorted(left_out, span, "right"))))
        if span % 2 == 0:
            rest = np.maximum(left_out, span)
            reachable = summed + asked.norms[:, rest] * rows.norms[np.arange(len(rest)), rest]
            kept = (reachable >= (least - 1e-6 * (1 + np.abs(least)))[:, None]).any(axis=0)
            if not kept.all():
                order, left_out, rows, summed = order[kept], left_out[kept], rows[kept], summed[:, kept]
    # What is left may reach a threshold, and gets the dimensions that the index leaves out.
    for span in range(int(left_out.max(initial=0))):
        add(span, slice(int(np.searchsorted(left_out, span, "right")), len(order)))
    one, other = np.nonzero(summed >= least[:, None])
    return one, order[other], summed[one, other].astype(np.int64)


def first(group: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of each group's ``k`` highest scores, ties by the smaller id, and their ranks from 0."""
    order = np.lexsort([ids, -scores, group])
    starts = np.flatnonzero(np.append(True, group[order][1:] != group[order][:-1]))[:len(order)]
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < k], rank[rank < k]


class Windows:
    """Windows of scores, some for each anchor, that keep their ``k`` highest-scoring rows.

    ``low`` and ``high`` hold the windows' ends, a row for each anchor; NaN marks a missing window.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.window, self.ids, self.scores = (np.empty(0, np.int64) for _ in range(3))
        # The score that a further row needs to enter each window.
        self.needed = np.where(np.isnan(low), np.inf, low)

    def offer(self, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Let the windows of each row's anchor take it where it fits."""
        count = self.low.shape[1]
        fits = (self.low[anchor] <= scores[:, None]) & (scores[:, None] <= self.high[anchor])
        row, which = np.nonzero(fits)
        window, ids, scores = (np.concatenate(pair) for pair in (
            (self.window, anchor[row] * count + which), (self.ids, ids[row]), (self.scores, scores[row])))
        kept, rank = first(window, ids, scores, self.k)
        self.window, self.ids, self.scores = window[kept], ids[kept], scores[kept]
        full = rank == self.k - 1
        self.needed.flat[self.window[full]] = self.scores[full]

    def fill(self, asked: Vectors, rows: Vectors, ids: np.ndarray, may: np.ndarray) -> None:
        """Offer all rows that can enter a window; ``may`` tells which anchors a row is for."""
        start = STEP * np.minimum(np.where(np.isnan(self.high), np.inf, self.high).min(axis=1),
                                  asked.norms[:, -1] * rows.norms[:, -1].max(initial=0))
        needed = self.needed.min(axis=1)
        least, before, todo = np.maximum(start, needed), np.full(len(start), np.inf), np.flatnonzero(needed < np.inf)
        while len(todo):
            one, other, scores = pairs_at_least(asked[todo], rows, least[todo])
            new = may[todo[one], other] & (scores < before[todo[one]])
            self.offer(todo[one[new]], ids[other[new]], scores[new])
            needed, before = self.needed.min(axis=1), least.copy()
            todo = todo[needed[todo] < least[todo]]
            lower = least[todo] * STEP
            lower[lower <= start[todo] * LEAST] = -np.inf
            least[todo] = np.maximum(lower, needed[todo])


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST, scale: float = SCALE, key: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and the two scores against the anchor.

    An anchor's ``positives`` are the highest-scoring other rows of its label; each has the first
    ``negatives`` rows of other labels with ``lowest`` to ``highest`` percent of its score. Ties go to
    the smaller key, and fewer rows than asked for are all returned. A row without a key or label, or
    whose vector is NULL, holds NULL or non-finite numbers or is not of the most frequent length, takes
    no part. Where anchors repeat a key, the greatest label and vector count; other rows that repeat one
    each count, but never for the anchor of that key. Scores have to fit into 64 bits.
    """
    spark, given = vectors.sparkSession, F.col(vector)
    bad = F.exists(given, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = stored(vectors.where(given.isNotNull() & ~bad & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), is_anchor.alias("asks"),
        F.transform(given.cast("array<double>"), lambda x: F.floor(x * scale).cast("double")).alias("vector")), "vectors")
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    usable = usable.where(F.size("vector") == (length[0]["n"] if length else 0))
    anchors = usable.where("asks")
    rounds = 1 + anchors.count() // ROUND
    found = [_round(usable, anchors.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == r), positives, negatives, lowest, highest)
             for r in range(rounds)]
    ranked = reduce(DataFrame.unionByName, [f for f in found if f is not None] or [spark.createDataFrame([], FOUND)])
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


FOUND = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def _round(usable: DataFrame, anchors: DataFrame, positives: int, negatives: int, lowest: int, highest: int) -> DataFrame | None:
    """`hard_negatives` of a bounded number of anchors, more of them than asked for and not yet ranked."""
    asked = {r["id"]: r for r in sorted(anchors.select("id", "label", "vector").collect())}
    if not asked:
        return None
    names, labels = np.array(list(asked)), np.array([r["label"] for r in asked.values()])
    values = np.array([r["vector"] for r in asked.values()])
    # The dimensions that anchors are largest in come last.
    dimensions = np.argsort((values ** 2).sum(axis=0), kind="stable")
    values = values[:, dimensions]

    def search(low: np.ndarray, high: np.ndarray, k: int, same: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            groups = [slice(at, at + ANCHORS) for at in range(0, len(names), ANCHORS)]
            windows = [Windows(low[g], high[g], k) for g in groups]
            sides = [Vectors(values[g]) for g in groups]
            for block in _blocks(batches):
                ids, own = block["id"].to_numpy(), block["label"].to_numpy()
                rows = Vectors(np.stack(block["vector"])[:, dimensions])
                for g, window, side in zip(groups, windows, sides):
                    equal = labels[g][:, None] == own
                    may = equal & (names[g][:, None] != ids) if same else ~equal
                    window.fill(side, rows, ids, may)
            for g, window in zip(groups, windows):
                yield pd.DataFrame({"window": window.window + g.start * low.shape[1], "id": window.ids, "score": window.scores})

        return usable.select("id", "label", "vector").mapInPandas(run, "window long, id long, score long")

    everything = np.full((len(names), 1), np.inf)
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    near = (search(-everything, everything, positives, True).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= positives).collect())
    low, high = np.full((2, len(names), positives), np.nan)
    for r in near:
        ends = -(-lowest * r["score"] // 100), highest * r["score"] // 100
        if ends[0] <= ends[1]:
            low[r["window"], r["rank"] - 1], high[r["window"], r["rank"] - 1] = ends
    windows = anchors.sparkSession.createDataFrame(
        [(r["window"] * positives + r["rank"] - 1, int(names[r["window"]]), r["id"], r["score"]) for r in near],
        "window long, anchor_id long, positive_id long, positive_score long")
    return (search(low, high, negatives, False).join(F.broadcast(windows), "window")
            .select("anchor_id", "positive_id", "positive_score", F.col("id").alias("negative_id"),
                    F.col("score").alias("negative_score")))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches, some thousand at a time."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS:
            yield pd.concat(held)
            held = []
    if sum(map(len, held)):
        yield pd.concat(held)
