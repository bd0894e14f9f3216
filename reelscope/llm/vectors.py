"""Nearest neighbours by inner product through learned partitions.

On a bounded sample of the vectors, each one's nearest neighbours form a graph. The graph is halved
again and again, each time so that few neighbours are parted and both halves are equal, into as
many partitions as wanted. A small neural network learns which partitions a vector's neighbours are
in. It then puts every vector into its most probable partition, and sends every query to its most
probable ones, where all vectors are compared exactly. How many that are is measured on the sample.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import cut_lineage
from reelscope.llm.sampling import sample_rows

# Vectors that the partitions are learned from at most, and neighbours in their graph.
SAMPLE = 8192
NEIGHBOURS = 12
HIDDEN = 128
RECALL = 0.97
# Partitions that one network tells apart at most, and vectors in a partition that is not split again.
PARTS = 256
LARGEST = 16384
# Vectors and queries that one call compares at most, about.
BLOCK, QUERY_BLOCK = 4096, 1024


def _usable(vector: Column) -> Column:
    """Has no NULL, NaN or infinite component, and is not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows with the largest inner product, for each row, without itself."""
    out = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 512):
        near = vectors[at:at + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out[at:at + 512] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_partitions(graph: np.ndarray, levels: int) -> np.ndarray:
    """Halve a neighbour graph ``levels`` times. Averaging random values over neighbours leaves the
    pattern that varies least along links; each part is split at its median."""
    part, random = np.zeros(len(graph), np.int64), np.random.default_rng(3)
    for _ in range(levels):
        size = np.bincount(part)
        inside = part[graph] == part[:, None]
        links = np.maximum(inside.sum(axis=1), 1)
        value = random.normal(size=len(graph))
        for _ in range(60):
            value = value / 2 + (value[graph] * inside).sum(axis=1) / links / 2
            value -= (np.bincount(part, value) / np.maximum(size, 1))[part]
            value /= np.sqrt(np.bincount(part, value ** 2) / np.maximum(size, 1) + 1e-30)[part]
        order = np.lexsort([value, part])
        place = np.empty(len(part), np.int64)
        place[order] = np.arange(len(part))
        place -= np.concatenate(([0], np.cumsum(size)[:-1]))[part]
        part = 2 * part + (place >= size[part] / 2)
    return part


class Router:
    """A network with one hidden layer: how probable each partition is for a vector."""

    def __init__(self, vectors: np.ndarray, aims: np.ndarray, rounds: int = 40):
        random = np.random.default_rng(9)
        sizes = (vectors.shape[1] + 1, HIDDEN), (HIDDEN, aims.shape[1])
        self.layers = [random.normal(0, size[0] ** -0.5, size).astype(np.float32) for size in sizes]
        self.scale = float(np.sqrt((vectors ** 2).sum(axis=1).mean() / vectors.shape[1]))
        moments = [[np.zeros_like(layer), np.zeros_like(layer)] for layer in self.layers]
        step = 0
        for _ in range(rounds):
            order = random.permutation(len(vectors))
            for at in range(0, len(order), 256):
                batch = order[at:at + 256]
                given, hidden = self._hidden(vectors[batch])
                error = (self._softmax(hidden @ self.layers[1]) - aims[batch]) / len(batch)
                slopes = given.T @ ((error @ self.layers[1].T) * (hidden > 0)), hidden.T @ error
                step += 1
                for layer, slope, (first, second) in zip(self.layers, slopes, moments):
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope ** 2 - second)
                    layer -= 0.005 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)

    def _hidden(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        given = np.hstack([vectors / self.scale, np.ones((len(vectors), 1))]).astype(np.float32)
        return given, np.maximum(given @ self.layers[0], 0)

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        raised = np.exp(scores - scores.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return self._softmax(self._hidden(vectors)[1] @ self.layers[1])


def learn(sample: np.ndarray, partitions: int, k: int) -> tuple[Router | None, int]:
    """A router, and the number of partitions to search so that the sample's recall is `RECALL`.

    A fifth of the sample is kept out of the training to measure it.
    """
    levels = int(math.log2(partitions))
    if levels < 1 or len(sample) < 10 * partitions:
        return None, 1
    asked, known = sample[:len(sample) // 5], sample[len(sample) // 5:]
    near = min(NEIGHBOURS, len(known) - 1)
    graph = _graph(known, near)
    part = balanced_partitions(graph, levels)
    aims = np.zeros((len(known), 1 << levels), np.float32)
    np.add.at(aims, (np.arange(len(known))[:, None], part[graph]), 0.5 / near)
    aims[np.arange(len(known)), part] += 0.5
    router = Router(known, aims)
    put = router.probabilities(known).argmax(axis=1)
    wanted = put[np.argpartition(-(asked @ known.T), min(k, len(known)) - 1, axis=1)[:, :k]]
    ranks = np.argsort(np.argsort(-router.probabilities(asked), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(ranks, wanted, axis=1).ravel())
    return router, int(needed[min(len(needed) - 1, int(RECALL * len(needed)))]) + 1


class Partitions:
    """The partitions of all vectors. One that is split again has several numbers, else only its first."""

    def __init__(self, router: Router | None, probes: int):
        self.whole = router, probes
        self.split: dict[int, tuple[Router | None, int]] = {}

    @staticmethod
    def _order(router: Router | None, vectors: np.ndarray) -> np.ndarray:
        if router is None:
            return np.zeros((len(vectors), 1), np.int64)
        return np.argsort(-router.probabilities(vectors), axis=1, kind="stable")

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the partition that each vector is kept in."""
        part = self._order(self.whole[0], vectors)[:, 0]
        home = part * PARTS
        for split, (router, _) in self.split.items():
            here = part == split
            if here.any():
                home[here] += self._order(router, vectors[here])[:, 0]
        return home

    def _chosen(self, routing: tuple[Router | None, int], vectors: np.ndarray, sizes: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector's place and a partition to search: as many as the sample needed, and on
        until they hold more than ``k`` vectors."""
        order = self._order(routing[0], vectors)
        enough = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
        asked, at = np.nonzero(np.arange(order.shape[1]) < np.maximum(enough, routing[1])[:, None])
        return asked, order[asked, at]

    def searched(self, vectors: np.ndarray, sizes: np.ndarray, k: int) -> list[np.ndarray]:
        """The numbers of the partitions to search for each vector, given how many vectors each holds."""
        sizes = sizes.reshape(PARTS, PARTS)
        asked, part = self._chosen(self.whole, vectors, sizes.sum(axis=1), k)
        whole = ~np.isin(part, list(self.split))
        pairs = [(asked[whole], part[whole] * PARTS)]
        for split, routing in self.split.items():
            here = asked[part == split]
            if len(here):
                inner, number = self._chosen(routing, vectors[here], sizes[split], k)
                pairs.append((here[inner], split * PARTS + number))
        asked, number = (np.concatenate(column) for column in zip(*pairs))
        order = np.argsort(asked, kind="stable")
        return np.split(number[order], np.cumsum(np.bincount(asked, minlength=len(vectors)))[:-1])


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``rows`` for each query. Scores are summed in one order for all rows,
    so that equal vectors have equal scores."""
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
    if not len(queries) or not len(rows):
        return found[0]
    asked, given = np.stack(queries["asked_vector"]), np.stack(rows["vector"])
    names, ids = queries["asked_id"].to_numpy(), rows["id"].to_numpy()
    for at in range(0, len(asked), 128):
        rough = asked[at:at + 128] @ given.T
        rough[names[at:at + 128, None] == ids] = -np.inf
        least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        for i, row in enumerate(rough):
            at_least = np.flatnonzero((row >= least[i] - 1e-9 * (1 + abs(least[i]))) & (row > -np.inf))
            score = (given[at_least] * asked[at + i]).sum(axis=1)
            best = np.lexsort([ids[at_least], -score])[:k]
            found.append(pd.DataFrame({"query_id": names[at + i], "vec_id": ids[at_least][best], "score": score[best]}))
    return pd.concat(found[1:])


def _placed(usable: DataFrame, partitions: Partitions) -> tuple[DataFrame, dict[int, int]]:
    """All vectors with their ``part``, and how many each partition holds."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(part=partitions.home(np.stack(batch["vector"])))

    placed = cut_lineage(usable.mapInPandas(place, "id long, vector array<double>, asks boolean, part int"))
    return placed, {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}


def _split(placed: DataFrame, large: dict[int, int], largest: int, k: int) -> dict[int, tuple[Router | None, int]]:
    """A network for each partition with too many vectors, learned from a sample of them in a task of its own."""
    counts = F.broadcast(placed.sparkSession.createDataFrame(
        [(part * PARTS, n) for part, n in large.items()], "part int, n long"))
    sample = placed.join(counts, "part").where(F.pmod(F.xxhash64("id", F.lit(1)), "n") < SAMPLE)

    def learned(rows: pd.DataFrame) -> pd.DataFrame:
        wanted = min(PARTS, 1 << math.ceil(math.log2(2 * rows["n"].iloc[0] / largest)))
        routing = learn(np.stack(rows.sort_values("id")["vector"]), wanted, k)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "routing": [pickle.dumps(routing)]})

    # At most `PARTS` networks of a fixed size.
    found = sample.select("part", "id", "vector", "n").groupBy("part").applyInPandas(learned, "part int, routing binary").collect()
    return {r["part"] // PARTS: pickle.loads(r["routing"]) for r in found}


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
            vector: str = "embedding", largest: int = LARGEST) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest found for each query.

    Candidates are all rows but the query's own. A vector that is NULL, zero, holds NULL or
    non-finite numbers, or is not of the most frequent length takes no part, nor do rows without a
    key. Equal scores are ordered by the smaller key. With fewer than ``k`` candidates, all are
    returned. Rows with the same key are never each other's candidates. Partitions with more than
    ``largest`` vectors are split again.
    """
    spark = vectors.sparkSession
    usable = vectors.where(_usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    count = lengths[0]["count"] if lengths else 0
    usable = usable.where(F.size("vector") == (lengths[0]["n"] if lengths else 0))
    sample = sample_rows(usable, "id", SAMPLE).orderBy("id").select("vector").collect()
    wanted = 1 << max(0, min(int(math.log2(PARTS)), round(math.log2(max(count, 1) ** 0.5 / 4))))
    partitions = Partitions(*learn(np.array([r["vector"] for r in sample]), wanted, k))
    placed, held = _placed(usable, partitions)
    if not held:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    large = {part // PARTS: n for part, n in held.items() if n > largest}
    if large:
        partitions.split = _split(placed, large, largest, k)
        placed, held = _placed(usable, partitions)
    sizes = np.zeros(PARTS * PARTS, np.int64)
    sizes[list(held)] = list(held.values())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(parts=partitions.searched(np.stack(batch["vector"]), sizes, k))

    # A partition with many vectors is compared in blocks, so that no task gets all of it.
    blocks = F.broadcast(spark.createDataFrame(
        [(p, -(-n // BLOCK)) for p, n in held.items()], "part int, blocks int"))
    sought = cut_lineage(placed.where("asks").select("id", "vector").mapInPandas(search, "id long, vector array<double>, parts array<int>"))
    searches = sought.agg(F.sum(F.size("parts"))).first()[0] or 0
    asks = max(1, searches // (QUERY_BLOCK * len(held)))
    queries = (sought.select("id", "vector", F.explode("parts").alias("part"))
               .join(blocks, "part")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("ask", F.pmod(F.xxhash64("id"), F.lit(asks)).cast("int"))
               .select(*[F.col(c).alias(f"asked_{c}") for c in ("part", "block", "ask", "id", "vector")]))
    rows = (placed.join(blocks, "part")
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("ask", F.explode(F.sequence(F.lit(0), F.lit(asks - 1))))
            .select("part", "block", "ask", "id", "vector"))

    def compare(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        return _nearest(asked, given, k)

    cells = ["part", "block", "ask"]
    found = queries.groupBy(*[f"asked_{c}" for c in cells]).cogroup(rows.groupBy(*cells)).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
