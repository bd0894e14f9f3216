"""Near-duplicate documents by SimHash, found through distances to reference fingerprints.

A text's fingerprint has 64 bits, each set if it is set in more than half of the hashes of the
text's word shingles. Two fingerprints are linked if they differ in few bits. Each fingerprint's
distances to a table of reference fingerprints (pivots) are known beforehand; as two linked
fingerprints are about as far from any pivot, a pair is dropped as soon as its distances to one
pivot differ by more than the bits allowed, and only what is left is compared bit by bit.

Distances to pivots alone would mean a look at every pair of documents. So pairs are first confined
to fingerprints that agree on a choice of blocks of their bits: with ``bits`` differences spread
over more blocks than that, some blocks are free of them, and every linked pair meets there.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.operators.components import smallest_reachable
from reelscope.session import cut_lineage

SHINGLE_WORDS = 4
DIFFERING_BITS = 4
PIVOTS = np.random.default_rng(5).integers(0, 1 << 64, 16, np.uint64, endpoint=False)
# Larger groups are split into tiles of this many fingerprints, compared two tiles at a time.
TILE = 1024
# Rows that one call compares, about, and fingerprints expected to agree on a choice of blocks.
ROWS_PER_CALL = 8192
EXPECTED_GROUP = 512


def text_fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words."""
    found = text.encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:max(1, len(found) - words + 1)].tolist()
    ends = ends[min(words, len(found)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """`text_fingerprint` of a column; NULL counts as a text without words."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words) for t in texts.fillna("")], dtype="int64")

    return of(text)


def _masks(count: int, bits: int) -> list[int]:
    """Bit masks of which every pair that differs in ``bits`` bits agrees on at least one.

    The more fingerprints there are, the more blocks: agreement then covers more bits, so groups
    stay as small.
    """
    needed, blocks = math.log2(max(count, 1) / EXPECTED_GROUP + 1), bits + 1
    while 64 * (blocks - bits) // blocks < needed and blocks < 12:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(fingerprints: np.ndarray, group: np.ndarray, bits: int) -> np.ndarray:
    """For each row, the first row it is connected to within its group. Rows are sorted by group
    and, inside it, by the distance to the first pivot."""
    distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    root = np.arange(len(fingerprints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    rows = np.arange(len(fingerprints))
    for step in range(1, len(fingerprints)):
        rows = rows[rows < len(fingerprints) - step]
        # Distances to the first pivot only grow with the step, so what leaves here never returns.
        rows = rows[(group[rows] == group[rows + step])
                    & (distances[rows + step, 0] - distances[rows, 0] <= bits)]
        if not len(rows):
            break
        apart = np.abs(distances[rows] - distances[rows + step]).max(axis=1) > bits
        left = rows[~apart]
        left = left[np.bitwise_count(fingerprints[left] ^ fingerprints[left + step]) <= bits]
        for i in left[root[left] != root[left + step]].tolist():
            a, b = find(i), find(i + step)
            root[max(a, b)] = min(a, b)
        while len(left) and (root[root] != root).any():
            root = root[root]
    return root


def linked(fingerprints: DataFrame, bits: int = DIFFERING_BITS) -> DataFrame:
    """Links (``node``, ``root``) that connect all fingerprints within ``bits`` of each other.

    ``fingerprints`` has distinct values ``fingerprint`` with an ``id`` each. Of a group of near
    copies, links that connect it are returned, not all its pairs.
    """
    count = fingerprints.count()
    masks = _masks(count, bits)
    keyed = fingerprints.withColumn("_part", F.explode(F.array(*[
        F.struct(F.lit(i).alias("no"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
        for i, m in enumerate(masks)]))).select("fingerprint", "id", "_part.no", "_part.value")
    large = (keyed.groupBy("no", "value").agg(F.count("*").alias("n")).where(F.col("n") > TILE)
             .select("no", "value", F.ceil(F.col("n") / TILE).cast("int").alias("tiles")))
    tiled = (keyed.join(large, ["no", "value"], "left").fillna(1, ["tiles"])
             .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")))
    calls = max(1, count * len(masks) // ROWS_PER_CALL)
    cells = ["no", "value", "low", "high"]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        first = np.bitwise_count(values ^ PIVOTS[0])
        order = np.lexsort([first, *[rows[c].to_numpy() for c in cells]])
        rows, values = rows.iloc[order], values[order]
        keys = rows[cells].to_numpy()
        group = np.concatenate(([0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))))
        root = _forest(values, group, bits)
        ids, joined = rows["id"].to_numpy(), root != np.arange(len(root))
        return pd.DataFrame({"node": ids[joined], "root": ids[root[joined]]})

    return (tiled.withColumn("_call", F.pmod(F.xxhash64(*cells), F.lit(calls)))
            .select("_call", *cells, "fingerprint", "id")
            .groupBy("_call").applyInPandas(compare, "node long, root long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, bits: int = DIFFERING_BITS) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``: the smallest key reachable over links.

    Equal fingerprints are one node, so copies cost nothing. Texts without words share the
    fingerprint 0 and are linked like any other. A row whose key is NULL gets its fingerprint's
    component, if another row has it, and never names one. The key is a whole number.
    """
    marked = cut_lineage(docs.select(F.col(key).cast("long").alias("id"),
                                     fingerprint(F.col(text), words).alias("fingerprint")))
    nodes = cut_lineage(marked.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")))
    roots = smallest_reachable(linked(nodes, bits))
    named = (nodes.join(roots, nodes["id"] == roots["node"], "left")
             .select("fingerprint", F.coalesce("root", "id").alias("component_id")))
    return (marked.join(named, "fingerprint", "left")
            .select(F.col("id").alias(key), "fingerprint", "component_id"))
