"""Packing of tokenized documents into training windows of equal capacity.

A document gives as many full windows as it fills. What is left of each, in pieces of half a window
at most since two large pieces rarely fill one well, is dealt out by multiway differencing: every leftover starts as a partition of its own, with all but one window empty; the
two partitions with the largest imbalance are merged, the fullest windows of one with the emptiest
of the other, until one partition is left, with nearly equal windows. Where a window exceeds its
capacity, the leftovers are dealt out again to one window more. Each task packs its own documents,
so nothing is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 1024
# Leftovers are dealt out to this many windows at a time.
WINDOWS = 128
# Tokens left free in each of those windows on average, for the differences between them.
ROOM = 2

SCHEMA = ("start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items out to ``windows`` lists of nearly equal sums; gives the items' positions."""
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, i, sums, [()] * (windows - 1) + [(i,)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, one, held = heapq.heappop(heap)
        _, _, other, more = heapq.heappop(heap)
        sums = one + other[::-1]
        rank = np.argsort(sums, kind="stable")
        more = more[::-1]
        merged = [held[i] + more[i] for i in rank]
        sums = sums[rank]
        sums -= sums[0]
        heapq.heappush(heap, (-int(sums[-1]), order, sums, merged))
    return [list(items) for items in heap[0][3]] if heap else []


def deal_out(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest windows within ``capacity`` that differencing finds, from the least possible up."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = difference(sizes, windows)
        if all(sum(sizes[i] for i in items) <= capacity for items in dealt):
            return [items for items in dealt if items]
        windows += 1


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """One row for each piece of a document's tokens, with the window it is in.

    A document's tokens are those of its text (NULL counts as empty) and the id ``end``. ``tokens``
    holds a piece's ids as little-endian unsigned 32-bit numbers; ``start`` counts the document's
    ids before it, ``offset`` the window's. Rows that repeat a key are packed as documents of their
    own. An empty table gives no rows.
    """
    final = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from reelscope.llm.encoding import token_ids

        encoder = token_ids(tokenizer)
        sequence = TaskContext.get().partitionId() << 36
        room = WINDOWS * (capacity - ROOM)
        rows, held, waiting, size = [], [], [], 0

        def place(pieces: list[tuple]) -> None:
            nonlocal sequence, size
            offset = 0
            for name, start, tokens, total in pieces:
                rows.append((name, start, len(tokens) // 4, tokens, total, sequence, offset))
                offset += len(tokens) // 4
            size += 4 * offset
            sequence += 1

        def frame() -> pd.DataFrame:
            nonlocal rows, size
            out = pd.DataFrame(rows, columns=["_key", "start", "length", "tokens", "doc_tokens",
                                              "sequence_id", "offset"])
            out["_key"] = out["_key"].astype(object)
            rows, size = [], 0
            return out

        for batch in batches:
            for name, words in zip(batch["_key"].astype(object), batch["_text"]):
                ids = encoder.ids(words or "") + final
                total, start = len(ids) // 4, 0
                while total - start >= capacity:
                    place([(name, start, ids[4 * start:4 * (start + capacity)], total)])
                    start += capacity
                while start < total:
                    # The leftover that fills up a round is cut there; its rest goes to the next.
                    taken = min(total - start, room - sum(waiting), max(1, capacity // 2))
                    held.append((name, start, ids[4 * start:4 * (start + taken)], total))
                    waiting.append(taken)
                    start += taken
                    if sum(waiting) == room:
                        for items in deal_out(waiting, capacity):
                            place([held[i] for i in items])
                        held, waiting = [], []
                if size > 1 << 22:
                    yield frame()
        for items in deal_out(waiting, capacity):
            place([held[i] for i in items])
        yield frame()

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
            .mapInPandas(run, f"_key {kind}, {SCHEMA}").withColumnRenamed("_key", key))
