"""Ranked lexical search through an index of strata of equally long documents.

A document's score for a query depends on its terms' counts and on its length, which enters only as
a small whole number, the normaliser m. Documents with the same m form a stratum, and a stratum lists
its documents by term and, for each term, by count. What a count adds to a score is then worked out
once for each stratum, term and count. The largest count of each term bounds what a stratum can
score for a query: strata are visited from the highest bound down, until the bound falls below the
worst result held.

Queries are looked up in rounds, so that each task gets a bounded set of them; every round reads
the documents once, and keeps the terms that its queries have.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.joins import dimension
from reelscope.session import stored

K = 20
# Bytes of query text in a round, about.
ROUND_BYTES = 1 << 23
# Documents of a stratum that stay together at most, and documents that one call ranks, about.
BLOCK, CALL = 1 << 14, 1 << 15
# Bytes of text that are split into terms at a time.
_STRETCH = 1 << 20
# ASCII letters and digits and all other characters make up terms; A-Z count as a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_LAST = (1 << 63) - 1


def terms(text: str | None) -> Counter[bytes]:
    """The terms of a text with their counts; none for None. A long text is read in stretches."""
    data, found, at = (text or "").encode().translate(_TERM_BYTES), Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + _STRETCH)
        end = len(data) if end < 0 else end
        found.update(data[at:end].split())
        at = end
    return found


def rank(docs: DataFrame, queries: DataFrame, k: int = K, key: str = "doc_id", text: str = "text",
         query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query_key``, ``rank``, ``key`` and ``score`` of the ``k`` best documents for each query.

    Only scores above 0 count. Equal scores are ordered by the smaller key, and rows without a key
    come last. Rows that repeat a document's key are documents of their own; queries that repeat
    both key and text are one query, others are ranked on their own. Texts that are NULL or have no
    term match nothing. Empty tables give no rows.
    """
    asked = queries.select(F.col(query_key).alias("name"), F.col(query_text).alias("text")).where("text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = 1 + size // ROUND_BYTES
    found = [_round(docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
                    asked.where(F.pmod(F.xxhash64("name", "text"), F.lit(rounds)) == r), k) for r in range(rounds)]
    return reduce(DataFrame.unionByName, found).select(
        F.col("name").alias(query_key), "rank", F.col("key").alias(key), "score")


def _round(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """`rank` for a bounded number of queries."""
    spark = docs.sparkSession
    given = sorted(asked.collect(), key=lambda r: (r["name"] is None, r["name"] or 0, r["text"]))
    counts = [terms(r["text"]) for r in given]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*counts)))}

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own = terms(text)
                held = own.keys() & numbers.keys()
                rows.append((own.total(), [numbers[t] for t in held], [own[t] for t in held]))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"]).assign(key=batch["key"].array)

    known = stored(docs.select(F.coalesce(F.col("key").cast("long"), F.lit(_LAST)).alias("key"), "text")
                   .mapInPandas(read, "key long, n long, terms array<int>, counts array<long>"), "terms")
    documents, length = known.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holders = {r["term"]: r["n"] for r in known.select(F.explode("terms").alias("term")).groupBy("term")
               .agg(F.count("*").alias("n")).collect()}
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(i, 0) + 1)))
                        for i in range(len(numbers))], np.int64)
    wanted = [(np.array([numbers[t] for t in own], np.int64), np.array(list(own.values()), np.int64)) for own in counts]

    matching = known.where(F.size("terms") > 0).withColumn(
        "m", F.expr(f"100 - 25 + ((25 * n * {documents}L) div {length or 1}L)"))
    strata = matching.groupBy("m").agg(F.count("*").alias("n"))
    calls = 1 + (strata.agg(F.sum("n")).first()[0] or 0) // CALL
    blocks = dimension(strata.select("m", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    dealt = matching.join(blocks, "m").withColumn(
        "call", F.pmod(F.xxhash64("m", F.pmod(F.xxhash64("key"), F.col("blocks"))), F.lit(calls)))

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        index = StratifiedIndex(rows, weights)
        parts = [(i, *index.best(*own, k)) for i, own in enumerate(wanted)]
        return pd.DataFrame({"query": np.repeat([i for i, _, _ in parts], [len(keys) for _, keys, _ in parts]),
                             "key": np.concatenate([keys for _, keys, _ in parts]),
                             "score": np.concatenate([scores for _, _, scores in parts])})

    found = (dealt.select("call", "m", "key", "terms", "counts").groupBy("call")
             .applyInPandas(best, "query int, key long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    names = spark.createDataFrame([(i, r["name"]) for i, r in enumerate(given)],
                                  f"query int, name {asked.schema['name'].dataType.simpleString()}")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query").withColumn("key", F.nullif("key", F.lit(_LAST))))


class StratifiedIndex:
    """The postings of some documents by stratum, term and count.

    ``rows`` has a ``key``, the normaliser ``m``, and the document's ``terms`` with their ``counts``;
    ``weights`` has every term's weight.
    """

    def __init__(self, rows: pd.DataFrame, weights: np.ndarray):
        rows = rows.sort_values("m", kind="stable")
        self.keys, self.terms = rows["key"].to_numpy(), len(weights)
        norms, self.first, stratum = np.unique(rows["m"].to_numpy(), return_index=True, return_inverse=True)
        self.end = np.append(self.first[1:], len(rows))
        document = np.repeat(np.arange(len(rows)), rows["terms"].map(len).to_numpy())
        term, count = np.concatenate(rows["terms"].to_numpy()), np.concatenate(rows["counts"].to_numpy())
        cell = stratum[document] * self.terms + term
        order = np.lexsort([count, cell])
        self.documents, cell, count = document[order], cell[order], count[order]
        start = np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]) | (count[1:] != count[:-1])))
        same, often = cell[start], count[start]
        worth = weights[same % self.terms] * ((1_000_000_000 * often) // (1000 * often + 12 * norms[same // self.terms]))
        self.worth = np.repeat(worth, np.diff(np.append(start, len(cell))))
        # A term counted more often is worth more, so the last of a cell is its bound.
        self.cells, self.start = np.unique(cell, return_index=True)
        self.stop = np.append(self.start[1:], len(cell))
        self.bound = self.worth[self.stop - 1]

    def best(self, wanted: np.ndarray, often: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the ``k`` best documents for a query's terms and their counts."""
        keys, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(wanted):
            return keys, scores
        asked = np.arange(len(self.first))[:, None] * self.terms + wanted
        at = np.minimum(np.searchsorted(self.cells, asked), len(self.cells) - 1)
        held = self.cells[at] == asked
        bounds = np.where(held, self.bound[at] * often, 0).sum(axis=1)
        for s in np.argsort(-bounds, kind="stable"):
            least = scores[-1] if len(scores) == k else 1
            if bounds[s] < least:
                break
            summed = np.zeros(self.end[s] - self.first[s], np.int64)
            for cell, times in zip(at[s][held[s]], often[held[s]]):
                span = slice(self.start[cell], self.stop[cell])
                summed[self.documents[span] - self.first[s]] += times * self.worth[span]
            good = np.flatnonzero(summed >= least)
            keys, scores = np.append(keys, self.keys[self.first[s] + good]), np.append(scores, summed[good])
            order = np.lexsort([keys, -scores])[:k]
            keys, scores = keys[order], scores[order]
        return keys, scores


_TERMS = r"regexp_extract_all(translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
# The same ranking of ``documents`` for ``benchmark`` by scoring every document for every item.
RANKED_DOCUMENTS_SQL = f"""
WITH term AS (SELECT doc_id, unnest({_TERMS.format('text')}) AS t FROM documents),
tf AS (SELECT doc_id, t, count(*) AS tf FROM term GROUP BY ALL),
n AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY ALL),
total AS (SELECT count(*) AS docs, sum(n)::BIGINT AS len FROM n),
w AS (SELECT t, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
      FROM tf, total GROUP BY t),
m AS (SELECT doc_id, 75 + (25 * n * docs) // len AS m FROM n, total),
asked AS (SELECT item_id, unnest({_TERMS.format('text')}) AS t FROM benchmark),
score AS (SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
          FROM asked JOIN w USING (t) JOIN tf USING (t) JOIN m USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM score WHERE score > 0 QUALIFY rank <= 20
"""
