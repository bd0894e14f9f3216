"""Toxicity scores from a sparse logistic regression over word patterns.

The features of a text are its words, its pairs of neighbouring words and its pairs with one word
between them, each present or not, hashed to 2^20 weights. FTRL-proximal training gives every
weight its own learning rate and leaves most of them at zero, so the model is a short list of
weights that travels to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.sampling import sample_rows
from reelscope.llm.words import BASE, LETTER, word_hashes

BITS = 20
# Labelled texts that a model is trained on at most.
TRAINING_TEXTS = 12_000
EPOCHS = 4
# Texts at or above this score are taken as toxic.
THRESHOLD = 0.7
ALPHA, BETA, L2 = 2.0, 1.0, 0.1
# The L1 penalty for each square root of a training text: chance patterns pull no harder than that.
L1 = 0.1

# Bytes of text that are worked on at a time.
_STRETCH = 1 << 18


def _patterns(word: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The owner and the bucket of every pattern in a row of words, none across owners."""
    owners, hashes = [owner], [word * np.uint64(BASE)]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        pair = word[:-gap] * np.uint64(0xC2B2AE3D27D4EB4F + 2 * gap) + word[gap:] * np.uint64(BASE)
        owners.append(owner[gap:][same])
        hashes.append((pair ^ (pair >> np.uint64(29)))[same] * np.uint64(0x165667B19E3779F9))
    return np.concatenate(owners), (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64)


def _buckets_of_long(data: bytes) -> np.ndarray:
    """Which buckets the patterns of one long text fall into; it is read a stretch at a time.

    Stretches end between words and hand their last two words on, so no pair is lost; only a run of
    letters longer than a stretch is cut into several words.
    """
    found, carried, at = np.zeros(1 << BITS, bool), np.empty(0, np.uint64), 0
    while at < len(data):
        part = data[at:at + _STRETCH]
        if at + len(part) < len(data):
            between = np.flatnonzero(~LETTER[np.frombuffer(part, np.uint8)])
            part = part[:between[-1] + 1] if len(between) else part
        words = np.concatenate((carried, word_hashes(part)[1]))
        found[_patterns(words, np.zeros(len(words), np.int64))[1]] = True
        carried, at = words[-2:], at + len(part)
    return found


def _buckets(texts: list[str], wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and ``wanted`` buckets of the patterns of all texts, each pair once, a stretch at a time."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        data = text.lower().encode()
        if len(data) > _STRETCH:
            found = np.flatnonzero(_buckets_of_long(data) & wanted)
            yield np.full(len(found), row), found
            data = b""
        rows.append(row)
        parts.append(data)
        size += len(data) + 1
        if size >= _STRETCH or row == len(texts) - 1:
            first, word = word_hashes(b" ".join(parts))
            starts = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
            owner, bucket = _patterns(word, np.searchsorted(starts, first, "right") - 1)
            kept = wanted[bucket]
            found = np.unique((np.array(rows)[owner[kept]] << BITS) | bucket[kept])
            yield found >> BITS, found & ((1 << BITS) - 1)
            rows, parts, size = [], [], 0


@dataclass
class ToxicityModel:
    """The buckets with a weight, in order, their weights, and the score without any pattern."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        dense = np.zeros(1 << BITS, np.float32)
        dense[self.buckets] = self.weights
        total = np.full(len(texts), self.bias)
        for row, bucket in _buckets(texts, dense != 0):
            np.add.at(total, row, dense[bucket])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(examples: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel | None:
    """Fit a model on texts labelled 1 (toxic) or 0; None without any such text.

    ``examples`` has to be bounded, as `labelled_texts` makes it: the driver receives the set of
    buckets of each text.
    """
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = np.ones(1 << BITS, bool)
        for batch in batches:
            found = [np.unique(np.concatenate([b for _, b in _buckets([t], every)])) for t in batch["_text"]]
            yield pd.DataFrame({"label": batch["_label"],
                                "buckets": [f.astype(np.uint32).tobytes() for f in found]})

    rows = (examples.where(F.col(label).isin(0, 1))
            .select(F.coalesce(text, F.lit("")).alias("_text"), F.col(label).cast("int").alias("_label"))
            .mapInPandas(gather, "label int, buckets binary").collect())
    if not rows:
        return None
    # Sorted, so that every run trains on the texts in the same order.
    rows.sort(key=lambda r: (r["buckets"], r["label"]))
    return _fit([(np.frombuffer(r["buckets"], np.uint32), r["label"]) for r in rows])


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id",
                   limit: int = TRAINING_TEXTS) -> DataFrame:
    """The documents of at most ``limit`` labels: few enough to broadcast and find by one scan."""
    chosen = sample_rows(labels, key, limit)
    return docs.join(F.broadcast(chosen), key)


def _fit(data: list[tuple[np.ndarray, int]]) -> ToxicityModel:
    """FTRL-proximal: a weight is zero until its summed gradients exceed the L1 penalty."""
    penalty = L1 * len(data) ** 0.5
    pull, seen = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    always = 1 << BITS
    random = np.random.default_rng(11)

    def weights(at: np.ndarray) -> np.ndarray:
        free = np.where(at == always, 0.0, penalty)
        z = pull[at]
        return np.where(np.abs(z) <= free, 0.0,
                        (np.sign(z) * free - z) / ((BETA + np.sqrt(seen[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for i in random.permutation(len(data)):
            buckets, label = data[i]
            at = np.append(buckets, np.uint32(always))
            now = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - label
            change = (np.sqrt(seen[at] + slope * slope) - np.sqrt(seen[at])) / ALPHA
            pull[at] += slope - change * now
            seen[at] += slope * slope
    final = weights(np.arange(always + 1))
    kept = np.flatnonzero(final[:-1])
    return ToxicityModel(kept, final[kept].astype(np.float32), float(final[-1]))


def score(text: Column, model: ToxicityModel | None) -> Column:
    """How likely a text is toxic, from 0 to 1; NULL counts as empty. Without a model, 0."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.fillna("").tolist()))

    return of(text)
