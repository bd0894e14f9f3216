"""Text quality by positive-unlabelled learning.

Only good texts are labelled reliably, so the model learns from trusted good texts and from unlabelled
ones, of which an estimated share, the class prior, is good too. Of the unlabelled texts' risk as bad
ones, the part that the good among them cause is subtracted; that difference can't truly be negative,
and where the training makes it so, it steps back (non-negative risk).

A text is described by its form, not its words: runs of letters, capitals, digits, white space and each
punctuation mark, their lengths, which follow which, and how soon words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.sampling import sample_rows
from reelscope.llm.words import word_hashes

# Texts that a model is fitted on at most.
TRUSTED, UNLABELLED = 4_000, 8_000
# Texts at or above this score are taken as good.
THRESHOLD = 0.3
STEPS, RATE, DECAY = 600, 0.05, 1e-4
# The prior is estimated on sets of texts that hold at least this share of the trusted ones.
COVERED = 0.8

# Kinds of bytes: 0 between texts, then letters, capitals, digits, white space, line ends and each other sign.
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND = np.full(256, 4, np.int64)
_KIND[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[ord("0"):ord("9") + 1] = 3
_KIND[[0, ord("\n")]] = 0, 5
_KIND[_SIGNS] = 6 + np.arange(len(_SIGNS))
_KINDS, _LENGTHS, _NEAR = 6 + len(_SIGNS), 8, 8
# Where each group of features starts: runs by length, neighbouring runs, and how soon a word repeats.
_GROUPS = np.cumsum([0, _KINDS * _LENGTHS, _KINDS * _KINDS, 3])
_STRETCH = 1 << 18


def _counts(data: bytes, starts: np.ndarray) -> np.ndarray:
    """How often each feature occurs in each of the texts that start at ``starts``."""
    kind = _KIND[np.frombuffer(data, np.uint8)]
    first = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
    run, length = kind[first], np.minimum(np.diff(np.append(first, len(kind))), _LENGTHS)
    after = np.flatnonzero((run[1:] > 0) & (run[:-1] > 0))
    place, word = word_hashes(data.lower())
    owner = np.searchsorted(starts, place, "right")
    repeats = np.full(len(word), 2)
    for gap in range(_NEAR, 0, -1):
        same = np.flatnonzero((word[gap:] == word[:-gap]) & (owner[gap:] == owner[:-gap])) + gap
        repeats[same] = int(gap > 1)
    at = np.concatenate((first, first[after], place))
    found = np.concatenate((run * _LENGTHS + length - 1, _GROUPS[1] + run[after] * _KINDS + run[after + 1], _GROUPS[2] + repeats))
    cells = (np.searchsorted(starts, at, "right") - 1) * _GROUPS[3] + found
    return np.bincount(cells, minlength=len(starts) * _GROUPS[3]).reshape(len(starts), -1)


def features(texts: list[str]) -> np.ndarray:
    """A row of features for each text: the roots of their shares in their group.

    Some 256 KB are worked on at a time, and the counts of a longer text are added up.
    """
    total = np.zeros((len(texts), _GROUPS[3]), np.float32)
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        data = text.encode()
        for at in range(0, max(len(data), 1), _STRETCH):
            rows.append(row)
            parts.append(data[at:at + _STRETCH])
            size += len(parts[-1]) + 1
            if size >= _STRETCH:
                np.add.at(total, rows, _counts(b"\0".join(parts), np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])))
                rows, parts, size = [], [], 0
    if size > 1:
        np.add.at(total, rows, _counts(b"\0".join(parts), np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])))
    total[:, :_LENGTHS] = 0
    for start, end in zip(_GROUPS, _GROUPS[1:]):
        total[:, start:end] /= np.maximum(total[:, start:end].sum(axis=1, keepdims=True), 1)
    return np.sqrt(total)


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass
class QualityModel:
    """Weights of all features, the last one for any text, and the class prior they were fitted with."""

    weights: np.ndarray
    prior: float

    def scores(self, texts: list[str]) -> np.ndarray:
        return _chance(features(texts) @ self.weights[:-1] + self.weights[-1])


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> np.ndarray:
    """Weights that minimise the non-negative risk; without a prior, those that tell the two sets apart."""
    rows = np.vstack([trusted, unlabelled])
    rows, good = np.hstack([rows, np.ones((len(rows), 1), np.float32)]), len(trusted)
    weights, first, second = (np.zeros(rows.shape[1], np.float32) for _ in range(3))
    share = 0.5 if prior is None else prior
    for step in range(1, STEPS + 1):
        margin = rows @ weights
        chance = _chance(margin)
        # The slope of each text's loss: as a good one, and as a bad one.
        pull = np.zeros(len(rows), np.float32)
        pull[:good] = share * (chance[:good] - 1) / good
        bad = np.zeros(len(rows), np.float32)
        bad[good:] = chance[good:] / (len(rows) - good) * (1 if prior is not None else 1 - share)
        if prior is not None:
            bad[:good] = -share * chance[:good] / good
            loss = np.logaddexp(0, margin)
            if loss[good:].mean() < share * loss[:good].mean():
                pull, bad = np.zeros_like(pull), -bad
        slope = rows.T @ (pull + bad) + DECAY * weights
        first += 0.1 * (slope - first)
        second += 0.01 * (slope ** 2 - second)
        weights -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones.

    No set of texts can hold a smaller share of the unlabelled than of the trusted texts times the
    prior. A model that tells the two apart orders the texts, and the smallest quotient over the sets
    above each of its scores is taken, measured on the half of the texts that the model was not fitted on.
    """
    weights = fit(trusted[::2], unlabelled[::2], None)
    good, all_ = (np.sort(rows[1::2] @ weights[:-1]) for rows in (trusted, unlabelled))
    if not len(good) or not len(all_):
        return 0.5
    above = good[:max(1, int((1 - COVERED) * len(good)))]
    held = 1 - np.searchsorted(good, above) / len(good)
    return float(np.clip(((1 - np.searchsorted(all_, above) / len(all_)) / held).min(), 0.05, 0.99))


def train(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
          prior: float | None = None) -> QualityModel | None:
    """Fit a model on ``docs``, of which those with a key in ``trusted`` are known to be good.

    At most `TRUSTED` of them and `UNLABELLED` of all documents are used, chosen by their hash; their
    features reach the driver. NULL texts count as empty. Without both kinds, there is no model.
    """
    keys = [sample_rows(rows.select(key), key, limit).select(F.col(key).alias("_chosen"), F.lit(good).alias("_good"))
            for rows, limit, good in ((trusted, TRUSTED, True), (docs, UNLABELLED, False))]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = features(batch["_text"].tolist()).astype(np.float16)
            yield pd.DataFrame({"good": batch["_good"], "features": [row.tobytes() for row in rows]})

    rows = (docs.join(F.broadcast(keys[0].unionByName(keys[1])), F.col(key) == F.col("_chosen"))
            .select(F.coalesce(text, F.lit("")).alias("_text"), "_good")
            .mapInPandas(describe, "good boolean, features binary").collect())
    # Sorted by a mark of their own, so that every run fits the same halves.
    good, others = (sorted(r["features"] for r in rows if r["good"] == kind) for kind in (True, False))
    if not good or not others:
        return None
    random = np.random.default_rng(5)
    sides = [np.stack([np.frombuffer(f, np.float16) for f in side]).astype(np.float32)[random.permutation(len(side))]
             for side in (good, others)]
    prior = estimate_prior(*sides) if prior is None else prior
    return QualityModel(fit(*sides, prior), prior)


def score(text: Column, model: QualityModel | None) -> Column:
    """How likely a text is good, from 0 to 1; NULL counts as empty. Without a model, 1."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.fillna("").tolist()), dtype="float64")

    return of(text)
