"""Language identification with averaged subword embeddings.

The letters of a text are cut into runs of two to four bytes inside words, word ends included.
Each run is hashed to an embedding; the average embedding of a text goes through a linear softmax.
Both are trained together by stochastic gradient descent on a bounded sample of labelled texts.
A tenth of that sample is kept back to calibrate the probabilities and to find the one below
which a prediction should not be relied on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.sampling import sample_rows

UNKNOWN = "und"
BUCKETS = 1 << 16
DIMENSIONS = 16
# Labelled texts that a model is trained on at most.
TRAINING_TEXTS = 4000
EPOCHS = 5
# A prediction is reliable where at least this share of the kept-back texts was right.
PRECISION = 0.99

_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER[128:] = True
_STRETCH = 1 << 18


def _runs(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and buckets of the runs of two, three and four bytes of lower-case text."""
    raw = np.frombuffer(data + b"    ", np.uint8)
    letter = _LETTER[raw]
    code = np.where(letter, raw, 32).astype(np.uint32)
    packed = code[:-3] | code[1:-2] << 8 | code[2:-1] << 16 | code[3:] << 24
    inner = letter[1:-2]
    for size, kept in ((2, letter[:-3] | inner), (3, inner), (4, inner & letter[2:-1])):
        place = np.flatnonzero(kept)
        run = packed[place] & np.uint32((1 << 8 * size) - 1)
        yield place, ((run ^ np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(16)


def _stretches(texts: list[str]) -> Iterator[tuple[list[int], bytes, np.ndarray]]:
    """Texts side by side, some 256 KB at a time: their rows, the bytes and where each starts.

    A longer text comes in several stretches, cut at spaces.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        start = 0
        while start < len(text) or start == 0:
            end = start + _STRETCH
            if end < len(text):
                end = max(text.rfind(" ", start, end), start) + 1 if " " in text[start:end] else end
            data = text[start:end].lower().encode()
            rows.append(row)
            parts.append(data)
            size += len(data) + 2
            start = end
            if size >= _STRETCH:
                yield rows, b"  ".join(parts), _starts(parts)
                rows, parts, size = [], [], 0
    if rows:
        yield rows, b"  ".join(parts), _starts(parts)


def _starts(parts: list[bytes]) -> np.ndarray:
    return np.cumsum([0] + [len(p) + 2 for p in parts])


@dataclass
class LanguageModel:
    """``table`` holds each bucket's weight for each of ``languages``, the softmax's input."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reliable_from: float = 0.0

    def probabilities(self, texts: list[str]) -> np.ndarray:
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts))
        for rows, data, starts in _stretches(texts):
            for place, bucket in _runs(data):
                summed = np.concatenate((np.zeros((1, total.shape[1])),
                                         np.cumsum(self.table[bucket], axis=0, dtype=float)))
                edge = np.searchsorted(place, starts)
                np.add.at(total, rows, summed[edge[1:]] - summed[edge[:-1]])
                np.add.at(count, rows, np.diff(edge))
        return _softmax((total / np.maximum(count, 1)[:, None] + self.bias) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(BUCKETS)
    for _, data, _ in _stretches([text]):
        for _, bucket in _runs(data):
            counts += np.bincount(bucket, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found] / max(counts.sum(), 1)


def train(examples: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          limit: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fit a model on at most ``limit`` of the rows that have a text and a language.

    The driver receives each text's bucket shares, at most 65,536 of them however long it is.
    Without any such row there is no model: None.
    """
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = [_shares(t) for t in batch["_text"]]
            yield pd.DataFrame({"label": batch["_label"],
                                "buckets": [b.astype(np.uint16).tobytes() for b, _ in shares],
                                "shares": [s.astype(np.float32).tobytes() for _, s in shares]})

    labelled = (examples.where(F.col(text).isNotNull() & F.col(language).isNotNull())
                .select(F.col(text).alias("_text"), F.col(language).alias("_label"), F.col(key).alias("_key")))
    rows = (sample_rows(labelled, "_key", limit).select("_text", "_label")
            .mapInPandas(gather, "label string, buckets binary, shares binary").collect())
    if not rows:
        return None
    languages = sorted({r["label"] for r in rows})
    texts = sorted((r["label"], bytes(r["buckets"]), bytes(r["shares"])) for r in rows)
    data = [(languages.index(label), np.frombuffer(b, np.uint16).astype(np.int64), np.frombuffer(s, np.float32))
            for label, b, s in texts]
    return _fit(languages, data)


def _fit(languages: list[str], data: list[tuple]) -> LanguageModel:
    random = np.random.default_rng(7)
    random.shuffle(data)
    kept_back, data = data[:len(data) // 10], data[len(data) // 10:]
    vectors = random.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((len(languages), DIMENSIONS), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, done = EPOCHS * len(data), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(data)):
            label, buckets, shares = data[i]
            rate = np.float32(2.0 * (1 - done / steps))
            done += 1
            mean = shares @ vectors[buckets]
            error = _softmax(weights @ mean + bias)
            error[label] -= 1
            back = error @ weights
            weights -= rate * np.outer(error, mean)
            bias -= np.float32(0.01) * rate * error
            # Shares are small in long texts; their square root keeps rare runs learning too.
            vectors[buckets] -= rate * np.outer(np.sqrt(shares), back)
    model = LanguageModel(languages, vectors @ weights.T, bias)
    if kept_back:
        _calibrate(model, kept_back)
    return model


def _calibrate(model: LanguageModel, kept_back: list[tuple]) -> None:
    """Choose the temperature with the least log loss, and the score that predictions need."""
    scores = np.array([shares @ model.table[buckets] + model.bias for _, buckets, shares in kept_back])
    labels = np.array([label for label, _, _ in kept_back])

    def loss(temperature: float) -> float:
        return -np.log(_softmax(scores / temperature)[np.arange(len(labels)), labels] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    chances = _softmax(scores / model.temperature)
    best, right = chances.max(axis=1), chances.argmax(axis=1) == labels
    order = np.argsort(-best, kind="stable")
    precise = np.flatnonzero(np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= PRECISION)
    model.reliable_from = float(best[order][precise[-1]]) if len(precise) else 1.0


def predict(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``language``, its ``score`` (0 to 1) and whether it is ``reliable``.

    A text that is NULL or has no letter, or any text when there is no model, gives 'und' with
    score 0.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"),
                       F.lit(False).alias("reliable"))
    if model is None:
        return nothing

    @F.pandas_udf("language string, score double, reliable boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        chances = model.probabilities(texts.fillna("").tolist())
        best = chances.max(axis=1)
        return pd.DataFrame({"language": np.array(model.languages, object)[chances.argmax(axis=1)],
                             "score": best, "reliable": best >= model.reliable_from})

    return F.when(text.rlike(r"\p{L}"), of(text)).otherwise(nothing)
