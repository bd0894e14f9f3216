"""Document fingerprints from improbable features, compared by the bits they share.

Every window of a text has an entropy, and `entropy_ranks` counts over the whole corpus how rare each
entropy is. A window that is the rarest of its surroundings for long enough becomes a feature of the
text. A short text has few such windows, so it also keeps those that are rare in the corpus: all in a
text with up to 96 bytes, and an ever smaller share of the rarest the longer a text is. A longer near copy
keeps the same ones but for a few, so texts of any two lengths can be compared. Features go into
Bloom filters of 2,048 bits; a full filter is followed by a new one. The fingerprint is the chain of
filters in hexadecimal. Two fingerprints are compared filter by filter: the bits they share beyond what
chance gives, against the bits they could share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
# A feature must be the rarest window in at least this many of the 32 surroundings, each of 32
# neighbouring windows, that hold it.
SURROUNDING = 32
POPULARITY = 28
# Texts with no more bytes than this keep all windows.
SHORT_TEXT = 96
FILTER_BITS = 2048
FILTER_FEATURES = 128
BITS_PER_FEATURE = 5
ENTROPY_STEPS = 1000
# Windows below this step (long runs of one byte) are features only where there is nothing else.
LOWEST_STEP = 100

# Ranks are shares of all windows, up to this; those that say little rank last. No window has the other.
_COMMON, _NEVER = np.int64(1 << 24), np.int64(1 << 25)
_SCALE = 1 << 20
_COUNTS = np.arange(WINDOW + 1)
_C_LOG_C = np.rint(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * _SCALE).astype(np.int64)
_GAIN = np.append(np.diff(_C_LOG_C), 0)
_TOP = int(_C_LOG_C[WINDOW])
# Texts are read in stretches of this many bytes, so the memory needed doesn't grow with a text.
_STRETCH = 1 << 18
_MARGIN = 2 * (WINDOW + SURROUNDING)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _entropy_steps(buffer: np.ndarray) -> np.ndarray:
    """The entropy of each window, in steps of a thousandth of the highest.

    ``buffer`` starts with a window of zeros. Moving on by a byte changes the count of the byte
    that leaves and of the one that enters, so it is enough to know how often each byte occurs
    in the window's length after it and before it.
    """
    after, before = np.zeros(len(buffer), np.uint8), np.zeros(len(buffer), np.uint8)
    for distance in range(1, WINDOW):
        same = (buffer[:-distance] == buffer[distance:]).view(np.uint8)
        after[:-distance] += same
        before[distance:] += same
    change = _GAIN[before[WINDOW:]] - _GAIN[after[:-WINDOW]]
    total = np.concatenate(([_TOP], _TOP + np.cumsum(change)))
    return (_TOP - total) * ENTROPY_STEPS // _TOP


def _buffers(texts: Iterable[str]) -> Iterator[tuple]:
    """Texts side by side, with gaps: the bytes, and each stretch's row, place and core, which windows
    are whole, and the share of the rarest windows that the text keeps.

    A text shorter than a window is filled up with zeros.
    """
    held, size = [], 0
    for row, text in enumerate(texts):
        data = text.encode()
        data = data.ljust(WINDOW, b"\0") if data else data
        for start in range(0, len(data), _STRETCH):
            left, right = max(0, start - _MARGIN), min(len(data), start + _STRETCH + _MARGIN)
            held.append((row, data[left:right], start - left, min(start + _STRETCH, len(data)) - left, len(data)))
            size += right - left
            if size >= _STRETCH:
                yield _lay_out(held)
                held, size = [], 0
    if held:
        yield _lay_out(held)


def _lay_out(held: list[tuple]) -> tuple:
    gap = bytes(SURROUNDING)
    buffer = np.frombuffer(gap + gap.join(data for _, data, *_ in held) + gap * 2, np.uint8)
    lengths = np.array([len(data) for _, data, *_ in held])
    places = SURROUNDING + np.concatenate(([0], np.cumsum(lengths + SURROUNDING)[:-1]))
    rows, first, end = (np.array([h[i] for h in held]) for i in (0, 2, 3))
    whole, share = np.zeros(len(buffer) - WINDOW + 1, bool), np.zeros(len(buffer) - WINDOW + 1, np.float32)
    for place, length, (*_, size) in zip(places, lengths, held):
        windows = slice(place, max(place, place + length - WINDOW + 1))
        whole[windows], share[windows] = True, min(1, SHORT_TEXT / size) ** 2
    return buffer, rows, places, places + first, places + end, whole, share


def _hashes(buffer: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The hashes of the windows at the given places."""
    whole = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(buffer, WINDOW)[windows]).view("<u8")[:, 0]
    mixed = (whole ^ _MIX) * _MIX
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    return mixed ^ (mixed >> np.uint64(29))


def _features(texts: list[str], ranks: np.ndarray) -> list[np.ndarray]:
    """For each text, the hashes of its selected windows in text order."""
    found: list[list] = [[] for _ in texts]
    different = np.unique(ranks)
    widths = np.append(np.diff(different), 0)[np.searchsorted(different, ranks)]
    for buffer, rows, places, first, end, whole, share in _buffers(texts):
        step = _entropy_steps(buffer)
        rank = np.where(whole, ranks[step], _NEVER)
        lowest = (rank << 32) | np.arange(len(rank))
        for width in (1 << i for i in range(SURROUNDING.bit_length() - 1)):
            lowest = np.minimum(lowest[:-width], lowest[width:])
        winners = lowest[lowest < (_NEVER << 32)] & 0xFFFFFFFF
        starts = np.flatnonzero(np.append(True, winners[1:] != winners[:-1]))[:len(winners)]
        popular = winners[starts][np.diff(np.append(starts, len(winners))) >= POPULARITY]
        # Among windows of one rank, the hash decides which are the rarer ones.
        rare = np.flatnonzero(rank < share * (_COMMON + 1))
        among = _hashes(buffer, rare) / 2.0 ** 64 * widths[step[rare]]
        rare = rare[rank[rare] + among < share[rare] * (_COMMON + 1)]
        chosen = np.union1d(popular, rare)
        owner = np.searchsorted(places, chosen, "right") - 1
        core = (chosen >= first[owner]) & (chosen < end[owner])
        chosen, owner = chosen[core], owner[core]
        hashes = _hashes(buffer, chosen)
        edges = np.searchsorted(owner, np.arange(len(rows) + 1))
        for i, row in enumerate(rows):
            if edges[i] < edges[i + 1]:
                found[row].append(hashes[edges[i]:edges[i + 1]])
    return [np.concatenate(f) if f else np.empty(0, np.uint64) for f in found]


def digests(texts: list[str], ranks: np.ndarray) -> list[str]:
    """The fingerprint of each text. The empty text has an empty one."""
    out = []
    for text, hashes in zip(texts, _features(texts, ranks)):
        if not text:
            out.append("")
            continue
        hashes = hashes[np.sort(np.unique(hashes, return_index=True)[1])]
        bits = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), np.uint8)
        order = np.arange(len(hashes)) // FILTER_FEATURES
        for i in range(BITS_PER_FEATURE):
            place = (hashes >> np.uint64(11 * i)) & np.uint64(FILTER_BITS - 1)
            bits[order, place.astype(np.int64)] = 1
        out.append(np.packbits(bits).tobytes().hex())
    return out


def likeness(one: str, other: str) -> float:
    """From 0 (nothing beyond chance) to 1 (equal). Two empty texts are equal."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint64).reshape(-1, FILTER_BITS // 64) for x in (one, other))
    size_a, size_b = (np.bitwise_count(x).sum(axis=1).astype(float) for x in (a, b))
    best_a, best_b = np.zeros(len(a)), np.zeros(len(b))
    for i, bits in enumerate(a):
        shared = np.bitwise_count(b & bits).sum(axis=1)
        chance = size_a[i] * size_b / FILTER_BITS
        score = np.clip((shared - chance) / (np.maximum(size_a[i], size_b) - chance + 1e-9), 0, 1)
        best_a[i] = score.max()
        np.maximum(best_b, score, out=best_b)
    return float((best_a @ size_a + best_b @ size_b) / (size_a.sum() + size_b.sum()))


def entropy_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How rare each entropy step is over all windows of all texts (`ranks_of`): 0 is the rarest.

    Only the 1,001 counts reach the driver. Save the result to compare fingerprints across
    corpora: fingerprints are comparable only when made with the same ranks.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ENTROPY_STEPS + 1, np.int64)
        for batch in batches:
            for buffer, _, _, first, end, whole, _ in _buffers(batch.iloc[:, 0].fillna("")):
                core = np.zeros(len(whole) + 1, np.int8)
                np.add.at(core, np.minimum(first, len(whole)), 1)
                np.add.at(core, np.minimum(end, len(whole)), -1)
                steps = _entropy_steps(buffer)[whole & (np.cumsum(core[:-1]) > 0)]
                total += np.bincount(steps, minlength=ENTROPY_STEPS + 1)
        yield pd.DataFrame({"step": np.arange(ENTROPY_STEPS + 1), "n": total})

    rows = (docs.select(text).mapInPandas(count, "step int, n long")
            .groupBy("step").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(ENTROPY_STEPS + 1, np.int64)
    for row in rows:
        counts[row["step"]] = row["n"]
    return ranks_of(counts)


def ranks_of(counts: np.ndarray) -> np.ndarray:
    """Each step's rank: which share of all windows is rarer than it."""
    order = np.argsort(counts[LOWEST_STEP:], kind="stable") + LOWEST_STEP
    ranks = np.full(len(counts), _COMMON)
    rarer = np.cumsum(counts[order]) - counts[order]
    ranks[order] = rarer * _COMMON // max(1, counts[order].sum())
    return ranks


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """The fingerprint of a text column; NULL counts as the empty text, whose fingerprint is ''."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(digests(texts.fillna("").tolist(), ranks))

    return of(text)


def similarity(one: Column, other: Column) -> Column:
    """`likeness` of two fingerprint columns."""
    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(a, b) for a, b in zip(left.fillna(""), right.fillna(""))], dtype=float)

    return of(one, other)
