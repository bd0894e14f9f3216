"""Hashes of all words in a stretch of text at once."""

from __future__ import annotations

import numpy as np

# Bytes that words are made of: ASCII letters in lower case, and all other characters.
LETTER = np.zeros(256, bool)
LETTER[ord("a"):ord("z") + 1] = True
LETTER[128:] = True
BASE = 0x9E3779B97F4A7C15
_ROOM = 1 << 19
_POWERS: list[np.ndarray] = []


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and their inverses, as many as asked for."""
    if not _POWERS or len(_POWERS[0]) < length:
        _POWERS[:] = [np.multiply.accumulate(np.full(max(length, _ROOM), factor, np.uint64))
                      for factor in (BASE, pow(BASE, -1, 1 << 64))]
    return _POWERS[0][:length], _POWERS[1][:length]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word in lower-case UTF-8 starts, and its hash."""
    raw = np.frombuffer(data, np.uint8)
    letter = np.concatenate(([False], LETTER[raw], [False]))
    edge = np.flatnonzero(letter[1:] != letter[:-1])
    first, end = edge[::2], edge[1::2]
    up, down = _powers(len(raw) + 1)
    summed = np.concatenate((np.zeros(1, np.uint64), np.cumsum(raw * up[:len(raw)], dtype=np.uint64)))
    word = (summed[end] - summed[first]) * down[first]
    return first, word ^ (word >> np.uint64(31))
