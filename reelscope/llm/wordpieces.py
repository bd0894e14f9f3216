"""Token counts of whole texts at the speed of a dictionary lookup.

The tokenizer never merges across the pre-tokens that its split pattern finds, so a text has as
many tokens as its pre-tokens together. The pieces of every distinct pre-token are counted once in a
worker and then looked up, and so are those of every distinct word between two single spaces.
"""

from __future__ import annotations

from functools import lru_cache

import regex
from tokenizers import Tokenizer

from reelscope.llm.encoding import SPLIT, byte_letters, read_byte_bpe

# Distinct words and pre-tokens that a worker keeps; beyond it, the table starts anew.
KEPT = 300_000


class _SpaceNextToSpace(Exception):
    """A word that a space does not separate cleanly from its neighbour."""


class _Table(dict):
    """A dictionary that works out missing entries and never exceeds its bound."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= KEPT:
            self.clear()
        self[key] = value
        return value


class WordPieces:
    """How many ids ``Tokenizer.encode(text, add_special_tokens=False)`` gives.

    ``path`` names a tokenizers JSON file with a byte-level BPE; environment variables in it are
    read where the task runs. Other kinds of tokenizer raise ValueError.
    """

    def __init__(self, path: str):
        path, spec = read_byte_bpe(path)
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token["content"] for token in spec.get("added_tokens", [])]
        self.letters = byte_letters()
        self.split = regex.compile(SPLIT)
        self.pieces = _Table(self._piece)
        self.after_space = _Table(self._word)

    def _piece(self, piece: str) -> int:
        return len(self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.letters)))

    def _word(self, word: str) -> int:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _SpaceNextToSpace
        return self._all(" " + word)

    def _all(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, self.split.findall(text)))

    def count(self, text: str) -> int:
        if any(token in text for token in self.added):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *words = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self._all(first) + sum(map(self.after_space.__getitem__, words))
            except _SpaceNextToSpace:
                pass
        return self._all(text)


@lru_cache(maxsize=1)
def word_pieces(path: str) -> WordPieces:
    """The worker's own table, kept from task to task."""
    return WordPieces(path)
