"""Token ids of whole texts under a byte-level BPE."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE splits a text before merging (the pattern of its public definition).
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[int, str]:
    """Byte-level BPE writes printable bytes as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def read_byte_bpe(path: str) -> tuple[str, dict]:
    """The path with its environment variables filled in, and what the tokenizers JSON file holds.

    ValueError if it is no plain byte-level BPE.
    """
    path = os.path.expandvars(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec.get("pre_tokenizer") or {}
    if (spec["model"]["type"] != "BPE" or spec.get("normalizer") or split.get("type") != "ByteLevel"
            or split.get("add_prefix_space") or not split.get("use_regex", True)):
        raise ValueError(f"{path} holds no plain byte-level BPE")
    return path, spec


class TokenIds:
    """Token ids of texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``path`` names a tokenizers JSON file with a byte-level BPE whose ids follow the order of its
    merges; others raise ValueError. Environment variables in it are read where the task runs.
    """

    def __init__(self, path: str):
        path, spec = read_byte_bpe(path)
        vocabulary, byte = spec["model"]["vocab"], {letter: b for b, letter in byte_letters().items()}
        merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        made = [vocabulary[merge.replace(" ", "")] for merge in merges]
        if made != sorted(made):
            raise ValueError(f"the ids in {path} do not follow its merges")
        added = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
        self.path = path
        self.encoding = tiktoken.Encoding(
            path, pat_str=SPLIT, special_tokens=added,
            mergeable_ranks={bytes(map(byte.__getitem__, word)): i for word, i in vocabulary.items() if word not in added})

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        try:
            found = self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # A run of a million white spaces exceeds what the split pattern may backtrack here.
            found = np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids)
        return found.astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The worker's own encoder, kept from task to task."""
    return TokenIds(path)
