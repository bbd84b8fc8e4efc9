"""Byte-level BPE ids of whole texts, from a public vocabulary file of ranks."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of the rank file at ``path``; its next free id is the end-of-text mark."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of ``text`` (null: none) as unsigned 32-bit numbers; a written end-of-text mark is its one id."""
    return encoding.encode_to_numpy(text or "", allowed_special="all")
