"""Token ids of whole texts by a byte-level BPE vocabulary given as a file of ranks."""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import tiktoken

#: How the byte-level vocabulary splits a text before merging: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The file of ranks, from the folder that TOKENIZER_DIR names unless another is given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """One encoding for each vocabulary in a Python process; the end-of-text sign has the next free id."""
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={END_OF_TEXT: len(known)})


def encode(ranks: bytes, text: str) -> np.ndarray:
    """Ids of a text as unsigned 32-bit numbers; the end-of-text sign in a text is one token."""
    return encoding(ranks).encode_to_numpy(text, allowed_special="all").astype(np.uint32, copy=False)
