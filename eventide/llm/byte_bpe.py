"""Token ids of a byte-level BPE vocabulary stored as ranks."""

from __future__ import annotations

import base64
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken

#: How the vocabulary splits text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


@cache
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per Python process; the id after the last rank ends a text."""
    lines = Path(ranks_file).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        Path(ranks_file).stem, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def token_ids(text: str | None, ranks_file: str) -> np.ndarray:
    """The ids of a whole text; null counts as empty. The end-of-text string becomes its own id."""
    return encoding(ranks_file).encode_to_numpy(text or "", allowed_special="all")
