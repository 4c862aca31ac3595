"""Token ids of texts, from a byte-level BPE vocabulary stored as ranks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: How texts are split before merging: contractions, words, numbers, other marks, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=1)
def encoding(folder: str) -> tiktoken.Encoding:
    """The vocabulary in ``folder``; its special token is recognised in texts."""
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def encode(column: pa.Array, folder: str, end: int, special: bool = True) -> list[np.ndarray]:
    """Ids of every text of ``column``, each followed by the id ``end``; null counts as empty.

    Unless ``special``, the name of the special token in a text is ordinary text.
    """
    own = encoding(folder)
    allowed = "all" if special else set()
    out = []
    for text in column.to_pylist():
        ids = own.encode_to_numpy(text, allowed_special=allowed, disallowed_special=()) if text else np.zeros(0, np.uint32)
        out.append(np.append(ids, np.uint32(end)))
    return out
