"""Byte-level BPE vocabularies in tiktoken's rank format."""

import base64
import os
from pathlib import Path

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern used to train the default vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str | Path | None = None) -> dict[bytes, int]:
    """Load the token-to-rank mapping from `path`, or from the default file in TOKENIZER_DIR.

    Only the driver reads the file. The ranks are serialized with the tasks,
    and their size depends only on the vocabulary.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("pass the path of a rank file, or set TOKENIZER_DIR")
        path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks
