"""Tokenize long corpora by chunks between single spaces, each encoded once per worker."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: Chunks that a worker remembers before it starts afresh.
REMEMBERED = 400_000

# The published split pattern of the byte-level vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"

_WIDE_SPACE = re.compile(r"\s\s")


class ChunkTokenizer(dict[str, bytes]):
    """Byte-level BPE ids of a text, equal to encoding it whole.

    The split pattern always cuts before a single space between two other
    characters, so the parts between them are encoded on their own and
    remembered.  Texts with adjacent white space are encoded whole.
    """

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )

    @staticmethod
    @lru_cache(maxsize=2)
    def load(ranks_file: str) -> ChunkTokenizer:
        return ChunkTokenizer(ranks_file)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if "\0" in text or _WIDE_SPACE.search(text):
            return self._whole(text)
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join([self[chunk] for chunk in text.replace(" ", "\0 ").split("\0")])

    def __missing__(self, chunk: str) -> bytes:
        self[chunk] = ids = self._whole(chunk)
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
