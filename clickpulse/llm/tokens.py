"""Exact byte-pair encoding of whole texts with a word memory.

The byte-level pre-tokenizer always cuts a text where white space follows
other characters, so each such piece has the same ids wherever it stands.
Pieces seen before are looked up; new ones go through the tokenizer.
"""

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_PIECE = re.compile(r"\s*\S+|\s+")
# Python counts these as white space, the tokenizer doesn't.
_NOT_SPACE = re.compile(r"[\x1c-\x1f]")

ID_TYPE = np.dtype("<u4")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceEncoder(dict):
    """Piece of text to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, limit: int = 700_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self._ids(piece)
        if len(self) < self.limit:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; a null text has none."""
        if not text:
            return b""
        if _NOT_SPACE.search(text):
            return self._ids(text)
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker and vocabulary."""
    return PieceEncoder(path)


def vocabulary_size(path: str) -> int:
    return Tokenizer.from_file(path).get_vocab_size()
