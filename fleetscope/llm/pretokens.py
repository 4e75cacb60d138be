"""Token ids of text, looked up by the pieces between spaces.

A tokenizer never merges across the boundary of a pre-token, so a text's ids
are those of its pre-tokens in order. Natural text repeats its words: each one
is encoded once in a worker process and then looked up.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

#: Pieces that a worker remembers; beyond it starts anew, which changes no result.
MAX_REMEMBERED = 600_000

_LONG_GAP = re.compile(r"\s{3}")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


class _Remembered(dict):
    """Piece to value; a subclass says how to find a missing one."""

    def __missing__(self, piece: str):
        value = self.find(piece)
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[piece] = value
        return value


class SpacedPieceCounts(_Remembered):
    """Number of byte-level BPE tokens of a piece that follows a space.

    For tokenizers whose pre-tokens take in the space before a word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def of_text(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def find(self, piece: str) -> int:
        if piece.isascii():
            if piece.isalpha():
                return len(self.model.tokenize("Ġ" + piece))  # the byte-level form of a space
            if piece[-1:] in (".", ",") and piece[-2:-1].isalpha():
                return self[piece[:-1]] + 1
        return self.of_text(" " + piece)


class WordIds(_Remembered):
    """Ids, as little-endian 32-bit bytes, of a piece between white space.

    For tokenizers that drop white space and lower-case their input.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def find(self, piece: str) -> bytes:
        if piece.isascii():
            if piece.isalpha():
                if not piece.islower():
                    return self[piece.lower()]
                ids = [t.id for t in self.model.tokenize(piece)]
                return struct.pack(f"<{len(ids)}I", *ids)
            if piece[-1:] in (".", ",") and piece[-2:-1].isalpha():
                return self[piece[:-1]] + self[piece[-1]]
        ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def spaced_pieces(text: str) -> tuple[str, list[str]]:
    """The start of a text and the pieces that follow a space each, without it.

    Cuts only where a byte-level pre-token must end. In a gap of three or more
    white-space characters that depends on the whole gap, so it stays uncut.
    """
    if _LONG_GAP.search(text):
        start, *rest = _BEFORE_SPACE.split(text)
        return start, [piece[1:] for piece in rest]
    start, *rest = text.split(" ")
    return start, rest


@lru_cache(maxsize=2)
def remembered(kind: type, path: str) -> _Remembered:
    """One store for each tokenizer in a worker process, kept between tasks."""
    return kind(path)
