"""Cutting texts into the pieces that a byte-level BPE vocabulary encodes on its own."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable

import regex

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ID_TYPE = "<i4"

_adjacent_spaces = re.compile(r"\s\s")


def pieces(text: str, pattern: regex.Pattern) -> list[str]:
    """Pieces whose encodings, joined, are the text's encoding.

    No match of the split pattern runs over a single space or line feed between
    other characters: the space goes with what follows it, the line feed stands
    alone.  Cutting there takes plain string work and leaves pieces that recur;
    a text with two white-space characters in a row is split by the pattern.
    """
    if "\0" in text or _adjacent_spaces.search(text):
        return pattern.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


def packed(ids: list[int]) -> bytes:
    """Ids as ``ID_TYPE`` numbers, which take little memory and join without a loop."""
    return struct.pack(f"<{len(ids)}i", *ids)


class Encodings(dict):
    """Piece to packed ids, filled on demand and emptied when it holds ``limit`` pieces (about 160 bytes each)."""

    #: Longer pieces seldom recur and would take the memory of many short ones.
    longest = 64

    def __init__(self, encode: Callable[[str], bytes], limit: int = 1_000_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        return ids
