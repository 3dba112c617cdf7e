"""Fast byte-level BPE for packing: ids per space-separated piece, remembered per task."""

from __future__ import annotations

import json
from array import array

import tiktoken

#: The split pattern of byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``tokenizers`` file, whose ids follow merge order."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class PieceEncoder:
    """Encodes texts to little-endian 32-bit ids.

    A single space between two visible characters always starts a new word, so
    such pieces are encoded once and remembered.  Texts with other white space
    around a space are encoded whole.
    """

    def __init__(self, path: str):
        self.encoding = load_encoding(path)
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def __call__(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        known = self.known
        if not self.apart(first):
            return self.ids(text)
        try:
            return self.ids(first) + b"".join([known[p] for p in rest])
        except KeyError:
            pass
        if not all(map(self.apart, rest)):
            return self.ids(text)
        if len(known) > REMEMBERED:
            known.clear()
        for piece in rest:
            if piece not in known:
                known[piece] = self.ids(f" {piece}")
        return self.ids(first) + b"".join([known[p] for p in rest])

    @staticmethod
    def apart(piece: str) -> bool:
        """Whether the piece begins and ends with a visible character."""
        return piece != "" and not piece[0].isspace() and not piece[-1].isspace()
