"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word, its encoding ends in one certain token.  That token
is found among the vocabulary entries that end there, which an Aho-Corasick automaton
lists: it is the one compatible with the token stored for the prefix before it,
that is, the pair stays as it is when the two are encoded together.  Following
the stored tokens back from the end gives the ids, without replaying merges.
"""

from __future__ import annotations

import json

import ahocorasick
import numpy as np
import pandas as pd
import regex
import unicodedata
from pyspark.sql import DataFrame

from casework.llm.byte_pairs import byte_letters
from casework.llm.tables import map_slices, text_of

ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"
REMEMBERED = 300_000
#: White space as the vocabulary's own patterns see it; str.split would also take \x1c to \x1f.
SPACE = regex.compile(r"\s+")
MARK = "</w>"
END = "\0"  # stands for the end-of-word mark, so that every symbol is one character


class WordEncoder:
    """A ``tokenizers`` BPE file with end-of-word marks, lower-casing and a split pattern."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        shrink = lambda token: token[:-len(MARK)] + END if token.endswith(MARK) else token
        self.id_of = {shrink(t): i for t, i in vocabulary.items()}
        self.name_of = {i: t for t, i in vocabulary.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.letters = {b: c for c, b in byte_letters().items()}
        #: Rank of the merge that makes a pair, and the two parts and rank of each made token.
        self.rank = {(shrink(a), shrink(b)): i for i, (a, b) in enumerate(merges)}
        self.parts: dict[str, tuple[str, str, int]] = {}
        for (a, b), i in self.rank.items():
            self.parts.setdefault(a + b, (a, b, i))
        self.endings = ahocorasick.Automaton()
        for token in self.id_of:
            if token in self.parts or len(token.removesuffix(END)) == 1:
                self.endings.add_word(token, token)
        self.endings.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.known_words: dict[str, list[int]] = {}
        self.known: dict[str, tuple[bytes, str]] = {}

    def fits(self, left: str, right: str) -> bool:
        """Whether encoding ``left + right`` gives back exactly these two tokens.

        The merges that made them are undone from the latest to the earliest.  If
        the symbols that meet at the border could ever merge before the next one
        undone, that merge would have come first.  Of two equal merges the left came first.
        """
        limit = float("inf")
        none = ("", "", -1)
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            a, b = self.parts.get(left, none), self.parts.get(right, none)
            if a[2] < 0 and b[2] < 0:
                return True
            if a[2] > b[2]:
                left, limit = a[1], a[2]
            else:
                right, limit = b[0], b[2] + 1

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, written in byte letters and closed by the end mark."""
        last: list[str | None] = [""] + [None] * len(word)
        compatible = self.compatible
        for at, token in self.endings.iter(word):
            end = at + 1
            before = last[end - len(token)]
            if last[end] is not None or before is None:
                continue
            if before:
                pair = before, token
                fit = compatible.get(pair)
                if fit is None:
                    fit = compatible[pair] = self.fits(*pair)
                if not fit:
                    continue
            last[end] = token
        out, end = [], len(word)
        while end:
            token = last[end]
            out.append(self.id_of[token])
            end -= len(token)
        return out[::-1]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of text without white space."""
        out = []
        for part in self.special_split.split(piece) if "<|" in piece else (piece,):
            if part in self.special:
                out.append(self.special[part])
                continue
            if not part.isascii():
                part = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            for word in self.words.findall(part.lower() if part.isascii() else part):
                ids = self.known_words.get(word)
                if ids is None:
                    if len(self.known_words) > REMEMBERED:
                        self.known_words.clear()
                    ids = self.known_words[word] = self.encode_word(
                        "".join(self.letters[b] for b in word.encode()) + END)
                out += ids
        return out

    def __call__(self, text: str) -> tuple[bytes, str]:
        """Little-endian 32-bit ids, and the decoded text: the tokens' names, a space between two."""
        pieces = SPACE.split(text) if regex.search("[\x1c-\x1f]", text) else text.split()
        known = self.known
        try:
            found = [known[p] for p in pieces]
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            for piece in pieces:
                if piece not in known:
                    ids = self.encode_piece(piece)
                    known[piece] = np.array(ids, "<u4").tobytes(), self.decode(ids)
            found = [known[p] for p in pieces]
        return b"".join([f[0] for f in found]), " ".join([f[1] for f in found if f[1]])

    def decode(self, ids: list[int]) -> str:
        return " ".join([self.name_of[i] for i in ids])


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens, ids (little-endian unsigned 32-bit) and decoded text of every document.

    A null or empty text has no tokens and decodes to the empty text.
    """
    def make():
        encode = WordEncoder(tokenizer_path)

        def run(batch: pd.DataFrame) -> pd.DataFrame:
            out = [encode(text) for text in batch["text"]]
            return pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").to_numpy(),
                                 "n_tokens": [len(ids) // 4 for ids, _ in out],
                                 "ids": [ids for ids, _ in out], "decoded": [text for _, text in out]})

        return run

    return map_slices(docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text")),
                      make, ENCODED, rows=128)
