"""Secrets in text: fixed patterns, and a conditional random field for what they miss.

The field tags every token as the beginning or inside of a secret, or outside,
from its shape, its neighbours and the look of the whole text, and is decoded by
Viterbi.  It learns from excerpts around the patterns' own finds, with and
without the telling neighbours, and so also marks keys that stand alone or are
too short for a pattern.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.chains import Chain, fit_chain
from casework.llm.tables import text_of

#: The patterns, in the order in which spans at one position are listed, and the least length of their finds.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS, ACCESS_LEAST = re.compile(r"AKIA[A-Z0-9]+"), 16
HEX, HEX_LEAST = re.compile(r"[0-9a-f]+"), 32
LONG_HEX = re.compile(r"[0-9a-f]{32}")
ASSIGN_LEAST = 8
KINDS = ["assign", "access", "hex", "learned"]
KEYWORDS = ("password", "passwd", "secret", "token", "api")

TOKEN = re.compile(r"""[^\s"'=:,;|(){}<>\[\]]+""")
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
WORDS, SLOTS = 512, 5
OWN = WORDS + 16 + 9 + 9 + 6
#: Own, previous and next token, an unknown neighbour on each side, and four looks of the text.
SIZE = 3 * OWN + 2 + 4
REMEMBERED = 250_000
SPANS = "array<struct<kind:string,start:long,end:long,value:long>>"


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret itself) of the patterns' finds, in order."""
    out = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        out += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text)
                if m.end(2) - m.start(2) >= ASSIGN_LEAST]
    if "AKIA" in text:
        out += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= ACCESS_LEAST]
    at = LONG_HEX.search(text)
    while at:  # a run of 32 or more starts where the first 32 do
        run = HEX.match(text, at.start())
        out.append((run.start(), 2, run.end(), run.start()))
        at = LONG_HEX.search(text, run.end())
    return sorted(out)


def token_features(token: str) -> list[int]:
    """Shape, length, changes between letters and digits, share of digits, and the word itself."""
    word = zlib.crc32(token.lower().strip(".").encode()) % WORDS
    lower, upper = token != token.upper(), token != token.lower()
    if token.isalpha():
        return [word, WORDS + lower + 2 * upper, WORDS + 16 + min(8, len(token) // 4), WORDS + 25, WORDS + 34]
    digits = sum(map(str.isdigit, token))
    other = not token.isalnum()
    shape = lower + 2 * upper + 4 * (digits > 0) + 8 * other
    switches = len(re.findall(r"\d\D|\D\d", token))
    return [word, WORDS + shape, WORDS + 16 + min(8, len(token) // 4), WORDS + 25 + min(8, switches),
            WORDS + 34 + int(5 * digits / len(token))]


def text_look(tokens: list[str], text: str) -> int:
    """Which of four kinds of text this is: with or without code marks, with few or many short lines."""
    return 3 * OWN + 2 + (2 * ("{" in text or ";" in text) + (text.count("\n") * 6 > len(tokens)))


@dataclass
class Tagger:
    chain: Chain

    def __post_init__(self):
        self.known: dict[str, int] = {}
        self.parts = np.zeros((3, REMEMBERED, 3), dtype=np.float32)
        #: No choice of neighbouring states is worth more than this to a token.
        self.bound = 2 * (self.chain.moves.max() - self.chain.moves.min())

    def places(self, tokens: list[str]) -> list[int]:
        """Rows of ``parts`` with the tokens' scores as themselves, as previous and as next token."""
        known = self.known
        try:
            return [known[t] for t in tokens]
        except KeyError:
            pass
        new = {t for t in tokens if t not in known}
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set(tokens)
            if len(new) > len(self.parts[0]):
                self.parts = np.zeros((3, len(new), 3), dtype=np.float32)
        first = len(known)
        features = np.array([token_features(t) for t in new])
        known.update(zip(new, range(first, first + len(new))))
        for side in range(3):
            self.parts[side, first:len(known)] = self.chain.weights[features + side * OWN].sum(axis=1)
        return [known[t] for t in tokens]

    def __call__(self, text: str) -> list[tuple[int, int]]:
        """Spans that Viterbi decoding tags, as (start, end)."""
        tokens = TOKEN.findall(text)
        if not tokens:
            return []
        at = np.array(self.places(tokens))
        scores = self.parts[0][at] + self.chain.weights[text_look(tokens, text)]
        scores[1:] += self.parts[1][at[:-1]]
        scores[:-1] += self.parts[2][at[1:]]
        scores[0] += self.chain.weights[3 * OWN]
        scores[-1] += self.chain.weights[3 * OWN + 1]
        # Where "outside" leads by more than the bound, the best path goes through it; decode only between.
        open_ = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= self.bound)
        if not len(open_):
            return []
        tags = np.zeros(len(tokens), dtype=int)
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
            tags[run] = viterbi(scores[run], self.chain.moves, run[0] > 0, run[-1] < len(tokens) - 1)
        if not tags.any():
            return []
        spans: list[tuple[int, int]] = []
        before = OUTSIDE
        for tag, found in zip(tags, TOKEN.finditer(text)):
            if tag == INSIDE and before != OUTSIDE:
                spans[-1] = spans[-1][0], found.end()
            elif tag != OUTSIDE:
                spans.append(found.span())
            before = tag
        return spans


def viterbi(scores: np.ndarray, moves: np.ndarray, from_outside: bool, to_outside: bool) -> list[int]:
    """The best states of a run of tokens, between tokens that are outside or the text's ends."""
    best = scores[0] + (moves[OUTSIDE] if from_outside else 0)
    back = []
    for own in scores[1:]:
        ways = best[:, None] + moves
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + own
    state = int((best + (moves[:, OUTSIDE] if to_outside else 0)).argmax())
    out = [state]
    for choice in reversed(back):
        state = int(choice[state])
        out.append(state)
    return out[::-1]


def excerpts(text: str, around: int = 200, most: int = 4) -> list[str]:
    """Parts of a text to learn from: around pattern finds, or its beginning and end."""
    found = pattern_spans(text)[:most]
    return ([text[max(0, s - around):e + around] for s, _, e, _ in found]
            or [text[:around], *([text[-2 * around:]] if len(text) > around else [])])


def fit_excerpts(parts: list[str]) -> Tagger:
    """Learn the tags that the patterns give to the excerpts; without excerpts nothing is ever tagged."""
    sequences = []
    for part in parts:
        values = [(v, e) for _, _, e, v in pattern_spans(part)]
        found = list(TOKEN.finditer(part))
        if not found:
            continue
        tokens = [m[0] for m in found]
        own = np.array([token_features(t) for t in tokens])
        tags, before = [], None
        for m in found:
            inside = next((v for v in values if m.start() < v[1] and m.end() > v[0]), None)
            tags.append(OUTSIDE if inside is None else INSIDE if inside == before else BEGIN)
            before = inside
        look = np.full((len(tokens), 1), text_look(tokens, part))
        left, right = np.full_like(own, SIZE), np.full_like(own, SIZE)
        left[0, 0], right[-1, 0] = 3 * OWN, 3 * OWN + 1
        alone = np.hstack([own, left, right, look])
        left[1:], right[:-1] = own[:-1] + OWN, own[1:] + 2 * OWN
        sequences += [(np.hstack([own, left, right, look]), tags)] + [(alone, tags)] * any(tags)
    if not sequences:
        weights = np.zeros((SIZE, 3))
        weights[3 * OWN + 2:, OUTSIDE] = 10
        return Tagger(Chain(weights, np.zeros((3, 3))))
    lengths = np.array([len(tags) for _, tags in sequences])
    features = np.full((len(sequences), lengths.max(), 3 * SLOTS + 1), SIZE)
    labels = np.zeros(features.shape[:2], dtype=int)
    for i, (f, tags) in enumerate(sequences):
        features[i, :len(tags)], labels[i, :len(tags)] = f, tags
    chain = fit_chain(features, labels, lengths, SIZE + 1, 3)  # the last feature fills empty slots
    return Tagger(chain)


def fit(docs: DataFrame, considered: int = 20_000, examples: int = 1000) -> Tagger:
    """Learn from up to ``examples`` excerpts with a pattern's find and as many without.

    They come from the ``considered`` documents whose ids have the smallest hashes.
    """
    @F.pandas_udf("array<string>")
    def parts(text: pd.Series) -> pd.Series:
        return text.map(excerpts)

    @F.pandas_udf("boolean")
    def found(text: pd.Series) -> pd.Series:
        return text.map(lambda t: bool(pattern_spans(t)))

    # At most ``considered`` ids, so small enough to broadcast.
    ids = (docs.select(docs["doc_id"].cast("long").alias("doc_id")).where("doc_id IS NOT NULL").distinct()
           .orderBy(F.xxhash64("doc_id")).limit(considered))
    part = (docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text"))
            .join(F.broadcast(ids), "doc_id").select("doc_id", F.explode(parts("text")).alias("part"))
            .withColumn("found", found("part")))
    rows = [part.where(F.col("found") == f).orderBy(F.xxhash64("doc_id"), "part").limit(examples).select("part").collect()
            for f in (True, False)]
    return fit_excerpts([r[0] for half in rows for r in half])


def secret_spans(text: Column, chain: Chain) -> Column:
    """All secrets of a text, null being empty: kind, start, end, and where the secret itself starts.

    Positions count characters, ends are exclusive.  Pattern finds always stay;
    what only the field finds is ``learned`` and overlaps none of them.
    """
    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tagger = Tagger(chain)

        def spans(text: str) -> list[dict]:
            base = pattern_spans(text)
            more = [(s, 3, e, s) for s, e in tagger(text) if all(e <= b[0] or s >= b[2] for b in base)]
            return [{"kind": KINDS[k], "start": s, "end": e, "value": v} for s, k, e, v in sorted(base + more)]

        for batch in batches:
            yield batch.map(spans)

    return find(F.coalesce(text.cast("string"), F.lit("")))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every secret, but not the name it is assigned to, replaced by ``mark``."""
    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for t, found in zip(text, spans):
            parts, at = [], 0
            for start, end in sorted((s["value"], s["end"]) for s in found) if found is not None else ():
                if end > at:
                    parts += [t[at:start], mark] if start >= at else []
                    at = end
            out.append("".join([*parts, t[at:]]) if parts else t)
        return pd.Series(out)

    return F.when(F.size(spans) > 0, cut(text, spans)).otherwise(text)
