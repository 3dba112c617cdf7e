"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term, the machine learns a short vector per term, whose
products weigh pairs of terms: an insult next to the mention of a group counts
for more than either.  Terms are the words of a text and their first letters,
which catch inflected forms.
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

from casework.llm.samples import collected, labelled_sample

BUCKETS = 1 << 20
WORD = re.compile(r"\w+")
REMEMBERED = 400_000


def word_terms(token: str) -> list[int]:
    """Hash buckets of the words in ``token`` and of their first four letters."""
    out = []
    for word in WORD.findall(token.lower()):
        out += [zlib.crc32(word.encode()) % BUCKETS, zlib.crc32(b"^" + word[:4].encode()) % BUCKETS]
    return out


def text_terms(text: str) -> list[int]:
    return sorted({t for token in set(text.split()) for t in word_terms(token)})


@dataclass
class Machine:
    """``column[bucket]`` is a term's place in ``weights`` and ``vectors``, or -1 if it has none."""

    column: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def score(self, active: list[list[int]]) -> np.ndarray:
        """Probabilities for texts given as lists of active columns."""
        row = np.repeat(np.arange(len(active)), [len(a) for a in active])
        at = np.fromiter((c for a in active for c in a), dtype=np.int64, count=len(row))
        n = len(active)
        linear = np.bincount(row, self.weights[at], n)
        pairs = np.zeros(n)
        for v in self.vectors.T:
            pairs += np.bincount(row, v[at], n) ** 2 - np.bincount(row, v[at] ** 2, n)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs / 2, -30, 30)))


def fit_machine(terms: list[list[int]], labels: np.ndarray, size: int = 1024, rank: int = 6,
                steps: int = 150, rate: float = 0.05, l2: float = 1e-4) -> Machine:
    """Fit by gradient descent to the ``size`` terms that tell the labels apart best.

    With one label only, or none, every text gets the share of label 1 (a half without rows).
    """
    column = np.full(BUCKETS, -1, dtype=np.int16)
    positive = int(labels.sum()) if len(labels) else 0
    if not 0 < positive < len(labels):
        share = (positive + 0.5) / (len(labels) + 1)
        return Machine(column, np.zeros(0), np.zeros((0, rank)), float(np.log(share / (1 - share))))
    row = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    flat = np.concatenate([np.asarray(t, dtype=np.int64) for t in terms])
    seen = np.bincount(flat, minlength=BUCKETS).astype(float)
    hits = np.bincount(flat, labels[row], minlength=BUCKETS)
    share = positive / len(labels)
    told = np.where(seen >= 3, (hits - seen * share) ** 2 / (seen * share * (1 - share) + 1), 0)
    chosen = np.argsort(-told, kind="stable")[:size]
    chosen = chosen[told[chosen] > 0]
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(terms), len(chosen)), dtype=np.float32)
    used = column[flat] >= 0
    x[row[used], column[flat[used]]] = 1
    random = np.random.default_rng(0)
    w = np.zeros(len(chosen) * (rank + 1) + 1, dtype=np.float32)
    w[len(chosen):-1] = random.normal(0, 0.01, len(chosen) * rank)
    y = labels.astype(np.float32)
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32) / len(y)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        linear, vectors = w[:len(chosen)], w[len(chosen):-1].reshape(len(chosen), rank)
        sums = x @ vectors
        z = w[-1] + x @ linear + ((sums ** 2).sum(1) - x @ (vectors ** 2).sum(1)) / 2
        error = weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y)
        part = x.T @ np.column_stack([error, error[:, None] * sums])
        gradient = np.concatenate([part[:, 0], (part[:, 1:] - vectors * part[:, :1]).ravel(), [error.sum()]])
        gradient = gradient + l2 * w
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        w = w - rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Machine(column, w[:len(chosen)].astype(float),
                   w[len(chosen):-1].reshape(len(chosen), rank).astype(float), float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> Machine:
    """Fit to at most ``per_class`` documents of each label (``labels``: doc_id, label)."""
    @F.pandas_udf("array<int>")
    def terms(text: pd.Series) -> pd.Series:
        return text.map(text_terms)

    sample = labelled_sample(docs, labels, per_class).select("doc_id", "label", terms("text").alias("terms"))
    rows = collected(sample, per_class)
    return fit_machine([list(t) for t in rows["terms"]], rows["label"].to_numpy(dtype=float))


def toxicity(text: Column, machine: Machine) -> Column:
    """The probability, from 0 to 1, that a text is toxic; null counts as the empty text."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, list[int]] = {}

        def active(text: str) -> list[int]:
            tokens = set(text.split())
            if len(known) > REMEMBERED:
                known.clear()
            for token in tokens:
                if token not in known:
                    known[token] = [int(c) for t in word_terms(token) if (c := machine.column[t]) >= 0]
            return list({c for token in tokens for c in known[token]})

        for batch in batches:
            yield pd.Series(machine.score([active(t) for t in batch]))

    return score(F.coalesce(text.cast("string"), F.lit("")))


def drop_toxic(docs: DataFrame, machine: Machine, least: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose text scores ``least`` or more."""
    return docs.where(toxicity(docs["text"], machine) < least)
