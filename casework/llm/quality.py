"""Document quality from the quality of its lines.

A conditional random field labels every line good or bad from its own look and
that of its neighbours.  The forward-backward marginals, weighted by the length
of the lines, give the share of bad text, from which a logistic curve makes the
document's score.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.chains import Chain, fit_chain, marginals
from casework.llm.samples import collected, labelled_sample

#: Character classes that are counted: letters, capitals, digits, white space, marks within prose, other symbols.
CLASSES = 6
#: Upper bounds of the value classes of each measure of a line.
SHARES = np.array([0.0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75])
LENGTHS = np.array([0, 10, 30, 80, 200, 500, 1500])
MEASURES, STEPS = 8, 9
SIZE = 3 * MEASURES * STEPS + 2
TRAINING_LINES = 64


def _character_classes() -> np.ndarray:
    table = np.zeros(0x10000, dtype=np.uint8)
    for code in range(0x10000):
        kind = unicodedata.category(chr(code))
        table[code] = (1 if kind in ("Lu", "Lt") else 0 if kind[0] in "LM" else 2 if kind[0] == "N"
                       else 3 if kind[0] in "ZC" else 4 if chr(code) in ".,;:'\"-?()" else 5)
    return table


@dataclass
class LineReader:
    """Features of the lines of many texts at once."""

    table: np.ndarray

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature numbers [line, slot], characters per line and lines per text."""
        lines = [text.split("\n") for text in texts]
        counts = np.array([len(x) for x in lines])
        flat = [line for x in lines for line in x]
        sizes = np.array([len(line) + 1 for line in flat])
        codes = np.frombuffer(("\n".join(flat) + "\n").encode("utf-32-le", "replace"), dtype="<u4")
        kinds = self.table[np.minimum(codes, 0xFFFF)]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        share = [np.add.reduceat(kinds == k, starts, dtype=np.int64) / sizes for k in range(CLASSES)]
        words = [line.split() for line in flat]
        many = np.array([max(1, len(w)) for w in words])
        distinct = np.array([max(1, len(set(w))) for w in words])
        one = np.array([sum(map(len, w)) for w in words]) / many / 40
        measures = [np.searchsorted(SHARES, s, side="left") for s in
                    (share[1], share[2], share[4], share[5], 1 - distinct / many, one, share[3])]
        measures.append(np.searchsorted(LENGTHS, sizes - 1, side="left"))
        own = np.column_stack(measures) + np.arange(MEASURES) * STEPS
        first = np.zeros(len(flat), dtype=bool)
        first[np.concatenate([[0], np.cumsum(counts)[:-1]])] = True
        last = np.roll(first, -1)
        before = np.where(first[:, None], SIZE - 2, np.roll(own, 1, axis=0) + MEASURES * STEPS)
        after = np.where(last[:, None], SIZE - 1, np.roll(own, -1, axis=0) + 2 * MEASURES * STEPS)
        return np.hstack([own, before, after]), sizes, counts


def padded(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows of consecutive groups side by side: [group, position, ...], zero where a group is shorter."""
    out = np.zeros((len(counts), int(counts.max()), *values.shape[1:]), dtype=values.dtype)
    out[np.arange(out.shape[1])[None, :] < counts[:, None]] = values
    return out


@dataclass
class QualityModel:
    chain: Chain
    slope: float
    level: float
    reader: LineReader

    def bad_share(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean over a text's lines of the probability that the line is bad."""
        features, sizes, counts = self.reader(texts)
        emissions = self.chain.weights[features].sum(axis=1)
        starts = np.concatenate([[0], np.cumsum(counts)])
        bad = np.empty(len(emissions))
        # Texts with about as many lines go together, so padding at most doubles the work.
        bands = np.ceil(np.log2(counts)).astype(int)
        for band in np.unique(bands):
            own = np.flatnonzero(bands == band)
            rows = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in own])
            node, _ = marginals(padded(emissions[rows], counts[own]), counts[own], self.chain.moves)
            bad[rows] = node[np.arange(node.shape[1])[None, :] < counts[own][:, None]][:, 1]
        return np.add.reduceat(bad * sizes, starts[:-1]) / np.add.reduceat(sizes, starts[:-1])

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.level - self.slope * self.bad_share(texts), -30, 30)))


def fit_texts(texts: list[str], labels: np.ndarray) -> QualityModel:
    """Fit to whole texts whose label is 1 for good; their lines inherit it.

    For training, long texts are cut into runs of ``TRAINING_LINES`` lines.  With
    one label only, or none, every text gets the share of label 1 (a half without rows).
    """
    reader = LineReader(_character_classes())
    good = int(labels.sum()) if len(labels) else 0
    if not 0 < good < len(labels):
        share = (good + 0.5) / (len(labels) + 1)
        return QualityModel(Chain(np.zeros((SIZE, 2)), np.zeros((2, 2))), 0.0, float(np.log(share / (1 - share))), reader)
    features, _, counts = reader(texts)
    runs = np.concatenate([[min(TRAINING_LINES, n - a) for a in range(0, n, TRAINING_LINES)] for n in counts])
    bad = padded(np.repeat(1 - labels.astype(int), counts), runs)
    chain = fit_chain(padded(features, runs), bad, runs, SIZE, 2)
    model = QualityModel(chain, 1.0, 0.0, reader)
    share = model.bad_share(texts)
    weight = np.where(labels == 1, 0.5 / good, 0.5 / (len(labels) - good))
    slope, level = 5.0, 2.5
    for _ in range(50):  # Newton steps of a two-parameter logistic regression
        p = 1 / (1 + np.exp(-np.clip(level - slope * share, -30, 30)))
        error, curve = weight * (p - labels), weight * p * (1 - p) + 1e-9
        gradient = np.array([-(error * share).sum() + 1e-4 * slope, error.sum()])
        hessian = np.array([[(curve * share ** 2).sum() + 1e-4, -(curve * share).sum()],
                            [-(curve * share).sum(), curve.sum() + 1e-6]])
        slope, level = np.array([slope, level]) - np.clip(np.linalg.solve(hessian, gradient), -5, 5)
    model.slope, model.level = float(slope), float(level)
    return model


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> QualityModel:
    """Fit to the whole texts of at most ``per_class`` documents of each label."""
    rows = collected(labelled_sample(docs, labels, per_class), per_class)
    return fit_texts(rows["text"].tolist(), rows["label"].to_numpy(dtype=float))


def quality(text: Column, model: QualityModel, texts_at_once: int = 256) -> Column:
    """The probability, from 0 to 1, that a text is good; null counts as the empty text."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            parts = [model.score(texts[i:i + texts_at_once]) for i in range(0, len(texts), texts_at_once)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.coalesce(text.cast("string"), F.lit("")))
