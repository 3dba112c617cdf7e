"""Short codes for vectors: product quantization with equal-average search for the nearest entries.

Vectors are cut into parts, and each part is named by the nearest entry of its
own codebook.  Two parts whose sums differ by d are at least d * d / width apart,
so the search starts at the entry with the closest sum and walks outward through
the entries in order of their sums, until that bound exceeds the best distance.
All arithmetic is on integers and exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.tables import stored

AT_ONCE = 4096


class Codebook:
    """Entries [entry, component] of one part, kept in order of their sums."""

    def __init__(self, entries: np.ndarray):
        self.order = np.argsort(entries.sum(axis=1), kind="stable")
        self.entries = entries[self.order]
        self.sums = self.entries.sum(axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each part's nearest entry; of equally near ones the lowest number."""
        n, width = parts.shape
        best, entry = np.full(n, np.iinfo(np.int64).max), np.full(n, len(self.order))
        sums = parts.sum(axis=1)
        middle = np.searchsorted(self.sums, sums)
        sides = [(np.arange(n), middle - 1, -1), (np.arange(n), middle, 1)]
        while sides:
            further = []
            for rows, at, step in sides:
                some = (at >= 0) & (at < len(self.order))
                rows, at = rows[some], at[some]
                # In floating point, which can't overflow; the margin keeps entries that are exactly as near.
                gap = (sums[rows] - self.sums[at]).astype(float)
                open_ = gap * gap / max(1, width) <= best[rows] * (1 + 1e-9)
                rows, at = rows[open_], at[open_]
                if not len(rows):
                    continue
                apart = parts[rows] - self.entries[at]
                distance = np.einsum("ij,ij->i", apart, apart)
                number = self.order[at]
                better = (distance < best[rows]) | ((distance == best[rows]) & (number < entry[rows]))
                best[rows[better]], entry[rows[better]] = distance[better], number[better]
                further.append((rows, at + step, step))
            sides = further
        return entry, best


def _whole_numbers(vectors: pd.Series, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of all components; shorter vectors are filled up with zeros.

    Values are held within the range in which the distance of two vectors fits 64 bits.
    """
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    limit = int(2 ** 30 / max(1, width) ** 0.5)
    return np.clip(np.floor(out * scale), -limit, limit).astype(np.int64)


def vector_codes(embeddings: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4,
                 scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """vec_id, label, code and error of every usable row of ``embeddings``, and the codebooks, one per part.

    Components become the integers floor(scale * x).  Codebooks start as the
    vectors with the ``size`` smallest ids; each round assigns all parts and
    moves every used entry to the floor of the mean of its parts.  ``code`` has
    two hexadecimal digits per part, ``error`` is the squared distance between a
    vector and what its code stands for.  Vectors that are null or hold null or
    non-finite components are left out.  Shorter vectors count as filled up with
    zeros; the width is rounded up to a multiple of ``parts``.  Repeated rows
    count as often as they come; no rows in, no rows out.  Rows without an id
    are coded but start no codebook; if no row has one, codes are empty.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    label = embeddings["label"] if "label" in embeddings.columns else F.lit(None).cast("int")
    rows = stored(embeddings.select(embeddings["vec_id"].cast("long").alias("vec_id"), label.alias("label"),
                                    embeddings["embedding"].cast("array<double>").alias("embedding"))
                  .where(F.col("embedding").isNotNull() & F.forall("embedding", number)), "code-vectors")
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    part_width = -(-longest // parts)
    width = part_width * parts
    # Only ids are sorted.  At most ``size`` of them are left, so they can be broadcast and their vectors collected.
    ids = stored(rows.select("vec_id").where("vec_id IS NOT NULL").distinct().orderBy("vec_id").limit(size), "first-vectors")
    first = (rows.join(F.broadcast(ids), "vec_id", "left_semi").groupBy("vec_id").agg(F.min("embedding").alias("embedding")).toPandas().sort_values("vec_id", ignore_index=True))
    start = _whole_numbers(first["embedding"], width, scale)
    books = [start[:, p * part_width:(p + 1) * part_width] for p in range(parts)]
    if not len(first):
        return rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), books

    def slices(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
        for at in range(0, len(batch), AT_ONCE):
            part = batch.iloc[at:at + AT_ONCE]
            whole = _whole_numbers(part["embedding"], width, scale)
            yield part, [whole[:, p * part_width:(p + 1) * part_width] for p in range(parts)]

    names = [f"c{i}" for i in range(part_width)]
    for _ in range(rounds):
        def gathered(batches: Iterator[pd.DataFrame], books: list[np.ndarray] = books) -> Iterator[pd.DataFrame]:
            """Sums of the parts nearest to each entry: at most one row per entry and task."""
            found = [Codebook(b) for b in books]
            sums = np.zeros((parts, len(books[0]), part_width + 1), dtype=np.int64)
            for batch in batches:
                for _, own in slices(batch):
                    for p in range(parts):
                        entry, _ = found[p].nearest(own[p])
                        np.add.at(sums[p], entry, np.column_stack([np.ones(len(entry), dtype=np.int64), own[p]]))
            p, entry = np.nonzero(sums[:, :, 0])
            yield pd.DataFrame(np.column_stack([p, entry, sums[p, entry]]), columns=["part", "entry", "n", *names])

        sums = (rows.select("embedding").mapInPandas(gathered, ", ".join(f"{c} long" for c in ["part", "entry", "n", *names]))
                .groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ["n", *names]]).toPandas())  # parts * size rows at most
        books = [b.copy() for b in books]
        for p, b in enumerate(books):
            own = sums[sums["part"] == p]
            b[own["entry"].to_numpy()] = own[names].to_numpy(dtype=np.int64) // own[["n"]].to_numpy(dtype=np.int64)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [Codebook(b) for b in books]
        for batch in batches:
            for part, own in slices(batch):
                entries, errors = zip(*[book.nearest(x) for book, x in zip(found, own)])
                digits = np.column_stack(entries).astype(np.uint8 if size <= 256 else ">u2")
                yield pd.DataFrame({"vec_id": part["vec_id"], "label": part["label"],
                                    "code": [row.tobytes().hex() for row in digits], "error": sum(errors)})

    # Ids and labels pass as text: pandas would turn integers with nulls into inexact numbers.
    codes = (rows.select(F.col("vec_id").cast("string"), F.col("label").cast("string"), "embedding")
             .mapInPandas(coded, "vec_id string, label string, code string, error long"))
    return codes.select(F.col("vec_id").cast("long"), F.col("label").cast(rows.schema["label"].dataType), "code", "error"), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, comma-joined, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the sum of ``error`` over all rows of the same label; nulls are one label."""
    codes = stored(codes, "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of")
