"""Near-duplicate vectors: spherical k-means cells, blocked cosine products within them.

Every vector has a home cell.  A partner within the wanted similarity can only
live in another cell if the vector lies close enough to the border between the
two, so it is also shown, as a guest, to the nearest of those cells.  Their
number is limited, so the work per vector stays the same however many cells
there are.  With few cells the search is complete; with many it can miss pairs
whose similarity is just sufficient.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.components import connected, forest
from casework.llm.samples import share_of
from casework.llm.tables import map_groups, stored

BLOCK = 2048


def spherical_means(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of k-means by cosine; empty cells keep their last centre."""
    random = np.random.default_rng(0)
    centres = vectors[random.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def unit(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors scaled to length 1, shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(embeddings: DataFrame, least: float = 0.95, sample: int = 20_000,
                 cell_size: int = 1000, visits: int = 8) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``embeddings`` (vec_id, embedding).

    Two vectors are linked if their cosine, in double precision, is ``least`` or
    more.  ``n_links`` counts the other rows linked directly; ``component_id`` is
    the smallest vec_id reachable, and that vector is kept.  Null and zero
    vectors, and those with null or non-finite components, link with nothing, nor do
    vectors of different lengths.  The centres are fitted to about ``sample`` vectors.
    Every vector is compared in its home cell and at most ``visits`` - 1 others.
    Repeated rows link with each other; no rows in, no rows out.
    """
    rows = stored(embeddings.select(embeddings["vec_id"].cast("long").alias("vec_id"),
                                    embeddings["embedding"].cast("array<double>").alias("embedding")), "vectors")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("vec_id").isNotNull() & F.forall("embedding", number)
              & F.exists("embedding", lambda x: x != 0))
    # Equal vectors are one from here on; ``copies`` weighs its links.
    distinct = stored(rows.where(usable).groupBy("embedding")
                      .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
                      .withColumn("width", F.size("embedding")), "distinct-vectors")
    found = stored(_linked(distinct, least, sample, cell_size, visits), "vector-links")
    groups = connected(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = (distinct.join(links, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
             .select("embedding", F.coalesce("component", "rep").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    rows = rows.withColumn("key", F.when(usable, F.col("embedding")))
    return (rows.join(known.withColumnRenamed("embedding", "key"), "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _linked(distinct: DataFrame, least: float, sample: int, cell_size: int, visits: int) -> DataFrame:
    """rep, links and root: from each block, a vector's links and the smallest vector of its group there."""
    count, longest = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max("width"), F.lit(0))).first()
    if not count:
        return distinct.select("rep", F.col("copies").alias("links"), F.col("rep").alias("root"))
    chosen = share_of(distinct, sample, "rep").select("rep", "embedding").toPandas().sort_values("rep")
    if not len(chosen):
        chosen = distinct.limit(1).toPandas()
    centres = spherical_means(unit(chosen["embedding"], longest), max(1, min(count // cell_size, len(chosen) // 8)))
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) * reach

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                near = unit(part["embedding"], longest) @ centres.T
                home = near.argmax(axis=1)
                best = near[np.arange(len(part)), home]
                # A pair in two cells is compared in the lower one, so guests only visit lower cells.
                close = (best[:, None] - near <= apart[home]) & (np.arange(len(centres)) <= home[:, None])
                if len(centres) > visits:
                    close &= near >= np.partition(near, -visits, axis=1)[:, -visits, None]
                row, cell = np.nonzero(close)
                out = part.iloc[row][["rep", "copies", "embedding"]]
                yield out.assign(cell=cell.astype("int32"), guest=cell != home[row])

    placed = stored(distinct.mapInPandas(
        assign, "rep long, copies long, embedding array<double>, cell int, guest boolean"), "cells")
    blocks_of = lambda rows: F.ceil(F.count_if(rows) / BLOCK).cast("int")
    sizes = placed.groupBy("cell").agg(F.greatest(blocks_of(~F.col("guest")), F.lit(1)).alias("home_blocks"),
                                       blocks_of(F.col("guest")).alias("guest_blocks"))
    # One row per cell, of which there are at most an eighth of the bounded sample.
    # Blocks of guests are numbered after those of residents; guests meet residents only.
    part_of = lambda blocks: F.pmod(F.xxhash64("rep"), F.greatest(blocks, F.lit(1))).cast("int")
    blocked = placed.join(F.broadcast(sizes), "cell").withColumn(
        "block", F.when(F.col("guest"), F.col("home_blocks") + part_of(F.col("guest_blocks"))).otherwise(part_of(F.col("home_blocks"))))
    others = F.sequence(F.lit(0), F.col("home_blocks") + F.when(F.col("guest"), 0).otherwise(F.col("guest_blocks")) - 1)
    tasks = (blocked.withColumn("other", F.explode(others))
             .select("cell", "rep", "copies", "embedding", "block",
                     F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        i, j = int(part["i"].iloc[0]), int(part["j"].iloc[0])
        part = part.sort_values("rep", ignore_index=True)
        vectors, copies = unit(part["embedding"], longest), part["copies"].to_numpy()
        width = part["embedding"].map(len).to_numpy()
        block = part["block"].to_numpy()
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        links = np.zeros(len(part), dtype=np.int64)

        def pairs():
            for at in range(0, len(left), 256):
                own = left[at:at + 256]
                near = (vectors[own] @ vectors[right].T >= least) & (width[own, None] == width[right])
                if i == j:  # each pair once
                    near &= right > own[:, None]
                links[own] += near @ copies[right]
                links[right] += copies[own] @ near
                a, b = np.nonzero(near)
                yield own[a], right[b]

        root = forest(len(part), pairs())
        rep, hit = part["rep"].to_numpy(), links > 0
        return pd.DataFrame({"rep": rep[hit], "links": links[hit], "root": rep[root[hit]]})

    return map_groups(tasks, ["cell", "i", "j"],
                      compare, "rep long, links long, root long")
