"""Similar texts: a chosen-path join on the Jaccard similarity of word shingles.

In every run a document follows a few of its shingles, chosen by a hash that all
documents share, and meets those that chose the same ones.  Alike documents
choose alike; others hardly ever meet.  Small groups are compared by their
signatures; large ones are split again by several sampled shingles at once.
Runs are repeated until a pair at the threshold is missed with no more than the
allowed probability.  What may be alike is then compared in full, shingle by
shingle and block by block, so no task ever holds a large group whole.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.components import connected, forest
from casework.llm.tables import keep_rows, map_groups, stored, text_of

#: Expected shingles that a document follows in a run.
CHOICES = 2.0
#: Sampled shingles by which signatures are compared, and how many split a large group at once.
SLOTS, TOGETHER = 64, 3
#: Documents compared at once.
BLOCK = 2048
REMEMBERED = 400_000
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
LINKS = "rep long, links long, root long"


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of unsigned 64-bit values."""
    x = (values ^ np.uint64(seed & 0xFFFFFFFFFFFFFFFF)) * ODD[0]
    x = (x ^ (x >> np.uint64(29))) * ODD[1]
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Sorted distinct 64-bit hashes of the runs of ``words`` lower-case words of a text.

    A text with fewer words is one shingle; one without words has none.
    """

    def __init__(self, words: int):
        self.words = words
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        tokens, known = text.lower().split(), self.known
        if len(known) > REMEMBERED:
            known.clear()
        try:
            ids = [known[t] for t in tokens]
        except KeyError:
            for token in tokens:
                if token not in known:
                    data = token.encode()
                    known[token] = zlib.crc32(data) << 32 | zlib.crc32(data[::-1], 77)
            ids = [known[t] for t in tokens]
        ids = np.array(ids, dtype=np.uint64)
        if not len(ids):
            return ids
        out = np.zeros(max(1, len(ids) - self.words + 1), dtype=np.uint64)
        for k in range(min(self.words, len(ids))):
            out = mixed(out + ids[k:k + len(out)], k)
        return np.unique(out)


def chosen_paths(shingles: np.ndarray, seed: int) -> np.ndarray:
    """The shingles' hashes that a document follows: on average ``CHOICES`` of them."""
    paths = mixed(shingles, seed)
    return paths[paths < 2.0 ** 64 * min(1.0, CHOICES / max(1, len(shingles)))]


def runs_for(similarity: float, recall: float) -> int:
    """Runs in which a pair at the threshold fails to meet with half of the probability that ``recall`` allows."""
    return math.ceil(-math.log((1 - recall) / 2) / (CHOICES * similarity))


def signature(shingles: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """The shingle that comes first in each of ``slots`` orders.

    Two texts agree in each with the probability of their similarity.  Every order
    takes all shingles, so that this holds independently for texts with few of them too.
    """
    factors = mixed(np.arange(slots, dtype=np.uint64), 11) | np.uint64(1)
    out = np.full(slots, 2 ** 64 - 1, dtype=np.uint64)
    for low in range(0, len(shingles), 2048):
        np.minimum(out, (shingles[low:low + 2048] * factors[:, None]).min(axis=1), out=out)
    return out.astype("<u4")


def least_equal(similarity: float, recall: float) -> int:
    """Slots in which alike texts agree; a pair at the threshold has fewer with a quarter of the allowed probability."""
    below = 0.0
    for equal in range(SLOTS):
        below += math.comb(SLOTS, equal) * similarity ** equal * (1 - similarity) ** (SLOTS - equal)
        if below > (1 - recall) / 4:
            return equal
    return SLOTS


def splits_for(similarity: float, recall: float) -> int:
    """Splits of a large group that all part a pair at the threshold with a quarter of the allowed probability."""
    return math.ceil(math.log((1 - recall) / 4) / math.log(1 - similarity ** TOGETHER))


def split_paths(signatures: np.ndarray, splits: int) -> np.ndarray:
    """For each text (row) and split, a hash of the ``TOGETHER`` sampled shingles that the split goes by."""
    slots = signatures.astype(np.uint64)
    paths = np.zeros((len(slots), splits), dtype=np.uint64)
    for k in range(TOGETHER):
        paths = mixed(paths + slots[:, k * splits:(k + 1) * splits], k)
    return mixed(paths + np.arange(splits, dtype=np.uint64), 9)


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set, by products of membership matrices."""
    sets = left + right
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = seen > 1
    use = often[column]
    row, column = row[use], (np.cumsum(often) - 1)[column[use]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    total, step = int(often.sum()), max(64, 4_000_000 // len(sets))
    for low in range(0, total, step):
        a, b = np.searchsorted(column, [low, low + step])
        member = np.zeros((len(sets), min(step, total - low)), dtype=np.float32)
        member[row[a:b], column[a:b] - low] = 1
        out += member[:len(left)] @ member[len(left):].T
    return out


def _compared(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links within each group (columns group and rep): rep, number of linked rows, smallest rep of its part.

    Groups of more than ``BLOCK`` are compared as pairs of blocks.
    """
    sizes = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    tasks = (groups.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
             .join(sets, "rep").withColumn("other", F.explode(others))
             .select("group", "rep", "copies", "shingles", "block", F.least("block", "other").alias("i"),
                     F.greatest("block", "other").alias("j")))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("rep", ignore_index=True)
        rep, copies, block = (part[c].to_numpy() for c in ("rep", "copies", "block"))
        i, j = part["i"].iloc[0], part["j"].iloc[0]
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        links = np.zeros(len(part), dtype=np.int64)
        if not len(left) or not len(right):
            return pd.DataFrame({"rep": rep[:0], "links": links[:0], "root": rep[:0]})
        sets = [np.frombuffer(s, dtype="<u8") for s in part["shingles"]]
        size = np.array([len(s) for s in sets], dtype=np.float32)
        shared = shared_counts([sets[k] for k in left], [sets[k] for k in right])
        near = shared * np.float32(1 + 1 / similarity) >= size[left, None] + size[right] - 1e-3
        if i == j:
            near &= left[:, None] < right
        links[left] += near @ copies[right]
        links[right] += copies[left] @ near
        a, b = np.nonzero(near)
        root = forest(len(part), [(left[a], right[b])])
        hit = links > 0
        return pd.DataFrame({"rep": rep[hit], "links": links[hit], "root": rep[root[hit]]})

    return map_groups(tasks, ["group", "i", "j"], compare, LINKS)


def _candidates(distinct: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Pairs (a, b) that connect all texts that may be alike; columns of ``distinct``: rep, paths, signature."""
    def met(members: DataFrame) -> DataFrame:
        sizes = members.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return stored(members.join(sizes, "path"), "path-members")

    def lists(members: DataFrame) -> DataFrame:
        return (members.where(F.col("n") <= BLOCK).groupBy("path")
                .agg(F.sort_array(F.collect_list("rep")).alias("reps")).select("reps"))

    members = met(distinct.select("rep", F.explode("paths").alias("path")))
    crowded = members.where(F.col("n") > BLOCK).select("rep").distinct()
    splits, least = splits_for(similarity, recall), least_equal(similarity, recall)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                paths = split_paths(np.stack([np.frombuffer(s, dtype="<u4") for s in batch["signature"]]), splits)
                yield pd.DataFrame({"rep": np.repeat(batch["rep"].to_numpy(), splits), "path": paths.view(np.int64).ravel()})

    again = met(distinct.join(crowded, "rep", "left_semi").select("rep", "signature")
                .mapInPandas(split, "rep long, path long"))
    # Members of a group that is still large agree in several sampled shingles; the full comparison will tell.
    crowds = again.where(F.col("n") > BLOCK)
    leaders = crowds.groupBy("path").agg(F.min("rep").alias("b"))
    loose = crowds.join(leaders, "path").select(F.col("rep").alias("a"), "b")

    def alike(part: pd.DataFrame) -> pd.DataFrame:
        slots = np.stack([np.frombuffer(s, dtype="<u4") for s in part["signature"]])
        equal = np.zeros((len(part), len(part)), dtype=np.uint8)
        for column in slots.T[:SLOTS]:
            equal += column[:, None] == column
        a, b = np.nonzero(np.triu(equal >= least, 1))
        rep, root = part["rep"].to_numpy(), forest(len(part), [(a, b)])
        moved = root != np.arange(len(part))
        return pd.DataFrame({"a": rep[moved], "b": rep[root[moved]]})

    groups = (lists(members).unionByName(lists(again)).distinct()
              .select(F.xxhash64("reps").alias("group"), F.explode("reps").alias("rep"))
              .join(distinct.select("rep", "signature"), "rep"))
    return map_groups(groups, ["group"], alike, "a long, b long").unionByName(loose)


def similar_texts(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.999) -> DataFrame:
    """For every row of ``docs``: doc_id, n_links, component_id, kept and text_sha256.

    Rows are linked if the Jaccard similarity of their shingles is ``similarity`` or
    more; ``n_links`` counts the other rows linked directly.  ``component_id`` is the
    smallest doc_id reachable by links, and one row with that id is kept.  Texts without words (null, empty)
    link with nothing.  Columns other than doc_id and text are ignored.
    """
    runs, slots = runs_for(similarity, recall), max(SLOTS, TOGETHER * splits_for(similarity, recall))

    @F.pandas_udf("digest binary, paths array<long>, signature binary")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            out = []
            for text in batch:
                shingles = shingler(text)
                paths = np.concatenate([chosen_paths(shingles, run + 1) for run in range(runs)])
                out.append((hashlib.md5(shingles.tobytes()).digest(), paths.view(np.int64), signature(shingles, slots).tobytes())
                           if len(shingles) else (None, None, None))
            yield pd.DataFrame(out, columns=["digest", "paths", "signature"])

    text = text_of(docs)
    rows = stored(docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
                              F.monotonically_increasing_id().alias("row"), sketch(text).alias("s"))
                  .select("doc_id", "text_sha256", "row", "s.*"), "text-sketches")
    # Texts with the same shingles are one from here on; ``copies`` weighs its links.
    first = F.min(F.struct("row", "doc_id", "text_sha256", "paths", "signature"))
    distinct = stored(rows.where("digest IS NOT NULL").groupBy("digest")
                      .agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
                      .select("digest", "copies", F.col("f.row").alias("rep"), "f.doc_id", "f.text_sha256", "f.paths", "f.signature"),
                      "distinct-texts")
    loose = stored(connected(_candidates(distinct, similarity, recall)), "loose-components")
    # Only texts that may be alike are shingled in full.
    wanted = (distinct.join(loose.select(F.col("node").alias("rep")), "rep", "left_semi")
              .select("rep", "copies", F.col("doc_id").alias("wanted_id"), F.col("text_sha256").alias("wanted_sha")))

    @F.pandas_udf("binary")
    def shingled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shingler = Shingler(words)
        for batch in batches:
            yield batch.map(lambda t: shingler(t).astype("<u8").tobytes())

    sets = stored(docs.select(docs["doc_id"].cast("long").alias("doc_id"), text.alias("text"), F.sha2(text, 256).alias("sha"))
                  .join(wanted, (F.col("sha") == F.col("wanted_sha")) & F.col("doc_id").eqNullSafe(F.col("wanted_id")))
                  .select("rep", "copies", "text").dropDuplicates(["rep"])
                  .select("rep", "copies", shingled("text").alias("shingles")), "shingle-sets")

    # Every link lies within one of these components, so each is counted once.
    found = stored(_compared(loose.select(F.col("component").alias("group"), F.col("node").alias("rep")), sets, similarity),
                   "text-links")
    parts = connected(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = (distinct.select("digest", "rep", "copies").join(links, "rep", "left")
             .join(parts.withColumnRenamed("node", "rep"), "rep", "left")
             .select("digest", F.coalesce("component", "rep").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    labelled = stored(rows.drop("paths", "signature").join(known, "digest", "left")
                      .select("doc_id", "text_sha256", "row", F.coalesce("component", "row").alias("component"),
                              F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")), "labelled-texts")
    best = labelled.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("best"))
    return (labelled.join(best, "component")
            .select("doc_id", "n_links", F.col("best.doc_id").alias("component_id"),
                    (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"))


def drop_similar_texts(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of every group of similar texts and all its columns."""
    return keep_rows(docs, similar_texts(docs, similarity).where("kept"))
