"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents are cut only where they exceed a sequence.  Pieces that fill one are
done; the rest are packed hierarchically: each task packs its items best-fit,
closes the nearly full bins and hands on the others, which in the next round
are items themselves, met by those of other tasks.  Rounds go on, over fewer
tasks each time, until one bounded task holds the remaining bins or no two of
them fit together any more.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.byte_pairs import PieceEncoder
from casework.llm.tables import map_slices, stored, text_of

PIECES = "doc_id long, piece int, start long, length long, ids binary"
BINS = "fill int, members array<long>, offsets array<int>, closed boolean"
ITEMS_PER_TASK = 50_000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024,
                 end_id: int = 2) -> DataFrame:
    """Token ids of every document, its end id included, in pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit ids.  All pieces of a longer
    document are full but the first, which takes the remainder.  A null or empty
    text is a piece that holds the end id alone.
    """
    end = array("I", [end_id]).tobytes()

    def make():
        encode = PieceEncoder(tokenizer_path)

        def cut(batch: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a:4 * b])
                         for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
            return out.astype({"doc_id": "Int64"})

        return cut

    return map_slices(docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text")),
                      make, PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Best-fit decreasing: the item numbers of each bin."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r more
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def _merge_bins(items: pd.DataFrame, capacity: int, slack: int) -> pd.DataFrame:
    """Pack bins into bins; members of a bin that moves keep their order and shift their offsets."""
    fills = items["fill"].to_numpy()
    members, offsets = items["members"].tolist(), items["offsets"].tolist()
    rows = []
    for chosen in best_fit(fills, capacity):
        starts = np.concatenate([[0], np.cumsum(fills[chosen])])
        rows.append((int(starts[-1]), np.concatenate([members[i] for i in chosen]),
                     np.concatenate([offsets[i] + s for i, s in zip(chosen, starts)]).astype("int32"),
                     bool(starts[-1] >= capacity - slack)))
    return pd.DataFrame(rows, columns=["fill", "members", "offsets", "closed"])


def pack_pieces(pieces: DataFrame, capacity: int = 1024, slack: int = 4, fan_in: int = 8) -> DataFrame:
    """``pieces`` with all their columns, plus ``sequence_id`` and ``offset``.

    ``length`` must be between 1 and ``capacity``.  Within a sequence, offsets
    leave no gap.  A bin closes once at most ``slack`` tokens are free.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for batch in batches:
            packed = _merge_bins(pd.concat([left, batch]) if left is not None else batch, capacity, slack)
            yield packed[packed["closed"]]
            left = packed[~packed["closed"]]
            if len(left) > ITEMS_PER_TASK:
                yield left
                left = None
        if left is not None:
            yield left

    numbered = stored(pieces.withColumn("piece_row", F.monotonically_increasing_id()), "token-pieces")
    bins = stored(numbered.where(F.col("length") < capacity)
                  .select(F.col("length").cast("int").alias("fill"), F.array("piece_row").alias("members"),
                          F.array(F.lit(0)).alias("offsets")).mapInPandas(pack, BINS), "bins")
    done = bins.where("closed")
    remaining = bins.where("NOT closed")
    count = remaining.count()
    tasks = max(1, -(-count // ITEMS_PER_TASK))
    before = None
    while count and (before is None or count < 0.99 * before):
        bins = stored(remaining.repartition(tasks, F.xxhash64(F.col("members")[0], F.lit(tasks)))
                      .select("fill", "members", "offsets").mapInPandas(pack, BINS), "bins")
        done = done.unionByName(bins.where("closed"))
        remaining, before = bins.where("NOT closed"), count
        if tasks == 1:
            break
        count = remaining.count()
        tasks = max(1, min(tasks // fan_in, -(-count // ITEMS_PER_TASK)), -(-count // (8 * ITEMS_PER_TASK)))
    full = numbered.where(F.col("length") == capacity).select(
        F.array("piece_row").alias("members"), F.array(F.lit(0)).alias("offsets"))
    sequences = (done.unionByName(remaining).select("members", "offsets").unionByName(full)
                 .withColumn("sequence_id", F.element_at("members", 1)))
    places = (sequences.select("sequence_id", F.explode(F.arrays_zip("members", "offsets")).alias("m"))
              .select("sequence_id", F.col("m.members").alias("piece_row"),
                      F.col("m.offsets").cast("long").alias("offset")))
    return numbered.join(places, "piece_row").drop("piece_row")
