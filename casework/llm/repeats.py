"""Removal of long passages that occur more than once.

Rolling-hash triggers cut every text into phrases: each string of the wanted
length is assigned to the trigger with the least hash within it, so equal strings
have the same trigger at the same place.  Neighbouring strings of one trigger
share a core of letters, and only strings whose core occurs elsewhere can repeat.
Stretches that recur as a whole are settled at once; string by string, only the
stretches are compared that share a core but differ around it, which happens at
the ends of repeated passages.  Whether letters are equal is decided by 128-bit
BLAKE2 digests of the letters themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.rolling import Fingerprints
from casework.llm.tables import stored, stored_by, text_of

#: Bytes whose hash makes a trigger.
TRIGGER = 16
#: A trigger's strings are divided by its place in them: in two for the first search, in eight for the second.
COARSE, FINE = 2, 8
AT_ONCE = 500_000


class Parser:
    """Cuts texts of at least ``length`` bytes into stretches of neighbouring strings with one trigger."""

    def __init__(self, length: int):
        self.length, self.window = length, length - TRIGGER + 1
        self.fine = -(-self.window // FINE)
        self.prints = Fingerprints()

    def triggers(self, prefix: np.ndarray) -> np.ndarray:
        """For every string, where its trigger starts: the least hash, and of equal ones the first."""
        hashes = self.prints.windows(prefix, TRIGGER)
        ranked = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        blocks = np.full(-(-len(ranked) // self.window) * self.window, 2 ** 64 - 1, dtype=np.uint64)
        blocks[:len(ranked)] = ranked
        blocks = blocks.reshape(-1, self.window)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()[self.window - 1:len(ranked)]
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:len(ahead)]
        return (np.minimum(ahead, behind) & np.uint64(2 ** 32 - 1)).astype(np.int64)

    def stretches(self, prefix: np.ndarray, triggers: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First string, number of strings and fingerprint of the common core of every stretch."""
        slots = (triggers - np.arange(len(triggers))) // width
        first = np.append(0, np.flatnonzero((np.diff(triggers) != 0) | (np.diff(slots) != 0)) + 1)
        core = triggers[first] - slots[first] * width
        prints = self.prints.spans(prefix, core, core + self.length - width + 1) + slots[first].astype(np.uint64)
        return first, np.diff(np.append(first, len(triggers))), prints.view(np.int64)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the given ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def unpacked(ranges: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of ranges that were packed as start * 2**32 + width."""
    ranges = np.asarray([] if ranges is None else ranges, dtype=np.int64)
    return ranges >> 32, (ranges >> 32) + (ranges & 0xFFFFFFFF)


def digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(starts.tolist(), ends.tolist())]


def per_text(texts: DataFrame, length: int, list_parts: Callable[..., Iterator[dict]], schema: str) -> DataFrame:
    """Rows that ``list_parts(parser, data, other columns...)`` finds in every text, as columns, with the text's key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser(length)
        for batch in batches:
            waiting, size = [], 0
            columns = [batch.column(name) for name in batch.schema.names if name != "key"]
            for key, row in zip(batch.column("key"), zip(*columns)):
                for part in list_parts(parser, row[0].as_py(), *(None if c.values is None else c.values.to_numpy() for c in row[1:])):
                    n = len(next(iter(part.values())))
                    waiting.append(pa.RecordBatch.from_pydict({**part, "key": pa.repeat(key, n)}))
                    size += n
                    if size > AT_ONCE:
                        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                        waiting, size = [], 0
            if waiting:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return texts.mapInArrow(run, f"{schema}, key binary")


def coarse_cores(parser: Parser, data: bytes) -> Iterator[dict]:
    prefix = parser.prints.prefix(data)
    yield {"core": parser.stretches(prefix, parser.triggers(prefix), parser.fine * FINE // COARSE)[2]}


def fine_stretches(parser: Parser, data: bytes, known: np.ndarray) -> Iterator[dict]:
    prefix = parser.prints.prefix(data)
    triggers = parser.triggers(prefix)
    first, width, core = parser.stretches(prefix, triggers, parser.fine * FINE // COARSE)
    again = np.repeat(np.isin(core, known), width)
    first, width, core = parser.stretches(prefix, triggers, parser.fine)
    first, width, core = (x[again[first]] for x in (first, width, core))
    yield {"core": core, "letters": pa.array(digests(data, first, first + width - 1 + parser.length), pa.binary()),
           "range": first << 32 | width}


def single_strings(parser: Parser, data: bytes, ranges: np.ndarray) -> Iterator[dict]:
    at = np.concatenate([np.arange(low, high) for low, high in zip(*unpacked(ranges))])
    for part in np.split(at, range(AT_ONCE, len(at), AT_ONCE)):
        yield {"string": pa.array(digests(data, part, part + parser.length), pa.binary()), "start": part.astype("int32")}


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """For every row of ``docs``: doc_id, n_bytes, removed (start and end of each run) and kept_sha256.

    Texts are judged as UTF-8 bytes, null being empty.  A byte is removed if it lies in a string of ``length`` bytes that also starts
    anywhere else, in the same text or another; overlaps count.  Repeated rows
    count as texts of their own, so long ones are removed whole.  An empty table
    gives an empty result.  Columns other than doc_id and text are ignored.
    ``length`` must be at least 32.
    """
    if length < 2 * TRIGGER:
        raise ValueError(f"length must be at least {2 * TRIGGER}")
    text = text_of(docs)
    sha = F.sha2(text, 256)
    key = F.unhex(F.substring(sha, 1, 32))
    texts = stored_by(docs.select(key.alias("key"), text.cast("binary").alias("data")).where(
        F.octet_length("data") >= length).dropDuplicates(["key"]), "key", "texts")
    rows = stored(docs.select(docs["doc_id"].cast("long").alias("doc_id"), sha.alias("sha"), key.alias("key"),
                              F.octet_length(text).cast("long").alias("n_bytes")), "text-digests")

    # Every core is listed as often as it occurs, so that a count finds repeats within one text too.
    cores = stored(per_text(texts, length, coarse_cores, "core long"), "cores")
    twice = cores.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    suspects = cores.join(twice, "core").groupBy("key").agg(F.collect_set("core").alias("known"))
    stretches = stored(per_text(texts.join(suspects, "key").select("key", "data", "known"), length, fine_stretches,
                                "core long, letters binary, range long"), "stretches")

    # What recurs as a whole is settled; one copy of it stands for all where others share its core.
    kinds = stored(stretches.groupBy("core", "letters").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "range")).alias("lead")), "kinds-of-stretches")
    settled = (stretches.join(kinds.where("n > 1").select("letters", "core"), ["letters", "core"], "left_semi")
               .groupBy("key").agg(F.collect_list("range").alias("ranges")))
    unclear = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("core")
    leads = kinds.join(unclear, "core").groupBy("lead.key").agg(F.collect_list("lead.range").alias("leads"))
    strings = stored(per_text(texts.join(leads, "key").select("key", "data", "leads"), length, single_strings,
                              "string binary, start int"), "single-strings")
    again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    starts = strings.join(again, "string", "left_semi").groupBy("key").agg(F.collect_list("start").alias("starts"))
    marks = starts.join(settled, "key", "full")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, data, starts, ranges in zip(batch["key"], batch["data"], batch["starts"], batch["ranges"]):
                low, high = unpacked(ranges)
                at = np.asarray([] if starts is None else starts, dtype=np.int64)
                gone = covered(len(data), np.append(low, at), np.append(high - 1, at) + length)
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                out.append((key, [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])],
                            hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(out, columns=["key", "cuts", "rest"])

    spans = "array<struct<start:long,end:long>>"
    changed = texts.join(marks, "key").mapInPandas(cut, f"key binary, cuts {spans}, rest string")
    # A text that occurs twice is repeated as a whole.
    copies = rows.where(F.col("n_bytes") >= length).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    whole = F.col("n").isNotNull()
    return (rows.join(copies, "key", "left").join(changed, "key", "left")
            .select("doc_id", "n_bytes",
                    F.when(whole, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))))
                    .otherwise(F.coalesce("cuts", F.array().cast(spans))).alias("removed"),
                    F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("rest", "sha")).alias("kept_sha256")))
