"""Seals on the chain of custody, each of which depends on all earlier transfers of its item.

A seal needs the one before it, so an item's transfers are sealed in one pass
over sorted rows.  The pass keeps only the latest seal, whatever the number of
transfers, and items are sealed in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEALED = ["transfer_id", "evidence_id", "transferred_from_id", "transferred_to_id", "transfer_timestamp", "access_type",
          "reason", "signature_proof", "is_locked"]


def _plain(column: str, kind: str) -> Column:
    """A value as text; times always with six decimals, whatever the session's time zone."""
    text = F.col(column).cast("string")
    if kind != "timestamp_ntz":
        return text
    return F.concat(F.substring_index(text, ".", 1), F.lit("."),
                    F.rpad(F.when(F.contains(text, F.lit(".")), F.substring_index(text, ".", -1)).otherwise(""), 6, "0"))


def sealed_text(custody_log: DataFrame) -> Column:
    """All values of a transfer, each as its length in bytes, a colon and the value; NULL as a hyphen."""
    kinds = dict(custody_log.dtypes)
    values = [_plain(c, kinds[c]) for c in SEALED]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def seal_custody_log(custody_log: DataFrame) -> DataFrame:
    """transfer_id, evidence_id, position within the item by transfer_id, and seal of every transfer.

    A seal is the SHA-256 digest of the seal before it, if any, and the
    transfer's values.  Transfers without an item form a chain of their own.
    """
    rows = custody_log.select("transfer_id", "evidence_id", sealed_text(custody_log).alias("text"))

    def seal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, position, last = object(), 0, ""
        for batch in batches:
            positions, seals = [], []
            for evidence_id, text in zip(batch.column("evidence_id").to_pylist(), batch.column("text").to_pylist()):
                if evidence_id != item:
                    item, position, last = evidence_id, 0, ""
                position += 1
                last = hashlib.sha256((last + text).encode()).hexdigest()
                positions.append(position)
                seals.append(last)
            yield pa.RecordBatch.from_arrays(
                [batch.column("transfer_id"), batch.column("evidence_id"), pa.array(positions, pa.int64()), pa.array(seals, pa.string())],
                ["transfer_id", "evidence_id", "position", "seal"])

    return (rows.repartition("evidence_id").sortWithinPartitions("evidence_id", "transfer_id", "text")
            .mapInArrow(seal, "transfer_id long, evidence_id long, position long, seal string"))


def broken_seals(custody_log: DataFrame, seals: DataFrame) -> DataFrame:
    """Transfers sealed earlier that no longer match their seal, or are gone.

    From the first one of an item that was tampered with, all its later ones are
    listed too.  Transfers that were not sealed yet are not listed.
    """
    now = seal_custody_log(custody_log).select("transfer_id", F.col("seal").alias("_now"))
    return (seals.join(now, "transfer_id", "left").where(~F.col("seal").eqNullSafe(F.col("_now")))
            .select("transfer_id", "evidence_id", "position", F.when(F.col("_now").isNull(), "gone").otherwise("altered").alias("problem")))
