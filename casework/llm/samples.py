"""Bounded, repeatable samples to fit models on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.tables import text_of


def share_of(rows: DataFrame, wanted: int, *key: str) -> DataFrame:
    """About ``wanted`` of ``rows``, chosen by a hash of ``key``, and never more than twice as many.

    A filter finds them, so the driver gets no more the more partitions there are.
    """
    share = min(1.0, wanted / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(*key), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * wanted)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """doc_id, text and label (0 or 1) of up to ``per_class`` documents of each label.

    ``labels`` has doc_id and label.  Documents are chosen by a hash of their id,
    so the same rows give the same sample.  Ids whose labels are null or
    contradict each other are left out.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
             .where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id")
             .agg(F.min("label").alias("label"), F.max("label").alias("other"))
             .where("label = other").select("doc_id", "label", F.xxhash64("doc_id").alias("h")))
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy("h", "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most 2 * per_class ids and labels, so small enough to broadcast.
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text"))
            .join(F.broadcast(chosen.select("doc_id", "label")), "doc_id"))


def collected(sample: DataFrame, per_class: int) -> pd.DataFrame:
    """The sample's rows in a fixed order; repeated ids can't make it more than twice its size."""
    return (sample.orderBy("doc_id").limit(4 * per_class).toPandas())
