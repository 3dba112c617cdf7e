"""Helpers shared by the corpus operators: stored intermediates, row batches and row selection."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.runtime import fresh_dir

BATCH_ROWS = 512


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table below the checkpoint folder and read it back.

    The table cuts the lineage, is visible to every executor and freezes values
    such as row numbers that a second evaluation could give differently.
    """
    spark, folder = df.sparkSession, fresh_dir(df.sparkSession, name)
    schema = df.schema
    df.write.parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like :func:`stored`, in buckets of ``key``, so that later joins on it leave these rows where they are.

    There are as many buckets as shuffle partitions: rows already shuffled on ``key`` give one file a bucket.
    """
    spark, folder = df.sparkSession, fresh_dir(df.sparkSession, name)
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", folder).option("compression", "zstd").saveAsTable(table)
    rows = spark.table(table)
    # Only the catalogue's entry goes; the files belong to the folder.
    spark.sql(f"DROP TABLE {table}")
    return rows


def map_slices(df: DataFrame, make: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
               schema: str, rows: int = BATCH_ROWS) -> DataFrame:
    """Apply a function to slices of at most ``rows`` rows; ``make`` builds it once per task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        function = make()
        for batch in batches:
            for at in range(0, len(batch), rows):
                yield function(batch.iloc[at:at + rows])

    return df.mapInPandas(run, schema)


def text_of(docs: DataFrame):
    """The text column with null as the empty text."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` does not use yet, whatever extra columns it has."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents named by ``kept`` (doc_id, text_sha256), each once, with all their columns.

    Joined on id and digest together, so a text that a third of the rows share
    still spreads over all partitions.  Repeated rows of one document become one.
    """
    sha, other_id, other_sha = free_names(docs, "sha", "kept_id", "kept_sha")
    names = kept.select(F.col("doc_id").alias(other_id), F.col("text_sha256").alias(other_sha))
    keyed = docs.withColumn(sha, F.sha2(text_of(docs), 256))
    joined = keyed.join(names, (keyed[sha] == names[other_sha])
                        & keyed["doc_id"].eqNullSafe(names[other_id]), "left_semi")
    return joined.dropDuplicates([sha, "doc_id"]).drop(sha)


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pd.DataFrame], pd.DataFrame],
               schema: str) -> DataFrame:
    """Apply a function to the rows of each value of ``keys``, many small groups at a time.

    Groups must be small enough for a task's memory.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def groups(part: pd.DataFrame, cuts: np.ndarray) -> Iterator[pd.DataFrame]:
            out = [function(part.iloc[a:b].reset_index(drop=True)) for a, b in zip([0, *cuts], cuts)]
            if out:
                yield pd.concat(out)

        for batch in batches:
            part = pd.concat([*waiting, batch], ignore_index=True)
            ids = part[keys].to_numpy()
            cuts = np.flatnonzero((ids[1:] != ids[:-1]).any(axis=1)) + 1
            yield from groups(part, cuts)
            waiting = [part.iloc[cuts[-1]:] if len(cuts) else part]
        if waiting and len(waiting[0]):
            yield from groups(waiting[0], np.array([len(waiting[0])]))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)
