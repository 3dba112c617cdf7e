"""Exact de-duplication by a tree merge of sorted digest runs.

Every input partition is a run: its texts' digests, each with the document to
keep and the number of rows.  In each round, ``fan_in`` neighbouring runs meet
and are merged in digest order, so that a text shared by a third of the corpus
arrives in any task at most once per run, never row by row.  The last round
leaves one entry per distinct text, which is handed back to the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.tables import keep_rows, stored, text_of


def equal_text_groups(docs: DataFrame, keep: str = "largest", fan_in: int = 8) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their SHA-256 and their byte length are equal; a null text is the empty text.  Of
    equal texts the largest (or ``keep="smallest"``) doc_id stays; a null id stays
    only if the group has no other.  Where the kept row itself is repeated,
    exactly one of the repeats has ``kept``.  No rows in, no rows out; columns
    other than doc_id and text are ignored.
    """
    text = text_of(docs)
    entries = stored(docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.struct(F.unhex(F.sha2(text, 256)).alias("sha"), F.octet_length(text).alias("bytes")).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
        F.spark_partition_id().alias("run")), "digest-runs")
    named = F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull()
    choose = F.max if keep == "largest" else F.min
    merged = (entries.groupBy("digest", "run")
              .agg(choose(F.struct(named.alias("named"), "doc_id", "row")).alias("best"),
                   F.count(F.lit(1)).alias("group_size")))
    last_run = entries.agg(F.max("run")).first()[0] or 0
    while last_run > 0:
        last_run //= fan_in
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                  .groupBy("digest", "run")
                  .agg(choose("best").alias("best"), F.sum("group_size").alias("group_size")))
    return (entries.join(merged.drop("run"), "digest")
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("best.row")).alias("kept"),
                    F.lower(F.hex("digest.sha")).alias("text_sha256")))


def drop_equal_texts(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with one document of each text and all its columns."""
    return keep_rows(docs, equal_text_groups(docs, keep).where("kept"))
