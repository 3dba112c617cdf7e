"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables with
labels to learn from, and returns a DataFrame that is written as Parquet and
read again as the next stage's ``docs``.  All but the last return the columns of
the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import exact_dedup, packing, secrets, similar_texts, toxicity
from casework.llm.tables import free_names, stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score 0.7 or more for toxicity; null and empty texts stay."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def without_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest id of each text; null counts as empty."""
    return exact_dedup.drop_equal_texts(docs)


def without_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are alike by 0.8 or more."""
    return similar_texts.drop_similar_texts(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in every text, and bring ``n_chars`` up to date where there is such a column."""
    found, = free_names(docs, "found")
    spotted = docs.withColumn(found, secrets.secret_spans(docs["text"], secrets.fit(docs).chain))
    clean = spotted.withColumn("text", secrets.redacted(F.col("text"), F.col(found)))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.size(found) > 0, length).otherwise(F.col("n_chars")))
    return clean.drop(found)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_pieces(packing.token_pieces(docs, path))


STAGES = [
    ("drop toxic documents", without_toxic),
    ("drop equal texts", without_equal_texts),
    ("drop similar texts", without_similar_texts),
    ("replace secrets", without_secrets),
    ("pack sequences", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
