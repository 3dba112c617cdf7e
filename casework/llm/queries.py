"""Corpus jobs over a table folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import (exact_dedup, mixing, packing, quality, repeats, secrets, similar_texts, toxicity, vector_codes,
                          vectors, warc, word_pairs)
from casework.runtime import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to dictionary-compressed web archives and list the records read back."""
    archives = fresh_dir(spark, "web-archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences of 1024."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packing.pack_pieces(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    encoded = word_pairs.encode_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all documents with its text."""
    return exact_dedup.equal_text_groups(_table(spark, folder, "documents"))


def _held_out(doc_id: str):
    """Whether a document's label is kept for testing: a third of all, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def _training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return (_table(spark, folder, "labels").where(~_held_out("doc_id"))
            .select("doc_id", F.col(label).alias("label")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality from its lines."""
    docs = _table(spark, folder, "documents")
    model = quality.fit(docs, _training_labels(spark, folder, "quality"))
    return (docs.select("doc_id", _held_out("doc_id").alias("held_out"), quality.quality(docs["text"], model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity."""
    docs = _table(spark, folder, "documents")
    machine = toxicity.fit(docs, _training_labels(spark, folder, "toxic"))
    return (docs.select("doc_id", _held_out("doc_id").alias("held_out"), toxicity.toxicity(docs["text"], machine).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's secrets and list where they are."""
    docs = _table(spark, folder, "documents")
    spans = docs.select("doc_id", secrets.secret_spans(docs["text"], secrets.fit(docs).chain).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return spans.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings whose cosine is 0.95 or more."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return similar_texts.similar_texts(_table(spark, folder, "documents")).drop("text_sha256")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 400-byte string that occurs more than once, and describe what is left of each document."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return repeats.repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents; in order of their names, sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    return mixing.words_taken(_table(spark, folder, "documents"), lambda rank: rank % 3 + 1)


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code every embedding in four bytes, with its error, its label's and a digest of the codebooks."""
    codes, books = vector_codes.vector_codes(_table(spark, folder, "embeddings"))
    return vector_codes.with_label_errors(codes).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))
