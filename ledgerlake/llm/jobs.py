"""Runnable corpus jobs: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    decontamination, exact_dedup, language_id, line_dedup, packing, repeated_passages, secret_scan, simhash_dedup, source_mixing, vector_codes,
    vector_search,
)

TOKENIZER_FILE = "word_bpe_49k.json"
# The part in three of the labelled documents that no model learns from.
HELD_OUT_PART = 1


def documents_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix that gives small sources more than their size."""
    documents = documents_of(spark, tables_dir)
    return source_mixing.mix_sources(documents, source_mixing.tempered_shares(documents))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return repeated_passages.repeated_passages(documents_of(spark, tables_dir))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets of each known form, a digest of their spans, and all spans."""
    found = secret_scan.scan_secrets(documents_of(spark, tables_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(kind) for kind, *_ in secret_scan.KNOWN_FORMS), F.sha2(secret_scan.span_list(F.col("known")), 256).alias("base_sha256"),
        secret_scan.span_list(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == HELD_OUT_PART, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw a third of them."""
    documents = documents_of(spark, tables_dir)
    model = language_id.train(documents.where(~held_out()))
    found = language_id.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    vectors = vector_search.usable_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return vector_search.nearest_neighbours(vectors, vectors.where("id % 20 = 0"))


def copied_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document holds too."""
    return line_dedup.remove_copied_lines(documents_of(spark, tables_dir)).select("doc_id", "text", "n_lines", "n_removed")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of equal texts stays, for every document."""
    return exact_dedup.exact_duplicates(documents_of(spark, tables_dir))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles lie within three bits."""
    found = simhash_dedup.near_duplicates(documents_of(spark, tables_dir), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into unpadded training sequences, with a checksum of each one's ids."""
    pieces = packing.pack_documents(documents_of(spark, tables_dir), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in ten-word windows of benchmark items, and which items they are."""
    found = decontamination.benchmark_hits(documents_of(spark, tables_dir).select("doc_id", "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as 16 one-byte codes, with its error, the error of its label, and a digest of the codebooks."""
    found, codebooks = vector_codes.compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return found.select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
