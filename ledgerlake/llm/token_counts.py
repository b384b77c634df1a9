"""Token counts by source, language and tokenizer version, kept up to date from signed changes.

A document that arrives counts +, one that leaves counts -, and one whose text, source or
language was revised does both. Each batch of changes is summed and stored under its own id;
totals are the sums over all batches. A batch that is committed again replaces itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tokens import encoder

KEYS = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(documents: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) of every document; a null text has no tokens."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            found = pa.array([len(encode(t.as_py() or b"")) // 4 for t in batch.column(3)], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), found], names=["doc_id", "source", "lang", "tokens"])

    columns = [F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), F.col("text").cast("binary")]
    counted = documents.select(*columns).mapInArrow(counts, "doc_id long, source string, lang string, tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def signed_changes(arrived: DataFrame | None = None, left: DataFrame | None = None) -> DataFrame:
    """Sum counted documents into one signed row per source, language and tokenizer.

    ``arrived`` are new documents and the new state of revised ones, ``left`` are deleted
    documents and the old state of revised ones; both come from :func:`count_tokens`. Null
    sources and languages are groups of their own, and every row counts, repeated or not.
    """
    signed = None
    for counted, sign in ((arrived, 1), (left, -1)):
        if counted is not None:
            part = counted.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).alias("tokens"))
            signed = part if signed is None else signed.unionByName(part)
    if signed is None:
        raise ValueError("a batch needs documents that arrived or left")
    return signed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit_batch(changes: DataFrame, path: str, batch_id: str) -> None:
    """Store the summed changes of a batch; committing the same id again replaces the first time, also by no changes."""
    if not re.fullmatch(r"[A-Za-z0-9-]+", batch_id):
        raise ValueError("a batch id has letters, digits and hyphens only")
    # Only folders with new rows are replaced, so every batch has one that counts nothing.
    nothing = changes.sparkSession.createDataFrame([(None, None, None, 0, 0)], DELTAS)
    changes.select(*nothing.columns).unionByName(nothing).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all committed batches, without emptied groups."""
    deltas = spark.read.schema(f"{DELTAS}, batch_id string").parquet(path)
    totals = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 or tokens != 0")
