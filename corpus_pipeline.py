"""From raw documents to packed training sequences, one stored table per stage.

Every stage takes (spark, docs, tables_dir), works on all that the stage before it kept, and
returns a DataFrame; all but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import language_id, line_dedup, packing, simhash_dedup, source_mixing
from ledgerlake.llm.jobs import documents_of, held_out, tokenizer_path
from ledgerlake.session import stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or too little confidence."""
    if docs.where(~held_out() & F.col("text").isNotNull() & F.col("lang").isNotNull()).isEmpty():
        return docs
    found = language_id.identify(docs, language_id.train(docs.where(~held_out())))
    return found.where("accepted").select(docs.columns)


def without_copied_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete lines copied from earlier documents; documents with nothing left go."""
    left = line_dedup.remove_copied_lines(docs)
    return left.where((F.col("n_removed") < F.col("n_lines")) | (F.col("n_removed") == 0)).select(
        *(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns)
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the smallest doc_id, null only if there is no other."""
    # A name longer than any other cannot clash. Stored, so that every read has the same numbers.
    row = f"{max(docs.columns, key=len)}_row"
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash_dedup.near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    members = groups.select(F.col("doc_id").alias(row), F.col("component_id").alias("group")).join(numbered.select(row, "doc_id"), row)
    first = members.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("first"))
    return numbered.join(first.select(F.col("first")[row].alias(row)), row, "left_semi").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Order all documents so that every stretch holds the sources by their target weights."""
    places = source_mixing.mix_sources(docs, source_mixing.tempered_shares(docs))
    return source_mixing.in_mixed_order(docs, places)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into training sequences of binary lengths, with their token ids.

    Stored files are read in any order, so each sequence has its document's place in the mix:
    reading by (slot, start_char) follows the target weights.
    """
    first = source_mixing.first_places(source_mixing.mix_sources(docs, source_mixing.tempered_shares(docs)))
    placed = docs.alias("d").join(first.alias("p"), F.col("d.doc_id").eqNullSafe(F.col("p.doc_id"))).select("d.doc_id", "d.text", "p.place.slot", "p.place.start_char")
    return packing.pack_documents(placed, tokenizer_path(), carried=("slot", "start_char"))


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_copied_lines),
    ("near_dedup", without_near_copies),
    ("mix_sources", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet and read again."""
    docs = documents_of(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
