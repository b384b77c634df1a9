"""Exact duplicate texts through an extendible-hash index kept as shared Parquet files.

The index holds one entry per different text. Its directory is the leading bits of the text's
hash: while a bucket is overfull, the directory doubles and the bucket splits, and a bucket that
fits keeps its shorter prefix. Owner tasks each take a range of the directory, chain the entries
of texts whose hashes collide, and write them sorted by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import stored, work_dir

# Entries that a bucket holds before it splits.
BUCKET_ENTRIES = 100_000
# Repeated rows that are listed in one go.
ROWS_AT_ONCE = 10_000


def _slot(key: Column, depth: int, key_bits: int) -> Column:
    """The directory slot of a key: its first ``depth`` bits."""
    return F.shiftrightunsigned(key, key_bits - depth) if depth else F.lit(0).cast("long")


def bucket_directory(entries: DataFrame, key_bits: int, capacity: int) -> tuple[DataFrame, int]:
    """The directory (slot, local_depth) and its global depth.

    Doubles until no bucket holds over ``capacity`` entries, or the key has no more bits; the
    entries that still share a bucket then are chained. One row per slot, so the directory
    grows with the number of buckets, not of entries.
    """
    entries_in_all = entries.count()
    depth = min(key_bits, max(0, (entries_in_all // capacity).bit_length()))
    while True:
        slots = entries.groupBy(_slot(F.col("key"), depth, key_bits).alias("slot")).count()
        if depth == key_bits or (slots.agg(F.max("count")).first()[0] or 0) <= capacity:
            break
        depth += 1
    levels = slots.select("slot", "count", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")).withColumn(
        "prefix", F.expr(f"shiftright(slot, {depth} - level)")
    )
    sizes = levels.groupBy("level", "prefix").agg(F.sum("count").alias("held"))
    fitting = levels.join(sizes, ["level", "prefix"]).where((F.col("held") <= capacity) | (F.col("level") == depth))
    return fitting.groupBy("slot").agg(F.min("level").alias("local_depth")), depth


def build_index(texts: DataFrame, path: str, key_bits: int = 64, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of ``texts`` (doc_id, key, text) to ``path`` and return it.

    One row per different text: its bucket (slot and local_depth), key, place in the chain of
    its key and the chain's length, keep_id (largest doc_id), group_size and text_sha256. The
    directory is laid out by the keys alone. Then the texts go to their buckets, where those with
    equal keys are compared byte by byte; copies are folded before the shuffle, so a text that a
    third of all rows hold travels once per task.
    """
    directory, depth = bucket_directory(stored(texts.select("key").distinct(), "text-keys"), key_bits, capacity)
    entries = stored(
        texts.groupBy(_slot(F.col("key"), depth, key_bits).alias("slot"), "key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("slot", "key", "keep_id", "group_size", F.unhex(F.sha2("text", 256)).alias("digest")),
        "text-entries",
    )
    chain = Window.partitionBy("slot", "key")
    (
        entries.join(directory, "slot")
        .repartitionByRange("slot")
        .withColumn("chain_place", F.row_number().over(chain.orderBy("digest")))
        .withColumn("chain_length", F.count(F.lit(1)).over(chain))
        .sortWithinPartitions("slot", "key", "chain_place")
        .write.parquet(path)
    )
    return texts.sparkSession.read.parquet(path)


def _one_kept(verdicts: DataFrame) -> DataFrame:
    """``verdicts`` with ``kept``, true on one row of each group: of rows that repeat the kept doc_id and text, one stays."""
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    repeats = verdicts.where(stays).groupBy(*verdicts.columns).agg(F.count(F.lit(1)).alias("rows"))
    # Rows are listed again in parts, so that no long list is held at once.
    parts = repeats.select("*", F.explode(F.expr(f"sequence(0, (rows - 1) div {ROWS_AT_ONCE})")).alias("part"))
    numbers = F.expr(f"sequence(part * {ROWS_AT_ONCE}, least(rows, (part + 1) * {ROWS_AT_ONCE}) - 1)")
    listed = parts.select(*verdicts.columns, F.explode(numbers).alias("number"))
    return verdicts.where(~stays).withColumn("kept", F.lit(False)).unionByName(listed.select(*verdicts.columns, (F.col("number") == 0).alias("kept")))


def exact_duplicates(documents: DataFrame, key_bits: int = 64, capacity: int = BUCKET_ENTRIES, index_path: str | None = None) -> DataFrame:
    """One row per document: (doc_id, keep_id, group_size, text_sha256, kept).

    Texts are equal when identical; a null text counts as empty. The row with the largest
    doc_id of equal texts is kept, and only one if several rows repeat it; a null doc_id is kept
    only if its text has no other id. The key is the first ``key_bits`` of a 64-bit hash.
    Documents find their verdict in the index: by their key if it leads to a single text, else
    by the text's digest in the chain of the key.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = documents.select(
        F.col("doc_id"), F.shiftrightunsigned(F.xxhash64(text), 64 - key_bits).alias("key"), text.alias("text")
    )
    index = build_index(texts, index_path or work_dir(documents.sparkSession, "text-index"), key_bits, capacity)
    columns = ["doc_id", "keep_id", "group_size", F.lower(F.hex("digest")).alias("text_sha256")]
    found = texts.select("doc_id", "key").join(index.where("chain_length = 1"), "key").select(*columns)
    chains = index.where("chain_length > 1")
    if not chains.isEmpty():
        colliding = texts.join(chains.select("key").distinct(), "key", "left_semi").select("doc_id", "key", F.unhex(F.sha2("text", 256)).alias("digest"))
        found = found.unionByName(colliding.join(chains, ["key", "digest"]).select(*columns))
    return _one_kept(found)
