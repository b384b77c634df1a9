"""Compressing vectors to one byte per part, with codebooks learned from all of them.

Vectors are cut into equal parts of whole numbers, and every part takes the nearest entry of its
position's codebook. The distinct parts of a block of vectors form a trie, one dimension per level.
Walking it depth first, each node adds its dimension to the distances that its parent has from all
entries, so parts that begin alike share that work. At a leaf the smallest distance names the
entry, and the leaf adds to the entry's sum once for all vectors that hold the part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Components become whole multiples of 1 / SCALE.
SCALE = 256
# Whole numbers beyond this count as this much, so that squared distances and sums fit 64 bits.
LARGEST = 1 << 27
# Leaves whose distances are held at a time.
LEAVES_AT_ONCE = 8_192


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per part its entry and squared distance; per entry how many parts it took, and their sums.

    Of equally near entries the first is taken.
    """
    order = np.lexsort(parts.T[::-1])
    rows = parts[order]
    # The first dimension in which a part differs from the one before it: its nodes start there.
    differs = np.ones(parts.shape, dtype=bool)
    differs[1:] = np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1)
    is_leaf = differs[:, -1]
    leaves, starts, leaf_of = rows[is_leaf], differs[is_leaf], np.cumsum(is_leaf) - 1
    weights = np.bincount(leaf_of)
    codes, errors = np.empty(len(leaves), dtype=np.int64), np.empty(len(leaves), dtype=np.int64)
    for at in range(0, len(leaves), LEAVES_AT_ONCE):
        block, new = leaves[at:at + LEAVES_AT_ONCE], starts[at:at + LEAVES_AT_ONCE].copy()
        new[0] = True
        distances, above = np.zeros((1, len(codebook)), dtype=np.int64), np.zeros(len(block), dtype=np.int64)
        for dimension, entries in enumerate(codebook.T):
            nodes = np.flatnonzero(new[:, dimension])
            distances = distances[above[nodes]] + (block[nodes, dimension, None] - entries) ** 2
            above = np.cumsum(new[:, dimension]) - 1
        codes[at:at + len(block)] = distances.argmin(axis=1)
        errors[at:at + len(block)] = distances.min(axis=1)
    taken, sums = np.zeros(len(codebook), dtype=np.int64), np.zeros_like(codebook)
    np.add.at(taken, codes, weights)
    np.add.at(sums, codes, leaves * weights[:, None])
    back = np.empty(len(parts), dtype=np.int64)
    back[order] = leaf_of
    return codes[back], errors[back], taken, sums


def _whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """(part, vector, dimension) as whole numbers, rounded down."""
    values = np.floor(np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), parts, -1) * SCALE)
    return np.clip(values, -LARGEST, LARGEST).astype(np.int64).transpose(1, 0, 2)


def _is_finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry replaced by the mean of its parts, rounded down."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken, sums = np.zeros(codebooks.shape[:2], dtype=np.int64), np.zeros_like(codebooks)
        for batch in batches:
            if batch.num_rows:
                for part, values in enumerate(_whole_numbers(batch.column(0), len(codebooks))):
                    *_, more, added = nearest_entries(values, codebooks[part])
                    taken[part] += more
                    sums[part] += added
        part, entry = np.nonzero(taken)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(taken[part, entry]), pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))],
            names=["part", "entry", "taken", "sums"],
        )

    found = vectors.mapInArrow(totals, "part long, entry long, taken long, sums array<long>")
    width = codebooks.shape[2]
    summed = found.groupBy("part", "entry").agg(F.sum("taken").alias("taken"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    better = codebooks.copy()
    # One row per entry of a codebook.
    for row in summed.collect():
        better[row["part"], row["entry"]] = np.array(row["sums"]) // row["taken"]
    return better


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, dimension) from (id, vector), starting with the vectors of the smallest ids.

    Every round assigns all vectors. With fewer vectors than ``entries`` the codebooks are smaller.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    codebooks = _whole_numbers(pa.array([row["vector"] for row in first], pa.list_(pa.float64())), parts)
    for _ in range(rounds):
        codebooks = _improved(vectors.select("vector"), codebooks)
    return codebooks


def compress_vectors(
    table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """(id, code, error, label, label_error) of every usable vector, and the codebooks.

    ``code`` has a byte per part and ``error`` is the squared distance from the entries, in units of
    1 / ``SCALE``. ``label_error`` sums it up over equal labels, nulls together. Null vectors and
    those that hold a null or a number that is not finite are left out. Codebooks need vectors of
    one length, the most frequent in the table, which must be a multiple of ``parts``; other vectors
    have null codes and errors. Rows that repeat an id are compressed each for itself.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte names 1 to 256 entries")
    usable = table.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector")).where(
        F.col("vector").isNotNull() & _is_finite(F.col("vector"))
    )
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else parts
    if length % parts or not length:
        raise ValueError(f"vectors of length {length} cannot be cut into {parts} equal parts")
    fitting = usable.where(F.size("vector") == length)
    codebooks = learn_codebooks(fitting, parts, entries, rounds) if lengths else np.zeros((parts, 0, 1), dtype=np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [nearest_entries(values, codebooks[part])[:2] for part, values in enumerate(_whole_numbers(batch.column(2), parts))]
            codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(f[1] for f in found))], names=["id", "label", "code", "error"]
            )

    kinds = [f"{name} {usable.schema[name].dataType.simpleString()}" for name in ("id", "label")]
    coded = fitting.select("id", "label", "vector").mapInArrow(encode, ", ".join([*kinds, "code binary", "error long"]))
    others = usable.where(F.size("vector") != length).select("id", "label", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
    rows = stored(coded.unionByName(others), "vector-codes")
    by_label = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label"), codebooks
