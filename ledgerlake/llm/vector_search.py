"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors are turned by a rotation fitted to a sample so that the signs of their coordinates keep
as much of them as possible (iterative quantization). Codes are split into substrings and each
is indexed. Two codes within r bits agree up to r // m bits on one of m substrings, so probing
every index that far retrieves all codes within the radius; those are ranked by their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import stored

# Vectors that the rotation and the radius are fitted to, and the queries among them.
SAMPLE = 4_000
SAMPLE_QUERIES = 100
# Share of the sampled queries' neighbours that must lie within the radius.
WITHIN_RADIUS = 0.97
SUBSTRING_BITS = 8
# Vectors, and queries, that one task holds at a time.
BLOCK = 20_000
QUERY_BLOCK = 2_000


@dataclass(frozen=True)
class Codes:
    """A centre, a rotation and the search radius in bits."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One byte per substring of eight bits."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def _rotation(vectors: np.ndarray, rounds: int = 30, seed: int = 5) -> np.ndarray:
    """The orthogonal turn whose signs are closest to the turned vectors, found by alternation."""
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(vectors.T @ np.sign(vectors @ turn))
        turn = u @ v
    return turn


def distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Differing bits of each code."""
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int64)


def fit_codes(sample: np.ndarray, neighbours: int) -> Codes:
    """Learn the codes from a sample, and the radius that holds its queries' nearest vectors.

    In a sample the nearest vectors lie further away than in the whole table, so the radius
    errs on the wide side.
    """
    centre = sample.mean(axis=0)
    rotation = _rotation(sample - centre)
    codes = Codes(centre, rotation, 0)
    binary = codes.encode(sample)
    far = []
    for i in range(min(SAMPLE_QUERIES, len(sample))):
        near = np.argsort(-(sample @ sample[i]), kind="stable")[:neighbours + 1]
        far.extend(distances(binary[near[near != i]], binary[i]))
    return Codes(centre, rotation, int(np.quantile(far, WITHIN_RADIUS)) if far else 8 * binary.shape[1])


class SubstringIndex:
    """The codes of one block, indexed by each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.order)]
        values = np.arange(256, dtype=np.uint8)
        self.apart = np.bitwise_count(values[:, None] ^ values)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes at most ``radius`` bits away, in order."""
        found = np.zeros(len(self.codes), dtype=bool)
        for order, starts, value in zip(self.order, self.starts, code):
            for probe in np.flatnonzero(self.apart[value] <= radius // len(code)):
                found[order[starts[probe]:starts[probe + 1]]] = True
        places = np.flatnonzero(found)
        return places[distances(self.codes[places], code) <= radius]


def _search_block(codes: Codes, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """Per query: the ids and inner products of its nearest ``k`` in the block."""
    index = SubstringIndex(codes.encode(vectors))
    for query_id, query, code in zip(query_ids, queries, codes.encode(queries)):
        radius, wanted = codes.radius, min(k, int((ids != query_id).sum()))
        while True:
            places = index.within(code, radius)
            places = places[ids[places] != query_id]
            if len(places) >= wanted:
                break
            radius += SUBSTRING_BITS
        scores = vectors[places] @ query
        best = np.lexsort((ids[places], -scores))[:k]
        yield query_id, ids[places][best], scores[best]


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, vector) of the rows with an id and a vector that is not null, empty or zero and has finite numbers only."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest vectors by inner product.

    Both tables come from :func:`usable_vectors` and hold vectors of one length. A query is
    never its own neighbour; ties go to the smaller id, and repeated rows of one id count once.
    Queries and vectors meet in pairs of blocks; each pair searches its own indexes, and the
    best of all pairs are ranked. If a query has fewer than ``k`` others, all are returned.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.dropDuplicates(["id"]), "vectors")
    asked = stored(queries.dropDuplicates(["id"]), "queries")
    result = "query_id long, vec_id long, score double"
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = fit_codes(np.array([r["vector"] for r in sample]), k)
    blocks, query_blocks = -(-rows.count() // BLOCK), max(1, -(-asked.count() // QUERY_BLOCK))
    row_block, query_block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")
    left = rows.select(row_block.alias("rows"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("asked"), F.lit(False).alias("is_query"), "id", "vector")
    right = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("rows"), query_block.alias("asked"), F.lit(True).alias("is_query"), "id", "vector")

    def search(table: pa.Table) -> pa.Table:
        is_query, ids = np.asarray(table["is_query"].combine_chunks().to_numpy(zero_copy_only=False)), table["id"].to_numpy()
        points = np.asarray(table["vector"].combine_chunks().flatten()).reshape(len(ids), -1)
        found = list(_search_block(codes, ids[~is_query], points[~is_query], ids[is_query], points[is_query], k)) if is_query.any() and not is_query.all() else []
        return pa.table({
            "query_id": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]) if found else [], pa.int64()),
            "vec_id": pa.array(np.concatenate([f[1] for f in found]) if found else [], pa.int64()),
            "score": pa.array(np.concatenate([f[2] for f in found]) if found else [], pa.float64()),
        })

    found = left.unionByName(right).groupBy("rows", "asked").applyInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
