"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (node, to) with every node's smallest partner attached; nodes link to smaller ones."""
    smallest = links.groupBy("node").agg(F.min("to").alias("least"))
    return links.join(smallest, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two long columns, ``a`` and ``b``; direction, order and repeats do not
    matter, and rows with a null or with a = b say nothing. Returns (node, component) for
    every node of a link. Alternates two rewrites until nothing changes: larger neighbours
    move to a node's smallest neighbour, then smaller neighbours do. Each round is two
    shuffled aggregates and joins over the links, never a group in memory, and the number of
    rounds grows with the logarithm of the longest chain.
    """
    current = cut_lineage(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct()
    )
    before = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if tuple(mark) == before:
            return current.groupBy(F.col("node")).agg(F.min("to").alias("component")).unionByName(
                current.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            )
        before = tuple(mark)
        both = current.unionByName(current.select(F.col("to").alias("node"), F.col("node").alias("to")))
        larger = (
            _to_smallest(both)
            .where(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.least("node", "least").alias("to"))
            .distinct()
        )
        moved = _to_smallest(larger).select(F.explode(F.array(
            F.struct("node", F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to")),
        )).alias("link")).select("link.*")
        current = cut_lineage(moved.where(F.col("node") != F.col("to")).distinct())
