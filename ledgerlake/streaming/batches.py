"""Tables to which every batch of a stream adds rows, in a bounded number of folders.

A batch writes its rows, with its number, to the next of ``TURNS`` folders of each partition it
touches. It rewrites nothing that is stored already, and a repeated batch replaces its own rows.
Before a folder is used again, the rows of all batches are folded into folder 0. No folder is
deleted: rows that are left over from before a fold have a number up to that of folder 0 of
their partition and are not read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import temporary_copy
from ledgerlake.sources import lake

# Batches between two folds. More of them mean fewer rewrites and more small files to read.
TURNS = 50


def read_batches(spark: SparkSession, path: str, schema: str, partition_by: str) -> DataFrame:
    """The rows that count, folded or not, with their ``batch_id`` and ``turn``; none before the first batch.

    ``schema`` lists the table's own columns, ``partition_by`` included. Folded rows have the number of the last batch
    that was folded with them.
    """
    whole = f"{schema}, batch_id long, turn int"
    rows = lake.read_parquet_if_exists(spark, path, whole)
    if rows is None:
        return spark.createDataFrame([], whole)
    folded = rows.where("turn = 0").groupBy(F.col(partition_by).alias("_folded")).agg(F.max("batch_id").alias("_folded_to"))
    counting = rows.join(folded, F.col(partition_by).eqNullSafe(F.col("_folded")), "left").where("turn = 0 or _folded_to is null or batch_id > _folded_to")
    return counting.drop("_folded", "_folded_to")


def add_batch(
    rows: DataFrame, batch_id: int, path: str, schema: str, partition_by: str, fold: Callable[[DataFrame], DataFrame], turns: int = TURNS
) -> None:
    """Store the rows of one batch; ``fold`` merges those of several batches and keeps the columns of ``schema``."""
    turn = 1 + batch_id % turns
    earlier = read_batches(rows.sparkSession, path, schema, partition_by).where(F.col("batch_id") < batch_id)
    if not earlier.where(F.col("turn") == turn).isEmpty():
        _fold_batches(earlier, batch_id - 1, path, partition_by, fold)
    numbered = rows.withColumns({"batch_id": F.lit(batch_id).cast("long"), "turn": F.lit(turn)})
    lake.overwrite_partitions(numbered, path, (partition_by, "turn"))


def _fold_batches(earlier: DataFrame, last: int, path: str, partition_by: str, fold: Callable[[DataFrame], DataFrame]) -> None:
    grown = earlier.where("turn > 0").select(F.col(partition_by).alias("_grown")).distinct()
    merged = fold(earlier.join(grown, F.col(partition_by).eqNullSafe(F.col("_grown")), "left_semi"))
    with temporary_copy(merged.drop("batch_id", "turn"), "folded-batches") as rows:
        lake.overwrite_partitions(rows.withColumns({"batch_id": F.lit(last).cast("long"), "turn": F.lit(0)}), path, (partition_by, "turn"))
