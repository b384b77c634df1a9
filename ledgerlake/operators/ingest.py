"""Loading source rows into the bronze zone.

* ``ingest_by_mark``: bootstrap an empty bronze with every source row, or append only
  the rows dated strictly after bronze's latest date (the high-water mark). Late rows
  dated on or before the mark are not appended; ``merge_latest`` is the alternative
  that keeps them.
* ``refresh_snapshot``: replace a lake copy with the current source table.
* ``merge_latest``: upsert rows into a bronze table keyed by area and day so the latest
  stored version of every key wins, whatever the order and batching of the input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.cleanse import LATEST_FIRST, latest_per_key, newer_than_mark
from ledgerlake.session import temporary_copy
from ledgerlake.sources import lake


@dataclass(frozen=True)
class IngestResult:
    """Outcome of one ingestion run."""

    mark: dt.date | None
    appended: int
    bootstrapped: bool


def high_water_mark(df: DataFrame, date_col: str = "date") -> dt.date | None:
    """Latest non-null date over the whole table (not per area); None when there is none."""
    return df.agg(F.max(date_col)).first()[0]


def bronze_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written dataset (a finished job leaves ``_SUCCESS``).

    A folder left by a run that stopped before its first commit counts as missing, so
    the next run bootstraps it again instead of treating a partial copy as loaded.
    """
    return lake.path_exists(spark, path) and lake.path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def ingest_by_mark(
    spark: SparkSession, source: DataFrame, bronze_path: str, date_col: str = "date", partition_by: str | None = "date"
) -> IngestResult:
    """Bootstrap or incrementally append ``source`` into ``bronze_path``.

    Without a committed bronze, every source row is written (NULL dates included).
    Otherwise the rows dated strictly after bronze's mark are appended; with no such
    rows nothing is written. They go straight from the source to bronze, where they are counted
    afterwards: all rows after the mark are new. With a bronze partitioned by date, the mark is
    noted before the rows are written: a run that finds the note of a stopped one starts from the
    same mark and replaces the days after it, so no day is left out.
    """
    if not bronze_committed(spark, bronze_path):
        lake.write_parquet(source, bronze_path, "overwrite", partition_by)
        written = lake.read_parquet(spark, bronze_path, source.schema).count()
        return IngestResult(None, written, True)
    bronze = lake.read_parquet(spark, bronze_path, source.schema)
    unfinished = _unfinished_mark(spark, bronze_path)
    mark = unfinished or high_water_mark(bronze, date_col)
    if mark is None:
        lake.write_parquet(source, bronze_path, "overwrite", partition_by)
        return IngestResult(None, lake.read_parquet(spark, bronze_path, source.schema).count(), True)
    increment = newer_than_mark(source, date_col, mark)
    any_new = not increment.isEmpty()
    if any_new and partition_by == date_col:
        _keep_mark(spark, bronze_path, mark)
        lake.overwrite_partitions(increment, bronze_path, partition_by)
    elif any_new:
        lake.write_parquet(increment, bronze_path, "append", partition_by)
    if unfinished or any_new and partition_by == date_col:
        _keep_mark(spark, bronze_path, None)
    appended = newer_than_mark(lake.read_parquet(spark, bronze_path, source.schema), date_col, mark).count() if any_new else 0
    return IngestResult(mark, appended, False)


def _mark_path(bronze_path: str) -> str:
    # Readers of the bronze skip names that begin with an underscore.
    return f"{bronze_path.rstrip('/')}/_unfinished_mark"


def _keep_mark(spark: SparkSession, bronze_path: str, mark: dt.date | None) -> None:
    """Note the mark of a run that is about to write, or that it has finished (None)."""
    lake.write_parquet(spark.createDataFrame([(mark,)], "mark date"), _mark_path(bronze_path), "overwrite")


def _unfinished_mark(spark: SparkSession, bronze_path: str) -> dt.date | None:
    """The mark of a run that stopped while writing; None if the last run finished."""
    kept = lake.read_parquet_if_exists(spark, _mark_path(bronze_path), "mark date")
    row = kept.first() if kept is not None else None
    return row["mark"] if row else None


def refresh_snapshot(source: DataFrame, lake_path: str) -> None:
    """Replace the lake copy with the source table, so removed rows disappear too."""
    lake.replace_table(source, lake_path)


def merge_latest(
    spark: SparkSession,
    rows: DataFrame,
    bronze_path: str,
    keys: Sequence[str] = ("iso_code", "date"),
    order_by: Sequence[str] = LATEST_FIRST,
    partition_by: str = "date",
    skip_null_keys: bool = True,
) -> None:
    """Upsert ``rows`` so the target keeps one row per key: the greatest ``order_by``.

    Rows with a NULL key are not merged unless ``skip_null_keys`` is False (then NULL is
    a key value of its own; the partition column must still be non-null). The partition column must be one of the keys,
    so a key lives in one partition: only partitions touched by ``rows`` are read (their
    values, as few as there are partitions, filter the scan), merged with ``rows`` and replaced.
    Merging is idempotent and order-independent because "latest wins" is a max.
    """
    if partition_by not in keys:
        raise ValueError("the partition column must be part of the merge key")
    valid = rows.where(_all_not_null(keys if skip_null_keys else [partition_by]))
    if not bronze_committed(spark, bronze_path):
        lake.write_parquet(latest_per_key(valid, list(keys), list(order_by)), bronze_path, "overwrite", partition_by)
        return
    existing = lake.read_parquet(spark, bronze_path, rows.schema).select(*rows.columns)
    touched = [r[0] for r in valid.select(partition_by).distinct().collect()]
    if not touched:
        return
    current = existing.where(F.col(partition_by).isin(touched))
    with temporary_copy(latest_per_key(current.unionByName(valid), list(keys), list(order_by)), "merged") as merged:
        lake.overwrite_partitions(merged, bronze_path, partition_by)


def _all_not_null(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
