"""Keeping a lake copy equal to its source, edited and deleted rows included.

A high-water mark only finds new days. Here every day has a digest: the number of its rows and the
sum of their hashes, which do not depend on order or files. Only days whose digests differ are
read row by row and written again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import stored
from ledgerlake.sources import lake


@dataclass(frozen=True)
class SyncResult:
    """The rows that differed, and the days that were written again (None for rows without a day)."""

    changes: DataFrame
    days: list[dt.date | None]


def _row_hash(columns: list[str]) -> Column:
    # A hash skips NULLs; with the flags, (1, NULL) and (NULL, 1) differ.
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).cast("decimal(20,0)")


def differing_days(source: DataFrame, copy: DataFrame, day: str = "date") -> DataFrame:
    """Days (NULL is one) on which the tables do not hold the same rows equally often.

    Rows of ``source`` count up and rows of ``copy`` down, so one grouped sum, combined before the
    shuffle, compares both.
    """
    digest = _row_hash(source.columns)
    signed = source.select(day, F.lit(1).alias("n"), digest.alias("digest")).unionByName(
        copy.select(*source.columns).select(day, F.lit(-1).alias("n"), (-digest).alias("digest"))
    )
    sums = signed.groupBy(day).agg(F.sum("n").alias("n"), F.sum("digest").alias("digest"))
    return sums.where("n != 0 OR digest != 0").select(day)


def row_changes(source: DataFrame, copy: DataFrame, key: str = "obs_id", day: str = "date") -> DataFrame:
    """(key, day, change) of rows that only ``source`` has ('added'), only ``copy`` has ('removed') or that differ ('changed').

    ``key`` must be unique and not NULL; NULL equals NULL in all other columns.
    """
    new = source.select(F.col(key).alias("_new_key"), F.struct(*source.columns).alias("_new"))
    old = copy.select(F.col(key).alias("_old_key"), F.struct(*source.columns).alias("_old"))
    change = (
        F.when(F.col("_old_key").isNull(), "added").when(F.col("_new_key").isNull(), "removed").when(~F.col("_new").eqNullSafe(F.col("_old")), "changed")
    )
    row = F.when(F.col("_new_key").isNull(), F.col("_old")).otherwise(F.col("_new"))
    compared = new.join(old, F.col("_new_key") == F.col("_old_key"), "full")
    return compared.select(row[key].alias(key), row[day].alias(day), change.alias("change")).where("change IS NOT NULL")


def sync_lake(spark: SparkSession, source: DataFrame, lake_path: str, key: str = "obs_id", day: str = "date") -> SyncResult:
    """Replace the days of the lake copy that differ from ``source``; the files of all other days stay.

    The copy is partitioned by ``day``. The source is read once more for the differing days, and
    that reading is what is compared and written, even if the source changes meanwhile. After a
    stop, the next run finds the days that are still to do.
    """
    copy = lake.read_parquet(spark, lake_path, source.schema).select(*source.columns)
    # As many values as there are days; they limit the scans to these days.
    days = [r[0] for r in differing_days(source, copy, day).collect()]
    differs = F.col(day).isin([d for d in days if d is not None]) | (F.col(day).isNull() & F.lit(None in days))
    rows = stored(source.where(differs), "source-days")
    changes = stored(row_changes(rows, copy.where(differs), key, day), "lake-changes")
    if days:
        lake.overwrite_partitions(rows, lake_path, day)
        for gone in set(days) - {r[0] for r in rows.select(day).distinct().collect()}:
            lake.clear_partition(spark, lake_path, day, gone, source.schema)
    return SyncResult(changes, days)
