"""Jobs that build or query the area dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.common import AS_OF, backfilled_facts, streak_dimension, table
from ledgerlake.operators import history
from ledgerlake.session import work_dir
from ledgerlake.sources import lake

AS_OF_DAY = dt.date(2021, 6, 30)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.daily_snapshots(table(spark, tables_dir, "country_snapshots"))


def scd_by_streak(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, dimension_path: str | None = None) -> DataFrame:
    """Type-2 area dimension, overwritten as a whole on each rebuild and read back."""
    path = dimension_path or work_dir(spark, "dimension")
    dim = streak_dimension(spark, tables_dir, as_of)
    lake.write_parquet(dim, path, "overwrite")
    return lake.read_parquet(spark, path).select(*dim.columns)


def dimension_attribute_fill(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Type-2 dimension from snapshots whose missing continent and location are filled from the area's others."""
    return history.scd_by_streak(history.with_text_filled(_daily(spark, tables_dir)), as_of)


def scd_by_value(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per distinct attribute tuple of an area with the first and last day it was seen."""
    return history.scd_by_value(table(spark, tables_dir, "country_snapshots"), as_of)


def attribute_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily snapshot with the previous snapshot's numeric attributes."""
    return history.attribute_lag(_daily(spark, tables_dir))


def attribute_change_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily snapshot flagged 1 when any attribute differs null-safely from the previous one."""
    return history.with_change_flag(_daily(spark, tables_dir)).select("iso_code", "date", "change_flag")


def attribute_streak_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily snapshot numbered by its run of unchanged attributes."""
    flagged = history.with_change_flag(_daily(spark, tables_dir))
    return history.with_streak_id(flagged).select("iso_code", "date", "streak_id")


def dimension_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attribute change between consecutive snapshots, with old and new values."""
    return history.dimension_change_log(_daily(spark, tables_dir))


def dimension_as_of(spark: SparkSession, tables_dir: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    """The version of each area in force on ``day``."""
    return history.dimension_as_of(streak_dimension(spark, tables_dir), day)


def dimension_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every area."""
    return history.dimension_current(streak_dimension(spark, tables_dir))


def fact_dimension_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every backfilled fact row with the start day and key of its area's version in force."""
    return history.attach_versions(
        backfilled_facts(spark, tables_dir), streak_dimension(spark, tables_dir), "dim_iso_code", "dim_date",
        {"start_date": "version_start_date", "dim_country_scd_id": "dim_iso_code_id"},
    )


def dimension_overlap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area of the value-grouped dimension: versions and overlapping interval pairs."""
    return history.overlapping_version_pairs(scd_by_value(spark, tables_dir))


def snapshot_glitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-day attribute changes that revert on the next snapshot, which split a version in three."""
    return history.single_snapshot_glitches(streak_dimension(spark, tables_dir))
