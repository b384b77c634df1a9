"""Shared inputs of the jobs: the cleansed readings, the backfilled fact and the dimension.

Each job reads the input tables from one folder (``tables_dir``) with their declared
schemas. The default days describe the standard run over the observation period
2020-01-01 to 2022-12-31, whose first fourteen days the warehouse already holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import cleanse, facts, history
from ledgerlake.sources.tables import read_table

FIRST_DAY = dt.date(2020, 1, 1)
RUN_DAY = dt.date(2020, 1, 15)
LAST_DAY = dt.date(2022, 12, 31)
AS_OF = dt.date(2023, 1, 1)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table with its declared schema."""
    return read_table(spark, tables_dir, name)


def cleansed_readings(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Silver readings of every dated observation (or of one run date)."""
    return cleanse.silver_cleanse(table(spark, tables_dir, "observations"), run_date)


def allowed_readings(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Silver readings of areas on the allow-list."""
    return cleanse.allowlist_semi_join(cleansed_readings(spark, tables_dir, run_date), table(spark, tables_dir, "allowed_codes"))


def published_seed(spark: SparkSession, tables_dir: str, day: dt.date) -> DataFrame:
    """The warehouse's fact rows of ``day``, one per area."""
    return facts.published_day(table(spark, tables_dir, "warehouse_facts"), day)


def backfilled_facts(
    spark: SparkSession, tables_dir: str, start: dt.date = RUN_DAY, end: dt.date = LAST_DAY, only_from: dt.date | None = None
) -> DataFrame:
    """Cumulative fact for ``start``..``end``, seeded from the warehouse's day before ``start``.

    ``only_from`` limits the rows, not the history behind them, to the days from it on.
    """
    seed = published_seed(spark, tables_dir, start - dt.timedelta(days=1))
    return facts.cumulative_fact_backfill(allowed_readings(spark, tables_dir), start, end, seed, only_from)


def streak_dimension(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Type-2 area dimension built from the attribute snapshots."""
    return history.scd_by_streak(table(spark, tables_dir, "country_snapshots"), as_of)


def facts_with_versions(spark: SparkSession, tables_dir: str, version_columns: dict[str, str]) -> DataFrame:
    """Backfilled facts with columns of the dimension version in force on each fact day."""
    return history.attach_versions(
        backfilled_facts(spark, tables_dir), streak_dimension(spark, tables_dir), "dim_iso_code", "dim_date", version_columns
    )
