"""Estimation jobs: approximate counts and quantiles, heavy reporters, next-week forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.common import LAST_DAY, backfilled_facts, facts_with_versions, table
from ledgerlake.operators import estimates
from ledgerlake.session import work_dir
from ledgerlake.sources import lake


def approx_distinct_areas_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting areas per observation day (about 1 % relative error)."""
    return estimates.distinct_per_day(table(spark, tables_dir, "observations"))


def reporting_retention(spark: SparkSession, tables_dir: str, sketches_path: str | None = None) -> DataFrame:
    """Areas that kept reporting, fell silent or joined between any two months, estimated from one stored sketch per day."""
    path = sketches_path or work_dir(spark, "day-sketches")
    lake.write_parquet(estimates.day_sketches(table(spark, tables_dir, "observations")), path, "append")
    return estimates.monthly_retention(lake.read_parquet(spark, path))


def approx_new_cases_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of daily new cases per continent and month."""
    return estimates.monthly_quantiles(facts_with_versions(spark, tables_dir, {"continent": "continent"}))


def approx_heavy_reporters(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Areas that send at least ``min_share`` of all source rows."""
    observations = table(spark, tables_dir, "observations")
    return estimates.heavy_reporters(observations, observations.count(), min_share)


def next_week_cases_forecast(spark: SparkSession, tables_dir: str, last_day: dt.date = LAST_DAY, basis_days: int = 28) -> DataFrame:
    """New cases of each area for the seven days after the last fact day, from a 28-day linear trend."""
    basis = backfilled_facts(spark, tables_dir, end=last_day, only_from=last_day - dt.timedelta(days=basis_days - 1))
    return estimates.linear_trend_forecast(basis, last_day, basis_days=basis_days)
