"""Jobs that produce or inspect silver readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import RUN_DAY, allowed_readings, cleansed_readings, table
from ledgerlake.operators import cleanse
from ledgerlake.operators.screening import quarantine_reasons
from ledgerlake.session import work_dir
from ledgerlake.sources import lake


def silver_load(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DAY, silver_path: str | None = None) -> DataFrame:
    """Cleanse one run date into the date-partitioned silver table and read the day back.

    Only the run date's partition is replaced, so a rerun rewrites the same partition
    and leaves other days alone.
    """
    path = silver_path or work_dir(spark, "silver")
    day = cleansed_readings(spark, tables_dir, run_date)
    lake.overwrite_partitions(day, path, "date")
    return lake.read_parquet(spark, path, cleanse.SILVER_SCHEMA).where(F.col("date") == F.lit(run_date)).select(
        *cleanse.SILVER_SCHEMA.fieldNames()
    )


def silver_cleanse_history(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """Cleanse every dated observation at once into a silver table partitioned by date."""
    path = silver_path or work_dir(spark, "silver-history")
    lake.write_parquet(cleansed_readings(spark, tables_dir), path, "overwrite", "date")
    return lake.read_parquet(spark, path, cleanse.SILVER_SCHEMA).select(*cleanse.SILVER_SCHEMA.fieldNames())


def allowlist_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed readings of allowed areas, each once however often the list repeats a code."""
    return allowed_readings(spark, tables_dir)


def source_day_extract(spark: SparkSession, tables_dir: str, day: dt.date = RUN_DAY) -> DataFrame:
    """Every source row of one day; the filter is pushed into the Parquet scan."""
    return cleanse.date_slice(table(spark, tables_dir, "observations"), "date", day)


def observation_quarantine(
    spark: SparkSession, tables_dir: str, quarantine_path: str | None = None, silver_path: str | None = None
) -> DataFrame:
    """Label each source row with the first quarantine reason that applies (NULL when clean).

    Quarantined rows are written to their own table; clean rows are cleansed and written to
    silver, partitioned by date. Returns the labels of all rows.
    """
    labelled = quarantine_reasons(table(spark, tables_dir, "observations"))
    path = quarantine_path or work_dir(spark, "quarantine")
    lake.write_parquet(labelled.where(F.col("reason").isNotNull()), path, "overwrite")
    clean = cleanse.silver_cleanse(labelled.where(F.col("reason").isNull()).drop("reason"))
    lake.write_parquet(clean, silver_path or work_dir(spark, "silver-clean"), "overwrite", "date")
    return labelled.select("obs_id", "iso_code", "date", "reason")
