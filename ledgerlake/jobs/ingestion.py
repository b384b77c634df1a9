"""Ingestion jobs: first load, lake copies of lookups and the latest-version bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.common import table
from ledgerlake.operators import ingest
from ledgerlake.session import work_dir
from ledgerlake.sources import lake
from ledgerlake.sources.tables import ALLOWED_CODES, OBSERVATIONS


def bootstrap_ingest(spark: SparkSession, tables_dir: str, bronze_path: str | None = None) -> DataFrame:
    """First load: copy the whole source observation table into an empty, date-partitioned bronze."""
    path = bronze_path or work_dir(spark, "bronze")
    ingest.ingest_by_mark(spark, table(spark, tables_dir, "observations"), path)
    return lake.read_parquet(spark, path, OBSERVATIONS).select(*OBSERVATIONS.fieldNames())


def allowlist_snapshot_refresh(spark: SparkSession, tables_dir: str, lake_path: str | None = None) -> DataFrame:
    """Replace the lake copy of the allow-list with the current source table (twice: idempotent)."""
    path = lake_path or work_dir(spark, "allowed-codes")
    source = table(spark, tables_dir, "allowed_codes")
    ingest.refresh_snapshot(source, path)
    ingest.refresh_snapshot(source, path)
    return lake.read_parquet(spark, path, ALLOWED_CODES).select(*ALLOWED_CODES.fieldNames())


def bronze_merge_latest(spark: SparkSession, tables_dir: str, bronze_path: str | None = None) -> DataFrame:
    """Upsert all source reports into a bronze keyed by area and day; the latest version of each wins."""
    path = bronze_path or work_dir(spark, "bronze-latest")
    ingest.merge_latest(spark, table(spark, tables_dir, "observations"), path)
    return lake.read_parquet(spark, path, OBSERVATIONS).select(*OBSERVATIONS.fieldNames())
