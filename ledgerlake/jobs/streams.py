"""Streaming jobs over the observation table read as an arriving feed.

Each job drains the feed with an ``availableNow`` trigger (all data present at start,
in as many batches as the source yields), waits for it, and returns the resulting table
read back. The same functions run continuously with ``available_now=False``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import RUN_DAY, table
from ledgerlake.operators import facts
from ledgerlake.session import work_dir
from ledgerlake.sources import lake
from ledgerlake.sources.tables import FACT, OBSERVATIONS, table_path
from ledgerlake.streaming import feeds, running, sessions


def _feed(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return feeds.read_feed(spark, feeds.as_stream_source(table_path(tables_dir, "observations")), OBSERVATIONS, files_per_batch)


def streaming_bronze_append(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Append the feed to a date-partitioned bronze, exactly once across restarts."""
    base = root or work_dir(spark, "stream-bronze")
    q = feeds.start_bronze_append(_feed(spark, tables_dir), f"{base}/bronze", f"{base}/checkpoint")
    q.awaitTermination()
    return lake.read_parquet(spark, f"{base}/bronze", OBSERVATIONS).select(*OBSERVATIONS.fieldNames())


def streaming_latest_reading_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the latest reading per area and day as reports and revisions arrive."""
    base = root or work_dir(spark, "stream-latest")
    q = feeds.start_latest_upsert(_feed(spark, tables_dir), f"{base}/latest", f"{base}/checkpoint")
    q.awaitTermination()
    return lake.read_parquet(spark, f"{base}/latest", OBSERVATIONS).select(*OBSERVATIONS.fieldNames())


def streaming_late_row_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Divert undated and too-late arrivals to a quarantine table; the rest go to bronze."""
    base = root or work_dir(spark, "stream-quarantine")
    for q in feeds.start_quarantine(_feed(spark, tables_dir), f"{base}/quarantine", f"{base}/bronze", f"{base}/checkpoint"):
        q.awaitTermination()
    return lake.read_parquet(spark, f"{base}/quarantine").select("obs_id", "iso_code", "date", "loaded_at", "reason")


def streaming_daily_report_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Reports and reporting areas per observation day, counting rows stored within the lateness allowance.

    Each day is written to the result table once its allowance has passed; the days still
    open when the feed is drained follow then.
    """
    base = root or work_dir(spark, "stream-daily")
    feeds.start_day_counts(_feed(spark, tables_dir), base, f"{base}/checkpoint").awaitTermination()
    feeds.finish_day_counts(spark, base)
    return feeds.day_counts(spark, base)


def streaming_hourly_load_volume(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rows and reporting areas per UTC hour of arrival."""
    base = root or work_dir(spark, "stream-hourly")
    keyed = feeds.by_arrival_hour(_feed(spark, tables_dir))
    feeds.start_area_counts(keyed, f"{base}/counts", f"{base}/checkpoint").awaitTermination()
    totals = feeds.totals_of(feeds.area_counts(spark, f"{base}/counts", "timestamp"))
    return totals.select(F.col("bucket").alias("window_start"), "rows", "areas")


def streaming_feed_sessions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Unbroken spells of arriving reports per area, which end when an area has been silent for 14 days."""
    base = root or work_dir(spark, "stream-sessions")
    sessions.start_feed_sessions(_feed(spark, tables_dir), f"{base}/ended", f"{base}/checkpoint").awaitTermination()
    return sessions.feed_sessions(spark, f"{base}/ended", f"{base}/checkpoint")


def streaming_running_totals(
    spark: SparkSession, tables_dir: str, start: dt.date = RUN_DAY, root: str | None = None
) -> DataFrame:
    """The cumulative fact kept current as readings arrive.

    Every batch is added to the table of readings and only the areas it touched
    are recomputed in the running-totals table (seeded from the warehouse's day before
    ``start``). Returned: the daily fact up to the latest day seen in the feed, equal to
    the backfill over the latest readings.
    """
    base = root or work_dir(spark, "stream-running")
    seed = facts.published_day(table(spark, tables_dir, "warehouse_facts"), start - dt.timedelta(days=1))
    allowed = table(spark, tables_dir, "allowed_codes")
    q = running.start_running_totals(_feed(spark, tables_dir), allowed, seed, start, f"{base}/readings", f"{base}/totals", f"{base}/checkpoint")
    q.awaitTermination()
    end = running.readings(spark, f"{base}/readings").agg(F.max("date")).first()[0]
    if end is None or end < start:
        return spark.createDataFrame([], FACT)
    return running.current_facts(spark, seed, start, f"{base}/totals", end)
