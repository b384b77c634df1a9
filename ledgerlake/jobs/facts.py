"""Jobs that build or inspect the cumulative fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import (
    FIRST_DAY, LAST_DAY, RUN_DAY, allowed_readings, backfilled_facts, published_seed, table,
)
from ledgerlake.operators import facts
from ledgerlake.plans import as_known
from ledgerlake.session import work_dir
from ledgerlake.sources import lake
from ledgerlake.sources.tables import FACT


def cumulative_fact_first_day(spark: SparkSession, tables_dir: str, day: dt.date = FIRST_DAY) -> DataFrame:
    """First fact day with no previous facts: every allowed reading starts its totals."""
    return facts.cumulative_fact_step(allowed_readings(spark, tables_dir, day), None, day)


def snapshot_align(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DAY) -> DataFrame:
    """Areas on the run day: continuing, new, or absent against the previous published day."""
    previous = table(spark, tables_dir, "warehouse_facts").where(F.col("dim_date") == F.lit(run_date - dt.timedelta(days=1)))
    return facts.snapshot_align(allowed_readings(spark, tables_dir, run_date), previous)


def cumulative_fact_backfill(
    spark: SparkSession, tables_dir: str, start: dt.date = RUN_DAY, end: dt.date = LAST_DAY, fact_path: str | None = None
) -> DataFrame:
    """Cumulative fact for the whole range in one job, written partitioned by ``dim_date``.

    Seeded from the warehouse's day before ``start``. The result equals running the
    daily fact step day after day; ``backfill_resume`` continues a stopped run.
    """
    path = fact_path or work_dir(spark, "fact-backfill")
    lake.overwrite_partitions(backfilled_facts(spark, tables_dir, start, end), path, "dim_date")
    return lake.read_parquet(spark, path, FACT).select(*FACT.fieldNames())


def first_missing_day(spark: SparkSession, fact_path: str, start: dt.date, end: dt.date) -> dt.date:
    """First day from ``start`` on without a written partition; the day after ``end`` if none is missing."""
    df = lake.read_parquet_if_exists(spark, fact_path, FACT)
    written = set() if df is None else {r[0] for r in df.select("dim_date").distinct().collect()}
    day = start
    while day <= end and day in written:
        day += dt.timedelta(days=1)
    return day


def backfill_resume(
    spark: SparkSession, tables_dir: str, fact_path: str, start: dt.date = RUN_DAY, end: dt.date = LAST_DAY
) -> DataFrame:
    """Continue a backfill in ``fact_path`` from the first day it did not write, up to ``end``.

    A run that stopped while committing can leave gaps, so later days are written again.
    The facts of the day before seed the range; earlier partitions are neither recomputed
    nor rewritten. Returns the rows of the resumed days.
    """
    first = first_missing_day(spark, fact_path, start, end)
    if first > end:
        return spark.createDataFrame([], FACT)
    if first == start:
        seed = published_seed(spark, tables_dir, start - dt.timedelta(days=1))
    else:
        seed = facts.published_day(lake.read_parquet(spark, fact_path, FACT), first - dt.timedelta(days=1))
    rows = facts.cumulative_fact_backfill(allowed_readings(spark, tables_dir), first, end, seed)
    lake.overwrite_partitions(rows, fact_path, "dim_date")
    return lake.read_parquet(spark, fact_path, FACT).where(F.col("dim_date") >= F.lit(first)).select(*FACT.fieldNames())


def fact_vs_warehouse_reconciliation(
    spark: SparkSession, tables_dir: str, start: dt.date = FIRST_DAY, end: dt.date = dt.date(2020, 1, 14)
) -> DataFrame:
    """Compare published facts of the first days with the same days recomputed from the source."""
    recomputed = facts.cumulative_fact_backfill(allowed_readings(spark, tables_dir), start, end, None).select(
        F.col("dim_iso_code").alias("_rk"), F.col("dim_date").alias("_rd"),
        F.col("m_total_cases").alias("r_cases"), F.col("m_total_deaths").alias("r_deaths"),
    )
    wh = table(spark, tables_dir, "warehouse_facts").where(
        F.col("dim_iso_code").isNotNull() & F.col("dim_date").between(F.lit(start), F.lit(end))
    )
    published = wh.groupBy("dim_iso_code", "dim_date").agg(
        F.max("m_total_cases").alias("w_cases"), F.max("m_total_deaths").alias("w_deaths")
    ).select(F.col("dim_iso_code").alias("_wk"), F.col("dim_date").alias("_wd"), "w_cases", "w_deaths")
    j = recomputed.join(published, (F.col("_rk") == F.col("_wk")) & (F.col("_rd") == F.col("_wd")), "full")
    return j.select(
        F.coalesce("_rk", "_wk").alias("iso_code"), F.coalesce("_rd", "_wd").alias("dim_date"),
        F.col("_wk").isNotNull().alias("in_warehouse"), F.col("_rk").isNotNull().alias("in_recomputed"),
        (F.col("r_cases") - F.col("w_cases")).alias("diff_total_cases"),
        (F.col("r_deaths") - F.col("w_deaths")).alias("diff_total_deaths"),
    )


def downward_revision_audit(spark: SparkSession, tables_dir: str, start: dt.date = RUN_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Readings whose counter fell below the previous day's total, which the fact keeps instead."""
    seed = published_seed(spark, tables_dir, start - dt.timedelta(days=1))
    return facts.revisions_below_total(allowed_readings(spark, tables_dir), start, end, seed)


def daily_reporting_status(spark: SparkSession, tables_dir: str, start: dt.date = RUN_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Per fact day: areas that reported, areas carried forward, areas seen for the first time."""
    seed = published_seed(spark, tables_dir, start - dt.timedelta(days=1))
    status = facts.fact_day_status(allowed_readings(spark, tables_dir), start, end, seed)
    return status.groupBy("dim_date").agg(
        F.count_if(F.col("reported")).cast("long").alias("reporting"),
        F.count_if(~F.col("reported")).cast("long").alias("carried"),
        F.count_if(F.col("first_row")).cast("long").alias("new_areas"),
    )


def warehouse_column_reconciliation(
    spark: SparkSession, tables_dir: str, start: dt.date = FIRST_DAY, end: dt.date = dt.date(2020, 1, 14)
) -> DataFrame:
    """Every fact column of the published first days against the same days recomputed from the source.

    One row per area, day and column whose recomputed and published values differ
    (NULL equal to NULL), for area-days present on both sides; the published side is
    reduced to one row per area and day, each column its largest value.
    """
    recomputed = facts.cumulative_fact_backfill(allowed_readings(spark, tables_dir), start, end, None)
    wh = table(spark, tables_dir, "warehouse_facts").where(
        F.col("dim_iso_code").isNotNull() & F.col("dim_date").between(F.lit(start), F.lit(end))
    )
    published = wh.groupBy("dim_iso_code", "dim_date").agg(*[F.max(c).alias(f"w_{c}") for c in facts.MEASURES])
    j = recomputed.join(published, ["dim_iso_code", "dim_date"], "inner")
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("recomputed"), F.col(f"w_{c}").cast("double").alias("published"))
        for c in facts.MEASURES
    ])
    long_form = j.select(F.col("dim_iso_code").alias("iso_code"), "dim_date", F.inline(entries))
    return long_form.where(~F.col("recomputed").eqNullSafe(F.col("published"))).select(
        "iso_code", "dim_date", "column_name", "recomputed", "published", (F.col("recomputed") - F.col("published")).alias("difference")
    )


def fact_as_known(spark: SparkSession, tables_dir: str, start: dt.date = RUN_DAY, end: dt.date = LAST_DAY, versions_path: str | None = None) -> DataFrame:
    """Every version of every fact row with the first and last day on which it was known, stored as one table."""
    path = versions_path or work_dir(spark, "fact-versions")
    seed = published_seed(spark, tables_dir, start - dt.timedelta(days=1))
    as_known.write_versions(as_known.facts_as_known(table(spark, tables_dir, "observations"), table(spark, tables_dir, "allowed_codes"), seed, start, end), path)
    return as_known.read_versions(spark, path)
