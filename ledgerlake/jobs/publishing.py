"""Gold, gate and export jobs of the daily star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import AS_OF, RUN_DAY, allowed_readings, backfilled_facts, published_seed, streak_dimension, table
from ledgerlake.operators import facts, history
from ledgerlake.plans import corrections, daily
from ledgerlake.plans.releases import ReleasedStar
from ledgerlake.plans.warehouse import LakeWarehouse
from ledgerlake.session import stored, work_dir
from ledgerlake.sources import lake
from ledgerlake.sources.tables import FACT


def gold_fact_day(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DAY) -> DataFrame:
    """Fact rows of ``run_date`` from its allowed readings and the warehouse's previous day."""
    previous = published_seed(spark, tables_dir, run_date - dt.timedelta(days=1))
    return facts.cumulative_fact_step(allowed_readings(spark, tables_dir, run_date), previous, run_date)


def gold_build(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DAY, as_of: dt.date = AS_OF, gold_root: str | None = None) -> DataFrame:
    """Write the gold fact partition of the run date and rebuild the gold dimension; return the fact day.

    The partition of the run date is replaced and the dimension overwritten, so a
    rerun replaces rather than duplicates.
    """
    zones = daily.Lake(gold_root or work_dir(spark, "gold"))
    fact, _ = daily.write_gold(spark, zones, gold_fact_day(spark, tables_dir, run_date), streak_dimension(spark, tables_dir, as_of))
    return fact.where(F.col("dim_date") == F.lit(run_date)).select(*FACT.fieldNames())


def gold_quality_gate(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DAY, as_of: dt.date = AS_OF, gold_root: str | None = None) -> DataFrame:
    """Check report of the gold fact day (with dimension keys) and the type-2 dimension.

    Gold is written first and the checks read it back, so the fact and the dimension
    are computed once. The report lists every check;
    ``ledgerlake.operators.quality.enforce`` turns a failed check into an error, which
    the daily run does before publishing.
    """
    zones = daily.Lake(gold_root or work_dir(spark, "gold-gate"))
    fact, dimension = daily.write_gold(spark, zones, gold_fact_day(spark, tables_dir, run_date), streak_dimension(spark, tables_dir, as_of))
    return daily.gold_report(fact.where(F.col("dim_date") == F.lit(run_date)), dimension)


def fact_csv_export(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2021, 1, 1), last: dt.date = dt.date(2021, 1, 31), csv_path: str | None = None
) -> DataFrame:
    """Export the backfilled fact of ``first``..``last`` as CSV files with a header line; read them back."""
    path = csv_path or work_dir(spark, "fact-csv")
    lake.export_csv(backfilled_facts(spark, tables_dir, end=last, only_from=first), path)
    return lake.read_csv(spark, path, FACT)


def warehouse_repair(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the published fact table into a lake warehouse, restore its missing days and remove repeated ones."""
    target = LakeWarehouse(spark, root or work_dir(spark, "warehouse-repair"))
    target.initialise(table(spark, tables_dir, "warehouse_facts"))
    return corrections.repair_warehouse(spark, target)


def star_release(spark: SparkSession, tables_dir: str, first: dt.date = RUN_DAY, releases: int = 7, back_to: int = 4, root: str | None = None) -> DataFrame:
    """Publish fact and dimension together as one release a day, go back to an earlier one, and read what readers then see.

    Every fact row comes with the version of its area in the dimension of the same release.
    """
    star = ReleasedStar(spark, root or work_dir(spark, "star-releases"))
    last = first + dt.timedelta(days=releases - 1)
    fact = stored(backfilled_facts(spark, tables_dir, first, last), "release-facts")
    snapshots = table(spark, tables_dir, "country_snapshots")
    for number in range(1, releases + 1):
        day = F.lit(first + dt.timedelta(days=number - 1))
        star.publish(number, fact.where(F.col("dim_date") <= day), history.scd_by_streak(snapshots.where(F.col("date") <= day), AS_OF))
    star.go_back(back_to)
    seen = star.current()
    columns = {"start_date": "version_start_date", "end_date": "version_end_date", "population": "population"}
    versioned = history.attach_versions(seen.fact, seen.dimension, "dim_iso_code", "dim_date", columns)
    return versioned.select(F.lit(seen.number).alias("release"), "dim_iso_code", "dim_date", "m_total_cases", "m_total_deaths", *columns.values())
