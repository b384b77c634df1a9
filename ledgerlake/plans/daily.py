"""The daily run: one date from source to warehouse, and replays of missed days.

Steps of ``run_daily`` (each rerunnable with the same result):

1. landing: bootstrap or append the source observations to bronze by the date
   high-water mark, and replace the lake copies of the allow-list and snapshots;
2. silver: cleanse the run date into the date-partitioned silver table;
3. gold: build the fact day from silver, the allow-list and the warehouse's previous
   day, and rebuild the type-2 dimension with missing continents and locations filled;
4. gate: check the gold fact (with its dimension keys) and dimension; the report is
   kept, and a failure that blocks stops the run before publishing;
5. publish: replace the dimension and the run date's fact rows in the warehouse.

A run date whose previous day is missing from the warehouse is refused.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import cleanse, facts, history, ingest, quality
from ledgerlake.operators.quality import ForeignKey, Range, TableRules
from ledgerlake.session import work_dir
from ledgerlake.sources import lake
from ledgerlake.sources.tables import ALLOWED_CODES, COUNTRY_SNAPSHOTS, FACT, OBSERVATIONS

# Rules checked before a fact day and the dimension are published.
GOLD_RULES: dict[str, TableRules] = {
    "fact": TableRules(
        not_null=("dim_iso_code", "dim_iso_code_id", "dim_date", "m_total_cases", "m_total_deaths"),
        unique=(("dim_date", "dim_iso_code"),),
        foreign_keys=(ForeignKey("dim_iso_code_id", "dimension", "dim_country_scd_id"),),
        ranges=(Range("m_new_cases", 0), Range("m_new_deaths", 0), Range("m_total_cases", 0), Range("m_total_deaths", 0)),
    ),
    "dimension": TableRules(
        not_null=("iso_code", "continent", "location"),
        unique=(("iso_code", "start_date"),),
        ranges=(Range("median_age", 0, 100),),
    ),
}


# Kinds of check whose failure stops a run; failed key and range checks are only reported.
BLOCKING_CHECKS = ("not_empty", "not_null", "unique")


def blocks_publishing(check: dict) -> bool:
    """Whether a row of the report stops a run; areas without a dimension version do not."""
    return not check["passed"] and check["check_name"] in BLOCKING_CHECKS and check["column_names"] != "dim_iso_code_id"


class MissingPreviousDay(RuntimeError):
    """The warehouse lacks the day before the run date, so the fact cannot be continued."""


@dataclass(frozen=True)
class Lake:
    """Folders of the bronze, silver and gold zones under one root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root.rstrip('/')}/bronze/observations"

    @property
    def withdrawn(self) -> str:
        return f"{self.root.rstrip('/')}/bronze/withdrawn_observations"

    @property
    def allowed(self) -> str:
        return f"{self.root.rstrip('/')}/bronze/allowed_codes"

    @property
    def snapshots(self) -> str:
        return f"{self.root.rstrip('/')}/bronze/country_snapshots"

    @property
    def silver(self) -> str:
        return f"{self.root.rstrip('/')}/silver/observations"

    @property
    def gold_fact(self) -> str:
        return f"{self.root.rstrip('/')}/gold/fact"

    @property
    def gold_dimension(self) -> str:
        return f"{self.root.rstrip('/')}/gold/dimension"


@dataclass(frozen=True)
class DailyRunResult:
    run_date: dt.date
    appended: int
    report: list
    published: bool


def land(spark: SparkSession, observations: DataFrame, allowed: DataFrame, snapshots: DataFrame, zones: Lake) -> ingest.IngestResult:
    """Landing: observations by high-water mark, lookups replaced."""
    result = ingest.ingest_by_mark(spark, observations, zones.bronze)
    ingest.refresh_snapshot(allowed, zones.allowed)
    ingest.refresh_snapshot(snapshots, zones.snapshots)
    return result


def load_silver(spark: SparkSession, zones: Lake, days: tuple[dt.date, dt.date]) -> None:
    """Cleanse bronze rows dated within ``days`` (inclusive) into silver, replacing those partitions."""
    bronze = lake.read_parquet(spark, zones.bronze, OBSERVATIONS)
    rows = bronze.where(F.col("date").between(F.lit(days[0]), F.lit(days[1])))
    lake.overwrite_partitions(cleanse.silver_cleanse(rows), zones.silver, "date")


def build_gold_day(spark: SparkSession, zones: Lake, previous: DataFrame | None, run_date: dt.date) -> DataFrame:
    """Gold fact rows of ``run_date`` from silver, the lake allow-list and ``previous``."""
    silver = lake.read_parquet(spark, zones.silver, cleanse.SILVER_SCHEMA)
    today = cleanse.allowlist_semi_join(
        cleanse.date_slice(silver, "date", run_date), lake.read_parquet(spark, zones.allowed, ALLOWED_CODES)
    )
    return facts.cumulative_fact_step(today, previous, run_date)


def build_dimension(spark: SparkSession, zones: Lake, as_of: dt.date) -> DataFrame:
    daily = history.daily_snapshots(lake.read_parquet(spark, zones.snapshots, COUNTRY_SNAPSHOTS))
    return history.scd_by_streak(history.with_text_filled(daily), as_of)


def gold_report(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Quality report of a gold fact day and the dimension (facts get their version keys first)."""
    keyed = history.attach_versions(fact, dimension, "dim_iso_code", "dim_date", {"dim_country_scd_id": "dim_iso_code_id"})
    return quality.quality_suite({"fact": keyed, "dimension": dimension}, GOLD_RULES)


def write_gold(spark: SparkSession, zones: Lake, fact: DataFrame, dimension: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the gold fact day (its partition replaced) and the dimension (overwritten); return them read back."""
    lake.overwrite_partitions(fact, zones.gold_fact, "dim_date")
    lake.write_parquet(dimension, zones.gold_dimension, "overwrite")
    return lake.read_parquet(spark, zones.gold_fact, FACT), lake.read_parquet(spark, zones.gold_dimension)


def run_daily(
    spark: SparkSession,
    observations: DataFrame,
    allowed: DataFrame,
    snapshots: DataFrame,
    zones: Lake,
    warehouse,
    run_date: dt.date,
    as_of: dt.date,
    enforce_gate: bool = True,
) -> DailyRunResult:
    """Take ``run_date`` from source to ``warehouse``; raise ``QualityGateError`` before publishing if a failed check blocks."""
    previous_day = run_date - dt.timedelta(days=1)
    if not warehouse.has_day(previous_day):
        raise MissingPreviousDay(f"the warehouse holds no facts for {previous_day}; publish it (or catch up) first")
    landed = land(spark, observations, allowed, snapshots, zones)
    load_silver(spark, zones, (run_date, run_date))
    fact = build_gold_day(spark, zones, warehouse.day_facts(previous_day), run_date)
    gold_fact, gold_dim = write_gold(spark, zones, fact, build_dimension(spark, zones, as_of))
    gold_fact = gold_fact.where(F.col("dim_date") == F.lit(run_date)).select(*FACT.fieldNames())
    report = gold_report(gold_fact, gold_dim)
    warehouse.keep_report(report, run_date)
    kept = warehouse.reports().where(F.col("run_date") == F.lit(run_date)).drop("run_date")
    rows = [r.asDict() for r in kept.collect()]
    blocking = [r for r in rows if blocks_publishing(r)]
    if enforce_gate and blocking:
        raise quality.QualityGateError(blocking, rows)
    warehouse.replace_dimension(gold_dim)
    warehouse.publish_day(gold_fact, run_date)
    return DailyRunResult(run_date, landed.appended, rows, True)


def catch_up(
    spark: SparkSession,
    observations: DataFrame,
    allowed: DataFrame,
    snapshots: DataFrame,
    zones: Lake,
    warehouse,
    end: dt.date,
    as_of: dt.date,
) -> list[DailyRunResult]:
    """Replay every day after the warehouse's last day up to ``end``, publishing each before the next.

    Landing, the silver days of the whole range and the dimension run once. Each day
    then builds its fact from the day the warehouse just received and publishes it; a
    restart continues after the last published day. The check reports of the replayed
    days are computed together at the end, one per day (failures do not stop the
    replay); after a restart, days published before the stop get their reports too. For long ranges ``cumulative_fact_backfill`` computes the same facts in
    one job.
    """
    last = warehouse.last_day()
    if last is None:
        raise MissingPreviousDay("the warehouse holds no facts to continue from")
    first = last + dt.timedelta(days=1)
    # Days published by a replay that stopped before its reports were kept get them now.
    reported = warehouse.last_reported_day()
    begun = unreported_replay(spark, zones)
    report_from = reported + dt.timedelta(days=1) if reported is not None and reported < last else begun or first
    if last >= end:
        if report_from <= last:
            replayed = warehouse.facts().where(F.col("dim_date").between(F.lit(report_from), F.lit(last)))
            warehouse.keep_report(daily_reports(replayed, lake.read_parquet(spark, zones.gold_dimension), report_from, last))
        if begun:
            note_replay(spark, zones, None)
        return []
    note_replay(spark, zones, report_from)
    landed = land(spark, observations, allowed, snapshots, zones)
    load_silver(spark, zones, (first, end))
    lake.write_parquet(build_dimension(spark, zones, as_of), zones.gold_dimension, "overwrite")
    dimension = lake.read_parquet(spark, zones.gold_dimension)
    warehouse.replace_dimension(dimension)
    # The allowed readings of the whole range are computed once and stored by day; each day
    # then reads its own partition, instead of repeating the allow-list join.
    silver = lake.read_parquet(spark, zones.silver, cleanse.SILVER_SCHEMA).where(F.col("date").between(F.lit(first), F.lit(end)))
    range_path = work_dir(spark, "allowed-range")
    lake.write_parquet(cleanse.allowlist_semi_join(silver, lake.read_parquet(spark, zones.allowed, ALLOWED_CODES)), range_path, "overwrite", "date")
    allowed_range = lake.read_parquet(spark, range_path, cleanse.SILVER_SCHEMA)
    results = []
    day = first
    while day <= end:
        today = allowed_range.where(F.col("date") == F.lit(day))
        fact = facts.cumulative_fact_step(today, warehouse.day_facts(day - dt.timedelta(days=1)), day)
        warehouse.publish_day(fact, day)
        results.append(DailyRunResult(day, landed.appended if day == first else 0, [], True))
        day += dt.timedelta(days=1)
    replayed = warehouse.facts().where(F.col("dim_date").between(F.lit(report_from), F.lit(end)))
    warehouse.keep_report(daily_reports(replayed, dimension, report_from, end))
    note_replay(spark, zones, None)
    return results


def note_replay(spark: SparkSession, zones: Lake, first: dt.date | None) -> None:
    """Note the first day of a replay whose reports are still to come, or that all are kept (None)."""
    lake.write_parquet(spark.createDataFrame([(first,)], "first date"), f"{zones.root}/replay", "overwrite")


def unreported_replay(spark: SparkSession, zones: Lake) -> dt.date | None:
    """First day of a replay that stopped before its reports were kept."""
    noted = lake.read_parquet_if_exists(spark, f"{zones.root}/replay", "first date")
    row = noted.first() if noted is not None else None
    return row["first"] if row else None


def daily_reports(fact: DataFrame, dimension: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Gate reports of several fact days at once, one report per day (column ``run_date``).

    Fact checks run grouped by day in one aggregate; the dimension, the same for every
    day, is checked once and its rows are repeated for each day of the range.
    """
    keyed = history.attach_versions(fact, dimension, "dim_iso_code", "dim_date", {"dim_country_scd_id": "dim_iso_code_id"})
    keyed = keyed.withColumn("run_date", F.col("dim_date"))
    fact_report = quality.quality_suite({"fact": keyed, "dimension": dimension}, {"fact": GOLD_RULES["fact"]}, {"fact": "run_date"}, only=("fact",))
    dim_report = quality.quality_suite({"dimension": dimension}, {"dimension": GOLD_RULES["dimension"]})
    days = F.explode(F.sequence(F.lit(first), F.lit(end))).alias("run_date")
    return fact_report.unionByName(dim_report.select(days, *quality.REPORT_SCHEMA.fieldNames()))
