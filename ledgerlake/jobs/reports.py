"""Reporting jobs: dashboards and audits over the fact, the readings and the raw sources."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import (
    LAST_DAY, RUN_DAY, allowed_readings, backfilled_facts, cleansed_readings, facts_with_versions, published_seed, streak_dimension, table,
)
from ledgerlake.operators import cleanse, facts, history, reports, screening, trends
from ledgerlake.sources import lake

MEASURES = ("total_cases", "total_deaths", "total_tests", "icu_patients", "reproduction_rate", "stringency_index")
COUNTED = ("total_cases", "total_deaths", "total_tests")
NUMERIC_SOURCE_COLUMNS = (
    "icu_patients", "stringency_index", "reproduction_rate", "total_cases", "total_deaths", "total_tests", "new_cases", "new_deaths",
)


def monthly_continent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases and deaths per month and continent of the version in force, with a total per month."""
    return reports.monthly_continent_summary(facts_with_versions(spark, tables_dir, {"continent": "continent"}))


def new_cases_pivot_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly new cases pivoted into one column per continent plus 'other'."""
    return reports.new_cases_pivot(facts_with_versions(spark, tables_dir, {"continent": "continent"}))


def cases_per_million(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative cases and deaths per million inhabitants of the version in force."""
    return reports.per_million(facts_with_versions(spark, tables_dir, {"population": "population"}))


def top10_areas_daily_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten areas with the most new cases on every fact day."""
    return reports.top_areas_per_day(backfilled_facts(spark, tables_dir), 10)


def case_fatality_ratio(spark: SparkSession, tables_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Deaths per case of every area on the last fact day."""
    return reports.fatality_ratio(backfilled_facts(spark, tables_dir, end=day, only_from=day), day)


def test_positivity_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of new tests that were new cases over a trailing week."""
    return reports.trailing_positivity(backfilled_facts(spark, tables_dir), 7)


def rolling_7day_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day mean of new cases for every fact row."""
    return reports.trailing_average(backfilled_facts(spark, tables_dir), 7)


def weekly_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases and deaths per area and Monday-based week."""
    return reports.weekly_sums(backfilled_facts(spark, tables_dir))


def peak_day_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's day with the most new cases."""
    return reports.peak_day(backfilled_facts(spark, tables_dir))


def first_case_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's first fact day with cumulative cases above zero."""
    return reports.first_positive_day(backfilled_facts(spark, tables_dir))


def doubling_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days it took each area's cumulative cases to double, for every fact day."""
    return reports.doubling_days(backfilled_facts(spark, tables_dir))


def daily_global_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of the fact over all areas per day."""
    return reports.daily_totals(backfilled_facts(spark, tables_dir))


def latest_area_summary(spark: SparkSession, tables_dir: str, start: dt.date = RUN_DAY, day: dt.date = LAST_DAY) -> DataFrame:
    """Totals, current attributes and last reading day of every area on the last fact day."""
    seed = published_seed(spark, tables_dir, start - dt.timedelta(days=1))
    last = facts.facts_with_last_reading(allowed_readings(spark, tables_dir), start, day, seed)
    current = history.dimension_current(streak_dimension(spark, tables_dir)).select(
        F.col("iso_code").alias("dim_iso_code"), "continent", "location", "population"
    )
    j = last.join(current, "dim_iso_code", "left")
    return j.select(
        "dim_iso_code", "continent", "location", "population", "m_total_cases", "m_total_deaths", "last_reading",
        F.when(F.col("population") > 0, F.col("m_total_cases") / F.col("population") * 1_000_000).alias("cases_per_million"),
    )


def reproduction_rate_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed reproduction rate per area and month: readings, mean, min, max."""
    return reports.monthly_rate_stats(cleansed_readings(spark, tables_dir))


def stringency_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each area's stringency changes between consecutive readings."""
    return reports.value_changes(cleansed_readings(spark, tables_dir), "stringency_index")


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days without a reading between an area's first and last reading."""
    return reports.reading_gaps(cleansed_readings(spark, tables_dir))


def stale_areas(spark: SparkSession, tables_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """Allowed areas silent for at least fourteen days at the end of the range."""
    return reports.stale_areas(table(spark, tables_dir, "allowed_codes"), cleansed_readings(spark, tables_dir), as_of, 14)


def allowlist_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allow-list reconciled with the codes that report."""
    return reports.list_coverage(table(spark, tables_dir, "allowed_codes"), table(spark, tables_dir, "observations"))


def reporting_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regularly each area reports: span, coverage and usual gap."""
    return reports.reporting_cadence(cleansed_readings(spark, tables_dir))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, source rows stored more than 48 hours after their day ended."""
    return reports.late_rows(table(spark, tables_dir, "observations"), 3)


def duplicate_report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, repeated and revised reports of the same day."""
    return reports.duplicate_reports(table(spark, tables_dir, "observations"), MEASURES)


def warehouse_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deleted and duplicated days of the published fact table, per area."""
    return reports.published_integrity(table(spark, tables_dir, "warehouse_facts"))


def source_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, distinct values and range of every numeric source column."""
    return reports.column_profile(table(spark, tables_dir, "observations"), NUMERIC_SOURCE_COLUMNS)


def key_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area codes that differ from another only in case or surrounding white space."""
    return reports.key_variants(table(spark, tables_dir, "observations"), table(spark, tables_dir, "allowed_codes"))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest observation day over the whole table, and the row count."""
    return reports.high_water_mark(table(spark, tables_dir, "observations"))


def unmatched_dimension_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas with backfilled fact rows that no dimension version covers, which fail the gate's key check."""
    return reports.unmatched_versions(facts_with_versions(spark, tables_dir, {"start_date": "version_start_date"}))


def source_increase_discrepancy(spark: SparkSession, tables_dir: str, start: dt.date = RUN_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Reporting days whose source-stated new cases differ from the fact's corrected increase."""
    obs = table(spark, tables_dir, "observations").where(F.col("date").between(F.lit(start), F.lit(end)))
    latest = cleanse.latest_per_key(obs.select("iso_code", "date", "new_cases", "loaded_at", "obs_id"), ["iso_code", "date"], list(cleanse.LATEST_FIRST))
    reported = cleanse.allowlist_semi_join(latest, table(spark, tables_dir, "allowed_codes"))
    return reports.increase_discrepancies(reported, backfilled_facts(spark, tables_dir, start, end))


def epidemic_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's epidemic waves with their length, size and peak."""
    return trends.epidemic_waves(backfilled_facts(spark, tables_dir))


def tightening_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases before and two weeks after every tightening of an area's policy."""
    return trends.tightening_effect(backfilled_facts(spark, tables_dir))


def totals_by_reporting_lag(spark: SparkSession, tables_dir: str, start: dt.date = RUN_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """How much of each day's final case total was known one day to one month later."""
    reported = cleanse.allowlist_semi_join(table(spark, tables_dir, "observations"), table(spark, tables_dir, "allowed_codes"))
    return trends.totals_by_reporting_lag(reported, start, end)


def backlog_spread_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases per day with reports of several days spread over the days since the last one."""
    return trends.spread_backlogs(backfilled_facts(spark, tables_dir), allowed_readings(spark, tables_dir))


def trend_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which an area's case level changed lastingly, as the segments between them."""
    daily = backfilled_facts(spark, tables_dir)
    return trends.trend_breaks(reports.weekly_sums(daily), daily)


def implausible_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals far off the area's neighbouring readings, which would stay in the fact for good."""
    dated = table(spark, tables_dir, "observations").where("iso_code IS NOT NULL AND date IS NOT NULL")
    latest = cleanse.latest_per_key(dated.select("iso_code", "date", *cleanse.LATEST_FIRST, *COUNTED), ["iso_code", "date"], cleanse.LATEST_FIRST)
    return screening.implausible_readings(latest, COUNTED)


def unlisted_code_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed codes whose area name is at most two edits from that of a reporting code the allow-list lacks."""
    observations = table(spark, tables_dir, "observations")
    named = observations.select("iso_code", "location").unionByName(table(spark, tables_dir, "country_snapshots").select("iso_code", "location"))
    return screening.code_suggestions(named, observations, table(spark, tables_dir, "allowed_codes"))


# Deaths per million inhabitants at the end of each month, by the median age of the area.
DEATHS_BY_AGE_GROUP = """
SELECT dim_date, age_group, count(DISTINCT dim_iso_code) AS areas, sum(m_total_deaths) AS total_deaths, sum(population) AS population,
       sum(m_total_deaths) / sum(population) * 1000000 AS deaths_per_million
FROM (
  SELECT f.dim_date, f.dim_iso_code, f.m_total_deaths, d.population,
         CASE WHEN d.median_age IS NULL OR d.median_age < 0 OR d.median_age > 100 THEN 'unknown'
              WHEN d.median_age < 30 THEN 'under_30' WHEN d.median_age < 40 THEN '30_to_39' ELSE '40_plus' END AS age_group
  FROM {fact} f JOIN {dimension} d ON f.dim_iso_code_id = d.dim_country_scd_id
  WHERE f.dim_date = last_day(f.dim_date) AND f.dim_date BETWEEN :first_day AND :last_day
    AND f.m_total_deaths IS NOT NULL AND d.population > 0
) aged
GROUP BY dim_date, age_group
"""


def star_schema_sql_report(
    spark: SparkSession, tables_dir: str, query: str = DEATHS_BY_AGE_GROUP, values: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL text over the tables ``{fact}`` and ``{dimension}``; ``values`` fill its ``:name`` parameters."""
    tables = {
        "fact": facts_with_versions(spark, tables_dir, {"start_date": "version_start_date", "dim_country_scd_id": "dim_iso_code_id"}),
        "dimension": streak_dimension(spark, tables_dir),
    }
    return lake.sql_over_frames(spark, query, tables, {"first_day": RUN_DAY, "last_day": LAST_DAY} if values is None else values)
