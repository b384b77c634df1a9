"""Steps that multiply an area's rows work on many small parts, however few readings there are."""

from __future__ import annotations

import re

import pytest

from ledgerlake.operators import facts, history, reports, trends
from tests.helpers import day, observations, silver


@pytest.mark.parametrize("report", [
    reports.doubling_days, reports.trailing_positivity, reports.trailing_average, trends.epidemic_waves, trends.tightening_effect,
])
def test_areas_stay_in_small_parts(spark, report):
    readings = silver(spark, [(f"A{n}", day(1 + n % 9), 0.0, 10.0 + n, 1.0, 10.0 * n, 0.0, 0.0) for n in range(40)])
    found = report(facts.cumulative_fact_backfill(readings, day(1), day(31)))
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_waves_need_no_window_up_to_the_last_day(spark):
    rows = spark.createDataFrame([("A", day(1), 1.0)], "dim_iso_code string, dim_date date, m_new_cases double")
    plan = trends.epidemic_waves(rows)._jdf.queryExecution().analyzed().toString()
    # Such a window over the days from each one on goes through all of them again; the one over whole areas is worked out once.
    assert "currentrow$(), unboundedfollowing$()" not in plan


def test_reports_are_dealt_once_before_they_are_repeated_for_each_lag(spark):
    rows = observations(spark, [(1, "A", day(1), 0.0, 1.0, 1.0, 5.0, 0.0, 0.0)])
    plan = trends.totals_by_reporting_lag(rows, day(1), day(3))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(iso_code#\d+, \d+\)", plan) and not re.search(r"hashpartitioning\(iso_code#\d+, lag_days", plan)


def test_facts_with_versions_stay_in_small_parts(spark):
    facts_of_areas = spark.createDataFrame([(f"A{n}", day(2)) for n in range(40)], "dim_iso_code string, dim_date date")
    versions = spark.createDataFrame([("A1", day(1), 5)], "iso_code string, start_date date, size int")
    found = history.attach_versions(facts_of_areas, versions, "dim_iso_code", "dim_date", {"size": "size"})
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
