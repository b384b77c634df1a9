"""Publishing into the lake warehouse: replacing one day, failures and the daily run."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from ledgerlake.plans import daily
from ledgerlake.plans.warehouse import LakeWarehouse
from ledgerlake.sources.tables import FACT
from tests.helpers import day, fact_row, observations, snapshots


def _warehouse(spark):
    wh = LakeWarehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-wh-"))
    wh.initialise(spark.createDataFrame([fact_row("A", day(13), 1.0), fact_row("A", day(14), 2.0)], FACT))
    return wh


def _days(wh):
    return sorted(r.dim_date.day for r in wh.facts().collect())


def test_publish_replaces_only_its_day(spark):
    wh = _warehouse(spark)
    new = spark.createDataFrame([fact_row("A", day(15), 3.0)], FACT)
    wh.publish_day(new, day(15))
    assert _days(wh) == [13, 14, 15]
    wh.publish_day(new, day(15))
    assert _days(wh) == [13, 14, 15]


def test_failed_write_keeps_the_table_and_raises(spark):
    wh = _warehouse(spark)
    broken = spark.createDataFrame([fact_row("A", day(14), 3.0)], FACT).withColumn(
        "m_total_cases", F.raise_error(F.lit("made-up failure for the test")).cast("double")
    )
    with pytest.raises(Exception):
        wh.publish_day(broken, day(14))
    assert sorted((r.dim_date.day, r.m_total_cases) for r in wh.facts().collect()) == [(13, 1.0), (14, 2.0)]


def _sources(spark):
    obs = observations(spark, [
        (1, "A", day(14), 1.0, 10.0, 1.0, 5.0, 1.0, 10.0),
        (2, "A", day(15), 1.0, 10.0, 1.0, 7.0, 1.0, 12.0),
        (3, "A", day(16), 1.0, 10.0, 1.0, 9.0, 1.0, 14.0),
    ])
    allowed = spark.createDataFrame([("A", None, None)], "iso_code string, listed_on date, note string")
    snaps = snapshots(spark, [(day(1), "A", 100.0)])
    return obs, allowed, snaps


def test_daily_run_publishes_after_passing_checks_and_refuses_gaps(spark):
    wh = _warehouse(spark)
    zones = daily.Lake(tempfile.mkdtemp(prefix="ledgerlake-lake-"))
    obs, allowed, snaps = _sources(spark)
    result = daily.run_daily(spark, obs, allowed, snaps, zones, wh, day(15), day(31))
    assert result.published and all(r["passed"] for r in result.report)
    assert _days(wh) == [13, 14, 15]
    again = daily.run_daily(spark, obs, allowed, snaps, zones, wh, day(15), day(31))
    assert again.appended == 0 and _days(wh) == [13, 14, 15]
    with pytest.raises(daily.MissingPreviousDay):
        daily.run_daily(spark, obs, allowed, snaps, zones, wh, day(20), day(31))


def test_failed_key_and_range_checks_are_reported_but_publish(spark):
    wh = _warehouse(spark)
    zones = daily.Lake(tempfile.mkdtemp(prefix="ledgerlake-lake-"))
    obs, allowed, _ = _sources(spark)
    # No version of A starts by the run date, and a median age is out of range.
    snaps = snapshots(spark, [(day(20), "A", 100.0)]).withColumn("median_age", F.lit(400.0))
    result = daily.run_daily(spark, obs, allowed, snaps, zones, wh, day(15), day(31))
    failed = {(r["check_name"], r["column_names"]) for r in result.report if not r["passed"]}
    assert failed == {("not_null", "dim_iso_code_id"), ("foreign_key", "dim_iso_code_id->dimension.dim_country_scd_id"), ("range", "median_age")}
    assert result.published and _days(wh) == [13, 14, 15]
    assert wh.reports().where(F.col("run_date") == F.lit(day(15))).count() == len(result.report)


def test_a_continent_missing_on_some_days_is_filled_before_the_gate(spark):
    wh = _warehouse(spark)
    zones = daily.Lake(tempfile.mkdtemp(prefix="ledgerlake-lake-"))
    obs, allowed, _ = _sources(spark)
    snaps = snapshots(spark, [(day(1), "A", 100.0), (day(2), "A", 100.0)]).withColumn("continent", F.when(F.dayofmonth("date") == 2, F.col("continent")))
    assert daily.run_daily(spark, obs, allowed, snaps, zones, wh, day(15), day(31)).published
    assert [(r.continent, r.start_date.day, r.end_date.day) for r in wh.dimension().collect()] == [("Europe", 1, 2)]


def test_catch_up_publishes_each_missing_day(spark):
    wh = _warehouse(spark)
    zones = daily.Lake(tempfile.mkdtemp(prefix="ledgerlake-lake-"))
    obs, allowed, snaps = _sources(spark)
    daily.catch_up(spark, obs, allowed, snaps, zones, wh, day(17), day(31))
    got = sorted((r.dim_date.day, r.m_total_cases, r.m_new_cases) for r in wh.facts().where("dim_date > date'2020-01-14'").collect())
    assert got == [(15, 7.0, 5.0), (16, 9.0, 2.0), (17, 9.0, 0.0)]
    assert sorted({r.run_date.day for r in wh.reports().collect()}) == [15, 16, 17]
    assert daily.catch_up(spark, obs, allowed, snaps, zones, wh, day(17), day(31)) == []


def test_catch_up_after_a_stop_reports_every_replayed_day(spark):
    wh = _warehouse(spark)
    zones = daily.Lake(tempfile.mkdtemp(prefix="ledgerlake-lake-"))
    obs, allowed, snaps = _sources(spark)
    daily.catch_up(spark, obs, allowed, snaps, zones, wh, day(15), day(31))
    # a later replay stopped after publishing day 16, before keeping its reports
    fact = daily.facts.cumulative_fact_step(
        daily.cleanse.silver_cleanse(obs, day(16)), wh.day_facts(day(15)), day(16)
    )
    wh.publish_day(fact, day(16))
    daily.catch_up(spark, obs, allowed, snaps, zones, wh, day(17), day(31))
    assert sorted({r.run_date.day for r in wh.reports().collect()}) == [15, 16, 17]


def test_reports_lost_to_a_stop_are_kept_by_the_same_call(spark, monkeypatch):
    wh = _warehouse(spark)
    zones = daily.Lake(tempfile.mkdtemp(prefix="ledgerlake-lake-"))
    obs, allowed, snaps = _sources(spark)

    def stops(*_):
        raise OSError("made-up stop for the test")

    with monkeypatch.context() as patched:
        patched.setattr(wh, "keep_report", stops)
        with pytest.raises(OSError):
            daily.catch_up(spark, obs, allowed, snaps, zones, wh, day(16), day(31))
    assert _days(wh) == [13, 14, 15, 16]
    assert daily.catch_up(spark, obs, allowed, snaps, zones, wh, day(16), day(31)) == []
    assert sorted({r.run_date.day for r in wh.reports().collect()}) == [15, 16]


def test_an_empty_day_clears_its_old_rows(spark):
    wh = _warehouse(spark)
    wh.publish_day(spark.createDataFrame([], FACT), day(14))
    assert _days(wh) == [13] and not wh.has_day(day(14))


def test_a_failed_dimension_leaves_the_old_one(spark):
    wh = _warehouse(spark)
    wh.replace_dimension(spark.createDataFrame([("A", 1)], "iso_code string, version int"))
    broken = wh.dimension().withColumn("version", F.raise_error(F.lit("made-up failure for the test")).cast("int"))
    with pytest.raises(Exception, match="made-up failure"):
        wh.replace_dimension(broken)
    assert [tuple(r) for r in wh.dimension().collect()] == [("A", 1)]
    wh.replace_dimension(wh.dimension().where("false"))
    assert wh.dimension().isEmpty()
