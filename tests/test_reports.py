"""Reports on small rows worked out by hand: ties, nulls, month and week edges, padded codes."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.operators import facts, history, reports, screening
from ledgerlake.sources.tables import COUNTRY_SNAPSHOTS, FACT
from tests.helpers import day, observations, silver, ts

FACT_ROW = "dim_iso_code string, dim_date date, m_total_cases double, m_new_cases double, m_total_deaths double, m_new_deaths double, m_new_tests double, continent string, population double"
JAN_31, FEB_1 = dt.date(2020, 1, 31), dt.date(2020, 2, 1)


def _facts(spark, rows):
    """Rows of (area, day, total cases, new cases, total deaths, new deaths, new tests, continent, population)."""
    return spark.createDataFrame([tuple(float(v) if isinstance(v, int) else v for v in r) + (None,) * (9 - len(r)) for r in rows], FACT_ROW)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, v) for v in r))


def test_monthly_summary_keeps_null_continents_apart_from_the_total(spark):
    df = _facts(spark, [
        ("A", JAN_31, 1, 1.0, 0, 1.0, None, "Asia"), ("B", JAN_31, 1, 2.0, 0, None, None, None), ("A", FEB_1, 1, 4.0, 0, 0.0, None, "Asia"),
    ])
    assert _rows(reports.monthly_continent_summary(df)) == [
        (day(1), "all", None, 3.0, 1.0, 2), (day(1), "continent", None, 2.0, None, 1), (day(1), "continent", "Asia", 1.0, 1.0, 1),
        (FEB_1, "all", None, 4.0, 0.0, 1), (FEB_1, "continent", "Asia", 4.0, 0.0, 1),
    ]


def test_pivot_trims_names_and_sends_unknown_ones_to_other(spark):
    df = _facts(spark, [("A", JAN_31, 1, 1.0, 0, 0, None, " EUROPE "), ("B", JAN_31, 1, 2.0, 0, 0, None, "Atlantis"), ("C", JAN_31, 1, 4.0, 0, 0, None, None)])
    row = reports.new_cases_pivot(df).first().asDict()
    assert row["europe"] == 1.0 and row["other"] == 6.0 and row["asia"] == 0.0


def test_per_million_needs_a_population(spark):
    df = _facts(spark, [("A", day(1), 5.0, 0, 1.0, 0, None, None, 2e6), ("B", day(1), 5.0, 0, 1.0, 0, None, None, 0.0), ("C", day(1), 5.0)])
    assert _rows(reports.per_million(df)) == [("A", day(1), 2.5, 0.5)]


def test_top_areas_break_ties_by_code(spark):
    df = _facts(spark, [("C", day(1), 0, 5.0), ("B", day(1), 0, 5.0), ("A", day(1), 0, None), ("D", day(1), 0, 9.0), ("A", day(2), 0, 0.0)])
    assert _rows(reports.top_areas_per_day(df, 2)) == [(day(1), 1, "D", 9.0), (day(1), 2, "B", 5.0), (day(2), 1, "A", 0.0)]


def test_fatality_ratio_without_cases_is_null(spark):
    df = _facts(spark, [("A", day(2), 4.0, 0, 1.0), ("B", day(2), 0.0, 0, 0.0), ("A", day(1), 2.0, 0, 2.0)])
    assert _rows(reports.fatality_ratio(df, day(2))) == [("A", 4.0, 1.0, 0.25), ("B", 0.0, 0.0, None)]


def test_trailing_weeks_count_calendar_days(spark):
    df = _facts(spark, [("A", day(1), 0, 7.0, 0, 0, 10.0), ("A", day(7), 0, 1.0, 0, 0, 10.0), ("A", day(8), 0, 3.0, 0, 0, 0.0)])
    assert _rows(reports.trailing_average(df)) == [("A", day(1), 7.0, 1), ("A", day(7), 4.0, 2), ("A", day(8), 2.0, 2)]
    assert _rows(reports.trailing_positivity(df)) == [("A", day(1), 0.7), ("A", day(7), 0.4), ("A", day(8), 0.4)]


def test_weeks_begin_on_monday(spark):
    # 5 January 2020 was a Sunday
    df = _facts(spark, [("A", day(5), 0, 1.0, 0, 1.0), ("A", day(6), 0, 2.0, 0, 0.0), ("A", day(12), 0, 4.0, 0, 0.0)])
    assert _rows(reports.weekly_sums(df)) == [("A", dt.date(2019, 12, 30), 1.0, 1.0, 1), ("A", day(6), 6.0, 0.0, 2)]


def test_peak_first_and_global_days(spark):
    df = _facts(spark, [("A", day(1), 0.0, 0.0, 0.0, 0.0), ("A", day(2), 5.0, 5.0, 1.0, 1.0), ("A", day(3), 10.0, 5.0, 1.0, 0.0), ("B", day(3), None, None)])
    assert _rows(reports.peak_day(df)) == [("A", day(2), 5.0)]
    assert _rows(reports.first_positive_day(df)) == [("A", day(2), 5.0)]
    assert _rows(reports.daily_totals(df))[2] == (day(3), 2, 10.0, 5.0, 1.0, 0.0)


def test_rates_and_value_changes(spark):
    df = silver(spark, [("A", JAN_31, 0.0, 1.0, 1.0, 0.0, 0.0, 0.0), ("A", FEB_1, 0.0, 1.0, 3.0, 0.0, 0.0, 0.0), ("A", dt.date(2020, 2, 9), 0.0, 2.0, 2.0, 0.0, 0.0, 0.0),
                        (None, FEB_1, 0.0, 2.0, 2.0, 0.0, 0.0, 0.0)])
    assert _rows(reports.monthly_rate_stats(df)) == [("A", day(1), 1, 1.0, 1.0, 1.0), ("A", FEB_1, 2, 2.5, 2.0, 3.0)]
    assert _rows(reports.value_changes(df)) == [("A", 3, 1, dt.date(2020, 2, 9), dt.date(2020, 2, 9))]


def test_gaps_cadence_and_stale_areas(spark):
    readings = silver(spark, [(k, day(n), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0) for k, n in [("A", 1), ("A", 2), ("A", 5), ("B", 18), ("B", 31)]])
    assert _rows(reports.reading_gaps(readings)) == [("A", day(3), day(4), 2), ("B", day(19), day(30), 12)]
    # the gaps of one and three days are equally frequent: the smaller one counts
    assert _rows(reports.reporting_cadence(readings)) == [("A", 3, day(1), day(5), 0.6, 1), ("B", 2, day(18), day(31), 2 / 14, 13)]
    allowed = spark.createDataFrame([("A",), ("B",), ("B ",), ("A",), (None,)], "iso_code string")
    assert _rows(reports.stale_areas(allowed, readings, day(18))) == [("B ", None, None)]
    assert _rows(reports.stale_areas(allowed, readings, day(19))) == [("A", day(5), 14), ("B ", None, None)]


@pytest.fixture
def reported(spark):
    return observations(spark, [
        (1, "A", day(1), 1.0, None, None, 5.0, None, None, ts(day(1))),
        (2, "A", day(1), 1.0, None, None, 5.0, None, None, ts(day(4), 0)),
        (3, "A", day(2), 1.0, None, None, 5.0, None, None, ts(day(6))),
        (4, "A", day(2), None, None, None, 5.0, None, None, ts(day(2))),
        (5, "a ", day(1), 1.0, None, None, None, None, None, ts(day(1))),
        (6, None, day(9), 1.0, None, None, 1.0, None, None, ts(day(9))),
    ])


def test_source_reports(spark, reported):
    # stored at midnight three days on is still in time
    assert _rows(reports.late_rows(reported)) == [("A", 1, 4, 4)]
    assert _rows(reports.duplicate_reports(reported, ["icu_patients", "total_cases"])) == [("A", 4, 2, 2, 1), ("a ", 1, 1, 0, 0)]
    assert _rows(reports.column_profile(reported, ["total_cases"])) == [("total_cases", 6, 1, 2, 1.0, 5.0, 4.2)]
    assert _rows(reports.high_water_mark(reported)) == [(day(9), 6)]
    allowed = spark.createDataFrame([("A",), ("A",), ("Z",)], "iso_code string")
    assert _rows(reports.list_coverage(allowed, reported)) == [("A", 2, 4, "both"), ("Z", 1, 0, "listed_only"), ("a ", 0, 1, "observed_only")]
    assert _rows(reports.key_variants(reported, allowed)) == [("A", "A", 4, 2), ("a ", "A", 1, 0)]


def test_published_integrity_counts_missing_repeated_and_conflicting_days(spark):
    def row(n, cases):
        return ("A", day(n), cases, None, None, None, None, None, None, None, None, None)

    df = spark.createDataFrame([row(1, 1.0), row(1, 1.0), row(4, 2.0), row(4, None)], FACT)
    assert _rows(reports.published_integrity(df)) == [("A", day(1), day(4), 2, 2, 2, 1)]


def test_revisions_and_reporting_status(spark):
    readings = silver(spark, [("A", day(n), 0.0, 0.0, 0.0, cases, 0.0, 0.0) for n, cases in [(1, 10.0), (3, 8.0), (4, 10.0)]])
    assert _rows(facts.revisions_below_total(readings, day(1), day(4))) == [("A", day(3), "total_cases", 8.0, 10.0)]
    status = _rows(facts.fact_day_status(readings, day(1), day(4)).select("dim_date", "reported", "first_row"))
    assert status == [(day(1), True, True), (day(2), False, False), (day(3), True, False), (day(4), True, False)]
    last = facts.facts_with_last_reading(readings.where("total_cases < 10"), day(1), day(9), None).first()
    assert (last.dim_date, last.m_total_cases, last.m_new_cases, last.last_reading) == (day(9), 8.0, 0.0, day(3))


def test_dimension_queries(spark):
    rows = [(day(n), "A", None, None, p, None, None, None, None) for n, p in [(1, 1.0), (5, 2.0), (9, None)]]
    snapshots = spark.createDataFrame(rows, COUNTRY_SNAPSHOTS)
    versions = history.scd_by_streak(snapshots, day(31))
    assert [(r.population, r.start_date) for r in history.dimension_as_of(versions, day(8)).collect()] == [(2.0, day(5))]
    assert [(r.population, r.start_date) for r in history.dimension_current(versions).collect()] == [(None, day(9))]
    assert _rows(history.attribute_lag(snapshots, ["population"])) == [("A", day(1), None), ("A", day(5), 1.0), ("A", day(9), 2.0)]


def test_first_reason_for_quarantine(spark, reported):
    reasons = {r.obs_id: r.reason for r in screening.quarantine_reasons(reported).collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: None, 5: "untrimmed_code", 6: "null_iso_code"}
