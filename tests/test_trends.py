"""Waves, policy effects, reporting lags, filled dimensions and rule files, on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerlake.operators import history, trends
from ledgerlake.sources import lake
from ledgerlake.sources.tables import COUNTRY_SNAPSHOTS
from tests.helpers import day, observations, ts

FACTS = "dim_iso_code string, dim_date date, m_new_cases double, m_stringency_index float"


def _later(n):
    return day(1) + dt.timedelta(days=n)


def test_waves_split_after_two_quiet_weeks(spark):
    # the first row's 999 cases are a backlog; 7 and 70 cases open two waves, as each week stays high for seven days
    cases = {0: 999.0, 3: 70.0, 12: 7.0, 40: 35.0, 41: None}
    rows = [("A", _later(n), cases.get(n, 0.0), None) for n in range(60)] + [("B", _later(n), 0.0, None) for n in range(3)]
    found = sorted(tuple(r) for r in trends.epidemic_waves(spark.createDataFrame(rows, FACTS)).collect())
    assert found == [
        ("A", 1, _later(3), _later(18), 77.0, _later(3), 70.0),
        ("A", 2, _later(40), _later(46), 35.0, _later(40), 35.0),
    ]


def test_tightening_compares_full_weeks_with_the_last_known_index(spark):
    index = {0: 10.0, 9: -1.0, 10: 20.0, 11: 20.0, 12: 15.0, 25: 30.0}
    rows = [("A", _later(n), 999.0 if n == 0 else float(n >= 20) + 1.0, index.get(n)) for n in range(40)]
    rows += [("B", _later(0), 5.0, 1.0), ("B", _later(3), 5.0, 2.0)]
    found = sorted(tuple(r) for r in trends.tightening_effect(spark.createDataFrame(rows, FACTS)).collect())
    assert found == [
        ("A", _later(10), 10.0, 20.0, 1.0, 2.0, 2.0),
        ("A", _later(25), 15.0, 30.0, 12 / 7, None, None),
        ("B", _later(3), 1.0, 2.0, None, None, None),
    ]


def test_known_totals_count_rows_stored_by_the_end_of_the_lag(spark):
    rows = observations(spark, [
        (1, "A", day(1), None, None, None, 10.0, None, None, ts(day(1))),
        (2, "A", day(2), None, None, None, 15.0, None, None, ts(day(4), 0)),
        (3, "B", day(2), None, None, None, 5.0, None, None, ts(day(3), 23)),
        (4, "B", day(3), None, None, None, 4.0, None, None, ts(day(3))),
        (5, None, day(1), None, None, None, 9.0, None, None),
    ])
    found = trends.totals_by_reporting_lag(rows, day(1), day(3), (1, 3)).collect()
    assert sorted(tuple(r) for r in found) == [
        (day(1), 1, 1, 1, 10.0, 10.0, 1.0), (day(1), 3, 1, 1, 10.0, 10.0, 1.0),
        (day(2), 1, 2, 2, 15.0, 20.0, 0.75), (day(2), 3, 2, 2, 20.0, 20.0, 1.0),
        (day(3), 1, 2, 2, 20.0, 20.0, 1.0), (day(3), 3, 2, 2, 20.0, 20.0, 1.0),
    ]


def test_missing_continents_start_no_version(spark):
    def snapshot(n, continent, location, population=1.0):
        return (day(n), "A", continent, location, population, None, None, None, None)

    rows = [snapshot(1, None, None), snapshot(2, "Europe", None), snapshot(3, None, None), snapshot(4, "Asia", None), snapshot(5, None, None, 2.0)]
    filled = history.with_text_filled(history.daily_snapshots(spark.createDataFrame(rows, COUNTRY_SNAPSHOTS)))
    versions = history.scd_by_streak(filled, day(9)).orderBy("start_date").collect()
    assert [(v.start_date.day, v.end_date.day, v.continent, v.location) for v in versions] == [
        (1, 3, "Europe", None), (4, 4, "Asia", None), (5, 5, "Asia", None),
    ]


def test_sql_values_stay_values_and_tables_must_be_supplied(spark):
    rows = spark.createDataFrame([("x' OR '1'='1 {t}",), ("y",)], "a string")
    query = "SELECT a FROM {t} WHERE a = :wanted"
    assert lake.sql_over_frames(spark, query, {"t": rows}, {"wanted": "x' OR '1'='1 {t}"}).count() == 1
    with pytest.raises(Exception, match="other"):
        lake.sql_over_frames(spark, "SELECT a FROM {other}", {"t": rows})
