"""Builders of small DataFrames for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerlake.operators.cleanse import SILVER_SCHEMA
from ledgerlake.sources.tables import COUNTRY_SNAPSHOTS, FACT, OBSERVATIONS

JAN = dt.date(2020, 1, 1)


def day(n: int) -> dt.date:
    """The n-th day of January 2020."""
    return dt.date(2020, 1, n)


def ts(d: dt.date, hour: int = 8) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, hour, tzinfo=dt.timezone.utc)


def observations(spark, rows):
    """Rows of (obs_id, iso_code, date, icu, stringency, rate, cases, deaths, tests[, loaded_at])."""
    out = []
    for r in rows:
        obs_id, code, d, icu, si, rr, cases, deaths, tests = r[:9]
        loaded = r[9] if len(r) > 9 else (ts(d) if d else ts(JAN))
        out.append((obs_id, code, d, icu, si, rr, cases, deaths, tests, None, None, "Somewhere", loaded, None))
    return spark.createDataFrame(out, OBSERVATIONS)


def silver(spark, rows):
    """Rows of (iso_code, date, icu, stringency, rate, cases, deaths, tests)."""
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def facts(spark, rows):
    return spark.createDataFrame(rows, FACT)


def snapshots(spark, rows):
    """Rows of (date, iso_code, population) with the other attributes constant."""
    return spark.createDataFrame(
        [(d, k, "Europe", "Place", pop, 10.0, 40.0, 1000.0, 80.0) for d, k, pop in rows], COUNTRY_SNAPSHOTS
    )


def fact_row(code, d, total_cases, rate=1.0, stringency=10.0, total_deaths=0.0, total_icu=0.0, total_tests=0.0):
    """A published fact row with only totals and gauges filled."""
    return (code, d, total_cases, None, total_deaths, None, total_icu, None, total_tests, None, rate, stringency)
