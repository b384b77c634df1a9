"""Estimates against exact answers, and the forecast against a direct least-squares fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs import estimates as jobs
from ledgerlake.jobs.common import table
from ledgerlake.operators import estimates
from ledgerlake.sources.tables import FACT


def test_distinct_areas_within_five_percent(spark, medium_dir):
    obs = table(spark, medium_dir, "observations")
    exact = {r.date: r.n for r in obs.where(F.col("date").isNotNull()).groupBy("date").agg(F.count_distinct("iso_code").alias("n")).collect()}
    est = {r.date: r.areas_estimate for r in jobs.approx_distinct_areas_per_day(spark, medium_dir).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_reporters_thresholds(spark, medium_dir):
    obs = table(spark, medium_dir, "observations")
    n = obs.count()
    exact = {r.iso_code: r["count"] for r in obs.where(F.col("iso_code").isNotNull()).groupBy("iso_code").count().collect()}
    got = {r.iso_code: r.rows_estimate for r in jobs.approx_heavy_reporters(spark, medium_dir).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.005 * n for k in got)


def test_quantiles_within_rank_tolerance(spark):
    values = [float(v) for v in range(1000)] + [5.0] * 300
    df = spark.createDataFrame([("g", dt.date(2020, 1, 1), v) for v in values], "continent string, dim_date date, m_new_cases double")
    row = estimates.monthly_quantiles(df).first()
    ordered = sorted(values)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        rank = ordered.index(v)
        last = len(ordered) - 1 - ordered[::-1].index(v)
        target = q * len(ordered)
        assert rank - 0.01 * len(ordered) <= target <= last + 1 + 0.01 * len(ordered)
    assert row.n == len(values)


def test_forecast_matches_least_squares(spark):
    last = dt.date(2020, 2, 28)
    rows = []
    for k, (a, b) in {"A": (5.0, 2.0), "B": (100.0, -3.0)}.items():
        for i in range(40):
            d = last - dt.timedelta(days=39 - i)
            noise = (i * 7919 % 13) - 6.0
            rows.append((k, d, None, a + b * i + noise, None, None, None, None, None, None, None, None))
    facts = spark.createDataFrame(rows, FACT)
    got = {(r.dim_iso_code, r.horizon): r.forecast_new_cases for r in estimates.linear_trend_forecast(facts, last).collect()}
    for k in ("A", "B"):
        pts = [(i, v) for (kk, d, _, v, *_rest) in rows if kk == k for i in [(d - (last - dt.timedelta(days=27))).days] if i >= 0]
        slope, intercept = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
        for h in range(1, 8):
            assert got[(k, h)] == pytest.approx(max(0.0, intercept + slope * (27 + h)), rel=1e-6, abs=1e-6)


def test_retention_between_ranges_and_months(spark):
    # Areas 0 to 3,999 report in January, 1,000 to 4,999 in February and none in March; area 7 again in April.
    reports = [(str(i), dt.date(2020, 1, 1 + i % 28)) for i in range(4_000)] * 2 + [(str(i), dt.date(2020, 2, 1 + i % 28)) for i in range(1_000, 5_000)]
    rows = spark.createDataFrame([*reports, ("7", dt.date(2020, 4, 2)), (None, dt.date(2020, 3, 1)), ("8", None)], "iso_code string, date date")
    sketches = estimates.day_sketches(rows)
    # A day that is summed up again changes nothing.
    sketches = sketches.unionByName(sketches.where("date = '2020-01-05'")).cache()
    found = {(r.first_month.month, r.second_month.month): r[2:] for r in estimates.monthly_retention(sketches).collect()}
    assert found.keys() == {(1, 2), (1, 4), (2, 4)}
    for pair, exact, areas in (((1, 2), (3_000, 1_000, 1_000), 5_000), ((1, 4), (1, 3_999, 0), 4_000), ((2, 4), (0, 4_000, 1), 4_001)):
        assert all(abs(a - b) <= 0.05 * areas for a, b in zip(found[pair], exact)), pair
    week = estimates.retention_between(sketches, (dt.date(2020, 1, 1), dt.date(2020, 1, 7)), (dt.date(2020, 3, 1), dt.date(2020, 4, 30))).first()
    assert tuple(week) == (0.0, 1001.0, 1.0)


def test_months_are_paired_without_their_sketches(spark):
    sketches = estimates.day_sketches(spark.createDataFrame([(dt.date(2020, 1, 1), "A")], "date date, iso_code string"))
    lines = estimates.monthly_retention(sketches)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(lines) if "Window [" in line)
    assert "areas" not in lines[at + 1] and "first_areas" not in lines[at]
