"""Cumulative fact: one step, the first day, the one-job backfill and its laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs import facts as fact_jobs
from ledgerlake.sources import lake
from ledgerlake.operators import cleanse, facts
from ledgerlake.sources.tables import FACT
from tests.helpers import day, fact_row, silver


def _reading(code, d, cases, rate):
    return (code, d, 0.0, rate, rate, cases, 0.0, 0.0)


def test_fact_step_golden(spark):
    allowed = spark.createDataFrame([(c,) for c in "ABCDEF"], "iso_code string")
    today = silver(spark, [
        _reading("A", day(15), 120.0, 20.0), _reading("B", day(15), 90.0, 40.0), _reading("C", day(15), 0.0, -1.0),
        _reading("E", day(15), 50.0, 10.0), _reading("F", day(15), -7.0, 10.0),
        _reading("G", day(15), 500.0, 99.0), _reading("H", day(15), 500.0, 99.0),
    ])
    previous = spark.createDataFrame(
        [fact_row(c, day(14), 100.0, rate=30.0, stringency=30.0) for c in "ABCDG"], FACT
    )
    out = facts.cumulative_fact_step(cleanse.allowlist_semi_join(today, allowed), previous, day(15))
    got = {r.dim_iso_code: (r.m_total_cases, r.m_new_cases, r.m_reproduction_rate, r.dim_date) for r in out.collect()}
    assert got == {
        "A": (120.0, 20.0, 20.0, day(15)),
        "B": (100.0, 0.0, 40.0, day(15)),
        "C": (100.0, 0.0, -1.0, day(15)),
        "D": (100.0, 0.0, 30.0, day(15)),
        "E": (50.0, 50.0, 10.0, day(15)),
        "F": (-7.0, -7.0, 10.0, day(15)),
        "G": (100.0, 0.0, 30.0, day(15)),
    }


def test_first_day_starts_every_total(spark):
    today = silver(spark, [_reading("A", day(1), -3.0, 0.5)])
    row = facts.cumulative_fact_step(today, None, day(1)).first()
    assert (row.m_total_cases, row.m_new_cases, row.m_reproduction_rate) == (-3.0, -3.0, 0.5)


def test_backfill_golden_several_days(spark):
    readings = silver(spark, [_reading("A", day(2), 10.0, 1.5), _reading("A", day(4), 8.0, 0.5), _reading("A", day(5), 15.0, 2.0)])
    out = facts.cumulative_fact_backfill(readings, day(1), day(6))
    got = [(r.dim_date.day, r.m_total_cases, r.m_new_cases, r.m_reproduction_rate) for r in out.orderBy("dim_date").collect()]
    assert got == [(2, 10.0, 10.0, 1.5), (3, 10.0, 0.0, 1.5), (4, 10.0, 0.0, 0.5), (5, 15.0, 5.0, 2.0), (6, 15.0, 0.0, 2.0)]


def _random_case(seed: int):
    rnd = random.Random(seed)
    readings, seed_rows = [], []
    for k in range(6):
        code = f"K{k}"
        for d in range(1, 21):
            if rnd.random() < 0.55:
                cases = float(rnd.choice([-5, 0, 3, 10, 10, 25, 40, 7]))
                readings.append((code, day(d), float(rnd.randint(0, 5)), float(rnd.choice([-1, 10, 20.5])),
                                 float(rnd.choice([0, 0.5, 1.25])), cases, float(rnd.randint(0, 9)), float(rnd.randint(0, 99))))
        if k % 2 == 0:
            total = rnd.choice([None, 12.0, 30.0])
            seed_rows.append((code, day(4), total, None, 1.0, None, None, None, 2.0, None, 0.25, None))
    return readings, seed_rows


def _area_day(row):
    return (row[0], row[1])


@pytest.mark.parametrize("case", [1, 2, 3])
def test_backfill_equals_the_daily_step_repeated(spark, case):
    rows, seed_rows = _random_case(case)
    readings = silver(spark, rows).cache()
    seed = spark.createDataFrame(seed_rows, FACT)
    start, end = day(5), day(20)
    expected, previous = [], seed
    d = start
    while d <= end:
        step = facts.cumulative_fact_step(readings.where(F.col("date") == F.lit(d)), previous, d)
        step = spark.createDataFrame(step.collect(), FACT)
        expected.extend(tuple(r) for r in step.collect())
        previous = step
        d += dt.timedelta(days=1)
    got = [tuple(r) for r in facts.cumulative_fact_backfill(readings, start, end, seed).collect()]
    assert sorted(got, key=_area_day) == sorted(expected, key=_area_day)


def test_backfill_laws(spark):
    rows, _ = _random_case(7)
    out = facts.cumulative_fact_backfill(silver(spark, rows), day(1), day(20)).orderBy("dim_iso_code", "dim_date").collect()
    by_area = {}
    for r in out:
        by_area.setdefault(r.dim_iso_code, []).append(r)
    for area_rows in by_area.values():
        totals = [r.m_total_cases for r in area_rows]
        assert totals == sorted(totals), "totals never fall"
        assert sum(r.m_new_cases for r in area_rows) == pytest.approx(totals[-1]), "unseeded increases add up"
        days = [r.dim_date for r in area_rows]
        assert days == [days[0] + dt.timedelta(days=i) for i in range(len(days))] and days[-1] == day(20)


def test_backfill_uses_one_shuffle_by_area(spark):
    rows, seed_rows = _random_case(3)
    out = facts.cumulative_fact_backfill(silver(spark, rows), day(5), day(20), spark.createDataFrame(seed_rows, FACT))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_key") == 1
    assert "PythonUDF" not in plan


def test_published_day_reduces_repeats(spark):
    wh = spark.createDataFrame([
        fact_row("A", day(14), 5.0), fact_row("A", day(14), 7.0), fact_row(None, day(14), 1.0), fact_row("B", day(13), 1.0),
    ], FACT)
    got = [(r.dim_iso_code, r.m_total_cases) for r in facts.published_day(wh, day(14)).collect()]
    assert got == [("A", 7.0)]


def test_snapshot_align(spark):
    today = silver(spark, [_reading("A", day(15), 1.0, 1.0), _reading("N", day(15), 1.0, 1.0)])
    prev = spark.createDataFrame([fact_row("A", day(14), 1.0), fact_row("A", day(14), 1.0), fact_row("Z", day(14), 1.0)], FACT)
    got = {(r.iso_code, r.status) for r in facts.snapshot_align(today, prev).collect()}
    assert got == {("A", "continuing"), ("N", "new"), ("Z", "absent")}


def test_running_totals_expand_to_the_backfill(spark):
    rows, seed_rows = _random_case(11)
    readings = silver(spark, rows)
    seed = spark.createDataFrame(seed_rows, FACT)
    sparse = facts.running_totals(readings, day(5), seed)
    got = sorted(tuple(r) for r in facts.expand_running_totals(sparse, day(20)).collect())
    expected = sorted(tuple(r) for r in facts.cumulative_fact_backfill(readings, day(5), day(20), seed).collect())
    assert got == expected


def test_resume_fills_the_gaps_of_a_stopped_backfill(spark, small_dir, tmp_path):
    def rows(df):
        return sorted(map(str, df.where("dim_date <= date'2020-01-22'").collect()))

    end = dt.date(2020, 1, 22)
    whole = fact_jobs.cumulative_fact_backfill(spark, small_dir, end=end, fact_path=str(tmp_path / "whole"))
    stopped = str(tmp_path / "stopped")
    lake.overwrite_partitions(whole.where("day(dim_date) in (15, 16, 20)"), stopped, "dim_date")
    assert fact_jobs.backfill_resume(spark, small_dir, stopped, end=end).agg({"dim_date": "min"}).first()[0] == dt.date(2020, 1, 17)
    assert rows(lake.read_parquet(spark, stopped).select(whole.columns)) == rows(whole)
