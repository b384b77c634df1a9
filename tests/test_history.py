"""Dimension history: change flags, streaks, both dimension shapes and the as-of lookup."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from ledgerlake.operators import history
from ledgerlake.sources.tables import FACT
from tests.helpers import day, fact_row, snapshots

F4 = [
    (day(1), "AAA", 100.0), (day(2), "AAA", 100.0), (day(4), "AAA", 110.0), (day(5), "AAA", 100.0),
    (day(2), "BBB", None), (day(3), "BBB", 50.0), (day(6), "BBB", 50.0),
]
AS_OF = dt.date(2023, 1, 1)


def test_change_flags_null_safe_and_plain(spark):
    daily = history.daily_snapshots(snapshots(spark, F4))
    safe = {(r.iso_code, r.date.day): r.change_flag for r in history.with_change_flag(daily).collect()}
    plain = {(r.iso_code, r.date.day): r.change_flag for r in history.with_change_flag(daily, null_safe=False).collect()}
    assert plain == {("AAA", 1): 0, ("AAA", 2): 0, ("AAA", 4): 1, ("AAA", 5): 1, ("BBB", 2): 0, ("BBB", 3): 0, ("BBB", 6): 0}
    assert safe[("BBB", 3)] == 1 and safe[("BBB", 6)] == 0


def test_streak_ids(spark):
    daily = history.daily_snapshots(snapshots(spark, F4))
    got = {(r.iso_code, r.date.day): r.streak_id for r in history.with_streak_id(history.with_change_flag(daily)).collect()}
    assert got == {("AAA", 1): 0, ("AAA", 2): 0, ("AAA", 4): 1, ("AAA", 5): 2, ("BBB", 2): 0, ("BBB", 3): 1, ("BBB", 6): 1}


def test_scd_by_value_golden(spark):
    got = {(r.iso_code, r.population, r.start_date.day, r.end_date.day) for r in history.scd_by_value(snapshots(spark, F4), AS_OF).collect()}
    assert got == {("AAA", 100.0, 1, 5), ("AAA", 110.0, 4, 4), ("BBB", None, 2, 2), ("BBB", 50.0, 3, 6)}


def test_scd_by_streak_golden(spark):
    rows = history.scd_by_streak(snapshots(spark, F4), AS_OF).collect()
    got = {(r.iso_code, r.population, r.start_date.day, r.end_date.day) for r in rows}
    assert got == {("AAA", 100.0, 1, 2), ("AAA", 110.0, 4, 4), ("AAA", 100.0, 5, 5), ("BBB", None, 2, 2), ("BBB", 50.0, 3, 6)}
    assert {r.dim_country_scd_id for r in rows} == {"AAA@2020-01-01", "AAA@2020-01-04", "AAA@2020-01-05", "BBB@2020-01-02", "BBB@2020-01-03"}
    assert all(r.current_year == AS_OF for r in rows)


def test_daily_pick_prefers_greatest_tuple(spark):
    snaps = snapshots(spark, [(day(1), "AAA", 100.0), (day(1), "AAA", None), (day(1), "AAA", 100.0), (day(1), "AAA", 90.0)])
    assert [r.population for r in history.daily_snapshots(snaps).collect()] == [100.0]


def test_as_of_lookup_golden(spark):
    versions = history.scd_by_streak(snapshots(spark, F4), AS_OF)
    fact = spark.createDataFrame([fact_row("AAA", day(3), 1.0), fact_row("AAA", day(4), 1.0), fact_row("AAA", day(9), 1.0),
                                  fact_row("BBB", day(1), 1.0)], FACT)
    out = history.attach_versions(fact, versions, "dim_iso_code", "dim_date", {"start_date": "version_start_date"})
    got = {(r.dim_iso_code, r.dim_date.day): (r.version_start_date.day if r.version_start_date else None) for r in out.collect()}
    assert got == {("AAA", 3): 1, ("AAA", 4): 4, ("AAA", 9): 5, ("BBB", 1): None}
    assert out.count() == fact.count()


def test_overlap_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for k in range(4):
        for _ in range(rnd.randint(1, 7)):
            a, b = sorted(rnd.sample(range(1, 29), 2))
            rows.append((f"K{k}", day(a), day(b)))
    rows.append(("K0", day(3), day(3)))
    df = spark.createDataFrame(rows, "iso_code string, start_date date, end_date date")
    got = {r.iso_code: (r.versions, r.overlapping_pairs) for r in history.overlapping_version_pairs(df).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        iv = [(s, e) for c, s, e in rows if c == k]
        pairs = sum(1 for (s1, e1), (s2, e2) in itertools.combinations(iv, 2) if s1 <= e2 and s2 <= e1)
        expected[k] = (len(iv), pairs)
    assert got == expected


def test_change_log_lists_each_changed_attribute(spark):
    daily = history.daily_snapshots(snapshots(spark, F4))
    got = {(r.iso_code, r.date.day, r.column_name, r.old_number, r.new_number) for r in history.dimension_change_log(daily).collect()}
    assert got == {("AAA", 4, "population", 100.0, 110.0), ("AAA", 5, "population", 110.0, 100.0), ("BBB", 3, "population", None, 50.0)}


def test_streak_versions_never_overlap_and_neighbours_differ(spark, odd_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ledgerlake.jobs.common import streak_dimension

    versions = streak_dimension(spark, odd_dir)
    assert history.overlapping_version_pairs(versions).where("overlapping_pairs > 0").count() == 0
    w = Window.partitionBy("iso_code").orderBy("start_date")
    same = F.lit(True)
    for a in history.ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    assert versions.select(F.lag("start_date").over(w).isNotNull().alias("has_prev"), same.alias("same")).where("has_prev AND same").count() == 0


def test_glitch_is_a_one_day_version_between_equal_neighbours(spark):
    versions = history.scd_by_streak(snapshots(spark, F4), AS_OF)
    got = [(r.iso_code, r.glitch_date.day, r.previous_start_date.day, r.next_start_date.day)
           for r in history.single_snapshot_glitches(versions).collect()]
    assert got == [("AAA", 4, 1, 5)]
