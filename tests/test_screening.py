"""Readings off their neighbours, similar names, smoothed backlogs and breaks in level, against direct versions."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import screening, trends
from tests.helpers import day

FACTS = "dim_iso_code string, dim_date date, m_total_cases double, m_new_cases double"


def _later(n):
    return day(1) + dt.timedelta(days=n)


def test_planted_spikes_stand_out_and_growth_does_not(spark):
    rng = random.Random(1)
    series = {"rising": [float(2 ** min(i, 40)) for i in range(50)], "spiked": [100.0 + i for i in range(50)], "noisy": [rng.gauss(0, 10) for _ in range(50)], "short": [1.0, 900.0]}
    series["spiked"][20] = 5_000.0
    rows = [(area, _later(3 * i), value if (i + len(area)) % 9 else None, value) for area, values in series.items() for i, value in enumerate(values)]
    found = {tuple(r) for r in screening.implausible_readings(spark.createDataFrame(rows, "iso_code string, date date, a double, b double"), ["a", "b"]).collect()}
    expected = set()
    for area in series:
        for column in (2, 3):
            known = [r for r in rows if r[0] == area and r[column] is not None]
            for i, r in enumerate(known):
                k = min(7, i, len(known) - 1 - i)
                near = [x[column] for x in known[i - k:i + k + 1]]
                middle = statistics.median(near)
                spread = statistics.median(abs(x - middle) for x in near)
                if abs(r[column] - middle) > 5 * spread:
                    expected.add((area, r[1], "ab"[column - 2], r[column], middle, spread))
    assert found == expected and {r[0] for r in found} >= {"spiked"} and not {r[0] for r in found} & {"rising", "short"}


def test_steady_readings_are_left_out_before_they_are_judged(spark):
    rows = spark.createDataFrame([("A", _later(i), float(i)) for i in range(30)], "iso_code string, date date, a double")
    found = screening.implausible_readings(rows, ["a"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # No list is gathered for each reading, and medians are worked out above the filter.
    assert found.isEmpty() and "collect_list" not in plan and plan.index("array_sort") < plan.index("before_1#")


def _edits(a, b):
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        before = row
    return before[-1]


def test_all_names_within_two_edits_meet(spark):
    rng = random.Random(5)
    names = {"", "a", "é", "ab", "東京", "x" * 210, "x" * 208 + "yy", *("".join(rng.choice("abé") for _ in range(rng.randrange(1, 8))) for _ in range(120))}
    left, right = sorted(names)[::2], sorted(names)[1::3] + ["a", "a"]
    table = spark.createDataFrame
    found = screening.similar_names(table([(n,) for n in left], "name string"), table([(n,) for n in right], "name string")).collect()
    assert sorted(map(tuple, found)) == sorted({(a, b, _edits(a, b)) for a in left for b in right if _edits(a, b) <= 2})


def test_long_names_meet_under_few_hashes(spark):
    rng = random.Random(6)
    names = []
    for length in (14, 15, 16, 17, 18, 19, 20, 300):
        name = "".join(rng.choice("abcé") for _ in range(length))
        at = rng.randrange(length - 1)
        names += [name, name[1:], name[:-2], "x" + name + "y", name[:at] + "zz" + name[at + 2:], name[:at] + name[at + 1:] + "z", name[::-1]]
    table = spark.createDataFrame([(n,) for n in names], "name string")
    found = screening.similar_names(table, table).collect()
    assert sorted(map(tuple, found)) == sorted({(a, b, _edits(a, b)) for a in names for b in names if abs(len(a) - len(b)) <= 2 and _edits(a, b) <= 2})
    # The longest name has as many hashes as any other long one.
    longest = spark.createDataFrame([("x" * 5_000,)], "name string").select(F.size(screening._piece_keys(F.col("name"), 1)).alias("keys"))
    assert longest.first()["keys"] <= 75


def test_suggestions_use_all_names_of_a_code(spark):
    named = [("A", " Nórdland "), ("A", None), ("a1", "NÓRDLAND"), ("B", "Sudland"), ("b1", "elsewhere"), ("b1", "Südlant"), ("c1", ""), (None, "Sudland")]
    codes = spark.createDataFrame([(c,) for c in ("A", "B", "B", None)], "iso_code string")
    observed = spark.createDataFrame(named, "iso_code string, location string")
    assert {tuple(r) for r in screening.code_suggestions(observed, observed, codes).collect()} == {("a1", "A", 0), ("b1", "B", 2)}


def test_backlogs_are_spread_without_changing_reported_totals(spark):
    known = {0: 40.0, 7: 110.0, 14: 110.0, 15: 150.0, 29: 1_000.0}
    total, rows, readings = None, [], []
    for n in range(36):
        before, total = total, known.get(n, total)
        rows.append(("A", _later(n), total, total - (before or 0.0)))
        if n in known and n:
            readings.append(("A", _later(n), total))
    # A lower reading is no known total; B has one row and C no total.
    readings.append(("A", _later(20), 1.0))
    rows += [("B", _later(3), 5.0, 5.0), ("C", _later(3), None, None), ("C", _later(4), None, None)]
    found = trends.spread_backlogs(spark.createDataFrame(rows, FACTS), spark.createDataFrame(readings, "iso_code string, date date, total_cases double"))
    by_day = {(r.dim_iso_code, r.dim_date): r.spread_new_cases for r in found.collect()}
    assert by_day.keys() == {(r[0], r[1]) for r in rows}
    values = [by_day["A", _later(n)] for n in range(36)]
    assert values[0] == 40.0 and min(values) >= 0 and values[8:15] == [0.0] * 7 and values[30:] == [0.0] * 6
    for (a, x), (b, y) in zip(list(known.items()), list(known.items())[1:]):
        assert sum(values[a + 1:b + 1]) == pytest.approx(y - x)
    # A curve, not one lump: the days of the last fortnight all have cases.
    assert all(5 < v < 200 for v in values[16:30])
    assert (by_day["B", _later(3)], by_day["C", _later(3)], by_day["C", _later(4)]) == (5.0, None, 0.0)


def test_segments_have_the_least_cost(spark):
    rng = np.random.default_rng(3)
    for length in [1, 2, *range(3, 40, 4)]:
        levels = np.repeat(rng.normal(0, 3, length), rng.integers(1, 6, length))[:length] + rng.normal(0, 0.4, length)
        least = [0.0]
        for end in range(1, length + 1):
            least.append(min(least[a] + 1 + ((levels[a:end] - levels[a:end].mean()) ** 2).sum() for a in range(end)))
        starts = trends.level_segments(levels)
        assert starts[0] == 0 and starts == sorted(set(starts))
        cost = sum(1 + ((levels[a:b] - levels[a:b].mean()) ** 2).sum() for a, b in zip(starts, [*starts[1:], length]))
        assert cost == pytest.approx(least[-1])


def test_breaks_leave_part_weeks_and_first_weeks_out(spark):
    monday = dt.date(2020, 1, 6)
    weeks = [("A", monday + dt.timedelta(weeks=n), 7 if n < 9 else 3, 5.0 if n < 4 else 900.0) for n in range(10)] + [("B", monday, 7, 1.0)]
    facts = [("A", monday + dt.timedelta(days=2), None, None), ("A", monday + dt.timedelta(days=9), None, None), ("B", monday, None, None)]
    found = trends.trend_breaks(spark.createDataFrame(weeks, "dim_iso_code string, week_start date, days int, new_cases double"), spark.createDataFrame(facts, FACTS))
    assert sorted(tuple(r)[:5] for r in found.collect()) == [
        ("A", 1, monday + dt.timedelta(weeks=1), monday + dt.timedelta(weeks=3), 3), ("A", 2, monday + dt.timedelta(weeks=4), monday + dt.timedelta(weeks=8), 5)
    ]
