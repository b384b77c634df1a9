"""Randomised checks of the core operators against direct Python versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.operators import cleanse, history

codes = st.sampled_from(["A", "B", " A", None])
days = st.integers(min_value=1, max_value=6).map(lambda d: dt.date(2020, 1, d))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(codes, st.one_of(st.none(), days), st.integers(0, 3), st.integers(0, 50), st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))), min_size=1, max_size=25))
def test_latest_per_key_matches_python(spark, rows):
    data = [(code, d, stored, obs_id, v) for obs_id, (code, d, stored, _, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "code string, day date, stored int, obs_id long, v double")
    got = sorted(((r.code, r.day, r.obs_id) for r in cleanse.latest_per_key(df, ["code", "day"], ["stored", "obs_id"]).collect()), key=str)
    best = {}
    for code, d, stored, obs_id, _ in data:
        key = (code, d)
        if key not in best or (stored, obs_id) > best[key][:2]:
            best[key] = (stored, obs_id)
    assert got == sorted(((k[0], k[1], v[1]) for k, v in best.items()), key=str)


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(1, 30)), min_size=1, max_size=12, unique=True),
    st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(1, 30)), min_size=1, max_size=20, unique=True),
)
def test_as_of_lookup_matches_python(spark, versions, fact_days):
    v = spark.createDataFrame([(k, dt.date(2020, 1, d), f"{k}{d}") for k, d in versions], "iso_code string, start_date date, tag string")
    f = spark.createDataFrame([(k, dt.date(2020, 1, d)) for k, d in fact_days], "dim_iso_code string, dim_date date")
    out = history.attach_versions(f, v, "dim_iso_code", "dim_date", {"tag": "tag"})
    got = sorted((r.dim_iso_code, r.dim_date.day, r.tag) for r in out.collect())
    expected = []
    for k, d in fact_days:
        starts = [s for kk, s in versions if kk == k and s <= d]
        expected.append((k, d, f"{k}{max(starts)}" if starts else None))
    assert got == sorted(expected)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 3), st.integers(0, 40)), min_size=1, max_size=30),
       st.integers(0, 4))
def test_doubling_days_match_a_direct_search(spark, steps, leading_nulls):
    from ledgerlake.operators import reports

    rows, totals = [], {}
    for i, (area, jump, _) in enumerate(steps):
        totals[area] = totals.get(area, 0) + jump * (i % 3)
        rows.append((area, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(totals[area])))
    rows = [(a, d - dt.timedelta(days=leading_nulls), None) for a, d, _ in rows[:leading_nulls]] + rows
    rows = list({(a, d): (a, d, t) for a, d, t in rows}.values())
    df = spark.createDataFrame(rows, "dim_iso_code string, dim_date date, m_total_cases double")
    got = {(r.dim_iso_code, r.dim_date): r.doubling_days for r in reports.doubling_days(df).collect()}
    expected = {}
    for a, d, t in rows:
        refs = [dd for aa, dd, tt in rows if aa == a and dd < d and tt is not None and t is not None and tt <= t / 2]
        expected[(a, d)] = (d - max(refs)).days if t is not None and t > 0 and refs else None
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.one_of(st.none(), st.integers(1, 9)), st.sampled_from([1.0, 2.0, None]),
                          st.sampled_from(["Europe", "europe ", None])), min_size=1, max_size=25))
def test_streak_versions_match_python(spark, rows):
    from ledgerlake.sources.tables import COUNTRY_SNAPSHOTS

    data = [(dt.date(2020, 1, d) if d else None, k, c, "P", pop, 1.0, 30.0, 2.0, 70.0) for k, d, pop, c in rows]
    df = spark.createDataFrame(data, COUNTRY_SNAPSHOTS)
    got = sorted(((r.iso_code, r.start_date.day, r.end_date.day, r.population, r.continent)
                  for r in history.scd_by_streak(df, dt.date(2023, 1, 1)).collect()), key=str)

    def rank(v):
        return (v is not None, v if v is not None else 0)

    daily = {}
    for d, k, c, _, pop, *_rest in data:
        if k is None or d is None:
            continue
        cand = (c, pop)
        cur = daily.get((k, d))
        if cur is None or (rank(cand[0]), rank(cand[1])) > (rank(cur[0]), rank(cur[1])):
            daily[(k, d)] = cand
    expected = []
    for k in sorted({k for k, _ in daily}):
        series = sorted((d, v) for (kk, d), v in daily.items() if kk == k)
        run_start, run_end, value = series[0][0], series[0][0], series[0][1]
        for d, v in series[1:]:
            if v == value:
                run_end = d
            else:
                expected.append((k, run_start.day, run_end.day, value[1], value[0]))
                run_start, run_end, value = d, d, v
        expected.append((k, run_start.day, run_end.day, value[1], value[0]))
    assert got == sorted(expected, key=str)
