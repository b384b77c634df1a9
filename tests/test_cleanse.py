"""Cleansing into silver: deduplication, fills, floors, casts and the allow-list join."""

from __future__ import annotations

from ledgerlake.operators import cleanse
from tests.helpers import day, observations, silver, ts


def test_silver_cleanse_golden(spark):
    obs = observations(spark, [
        (1, "AAA", day(14), 4.0, 30.0, 1.5, 100.0, 2.0, 900.0),
        (2, "AAA", day(15), 5.0, 40.5, 1.25, 120.0, 3.0, 1000.0),
        (3, "AAA", day(15), 5.0, 40.5, 1.25, 120.0, 3.0, 1000.0),
        (4, "BBB", day(15), None, None, None, None, None, None),
        (5, "CCC", day(15), 2.0, 10.0, -0.5, -7.0, 0.0, 10.0),
    ])
    got = sorted(tuple(r) for r in cleanse.silver_cleanse(obs, day(15)).collect())
    assert got == [
        ("AAA", day(15), 5.0, 40.5, 1.25, 120.0, 3.0, 1000.0),
        ("BBB", day(15), 0.0, -1.0, 0.0, 0.0, 0.0, 0.0),
        ("CCC", day(15), 2.0, 10.0, 0.0, -7.0, 0.0, 10.0),
    ]


def test_latest_stored_row_wins_then_largest_id(spark):
    obs = observations(spark, [
        (1, "AAA", day(3), 1.0, 1.0, 1.0, 10.0, 1.0, 1.0, ts(day(3), 8)),
        (2, "AAA", day(3), 2.0, 1.0, 1.0, 20.0, 1.0, 1.0, ts(day(9), 8)),  # revision stored later
        (7, "AAA", day(3), 3.0, 1.0, 1.0, 30.0, 1.0, 1.0, ts(day(5), 8)),  # larger id, stored earlier
        (5, "BBB", day(3), 1.0, 1.0, 1.0, 50.0, 1.0, 1.0, ts(day(4), 8)),
        (6, "BBB", day(3), 1.0, 1.0, 1.0, 60.0, 1.0, 1.0, ts(day(4), 8)),  # same time: larger id wins
        (8, None, day(3), 1.0, 1.0, 1.0, 70.0, 1.0, 1.0),
        (9, " AAA", day(3), 1.0, 1.0, 1.0, 80.0, 1.0, 1.0),  # padded code is a different area
        (10, "AAA", None, 1.0, 1.0, 1.0, 90.0, 1.0, 1.0),  # undated rows are dropped
    ])
    got = {(r.iso_code, r.total_cases) for r in cleanse.silver_cleanse(obs).collect()}
    assert got == {("AAA", 20.0), ("BBB", 60.0), (None, 70.0), (" AAA", 80.0)}


def test_fill_keeps_nan_and_cast_is_lenient(spark):
    obs = observations(spark, [(1, "AAA", day(2), float("nan"), None, 2.0, None, 1.0, 1.0)])
    row = cleanse.silver_cleanse(obs).first()
    assert row.icu_patients != row.icu_patients  # NaN is a value, not a NULL
    assert row.stringency_index == -1.0 and row.total_cases == 0.0
    got = [(f.name, f.dataType) for f in cleanse.silver_cleanse(obs).schema.fields]
    assert got == [(f.name, f.dataType) for f in cleanse.SILVER_SCHEMA.fields]


def test_allowlist_semi_join_never_multiplies(spark):
    readings = silver(spark, [
        ("AAA", day(1), 0.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("BBB", day(1), 0.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (None, day(1), 0.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("aaa", day(1), 0.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ])
    allowed = spark.createDataFrame([("AAA",), ("AAA",), (None,), ("CCC",)], "iso_code string")
    got = [r.iso_code for r in cleanse.allowlist_semi_join(readings, allowed).collect()]
    assert got == ["AAA"]


def test_day_filter_reaches_the_parquet_scan(spark, small_dir):
    from ledgerlake.jobs.common import cleansed_readings, RUN_DAY

    plan = cleansed_readings(spark, small_dir, RUN_DAY)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), EqualTo(date," in plan
    assert "source_note" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_single_steps(spark):
    df = spark.createDataFrame([(None, -2.0, "x"), (1.5, None, "y")], "a double, b double, c string")
    assert [tuple(r) for r in cleanse.fill_defaults(df, {"a": 0.0}).collect()] == [(0.0, -2.0, "x"), (1.5, None, "y")]
    assert [r.b for r in cleanse.floor_invalid(df, {"b": 0.0}).collect()] == [0.0, 0.0]
    assert cleanse.project_columns(df, {"name": "c"}).columns == ["name"]
    from pyspark.sql import types as T

    cast = cleanse.cast_schema(spark.createDataFrame([("12",), ("oops",)], "a string"), T.StructType([T.StructField("a", T.DoubleType())]))
    assert [r.a for r in cast.collect()] == [12.0, None]
