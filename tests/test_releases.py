"""Releases of the star schema, merged files and proposed rules, on made-up rows."""

from __future__ import annotations

import glob
import os
import tempfile
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import rule_search
from ledgerlake.plans import compaction
from ledgerlake.plans.releases import ReleasedStar
from ledgerlake.sources import lake
from ledgerlake.sources.tables import FACT
from tests.helpers import day, fact_row


def _tables(spark, number):
    return spark.createDataFrame([fact_row("A", day(number), float(number))], FACT), spark.createDataFrame([("A", number)], "iso_code string, version int")


def _seen(star):
    current = star.current()
    return current.number, current.fact.first().m_total_cases, current.dimension.first().version


def test_readers_switch_to_both_tables_at_once(spark, monkeypatch):
    star = ReleasedStar(spark, tempfile.mkdtemp(prefix="ledgerlake-releases-"))
    with pytest.raises(LookupError):
        star.current()
    star.publish(1, *_tables(spark, 1))
    write = lake.write_parquet

    def stop_at_dimension(df, path, *args):
        if path.endswith("dimension"):
            raise OSError("made-up stop for the test")
        write(df, path, *args)

    with monkeypatch.context() as patched:
        patched.setattr(lake, "write_parquet", stop_at_dimension)
        with pytest.raises(OSError):
            star.publish(2, *_tables(spark, 2))
    assert _seen(star) == (1, 1.0, 1)
    star.publish(2, *_tables(spark, 2))
    assert _seen(star) == (2, 2.0, 2)
    star.go_back(1)
    assert _seen(star) == (1, 1.0, 1) and star.release(2).fact.first().m_total_cases == 2.0
    for refused in (lambda: star.publish(2, *_tables(spark, 3)), lambda: star.go_back(3)):
        with pytest.raises(ValueError):
            refused()


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/month=*/*.parquet")}


def test_small_files_are_merged_and_compact_months_stay(spark):
    path = tempfile.mkdtemp(prefix="ledgerlake-files-") + "/lake"
    rows = spark.range(90).select(F.col("id"), F.when(F.col("id") % 3 > 0, F.make_date(F.lit(2020), (F.col("id") % 3).cast("int"), F.lit(1))).alias("month"))
    rows.where("month IS NULL OR month = '2020-01-01'").repartition(6).write.partitionBy("month").parquet(path)
    rows.where("month = '2020-02-01'").coalesce(1).write.mode("append").partitionBy("month").parquet(path)
    before = _files(path)
    report = {r.month and r.month.month: tuple(r)[1:] for r in compaction.compact_lake(spark, path, "month", rows_per_file=20).collect()}
    assert report[2] == (30, 1, 1) and all(report[m][:2] == (30, 6) and report[m][2] <= 2 for m in (None, 1))
    after = _files(path)
    assert {f for f in before if "month=2020-02" in f} == {f for f, t in after.items() if before.get(f) == t}
    assert sorted(lake.read_parquet(spark, path).select("id", "month").collect(), key=str) == sorted(rows.collect(), key=str)
    compaction.compact_lake(spark, path, "month", rows_per_file=20)
    assert _files(path) == after


def test_keys_that_fail_among_rows_with_null_are_not_counted(spark, monkeypatch):
    areas = [(f"A{n}", day(d), f"A{n}@1" if n > 2 else None, day(1) if n > 2 else None) for n in range(6) for d in (1, 2, 3)]
    table = spark.createDataFrame(areas, "code string, on date, version string, since date")
    counted, surplus_rows = [], rule_search.surplus_rows
    monkeypatch.setattr(rule_search, "surplus_rows", lambda rows, columns: counted.append(columns) or surplus_rows(rows, columns))
    # On each day, three areas without a version share the NULLs.
    assert rule_search.kept_rules(table).unique == (("code", "on"),)
    assert counted == [("code", "on")]
    versions = table.where("version IS NOT NULL")
    assert rule_search.kept_rules(versions).unique == (("code", "on"), ("on", "version"))
    assert rule_search.kept_rules(versions.select("code")).unique == rule_search.kept_rules(versions.select(F.lit(1).alias("n"))).unique == ()
    assert rule_search.kept_rules(spark.createDataFrame([(None, None)], "code string, on date")).unique == (("code",), ("on",))
