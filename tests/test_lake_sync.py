"""Bringing a lake copy in line with an edited source, on made-up rows."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from ledgerlake.plans import lake_sync
from ledgerlake.sources import lake
from tests.helpers import day, observations


def _rows(spark, edits=()):
    rows = {i: (i, "A", day(1 + i % 6) if i % 7 else None, 0.0, 5.0, 1.0, float(i), None, 3.0) for i in range(1, 30)}
    for i, row in edits:
        if row is None:
            del rows[i]
        else:
            rows[i] = row
    return observations(spark, list(rows.values()))


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/date=*/*.parquet")}


def test_only_days_that_differ_are_replaced(spark):
    path = tempfile.mkdtemp(prefix="ledgerlake-copy-") + "/bronze"
    lake.write_parquet(_rows(spark), path, "overwrite", "date")
    before = _files(path)
    # 6 and 7: a value moves to the next column, and a row without a date changes. 12, 18 and 24 were all rows of 1 January.
    edits = [(8, (8, "A", day(3), 0.0, 5.0, 1.0, None, 8.0, 3.0)), (7, (7, "B", None, 0.0, 5.0, 1.0, 7.0, None, 3.0)), (40, (40, "A", day(9), 0.0, 5.0, 1.0, 1.0, 1.0, 3.0)),
             *((i, None) for i in (6, 12, 18, 24))]
    source = _rows(spark, edits)
    result = lake_sync.sync_lake(spark, source, path)
    assert sorted((r.obs_id, r.change) for r in result.changes.collect()) == [
        (6, "removed"), (7, "changed"), (8, "changed"), (12, "removed"), (18, "removed"), (24, "removed"), (40, "added")
    ]
    assert set(result.days) == {None, day(1), day(3), day(9)}
    after = _files(path)
    untouched = {f: t for f, t in before.items() if any(f"date=2020-01-0{d}" in f for d in (2, 4, 5, 6))}
    assert untouched and untouched.items() <= after.items()
    copy = lake.read_parquet(spark, path, source.schema).select(*source.columns)
    assert copy.exceptAll(source).isEmpty() and source.exceptAll(copy).isEmpty()
    again = lake_sync.sync_lake(spark, source, path)
    assert again.days == [] and again.changes.isEmpty() and _files(path) == after


def test_repeated_rows_are_counted(spark):
    source = _rows(spark)
    doubled = source.unionByName(source.where("obs_id = 3"))
    assert [r.date for r in lake_sync.differing_days(source, doubled).collect()] == [day(4)]
    shifted = source.withColumn("total_deaths", F.col("total_cases")).withColumn("total_cases", F.lit(None).cast("double"))
    assert lake_sync.differing_days(source, shifted).count() == 7
