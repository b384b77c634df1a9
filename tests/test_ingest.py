"""Bronze ingestion: bootstrap, high-water-mark increments, snapshot refresh and latest-version merge."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import ingest
from ledgerlake.sources import lake
from ledgerlake.sources.tables import OBSERVATIONS
from tests.helpers import day, observations, ts


def _scratch():
    return tempfile.mkdtemp(prefix="ledgerlake-ingest-")


def _days(spark, path):
    return sorted(r.date.day for r in lake.read_parquet(spark, path, OBSERVATIONS).collect())


def test_bootstrap_then_increments_skip_late_rows(spark):
    path = os.path.join(_scratch(), "bronze")
    run1 = observations(spark, [(1, "A", day(1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (2, "A", day(2), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)])
    r = ingest.ingest_by_mark(spark, run1, path)
    assert r.bootstrapped and r.appended == 2 and _days(spark, path) == [1, 2]
    files_before = sorted(os.listdir(path))
    r = ingest.ingest_by_mark(spark, run1, path)
    assert (r.appended, r.mark) == (0, day(2)) and sorted(os.listdir(path)) == files_before
    run3 = run1.unionByName(observations(spark, [(3, "A", day(2), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (4, "A", day(3), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]))
    r = ingest.ingest_by_mark(spark, run3, path)
    assert r.appended == 1 and _days(spark, path) == [1, 2, 3]


def test_folder_without_commit_marker_is_bootstrapped_again(spark):
    root = _scratch()
    path = os.path.join(root, "bronze")
    os.makedirs(os.path.join(path, "date=2020-01-01"))
    rows = observations(spark, [(1, "A", day(1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)])
    assert ingest.ingest_by_mark(spark, rows, path).bootstrapped
    assert not ingest.bronze_committed(spark, os.path.join(root, "bron"))


def test_snapshot_refresh_carries_removals(spark):
    path = os.path.join(_scratch(), "allowed")
    ingest.refresh_snapshot(spark.createDataFrame([("A",), ("B",), ("B",)], "iso_code string"), path)
    ingest.refresh_snapshot(spark.createDataFrame([("A",), (None,)], "iso_code string"), path)
    assert sorted((r.iso_code or "") for r in spark.read.parquet(path).collect()) == ["", "A"]


def _versions(spark):
    # made-up revisions of two area-days, stored at different times
    return observations(spark, [
        (1, "A", day(1), 1.0, 1.0, 1.0, 10.0, 1.0, 1.0, ts(day(1))),
        (2, "A", day(1), 1.0, 1.0, 1.0, 11.0, 1.0, 1.0, ts(day(3))),
        (3, "A", day(1), 1.0, 1.0, 1.0, 12.0, 1.0, 1.0, ts(day(2))),
        (4, "B", day(1), 1.0, 1.0, 1.0, 20.0, 1.0, 1.0, ts(day(2))),
        (5, "B", day(1), 1.0, 1.0, 1.0, 21.0, 1.0, 1.0, ts(day(2))),
        (6, "A", day(2), 1.0, 1.0, 1.0, 30.0, 1.0, 1.0, ts(day(9))),
        (7, None, day(2), 1.0, 1.0, 1.0, 40.0, 1.0, 1.0, ts(day(2))),
        (8, "A", None, 1.0, 1.0, 1.0, 50.0, 1.0, 1.0, ts(day(2))),
    ])


def _merged(spark, path):
    return sorted((r.iso_code, r.date.day, r.obs_id) for r in lake.read_parquet(spark, path, OBSERVATIONS).collect())


def test_merge_latest_is_order_independent_and_idempotent(spark):
    rows = _versions(spark)
    expected = [("A", 1, 2), ("A", 2, 6), ("B", 1, 5)]
    one = os.path.join(_scratch(), "one")
    ingest.merge_latest(spark, rows, one)
    assert _merged(spark, one) == expected
    batches = os.path.join(_scratch(), "batches")
    for ids in ([6, 2], [1, 5, 8], [3, 4, 7]):
        ingest.merge_latest(spark, rows.where(F.col("obs_id").isin(ids)), batches)
    assert _merged(spark, batches) == expected
    ingest.merge_latest(spark, rows, batches)
    assert _merged(spark, batches) == expected


def test_an_append_stopped_while_committing_is_completed(spark, monkeypatch):
    path = os.path.join(_scratch(), "bronze")
    source = observations(spark, [(i, "A", day(i), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for i in (1, 2, 3)])
    ingest.ingest_by_mark(spark, source.where("obs_id = 1"), path)
    write = lake.overwrite_partitions

    def stops_halfway(df, *args):
        write(df.where("obs_id = 3"), *args)
        raise OSError("made-up stop for the test")

    monkeypatch.setattr(lake, "overwrite_partitions", stops_halfway)
    with pytest.raises(OSError):
        ingest.ingest_by_mark(spark, source, path)
    assert _days(spark, path) == [1, 3]
    monkeypatch.setattr(lake, "overwrite_partitions", write)
    assert ingest.ingest_by_mark(spark, source, path).mark == day(1)
    assert _days(spark, path) == [1, 2, 3]
    assert ingest.ingest_by_mark(spark, source, path).mark == day(3)


def test_merges_leave_no_copies_behind(spark, tmp_path):
    from ledgerlake.session import checkpoint_root

    def copies():
        root = checkpoint_root(spark).removeprefix("file:")
        return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names}

    before = copies()
    rows = observations(spark, [(1, "A", day(1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)])
    for _ in range(3):
        ingest.merge_latest(spark, rows, str(tmp_path / "bronze"))
    assert copies() <= before


def test_new_rows_are_not_kept_in_memory(spark, monkeypatch):
    source = observations(spark, [(i, "A", day(i), 0.0, 1.0, 1.0, 1.0, 0.0, 0.0) for i in (1, 2, 3)])
    path = _scratch() + "/bronze"
    ingest.ingest_by_mark(spark, source.where("obs_id = 1"), path)

    def persist(*_):
        raise AssertionError("kept in memory")

    monkeypatch.setattr(type(source), "persist", persist)
    assert ingest.ingest_by_mark(spark, source, path) == ingest.IngestResult(day(1), 2, False)
    assert ingest.ingest_by_mark(spark, source, path) == ingest.IngestResult(day(3), 0, False)


def test_rows_appended_to_one_folder_are_counted(spark):
    source = observations(spark, [(i, "A", day(i), 0.0, 1.0, 1.0, 1.0, 0.0, 0.0) for i in (1, 2, 3)])
    path = _scratch() + "/bronze"
    ingest.ingest_by_mark(spark, source.where("obs_id = 1"), path, partition_by=None)
    assert ingest.ingest_by_mark(spark, source, path, partition_by=None).appended == 2
    assert _days(spark, path) == [1, 2, 3]
