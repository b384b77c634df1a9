"""Restating late reports and repairing the published facts, on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import cleanse, facts
from ledgerlake.plans import corrections
from ledgerlake.plans.daily import Lake
from ledgerlake.plans.warehouse import LakeWarehouse
from ledgerlake.sources import lake
from ledgerlake.sources.tables import FACT, OBSERVATIONS
from tests.helpers import day, observations, silver, ts


def _fact(code, d, total, new, rate=1.0):
    return (code, d, total, new, 0.0, 0.0, None, None, 0.0, 0.0, rate, 5.0)


@pytest.fixture
def published(spark):
    """A lake and a warehouse up to 4 January, and the source with three rows more."""
    root = tempfile.mkdtemp(prefix="ledgerlake-corrections-")
    source = observations(spark, [
        (1, "A", day(1), 0.0, 5.0, 1.0, 10.0, 0.0, 0.0),
        (2, "A", day(3), 0.0, 5.0, 1.0, 20.0, 0.0, 0.0),
        (3, "B", day(1), 0.0, 5.0, 1.0, 7.0, 0.0, 0.0),
        (4, "A", day(2), 0.0, 5.0, 1.0, 15.0, 0.0, 0.0, ts(day(20))),
        (5, "C", day(4), 0.0, 5.0, 1.0, 1.0, 0.0, 0.0, ts(day(20))),
        (6, None, None, 0.0, 5.0, 1.0, 1.0, 0.0, 0.0, ts(day(20))),
    ])
    allowed = spark.createDataFrame([("A",), ("B",), ("C",)], "iso_code string")
    seed = spark.createDataFrame([], FACT)
    zones, warehouse = Lake(f"{root}/lake"), LakeWarehouse(spark, f"{root}/warehouse")
    known = source.where("obs_id <= 3")
    lake.write_parquet(known, zones.bronze, "overwrite", "date")
    lake.write_parquet(cleanse.silver_cleanse(known), zones.silver, "overwrite", "date")
    warehouse.initialise(facts.cumulative_fact_backfill(cleanse.silver_cleanse(known), day(1), day(4), seed))
    return source, allowed, seed, zones, warehouse


def _restate(spark, published):
    source, allowed, seed, zones, warehouse = published
    changes = corrections.restate_late_reports(spark, source, allowed, seed, zones, warehouse, day(1), day(4))
    return sorted((r.dim_iso_code, r.dim_date.day, r.m_total_cases, r.m_new_cases, r.status) for r in changes.collect())


def test_late_reports_change_only_their_facts_and_only_once(spark, published):
    _, _, _, zones, warehouse = published
    assert _restate(spark, published) == [("A", 2, 15.0, 5.0, "changed"), ("A", 3, 20.0, 5.0, "changed"), ("C", 4, 1.0, 1.0, "added")]
    assert _restate(spark, published) == []
    totals = sorted((r.dim_iso_code, r.dim_date.day, r.m_total_cases) for r in warehouse.facts().collect())
    assert totals == [("A", 1, 10.0), ("A", 2, 15.0), ("A", 3, 20.0), ("A", 4, 20.0), ("B", 1, 7.0), ("B", 2, 7.0), ("B", 3, 7.0), ("B", 4, 7.0), ("C", 4, 1.0)]
    assert sorted(r.obs_id for r in lake.read_parquet(spark, zones.bronze, OBSERVATIONS).collect()) == [1, 2, 3, 4, 5, 6]


def test_a_restatement_that_stopped_before_bronze_is_done_again(spark, published, monkeypatch):
    *_, zones, warehouse = published
    write = lake.write_parquet

    def stop_at_bronze(df, path, *args):
        if path == zones.bronze:
            raise OSError("stopped")
        write(df, path, *args)

    monkeypatch.setattr(lake, "write_parquet", stop_at_bronze)
    with pytest.raises(OSError):
        _restate(spark, published)
    monkeypatch.undo()
    assert _restate(spark, published) == []
    assert warehouse.facts().where("dim_iso_code = 'A' AND m_total_cases = 15").count() == 1
    assert lake.read_parquet(spark, zones.bronze, OBSERVATIONS).count() == 6


def test_withdrawn_reports_change_or_remove_their_facts(spark, published, monkeypatch):
    source, allowed, seed, zones, warehouse = published
    monkeypatch.setattr(corrections.facts, "cumulative_fact_backfill", None)
    # Taken back: the only report of A's 3 January, and all of B.
    faulty = "obs_id IN (2, 3)"

    def withdraw():
        changes = corrections.withdraw_reports(spark, F.expr(faulty), allowed, seed, zones, warehouse, day(1), day(4))
        return sorted((r.dim_iso_code, r.dim_date.day, r.m_total_cases, r.m_new_cases, r.status) for r in changes.collect())

    assert withdraw() == [("A", 3, 10.0, 0.0, "changed"), ("A", 4, 10.0, 0.0, "changed"), *(("B", d, None, None, "removed") for d in range(1, 5))]
    assert sorted((r.dim_iso_code, r.dim_date.day, r.m_total_cases) for r in warehouse.facts().collect()) == [("A", d, 10.0) for d in range(1, 5)]
    assert [r.obs_id for r in lake.read_parquet(spark, zones.bronze, OBSERVATIONS).collect()] == [1]
    assert sorted(r.obs_id for r in lake.read_parquet(spark, zones.withdrawn, OBSERVATIONS).collect()) == [2, 3]
    assert lake.read_parquet(spark, zones.silver, cleanse.SILVER_SCHEMA).count() == 1
    assert withdraw() == []


def test_months_continued_from_their_opening_equal_the_backfill(spark):
    rng = random.Random(2)
    start, end = day(10), dt.date(2020, 5, 20)
    rows = [(code, start + dt.timedelta(days=n), *(float(rng.randint(0, 50)) for _ in range(6))) for code in "ABC" for n in range(131) if rng.random() < (0.04 if code == "C" else 0.3)]
    readings, seed = silver(spark, rows), spark.createDataFrame([_fact("A", day(9), 30.0, None), _fact("D", day(9), None, None)], FACT)
    openings = facts.period_openings(readings, start, end, seed)
    whole = facts.cumulative_fact_backfill(readings, start, end, seed)
    months = whole.select("dim_iso_code", facts.period_start(F.col("dim_date"), start).alias("period")).distinct()
    assert set(facts.period_facts(readings, openings, months, start, end).collect()) == set(whole.collect())


def test_repair_restores_days_and_sets_rows_without_key_aside(spark):
    warehouse = LakeWarehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-repair-"))
    warehouse.initialise(spark.createDataFrame([
        _fact("A", day(1), 10.0, 4.0), _fact("A", day(1), 9.0, None),
        # 2 and 3 January are gone: the 3rd had 30 - 5 cases, the 2nd is not known
        _fact("A", day(4), 30.0, 5.0, 2.0),
        _fact("B", day(3), None, None), _fact(None, day(2), 1.0, 1.0), _fact("A", None, 1.0, 1.0), _fact(None, day(9), 1.0, 1.0),
    ], FACT))

    def repaired():
        rows = corrections.repair_warehouse(spark, warehouse).collect()
        return sorted((r.dim_iso_code, r.dim_date.day, r.m_total_cases, r.m_new_cases, r.m_reproduction_rate) for r in rows)

    expected = [
        ("A", 1, 10.0, 4.0, 1.0), ("A", 2, 10.0, 0.0, 1.0), ("A", 3, 25.0, 15.0, 1.0), ("A", 4, 30.0, 5.0, 2.0),
        ("B", 3, None, None, 1.0), ("B", 4, None, None, 1.0),
    ]
    assert repaired() == expected
    assert repaired() == expected
    assert lake.read_parquet(spark, warehouse.set_aside_path).count() == 3


def test_a_failed_repair_leaves_the_published_facts(spark):
    warehouse = LakeWarehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-repair-"))
    warehouse.initialise(spark.createDataFrame([_fact("A", day(1), 10.0, 4.0)], FACT))
    with pytest.raises(Exception, match="broken row"):
        warehouse.replace_facts(warehouse.facts().withColumn("dim_iso_code", F.raise_error(F.lit("broken row")).cast("string")))
    assert [r.m_total_cases for r in warehouse.facts().collect()] == [10.0]
