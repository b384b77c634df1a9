"""JDBC source and warehouse on an in-process Derby database (no server, no port)."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlake.sources import jdbc
from ledgerlake.sources.tables import FACT
from tests.helpers import day, fact_row, observations

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture
def url(spark):
    home = tempfile.mkdtemp(prefix="ledgerlake-derby-")
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.system.home", home)
    return f"jdbc:derby:memory:db{uuid.uuid4().hex[:8]};create=true"


def test_parallel_range_read_with_pushed_day_filter(spark, url):
    rows = observations(spark, [(i, "A", day(1 + i % 3), 1.0, 1.0, 1.0, float(i), 1.0, 1.0) for i in range(1, 31)])
    jdbc.append(rows.select("obs_id", "date", "total_cases"), url, "OBS", DRIVER)
    df = jdbc.read_day(spark, url, "OBS", "date", day(2), DRIVER, partition_column="obs_id", num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    assert sorted(r.obs_id for r in df.collect()) == [i for i in range(1, 31) if 1 + i % 3 == 2]
    assert "PushedFilters: [*IsNotNull(date), *EqualTo(date," in df._jdf.queryExecution().executedPlan().toString()


def test_warehouse_replaces_a_day_in_one_transaction(spark, url):
    wh = jdbc.JdbcWarehouse(spark, url, "FACT", "DIM", "REPORTS", DRIVER)
    jdbc.append(spark.createDataFrame([fact_row("A", day(13), 1.0), fact_row("A", day(14), 2.0)], FACT), url, "FACT", DRIVER)
    new = spark.createDataFrame([fact_row("A", day(15), 3.0)], FACT)
    wh.publish_day(new, day(15))
    wh.publish_day(new, day(15))
    assert sorted(r.dim_date.day for r in wh.facts().collect()) == [13, 14, 15]
    assert wh.last_day() == day(15) and wh.has_day(day(14))
    broken = new.withColumn("m_total_cases", F.raise_error(F.lit("made-up failure for the test")).cast("double"))
    with pytest.raises(Exception):
        wh.publish_day(broken, day(15))
    assert sorted(r.dim_date.day for r in wh.facts().collect()) == [13, 14, 15]


def test_query_scan(spark, url):
    jdbc.append(spark.createDataFrame([(1,), (2,)], "n int"), url, "NUMS", DRIVER)
    assert jdbc.read_query(spark, url, 'SELECT "n" * 10 AS "m" FROM NUMS', DRIVER).agg(F.sum("m")).first()[0] == 30


def test_daily_run_into_a_database_warehouse(spark, url):
    from ledgerlake.plans import daily
    from tests.helpers import snapshots

    wh = jdbc.JdbcWarehouse(spark, url, "FACT", "DIM", "REPORTS", DRIVER)
    jdbc.append(spark.createDataFrame([fact_row("A", day(14), 2.0)], FACT), url, "FACT", DRIVER)
    obs = observations(spark, [(1, "A", day(15), 1.0, 10.0, 1.0, 7.0, 1.0, 12.0), (2, "B", day(15), 1.0, 10.0, 1.0, 3.0, 1.0, 1.0)])
    allowed = spark.createDataFrame([("A", None, None), ("B", None, None)], "iso_code string, listed_on date, note string")
    zones = daily.Lake(tempfile.mkdtemp(prefix="ledgerlake-lake-"))
    snaps = snapshots(spark, [(day(1), "A", 100.0), (day(1), "B", 50.0)])
    result = daily.run_daily(spark, obs, allowed, snaps, zones, wh, day(15), day(31))
    assert result.published
    got = sorted((r.dim_iso_code, r.m_total_cases, r.m_new_cases) for r in wh.facts().where(F.col("dim_date") == F.lit(day(15))).collect())
    assert got == [("A", 7.0, 5.0), ("B", 3.0, 3.0)]
    assert wh.reports().where(F.col("passed") == F.lit(False)).count() == 0
    assert sorted(r.iso_code for r in spark.read.jdbc(url, "DIM", properties=DRIVER).collect()) == ["A", "B"]


def test_incremental_ingest_from_a_database_source(spark, url):
    import os

    from ledgerlake.operators import ingest
    from ledgerlake.operators.cleanse import newer_than_mark

    rows = observations(spark, [(i, "A", day(i), 1.0, 1.0, 1.0, float(i), 1.0, 1.0) for i in range(1, 6)])
    jdbc.append(rows.select("obs_id", "iso_code", "date", "total_cases").where(F.col("obs_id") <= 3), url, "SRC", DRIVER)
    source = jdbc.read_table(spark, url, "SRC", DRIVER, partition_column="obs_id", num_partitions=2)
    bronze = os.path.join(tempfile.mkdtemp(prefix="ledgerlake-bronze-"), "bronze")
    assert ingest.ingest_by_mark(spark, source, bronze).appended == 3
    jdbc.append(rows.select("obs_id", "iso_code", "date", "total_cases").where(F.col("obs_id") > 3), url, "SRC", DRIVER)
    result = ingest.ingest_by_mark(spark, source, bronze)
    assert (result.mark, result.appended) == (day(3), 2)
    plan = newer_than_mark(source, "date", day(3))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [*IsNotNull(date), *GreaterThan(date," in plan
    assert spark.read.parquet(bronze).count() == 5
