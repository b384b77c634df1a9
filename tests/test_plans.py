"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from ledgerlake.jobs import reports
from ledgerlake.jobs.common import cleansed_readings


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.top10_areas_daily_new_cases(spark, small_dir))
    assert "WindowGroupLimit" in plan and ", Partial" in plan and ", Final" in plan


def test_latest_row_pick_aggregates_partially_before_the_shuffle(spark, small_dir):
    plan = _plan(cleansed_readings(spark, small_dir))
    assert "partial_max(struct(loaded_at" in plan


def test_no_python_in_reports(spark, small_dir):
    for job in (reports.monthly_continent_summary, reports.doubling_time, reports.duplicate_report_summary):
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_one_published_day_is_read_by_partition_pruning(spark):
    import datetime as dt
    import tempfile

    from pyspark.sql import functions as F

    from ledgerlake.plans.warehouse import LakeWarehouse
    from ledgerlake.sources.tables import FACT
    from tests.helpers import fact_row

    wh = LakeWarehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-prune-"))
    wh.initialise(spark.createDataFrame([fact_row("A", dt.date(2020, 1, d), float(d)) for d in range(1, 6)], FACT))
    plan = wh.facts().where(F.col("dim_date") == F.lit(dt.date(2020, 1, 3)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dim_date" in plan and "(dim_date#" in plan
    assert [r.m_total_cases for r in wh.day_facts(dt.date(2020, 1, 3)).collect()] == [3.0]
