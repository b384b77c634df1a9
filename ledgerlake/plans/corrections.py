"""Corrections of data that was already published.

* ``restate_late_reports`` brings source rows that the date mark skipped into the lake and
  replaces the published fact rows that they change.
* ``withdraw_reports`` takes reports back, for example those of a faulty load, and corrects or
  removes the fact rows that they influenced.
* ``repair_warehouse`` restores deleted days of a published fact table and removes repeats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators import cleanse, facts
from ledgerlake.operators.facts import COUNTERS, DAY, GAUGES, KEY
from ledgerlake.plans.daily import Lake
from ledgerlake.plans.warehouse import LakeWarehouse
from ledgerlake.session import stored
from ledgerlake.sources import lake
from ledgerlake.sources.tables import FACT, OBSERVATIONS


def restated_rows(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Rows of ``restated`` that ``published`` lacks ('added') or holds with other values ('changed'), NULL equal to NULL."""
    old = facts.published_rows(published).select(F.col(KEY).alias("_k"), F.col(DAY).alias("_d"), F.struct(*facts.MEASURES).alias("_old"))
    compared = restated.join(old, (F.col(KEY) == F.col("_k")) & (F.col(DAY) == F.col("_d")), "left")
    status = F.when(F.col("_k").isNull(), "added").when(~F.struct(*facts.MEASURES).eqNullSafe(F.col("_old")), "changed")
    return compared.select(*FACT.fieldNames(), status.alias("status")).where(F.col("status").isNotNull())


def restate_late_reports(
    spark: SparkSession, source: DataFrame, allowed: DataFrame, seed: DataFrame, zones: Lake, warehouse: LakeWarehouse, start: dt.date, end: dt.date
) -> DataFrame:
    """Add the source rows that bronze lacks, and correct the silver days and facts that they touch.

    Returns the restated fact rows from ``start`` to ``end`` with their ``status``; ``seed``
    holds the facts of the day before ``start``. Only areas with new rows are computed again.
    Bronze receives its rows last: a run that stops before finds the same rows missing and
    does the whole work again, and after a finished run nothing is left to restate.
    """
    bronze = lake.read_parquet(spark, zones.bronze, OBSERVATIONS).select(*OBSERVATIONS.fieldNames())
    late = stored(source.select(*OBSERVATIONS.fieldNames()).join(bronze.select("obs_id"), "obs_id", "left_anti").select(*OBSERVATIONS.fieldNames()), "late-reports")
    # As many values as there are days; they limit the scan to the partitions of these days.
    days = [r.date for r in late.where(F.col("date").isNotNull()).select("date").distinct().collect()]
    if days:
        lake.overwrite_partitions(cleanse.silver_cleanse(bronze.where(F.col("date").isin(days)).unionByName(late)), zones.silver, "date")
    areas = late.where(F.col("iso_code").isNotNull()).select("iso_code").distinct()
    silver = lake.read_parquet(spark, zones.silver, cleanse.SILVER_SCHEMA).join(areas, "iso_code", "left_semi")
    area_seed = seed.join(areas.withColumnRenamed("iso_code", KEY), KEY, "left_semi")
    restated = facts.cumulative_fact_backfill(cleanse.allowlist_semi_join(silver, allowed), start, end, area_seed)
    changes = stored(restated_rows(warehouse.facts(), restated), "restated-facts")
    warehouse.replace_rows(changes.drop("status"))
    lake.write_parquet(late, zones.bronze, "append", "date")
    return changes


def _rebuilt_periods(before: DataFrame, after: DataFrame, touched: DataFrame, seed: DataFrame, start: dt.date, end: dt.date) -> tuple[DataFrame, DataFrame]:
    """Areas' months whose facts can differ between two sets of readings, and their facts from ``after``.

    Those are the months with changed readings (``touched``) and the months after them until the
    totals and gauges agree again.
    """
    new = stored(facts.period_openings(after, start, end, seed), "openings")
    old = facts.period_openings(before, start, end, seed).withColumnRenamed("opening", "old_opening")
    differing = new.join(old, [KEY, "period"], "full").where(~F.col("opening").eqNullSafe(F.col("old_opening"))).select(KEY, "period")
    periods = stored(differing.unionByName(touched).distinct(), "rebuilt-months")
    return periods, facts.period_facts(after, new, periods, start, end)


def withdraw_reports(
    spark: SparkSession, faulty: Column, allowed: DataFrame, seed: DataFrame, zones: Lake, warehouse: LakeWarehouse, start: dt.date, end: dt.date
) -> DataFrame:
    """Take the bronze rows that meet ``faulty`` back, and correct the silver days and facts that they influenced.

    Returns the corrected fact rows from ``start`` to ``end`` ('changed'), and with NULL measures
    those that no longer exist ('removed'). The withdrawn rows move to ``zones.withdrawn``. Where
    an area's day loses its latest report, the latest that remains counts. Facts are built again
    only for the months in which they can differ. Bronze gives up the rows last: a run that stops
    before does the whole work again, and after a finished run nothing is left to withdraw.
    """
    bronze = lake.read_parquet(spark, zones.bronze, OBSERVATIONS).select(*OBSERVATIONS.fieldNames())
    is_faulty = F.coalesce(faulty, F.lit(False))
    withdrawn = stored(bronze.where(is_faulty), "withdrawn-reports")
    days = [r.date for r in withdrawn.select("date").distinct().collect()]
    dated = [d for d in days if d is not None]
    earlier = lake.read_parquet_if_exists(spark, zones.withdrawn, OBSERVATIONS)
    lake.write_parquet(withdrawn if earlier is None else withdrawn.join(earlier.select("obs_id"), "obs_id", "left_anti").select(*OBSERVATIONS.fieldNames()), zones.withdrawn, "append")
    of_these_days = F.col("date").isin(dated) | (F.col("date").isNull() & F.lit(None in days))
    remaining = stored(bronze.where(of_these_days & ~is_faulty), "remaining-reports")
    corrected = stored(cleanse.silver_cleanse(remaining), "corrected-readings")

    areas = withdrawn.where(F.col("iso_code").isNotNull()).select("iso_code").distinct()
    silver = cleanse.allowlist_semi_join(lake.read_parquet(spark, zones.silver, cleanse.SILVER_SCHEMA).join(areas, "iso_code", "left_semi"), allowed)
    after = silver.where(~F.col("date").isin(dated)).unionByName(cleanse.allowlist_semi_join(corrected.join(areas, "iso_code", "left_semi"), allowed))
    touched = withdrawn.where(F.col("date").between(F.lit(start), F.lit(end)) & F.col("iso_code").isNotNull()).select(
        F.col("iso_code").alias(KEY), facts.period_start(F.col("date"), start).alias("period")
    )
    area_seed = seed.join(areas.withColumnRenamed("iso_code", KEY), KEY, "left_semi")
    periods, rebuilt = _rebuilt_periods(silver, after, touched, area_seed, start, end)
    published = facts.published_rows(warehouse.facts().where(F.col(DAY).between(F.lit(start), F.lit(end)))).withColumn("period", facts.period_start(F.col(DAY), start))
    old = published.join(periods, [KEY, "period"], "left_semi").select(KEY, DAY, F.struct(*facts.MEASURES).alias("_old"))
    compared = old.join(rebuilt.select(KEY, DAY, F.struct(*facts.MEASURES).alias("_new")), [KEY, DAY], "left")
    status = F.when(F.col("_new").isNull(), "removed").when(~F.col("_new").eqNullSafe(F.col("_old")), "changed")
    changes = stored(compared.select(KEY, DAY, "_new.*", status.alias("status")).where("status IS NOT NULL").select(*FACT.fieldNames(), "status"), "corrected-facts")

    warehouse.replace_rows(changes.where("status = 'changed'").drop("status"), changes.where("status = 'removed'"))
    _replace_days(spark, corrected, zones.silver, dated, cleanse.SILVER_SCHEMA)
    _replace_days(spark, remaining, zones.bronze, days, OBSERVATIONS)
    return changes


def _replace_days(spark: SparkSession, rows: DataFrame, path: str, days: list[dt.date | None], schema) -> None:
    """Let ``rows`` be all that a table partitioned by date holds of ``days``."""
    lake.overwrite_partitions(rows, path, "date")
    for gone in set(days) - {r.date for r in rows.select("date").distinct().collect()}:
        lake.clear_partition(spark, path, "date", gone, schema)


def complete_days(published: DataFrame) -> DataFrame:
    """One fact row per area and day, from the area's first published day to the last day of the table.

    The total of a missing day is taken from the day after it (its total minus its increase),
    if that day is published, and never falls below an earlier total. Increases follow from
    the totals; the increase of an area's first day stays. Missing days repeat the gauges of
    the day before them. Rows without area or day take no part.
    """
    rows = facts.published_rows(published)
    last_day = rows.agg(F.max(DAY)).first()[0]
    by_day = Window.partitionBy(KEY).orderBy(DAY)
    following = rows.select(
        "*", F.lag(DAY).over(by_day).isNull().alias("_first"), F.lead(DAY).over(by_day).alias("_next"),
        *[F.lead(F.col(c.total) - F.col(c.new)).over(by_day).alias(f"_before_{c.total}") for c in COUNTERS],
    )
    until = F.coalesce(F.date_sub("_next", 1), F.lit(last_day).cast("date"))
    days = following.select("*", F.explode(F.sequence(F.col(DAY), until)).alias("_day"))
    is_published = F.col("_day") == F.col(DAY)
    readings = days.select(
        KEY, F.col("_day").alias(DAY), (is_published & F.col("_first")).alias("_first"), *[c.new for c in COUNTERS], *[g.fact for g in GAUGES],
        *[F.when(is_published, F.col(c.total)).when(F.date_add("_day", 1) == F.col("_next"), F.col(f"_before_{c.total}")).alias(c.total) for c in COUNTERS],
    )
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = readings.select(KEY, DAY, "_first", *[c.new for c in COUNTERS], *[g.fact for g in GAUGES], *[F.max(c.total).over(so_far).alias(c.total) for c in COUNTERS])
    increases = {c.new: F.when(F.col("_first"), F.col(c.new)).otherwise(F.col(c.total) - F.coalesce(F.lag(c.total).over(by_day), F.lit(0.0))) for c in COUNTERS}
    return totals.select(*[increases.get(name, F.col(name)).alias(name) for name in FACT.fieldNames()])


def repair_warehouse(spark: SparkSession, warehouse: LakeWarehouse) -> DataFrame:
    """Replace the published facts by their complete days; rows without area or day move to a table of their own.

    A second repair changes nothing. Returns the published facts.
    """
    published = warehouse.facts()
    unkeyed = published.where(F.col(KEY).isNull() | F.col(DAY).isNull())
    if not unkeyed.isEmpty():
        lake.write_parquet(unkeyed, warehouse.set_aside_path, "append")
    warehouse.replace_facts(complete_days(published))
    return warehouse.facts()
