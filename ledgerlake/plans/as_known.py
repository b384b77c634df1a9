"""Fact rows with the days on which they were known, so that any past report can be repeated.

A fact row changes when late or revised readings arrive, for its own day or an earlier one. The
table has a row for every version: the values, and the first and last day (``known_from``,
``known_to``) on which the fact, built from all that had arrived by then, held them. The current
version has no ``known_to``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import month_start, utc_date
from ledgerlake.operators import cleanse, facts
from ledgerlake.operators.facts import COUNTERS, DAY, GAUGES, KEY
from ledgerlake.session import stored, temporary_copy
from ledgerlake.sources import lake
from ledgerlake.sources.tables import FACT

VALUES = [c.total for c in COUNTERS] + [g.fact for g in GAUGES]
VERSIONS = T.StructType([FACT[KEY], FACT[DAY], T.StructField("known_from", T.DateType()), T.StructField("known_to", T.DateType()), *(FACT[c] for c in VALUES)])
MONTH = "fact_month"
# Stands for NULL in arrays; smaller than any value, so a maximum skips it.
_NULL = -np.inf


def known_readings(observations: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Silver readings dated ``start`` to ``end``, one per area, day and day from which it counts (``known``).

    A reading counts from the day on which it was stored, but not before its own day or ``start``.
    """
    rows = observations.where(F.col("iso_code").isNotNull() & F.col("date").between(F.lit(start), F.lit(end)))
    known = rows.withColumn("known", F.greatest(utc_date(F.col("loaded_at")), F.col("date"), F.lit(start)))
    schema = T.StructType([*cleanse.SILVER_SCHEMA.fields, T.StructField("known", T.DateType())])
    needed = [c for c in known.columns if c in schema.fieldNames() or c in cleanse.LATEST_FIRST]
    latest = cleanse.latest_per_key(known.select(*needed), ["iso_code", "date", "known"], cleanse.LATEST_FIRST)
    return cleanse.floor_invalid(cleanse.fill_defaults(cleanse.cast_schema(latest, schema), cleanse.SILVER_DEFAULTS), cleanse.SILVER_FLOORS)


def late_arrivals(day: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Days on which a reading arrives whose own day lies before the arrival ahead of it, and day 1.

    Between two of them every reading is news: each fact day changes on the first arrival after it at most.
    """
    arrivals = np.unique(np.append(known, 1))
    previous = np.append(0, arrivals)[np.searchsorted(arrivals, known)]
    return np.unique(np.append(known[day < previous], 1))


def area_versions(day: np.ndarray, known: np.ndarray, values: np.ndarray, seed: np.ndarray | None, days: int) -> np.ndarray:
    """Versions of one area as rows (day, known_from, known_to, values...), days counted from 1; known_to 0 is open.

    ``values`` has a column per reading, totals before gauges. For each late arrival, the facts are
    carried on from the first day that it changes up to the next late one, with all news between them
    at once. A day first repeats the facts known on the last arrival up to it, until the one after it.
    """
    readings, reported = np.full((len(values), days + 1), _NULL), np.zeros(days + 1, dtype=bool)
    held, present, since = readings.copy(), reported.copy(), np.zeros(days + 1, dtype=np.int64)
    prompt, is_prompt = readings.copy(), reported.copy()
    if seed is not None:
        held[:, 0], present[0] = seed, True
    order = np.argsort(known, kind="stable")
    day, known, values = day[order], known[order], values[:, order]
    same_day = day == known
    prompt[:, day[same_day]], is_prompt[day[same_day]] = values[:, same_day], True
    arrivals = np.unique(np.append(known, 1))
    position = np.searchsorted(arrivals, np.arange(days + 1), side="right")
    last_arrival, next_arrival = np.append(0, arrivals)[position], np.append(arrivals, 0)[position]
    starts = late_arrivals(day, known)
    bounds = np.searchsorted(known, starts)
    versions = []
    for start, first, last, end in zip(starts, bounds, [*bounds[1:], len(known)], [*starts[1:], days + 1]):
        at = day[first:last]
        readings[:, at], reported[at] = values[:, first:last], True
        begin, end = at.min(initial=start), min(end, days + 1)
        new = np.concatenate([held[:, begin - 1:begin], readings[:, begin:end]], axis=1)
        new[:4] = np.maximum.accumulate(new[:4], axis=1)
        latest = np.maximum.accumulate(np.where(reported[begin - 1:end], np.arange(end - begin + 1), 0))
        new[4:] = new[4:, latest]
        exists = np.logical_or.accumulate(np.append(present[begin - 1], reported[begin:end]))
        if start < end:
            opened = last_arrival[start:end]
            came, before = is_prompt[opened], new[:, opened - begin]
            held[:4, start:end] = np.maximum(before[:4], prompt[:4, opened])
            held[4:, start:end] = np.where(came, prompt[4:, opened], before[4:])
            present[start:end], since[start:end] = exists[opened - begin] | came, np.arange(start, end)
        new, exists = new[:, 1:], exists[1:]
        old, days_here = held[:, begin:end], np.arange(begin, end)
        changed = exists & (~present[begin:end] | ((old != new) & ~(np.isnan(old) & np.isnan(new))).any(axis=0))
        closed, changed_on = changed & present[begin:end], np.where(days_here < start, start, next_arrival[begin:end])
        versions.append(np.vstack([days_here, since[begin:end], changed_on - 1, old])[:, closed])
        since[begin:end] = np.where(changed, changed_on, since[begin:end])
        held[:, begin:end], present[begin:end] = new, exists
    current = np.vstack([np.arange(days + 1), since, np.zeros(days + 1), held])[:, 1:][:, present[1:]]
    return np.concatenate([*versions, current], axis=1).T


def facts_as_known(observations: DataFrame, allowed: DataFrame, seed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """All versions of all fact rows from ``start`` to ``end``; ``seed`` has the facts of the day before ``start``.

    For any day, the versions known then are the cumulative fact built from what had been stored
    by the end of it. An area's readings are reduced to one per day and day of arrival before they
    are shuffled, and its group is bounded by the calendar, not by how often the area reports.
    """
    days, before = (end - start).days + 1, (start - dt.timedelta(days=1) - dt.date(1970, 1, 1)).days

    def number(column: str):
        return (F.unix_date(column) - before).alias(column)

    readings = cleanse.allowlist_semi_join(known_readings(observations, start, end), allowed).select(
        "iso_code", number("date"), number("known"), *(F.col(c.reading).cast("double").alias(value) for c, value in zip((*COUNTERS, *GAUGES), VALUES))
    )
    seeds = seed.where(F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("iso_code"), F.lit(0).alias("date"), F.lit(0).alias("known"), *(F.col(c).cast("double").alias(c) for c in VALUES)
    )

    def versions(rows: pa.Table) -> pa.Table:
        day, known = rows["date"].to_numpy(), rows["known"].to_numpy()
        values = np.vstack([rows[c].fill_null(_NULL).to_numpy() for c in VALUES])
        is_seed = day == 0
        found = area_versions(day[~is_seed], known[~is_seed], values[:, ~is_seed], values[:, is_seed][:, 0] if is_seed.any() else None, days)
        dates = [pa.array(found[:, i].astype(np.int32) + np.int32(before), mask=found[:, i] == 0).cast(pa.date32()) for i in range(3)]
        measures = [pa.array(found[:, i + 3], mask=found[:, i + 3] == _NULL).cast(pa.float64() if i < 4 else pa.float32()) for i in range(len(VALUES))]
        return pa.Table.from_arrays([pa.repeat(rows["iso_code"][0], len(found)), *dates, *measures], names=VERSIONS.fieldNames())

    return readings.unionByName(seeds).groupBy("iso_code").applyInArrow(versions, VERSIONS)


def write_versions(versions: DataFrame, path: str, up_to: dt.date | None = None) -> None:
    """Store the versions by month of their fact day; with ``up_to``, only what counted on or before that day.

    :func:`learn_day` continues such a table. ``versions`` must then come from what was stored by ``up_to``.
    """
    rows = versions if up_to is None else versions.where(F.col("known_from") <= F.lit(up_to))
    lake.write_parquet(rows.withColumn(MONTH, month_start(F.col(DAY))), path, "overwrite", MONTH)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    return lake.read_parquet(spark, path).select(*VERSIONS.fieldNames())


def known_on(versions: DataFrame, day: dt.date) -> DataFrame:
    """The fact rows as they were known on ``day``."""
    return versions.where((F.col("known_from") <= F.lit(day)) & (F.col("known_to").isNull() | (F.col("known_to") >= F.lit(day)))).select(KEY, DAY, *VALUES)


def learn_day(spark: SparkSession, path: str, observations: DataFrame, allowed: DataFrame, seed: DataFrame, day: dt.date, start: dt.date, end: dt.date) -> None:
    """Add what became known on ``day`` to a table that holds all earlier days of knowledge, ``start`` among them.

    Only areas with a reading that starts to count on ``day`` are built again; all others repeat
    their last fact row on the new day. Only months with a changed row are written. Adding a day
    twice changes nothing.
    """
    arrived = F.greatest(utc_date(F.col("loaded_at")), F.col("date"))
    until = min(day, end)
    areas = observations.where((arrived == F.lit(day)) & F.col("iso_code").isNotNull()).select(F.col("iso_code").alias(KEY)).distinct()
    seen = observations.where(arrived <= F.lit(day)).join(areas, F.col("iso_code") == F.col(KEY), "left_semi")
    readings = cleanse.allowlist_semi_join(cleanse.silver_cleanse(seen), allowed)
    rebuilt = facts.cumulative_fact_backfill(readings, start, until, seed.join(areas, KEY, "left_semi")).select(KEY, DAY, *VALUES)
    current = read_versions(spark, path).where("known_to IS NULL").select(KEY, DAY, *VALUES)
    repeated = current.where(F.col(DAY) == F.lit(day - dt.timedelta(days=1))).join(areas, KEY, "left_anti").withColumn(DAY, F.lit(day)) if day <= end else current.where("false")
    # Rows that the table already holds drop out; what is left is new or changed.
    news = stored(rebuilt.unionByName(repeated).exceptAll(current), "learned-facts")
    months = [r[0] for r in news.select(month_start(F.col(DAY))).distinct().collect()]
    if not months:
        return
    versions = lake.read_parquet(spark, path).where(F.col(MONTH).isin(months))
    keys = news.select(F.col(KEY).alias("_key"), F.col(DAY).alias("_day"))
    marked = versions.join(keys, (F.col(KEY) == F.col("_key")) & (F.col(DAY) == F.col("_day")), "left")
    ended = F.when(F.col("known_to").isNull() & F.col("_key").isNotNull(), F.lit(day - dt.timedelta(days=1))).otherwise(F.col("known_to"))
    opened = news.withColumns({"known_from": F.lit(day), "known_to": F.lit(None).cast("date")})
    merged = marked.withColumn("known_to", ended).select(*VERSIONS.fieldNames()).unionByName(opened)
    with temporary_copy(merged.withColumn(MONTH, month_start(F.col(DAY))), "fact-versions") as rows:
        lake.overwrite_partitions(rows, path, MONTH)
