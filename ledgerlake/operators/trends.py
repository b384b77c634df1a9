"""Analyses of how case counts develop: waves, effects of policy changes, late knowledge of totals.

All of them are windows per area, whose size is bounded by the number of days, after
aggregates that are partial on the map side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_date, week_start
from ledgerlake.session import in_small_parts

KEY = "dim_iso_code"
DAY = "dim_date"


def _by_day():
    """An area's rows in order of their days; all windows use this one order, so that rows are sorted once."""
    return Window.partitionBy(KEY).orderBy(F.unix_date(F.col(DAY)))


def _days_around(first: int, last: int):
    """Window over the same area's rows dated ``first`` to ``last`` days after the current one."""
    return _by_day().rangeBetween(first, last)


def _first_row() -> Column:
    """True on an area's first fact row, whose increase can hold all earlier cases."""
    return F.lag(F.lit(1)).over(_by_day()).isNull()


def epidemic_waves(facts: DataFrame, high_part: int = 10, quiet_days: int = 14) -> DataFrame:
    """One row per wave of an area: its first and last high day, new cases and peak.

    A day is high when the area's cases of the week up to it reach one ``high_part``-th
    of its highest week; high days at most ``quiet_days`` apart belong to one wave. The
    first fact row of an area is left out and NULL increases count as 0.
    """
    area = Window.partitionBy(KEY)
    by_day = _by_day()
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A running value from the last day backwards; a window up to the last row would go through all of them for every day.
    from_here = area.orderBy(F.unix_date(F.col(DAY)).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = facts.select(KEY, DAY, F.coalesce("m_new_cases", F.lit(0.0)).alias("new_cases"), _first_row().alias("first")).where(~F.col("first"))
    weeks = days.withColumn("week_cases", F.sum("new_cases").over(_days_around(-6, 0))).withColumn("highest", F.max("week_cases").over(area))
    high = weeks.where(F.col("highest") > 0).withColumn("high_day", F.when(F.col("week_cases") * high_part >= F.col("highest"), F.col(DAY)))
    before = F.last("high_day", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("high_day").isNotNull() & (before.isNull() | (F.datediff("high_day", before) > quiet_days))
    numbered = high.withColumn("starts", starts.cast("int")).withColumn("wave", F.sum("starts").over(so_far))
    # A day between two high days counts only if both belong to the same wave.
    next_wave = F.last(F.when(F.col("high_day").isNotNull(), F.col("wave")), ignorenulls=True).over(from_here)
    inside = numbered.withColumn("next_wave", next_wave).where(F.col("wave") == F.col("next_wave"))
    peak = F.max(F.struct("week_cases", (-F.unix_date(DAY)).alias("earliest"), F.col(DAY).alias("day")))
    return inside.groupBy(KEY, "wave").agg(
        F.min("high_day").alias("start_date"), F.max("high_day").alias("end_date"), F.sum("new_cases").alias("new_cases"), peak.alias("peak"),
    ).select(
        KEY, F.col("wave").cast("int").alias("wave"), "start_date", "end_date", "new_cases",
        F.col("peak.day").alias("peak_date"), F.col("peak.week_cases").alias("peak_week_cases"),
    )


def tightening_effect(facts: DataFrame, days: int = 7, delay_days: int = 14) -> DataFrame:
    """Mean daily new cases before and after each rise of an area's stringency index.

    The index is compared with the last known one (NULL and negative values are unknown).
    The means cover the ``days`` days before the rise and as many from ``delay_days`` after
    it; each is NULL unless all its days have a value. The first fact row of an area has none.
    """
    earlier = _by_day().rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("m_stringency_index") >= 0, F.col("m_stringency_index"))

    def mean(first: int, last: int) -> Column:
        around = _days_around(first, last)
        return F.when(F.count("cases").over(around) == days, F.avg("cases").over(around))

    prepared = facts.select(KEY, DAY, known.alias("new_index"), F.when(~_first_row(), F.col("m_new_cases")).alias("cases"))
    compared = prepared.select(
        KEY, DAY, F.last("new_index", ignorenulls=True).over(earlier).alias("old_index"), "new_index",
        mean(-days, -1).alias("before_avg"), mean(delay_days, delay_days + days - 1).alias("after_avg"),
    )
    ratio = F.when(F.col("before_avg") > 0, F.col("after_avg") / F.col("before_avg"))
    return compared.where(F.col("new_index") > F.col("old_index")).withColumn("change_ratio", ratio)


def totals_by_reporting_lag(observations: DataFrame, start: dt.date, end: dt.date, lags: Sequence[int] = (1, 3, 7, 14, 30)) -> DataFrame:
    """For every day and lag: the case total known that many days later, beside the final one.

    An area's total on a day is its largest reading dated up to it; the known total counts
    only rows stored by the end of the day plus the lag. A row thus starts to count on the
    later of its date and its storage day minus the lag. Per area and lag only the days on
    which the total rises are kept, and their rises are summed up over the days.
    """
    stored = observations.where(F.col("iso_code").isNotNull() & F.col("date").isNotNull() & F.col("total_cases").isNotNull()).groupBy(
        "iso_code", "date", utc_date(F.col("loaded_at")).alias("stored")
    ).agg(F.max("total_cases").alias("total"))
    # Dealt by area before every row is repeated for each lag; all later steps of an area stay in its part.
    readings = in_small_parts(stored, "iso_code")
    # The lag NULL stands for the final total, which counts rows whenever they were stored.
    each_lag = F.explode(F.array(*map(F.lit, lags), F.lit(None).cast("int"))).alias("lag_days")
    counted = readings.select("iso_code", "date", "stored", "total", each_lag).select(
        "iso_code", "lag_days", F.greatest("date", F.date_sub("stored", F.col("lag_days")), F.lit(start)).alias("day"), "total"
    )
    per_day = counted.where(F.col("day") <= F.lit(end)).groupBy("iso_code", "lag_days", "day").agg(F.max("total").alias("total"))
    earlier = Window.partitionBy("iso_code", "lag_days").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.withColumn("before", F.max("total").over(earlier))
    rises = before.where(F.col("before").isNull() | (F.col("total") > F.col("before"))).groupBy("lag_days", "day").agg(
        F.count_if(F.col("before").isNull()).alias("areas"), F.sum(F.col("total") - F.coalesce("before", F.lit(0.0))).alias("cases")
    )
    calendar = observations.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")).select("day", each_lag)
    every_day = calendar.select("day", "lag_days", F.lit(0).cast("long").alias("areas"), F.lit(0.0).alias("cases")).unionByName(rises)
    so_far = Window.partitionBy("lag_days").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = every_day.groupBy("lag_days", "day").agg(F.sum("areas").alias("areas"), F.sum("cases").alias("cases")).select(
        "lag_days", "day", F.sum("areas").over(so_far).alias("areas"), F.sum("cases").over(so_far).alias("cases")
    )
    final = sums.where(F.col("lag_days").isNull()).select("day", F.col("areas").alias("final_areas"), F.col("cases").alias("final_cases"))
    return sums.where(F.col("lag_days").isNotNull()).join(final, "day").select(
        F.col("day").alias("date"), "lag_days", F.col("areas").alias("known_areas"), "final_areas", F.col("cases").alias("known_cases"), "final_cases",
        F.when(F.col("final_cases") > 0, F.col("cases") / F.col("final_cases")).alias("known_share"),
    )


def spread_backlogs(facts: DataFrame, readings: DataFrame) -> DataFrame:
    """Daily new cases (``spread_new_cases``) with each reported increase spread over the days since the last report.

    An area's totals are known on its first fact day and wherever its reading is the fact's total
    (``readings`` are allowed silver readings). A monotone cubic curve goes through them: its slope
    at a known total is the weighted harmonic mean of the daily increases around it, and 0 beside
    a stretch without increase, so the curve never falls. Days after the last known total have 0,
    and the first day keeps its increase as it is.
    """
    reported = readings.select(F.col("iso_code").alias(KEY), F.col("date").alias(DAY), F.col("total_cases").alias("reported"))
    area = Window.partitionBy(KEY)
    rows = facts.select(KEY, DAY, "m_total_cases", "m_new_cases").join(reported, [KEY, DAY], "left").select(
        "*", F.min(DAY).over(area).alias("first_day"), F.max(DAY).over(area).alias("last_day")
    )
    by_day = area.orderBy(DAY)
    known = rows.where((F.col(DAY) == F.col("first_day")) | (F.col("reported") == F.col("m_total_cases"))).withColumn(
        "total", F.greatest(F.coalesce("m_total_cases", F.lit(0.0)), F.lit(0.0))
    )
    steps = known.select("*", F.lead(DAY).over(by_day).alias("next_day"), F.lead("total").over(by_day).alias("next_total")).withColumn(
        "days", F.datediff("next_day", DAY).cast("double")
    ).withColumn("rate", (F.col("next_total") - F.col("total")) / F.col("days"))
    days_before, rate_before = F.lag("days").over(by_day), F.lag("rate").over(by_day)
    mean = 3 * (days_before + F.col("days")) / ((days_before + 2 * F.col("days")) / rate_before + (2 * days_before + F.col("days")) / F.col("rate"))
    slope = F.when(rate_before.isNull(), F.col("rate")).when(F.col("rate").isNull(), rate_before).when((rate_before == 0) | (F.col("rate") == 0), 0.0).otherwise(mean)
    curves = steps.withColumn("slope", slope).withColumn("next_slope", F.lead("slope").over(by_day))

    def total_on(day: Column) -> Column:
        x = F.datediff(day, F.col(DAY)) / F.col("days")
        return (
            F.col("total") * (1 + 2 * x) * (1 - x) * (1 - x) + F.col("next_total") * x * x * (3 - 2 * x)
            + F.col("days") * x * (1 - x) * (F.col("slope") * (1 - x) - F.col("next_slope") * x)
        )

    is_first = F.col(DAY) == F.col("first_day")
    begin, end = F.when(is_first, F.col(DAY)).otherwise(F.date_add(DAY, 1)), F.coalesce("next_day", "last_day")
    spread = curves.where(begin <= end).select("*", F.explode(F.sequence(begin, end)).alias("_day"))
    increase = F.when(F.col("next_day").isNull(), 0.0).otherwise(total_on(F.col("_day")) - total_on(F.date_sub("_day", 1)))
    smooth = F.when(F.col("_day") == F.col("first_day"), F.col("m_new_cases")).when(increase < 0.000001, 0.0).otherwise(increase)
    return spread.select(KEY, F.col("_day").alias(DAY), smooth.alias("spread_new_cases"))


def level_segments(levels: np.ndarray, penalty: float = 1.0) -> list[int]:
    """Starts of the segments that divide a series at the least cost: ``penalty`` each, plus squared distances from their means.

    The best division of every beginning of the series builds on those of shorter ones. A start
    that costs more than the best division so far, even before its penalty, can never win later
    and is dropped from the search.
    """
    centred = levels - levels.mean()
    sums, squares = np.append(0.0, np.cumsum(centred)), np.append(0.0, np.cumsum(centred * centred))
    best, previous = np.full(len(levels) + 1, -penalty), np.zeros(len(levels) + 1, dtype=np.int64)
    starts = np.zeros(1, dtype=np.int64)
    for end in range(1, len(levels) + 1):
        costs = best[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        least = int(costs.argmin())
        best[end], previous[end] = costs[least] + penalty, starts[least]
        starts = np.append(starts[costs <= best[end] + 1e-9], end)
    found, end = [], len(levels)
    while end:
        end = int(previous[end])
        found.append(end)
    return found[::-1]


def trend_breaks(weeks: DataFrame, facts: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Segments of weeks between which an area's level of new cases changes lastingly.

    ``weeks`` are weekly sums of ``facts``; part weeks and the week of an area's first fact row,
    which can hold earlier cases, are left out. Levels are logarithms of 1 + new cases. An area's
    group has one row a week.
    """
    first_week = week_start(F.min(DAY)).alias("first_week")
    whole = weeks.where("days = 7").join(facts.groupBy(KEY).agg(first_week), KEY).where("week_start > first_week")
    levels = whole.select(KEY, "week_start", F.log1p(F.coalesce("new_cases", F.lit(0.0))).alias("level"))

    def segments(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("week_start")
        level = rows["level"].to_numpy()
        starts = level_segments(level, penalty)
        ends = [*starts[1:], len(level)]
        return pa.table({
            KEY: pa.repeat(rows[KEY][0], len(starts)), "segment": pa.array(range(1, len(starts) + 1), pa.int32()),
            "start_week": rows["week_start"].take(pa.array(starts)), "end_week": rows["week_start"].take(pa.array([e - 1 for e in ends])),
            "weeks": pa.array([b - a for a, b in zip(starts, ends)], pa.int32()), "mean_level": [float(level[a:b].mean()) for a, b in zip(starts, ends)],
        })

    return levels.groupBy(KEY).applyInArrow(segments, f"{KEY} string, segment int, start_week date, end_week date, weeks int, mean_level double")
