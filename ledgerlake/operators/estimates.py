"""Estimates: approximate distinct counts and quantiles, heavy reporters and a short-term forecast.

Approximate aggregates use Spark's sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), which merge partial sketches
across tasks, so no group is ever gathered in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start


def distinct_per_day(observations: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null area codes per observation day."""
    return observations.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.approx_count_distinct("iso_code", rsd=relative_error).cast("double").alias("areas_estimate")
    )


# 2 ** 14 hashes a sketch: counts of either of two sets, or both, are within 1 % of their union (one standard error).
SKETCH_SIZE = 14


def day_sketches(observations: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """(date, areas): one sketch a day of the area codes that report, to be stored and combined later.

    Sketches of the same areas combine to themselves, so a day that is summed up twice counts once.
    """
    dated = observations.where(F.col("date").isNotNull() & F.col("iso_code").isNotNull())
    return dated.groupBy("date").agg(F.theta_sketch_agg("iso_code", size).alias("areas"))


def kept_lost_joined(first: Column, second: Column) -> list[Column]:
    """Estimated areas in both of two sketches, in the first only and in the second only."""
    found = {"areas_kept": F.theta_intersection(first, second), "areas_lost": F.theta_difference(first, second), "areas_joined": F.theta_difference(second, first)}
    return [F.theta_sketch_estimate(sketch).cast("double").alias(name) for name, sketch in found.items()]


def retention_between(sketches: DataFrame, first: tuple[dt.date, dt.date], second: tuple[dt.date, dt.date], size: int = SKETCH_SIZE) -> DataFrame:
    """One row: areas that report in both of two ranges of days (last days included), or in one of them only.

    A range without reports counts as no areas.
    """

    def areas(days: tuple[dt.date, dt.date]) -> Column:
        return F.theta_union_agg(F.when(F.col("date").between(*map(F.lit, days)), F.col("areas")), size)

    both = sketches.agg(areas(first).alias("first"), areas(second).alias("second"))
    return both.select(*kept_lost_joined(F.col("first"), F.col("second")))


def monthly_retention(sketches: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Areas kept, lost and joined between any two months with reports, from the stored sketches of their days."""
    months = sketches.groupBy(month_start(F.col("date")).alias("month")).agg(F.theta_union_agg("areas", size).alias("areas"))
    # Months are paired without their sketches, which would be repeated for every later month.
    firsts = sketches.select(month_start(F.col("date")).alias("first_month")).distinct()
    last = Window.orderBy("first_month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    later = F.expr("sequence(add_months(first_month, 1), last_month, interval 1 month)")
    pairs = firsts.withColumn("last_month", F.max("first_month").over(last)).where("first_month < last_month").select("first_month", F.explode(later).alias("second_month"))
    first, second = (months.select(F.col("month").alias(f"{name}_month"), F.col("areas").alias(f"{name}_areas")) for name in ("first", "second"))
    both = pairs.join(first, "first_month").join(second, "second_month")
    return both.select("first_month", "second_month", *kept_lost_joined(F.col("first_areas"), F.col("second_areas")))


def quantiles_per_group(facts: DataFrame, measure: str, groups: list, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles of ``measure`` per group.

    With ``accuracy`` A the rank error is at most n/A, far inside 1 % of the group size.
    """
    q = F.percentile_approx(F.col(measure), [0.5, 0.9, 0.99], accuracy)
    return facts.where(F.col(measure).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")
    ).select(*groups, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def monthly_quantiles(facts: DataFrame, measure: str = "m_new_cases", group: str = "continent") -> DataFrame:
    """Percentiles of ``measure`` per month (first day) and ``group``."""
    df = facts.select(month_start(F.col("dim_date")).alias("month"), F.col(group).alias(group), measure)
    return quantiles_per_group(df, measure, ["month", group])


def heavy_reporters(observations: DataFrame, total_rows: int, min_share: float = 0.01) -> DataFrame:
    """Areas sending at least ``min_share`` of all rows, with their row counts.

    Counts are exact: a grouped count aggregates partially per task, so it costs one
    row per area and task and is as cheap as a frequency sketch while having no error.
    """
    threshold = min_share * total_rows
    counts = observations.where(F.col("iso_code").isNotNull()).groupBy("iso_code").agg(
        F.count(F.lit(1)).cast("long").alias("rows_estimate")
    )
    return counts.where(F.col("rows_estimate") >= F.lit(threshold))


def linear_trend_forecast(
    facts: DataFrame, last_day: dt.date, basis_days: int = 28, horizon: int = 7, measure: str = "m_new_cases"
) -> DataFrame:
    """Forecast ``measure`` for the ``horizon`` days after ``last_day`` per area.

    A least-squares line is fitted to the area's non-null values of the last
    ``basis_days`` days (``regr_slope`` and ``regr_intercept``, evaluated as one
    aggregate per area) and extended forward; forecasts are clipped at 0 since daily
    increases of the fact never fall below it. With a single basis point the line is
    flat at that value. Areas without basis points get no forecast.
    """
    first_basis = last_day - dt.timedelta(days=basis_days - 1)
    x = F.datediff(F.col("dim_date"), F.lit(first_basis)).cast("double")
    y = F.col(measure).cast("double")
    basis = facts.where(F.col("dim_date").between(F.lit(first_basis), F.lit(last_day)) & y.isNotNull())
    fit = basis.groupBy("dim_iso_code").agg(
        F.count(F.lit(1)).cast("int").alias("basis_points"),
        F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_intercept"), F.avg(y).alias("_mean"),
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    ahead = fit.select("*", steps)
    x_ahead = (F.col("horizon") + F.lit(basis_days - 1)).cast("double")
    line = F.when(F.col("_slope").isNull(), F.col("_mean")).otherwise(F.col("_intercept") + F.col("_slope") * x_ahead)
    return ahead.select(
        "dim_iso_code", F.date_add(F.lit(last_day), F.col("horizon")).alias("forecast_date"),
        F.col("horizon").cast("int").alias("horizon"), F.greatest(line, F.lit(0.0)).alias("forecast_new_cases"), "basis_points",
    )
