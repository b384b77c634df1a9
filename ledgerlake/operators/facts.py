"""Cumulative fact construction.

A fact day holds, per area, four running totals (cases, deaths, ICU patients, tests),
their daily increases and two carried gauges (reproduction rate, stringency). Day D
depends on D's allowed readings and on the fact of D-1:

* total = the larger of today's reading and yesterday's total (missing sides skipped);
* new = total minus yesterday's total, a missing or NULL yesterday counting as 0;
* gauge = today's value when the area reported, else yesterday's;
* an area present yesterday but silent today is carried forward.

``cumulative_fact_step`` builds one day with a full outer join. ``cumulative_fact_backfill``
gives the same result for a whole range in one job: because a total is a running
maximum and a gauge is the last reported value, the recurrence has a closed form that a
single window per area evaluates, with no join per day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.measures import carry_forward, daily_delta, monotonic_total, roll_forward_date
from ledgerlake.session import in_small_parts
from ledgerlake.sources.tables import FACT


@dataclass(frozen=True)
class Counter:
    """A reading column that accumulates into a total and a daily increase."""

    reading: str
    total: str
    new: str


@dataclass(frozen=True)
class Gauge:
    """A reading column whose last reported value is carried forward."""

    reading: str
    fact: str


# How silver readings map onto the fact columns.
COUNTERS = (
    Counter("total_cases", "m_total_cases", "m_new_cases"),
    Counter("total_deaths", "m_total_deaths", "m_new_deaths"),
    Counter("icu_patients", "m_total_icu_patients", "m_new_icu_patients"),
    Counter("total_tests", "m_total_tests", "m_new_tests"),
)
GAUGES = (
    Gauge("reproduction_rate", "m_reproduction_rate"),
    Gauge("stringency_index", "m_stringency_index"),
)
FACT_COLUMNS = FACT.fieldNames()
KEY = "dim_iso_code"
DAY = "dim_date"


def _fact_select(cols: dict[str, Column]) -> list[Column]:
    return [cols[f.name].cast(f.dataType).alias(f.name) for f in FACT.fields]


MEASURES = [c for c in FACT_COLUMNS if c not in (KEY, DAY)]


def published_rows(facts: DataFrame) -> DataFrame:
    """One fact row per area and day from a published table.

    Published tables can hold repeated rows (reruns) and NULL keys; rows with a NULL
    area or day are dropped and each column takes its largest value.
    """
    keyed = facts.where(F.col(KEY).isNotNull() & F.col(DAY).isNotNull())
    return keyed.groupBy(KEY, DAY).agg(*[F.max(c).alias(c) for c in MEASURES]).select(*_fact_select({c: F.col(c) for c in FACT_COLUMNS}))


def published_day(facts: DataFrame, day: dt.date) -> DataFrame:
    """One fact row per area for ``day`` from a published table (see ``published_rows``)."""
    return published_rows(facts.where(F.col(DAY) == F.lit(day)))


def snapshot_align(today: DataFrame, previous: DataFrame, key: str = "iso_code", previous_key: str = KEY) -> DataFrame:
    """Classify areas as 'continuing' (in both), 'new' (today only) or 'absent' (yesterday only)."""
    t = today.select(F.col(key).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    y = previous.select(F.col(previous_key).alias("_y")).where(F.col("_y").isNotNull()).distinct()
    joined = t.join(y, t["_t"] == y["_y"], "full")
    status = (
        F.when(F.col("_t").isNotNull() & F.col("_y").isNotNull(), F.lit("continuing"))
        .when(F.col("_t").isNotNull(), F.lit("new"))
        .otherwise(F.lit("absent"))
    )
    return joined.select(F.coalesce(F.col("_t"), F.col("_y")).alias("iso_code"), status.alias("status"))


def cumulative_fact_step(today: DataFrame, previous: DataFrame | None, run_date: dt.date) -> DataFrame:
    """Fact rows of ``run_date`` from today's allowed readings and the previous fact day.

    ``today`` holds silver readings of ``run_date`` (one per area, already restricted to
    the allow-list); ``previous`` holds one fact row per area for the day before (other
    days are ignored), or is None on the first day. Areas silent today are carried from
    ``previous`` and dated the day after it.
    """
    t = today.where(F.col("date") == F.lit(run_date)).select(
        F.col("iso_code").alias("_key"), F.col("date").alias("_tday"), *[F.col(c.reading).alias(f"t_{c.reading}") for c in COUNTERS],
        *[F.col(g.reading).alias(f"t_{g.reading}") for g in GAUGES], F.lit(True).alias("_today"),
    )
    if previous is None:
        cols = {KEY: F.col("_key"), DAY: F.lit(run_date)}
        for c in COUNTERS:
            cols[c.total] = F.col(f"t_{c.reading}")
            cols[c.new] = F.col(f"t_{c.reading}")
        for g in GAUGES:
            cols[g.fact] = F.col(f"t_{g.reading}")
        return t.select(*_fact_select(cols))
    y = previous.where(F.col(DAY) == F.lit(run_date - dt.timedelta(days=1))).select(
        F.col(KEY).alias("_ykey"), F.col(DAY).alias("_yday"), *[F.col(c.total).alias(f"y_{c.total}") for c in COUNTERS],
        *[F.col(g.fact).alias(f"y_{g.fact}") for g in GAUGES],
    )
    j = t.join(y, t["_key"] == y["_ykey"], "full")
    reported = F.col("_today").isNotNull()
    cols = {KEY: F.coalesce(F.col("_key"), F.col("_ykey")), DAY: roll_forward_date(F.col("_tday"), F.col("_yday"))}
    for c in COUNTERS:
        total = monotonic_total(F.col(f"t_{c.reading}"), F.col(f"y_{c.total}"))
        cols[c.total] = total
        cols[c.new] = daily_delta(total, F.col(f"y_{c.total}"))
    for g in GAUGES:
        cols[g.fact] = carry_forward(F.col(f"t_{g.reading}"), F.col(f"y_{g.fact}"), reported)
    return j.select(*_fact_select(cols))


def _running_totals(readings: DataFrame, start: dt.date, end: dt.date, seed: DataFrame | None) -> DataFrame:
    """Seed rows and readings of one range with running totals, per area and day.

    Columns: ``_key``, ``_day``, ``_seed``, ``v_<total>`` (the raw reading or seed
    value), ``<total>`` (running max), ``p_<total>`` (the previous row's total),
    gauges, ``_first`` (the area's first row) and ``_next`` (the next row's day, or
    ``end + 1``). All of it is one window per area ordered by day.
    """
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    day_before = start - dt.timedelta(days=1)
    r = readings.where(F.col("date").between(F.lit(start), F.lit(end)) & F.col("iso_code").isNotNull()).select(
        F.col("iso_code").alias("_key"),
        F.col("date").alias("_day"),
        *[F.col(c.reading).cast("double").alias(f"v_{c.total}") for c in COUNTERS],
        *[F.col(g.reading).cast("float").alias(f"v_{g.fact}") for g in GAUGES],
        F.lit(False).alias("_seed"),
    )
    if seed is not None:
        s = seed.where(F.col(KEY).isNotNull()).select(
            F.col(KEY).alias("_key"),
            F.lit(day_before).alias("_day"),
            *[F.col(c.total).cast("double").alias(f"v_{c.total}") for c in COUNTERS],
            *[F.col(g.fact).cast("float").alias(f"v_{g.fact}") for g in GAUGES],
            F.lit(True).alias("_seed"),
        )
        r = r.unionByName(s)
    return _with_running_totals(r, ["_key"], F.lit(end + dt.timedelta(days=1)))


def _with_running_totals(rows: DataFrame, keys: list[str], after_last: Column) -> DataFrame:
    """The columns of ``_running_totals`` for raw rows; ``after_last`` is ``_next`` of a key's last row.

    Each reading can become many fact days, which later steps sort in the same task.
    """
    rows = in_small_parts(rows, *keys)
    ordered = Window.partitionBy(*keys).orderBy("_day")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_totals = rows.select(
        "*",
        *[F.max(f"v_{c.total}").over(running).alias(c.total) for c in COUNTERS],
        *[F.col(f"v_{g.fact}").alias(g.fact) for g in GAUGES],
        F.lag("_day").over(ordered).isNull().alias("_first"),
        F.coalesce(F.lead("_day").over(ordered), after_last).alias("_next"),
    )
    return with_totals.select("*", *[F.lag(c.total).over(ordered).alias(f"p_{c.total}") for c in COUNTERS])


def _expanded(readings: DataFrame, start: dt.date, end: dt.date, seed: DataFrame | None, only_from: dt.date | None = None) -> DataFrame:
    """Running totals expanded to one row per area and fact day (``_fact_day``, ``_reported``), from ``only_from`` on."""
    return _on_every_day(_running_totals(readings, start, end, seed), F.lit(only_from or start))


def _on_every_day(rows: DataFrame, start: Column) -> DataFrame:
    """Rows with running totals repeated on each day from ``start`` on until the next row; a seed row is of the day before."""
    first = F.greatest(F.when(F.col("_seed"), F.date_add("_day", 1)).otherwise(F.col("_day")), start)
    last = F.date_sub(F.col("_next"), 1)
    expanded = rows.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("_fact_day"))
    return expanded.select("*", ((~F.col("_seed")) & (F.col("_fact_day") == F.col("_day"))).alias("_reported"))


def cumulative_fact_backfill(
    readings: DataFrame,
    start: dt.date,
    end: dt.date,
    seed: DataFrame | None = None,
    only_from: dt.date | None = None,
) -> DataFrame:
    """Fact rows for every area and day from ``start`` to ``end`` in one job.

    Equal to ``cumulative_fact_step`` applied day after day from ``seed`` (the fact
    rows of ``start - 1``, one per area, or None). ``readings`` are allowed silver
    readings, unique per area and day. An area has rows from its first day present (in
    the seed or a reading) through ``end``. With ``only_from`` the days before it count,
    but get no rows.

    Plan: seed rows and readings are unioned and put through one window per area
    ordered by day (running max for totals, lag for the previous total, lead for the
    next reading day). Each row then expands into itself plus the silent days until
    the next reading, which carry its totals and its gauges. One shuffle by area; an
    area holds at most one row per day, so no task grows with a hot key.
    """
    return _expanded(readings, start, end, seed, only_from).select(*_expanded_facts())


def _expanded_facts() -> list[Column]:
    """The fact columns of rows from ``_expanded``."""
    cols = {KEY: F.col("_key"), DAY: F.col("_fact_day")}
    for c in COUNTERS:
        total = F.col(c.total)
        previous = F.when(F.col("_reported"), F.col(f"p_{c.total}")).otherwise(total)
        cols[c.total] = total
        cols[c.new] = daily_delta(total, previous)
    for g in GAUGES:
        cols[g.fact] = F.col(g.fact)
    return _fact_select(cols)


def facts_with_last_reading(readings: DataFrame, start: dt.date, day: dt.date, seed: DataFrame | None = None) -> DataFrame:
    """The backfilled fact rows of ``day`` with each area's last reading day since ``start`` (``last_reading``)."""
    last_reading = F.when(~F.col("_seed"), F.col("_day")).alias("last_reading")
    return _expanded(readings, start, day, seed, day).select(*_expanded_facts(), last_reading)


def fact_day_status(readings: DataFrame, start: dt.date, end: dt.date, seed: DataFrame | None = None) -> DataFrame:
    """Per fact row of the backfill: did the area report that day, and is it the area's first row.

    Areas of the seed never have a first row inside the range.
    """
    expanded = _expanded(readings, start, end, seed)
    is_new = F.col("_first") & (~F.col("_seed")) & F.col("_reported")
    return expanded.select(F.col("_key").alias(KEY), F.col("_fact_day").alias(DAY), F.col("_reported").alias("reported"), is_new.alias("first_row"))


def revisions_below_total(readings: DataFrame, start: dt.date, end: dt.date, seed: DataFrame | None = None) -> DataFrame:
    """Readings whose counter is strictly below the area's total of the previous fact day.

    One row per reading and counter: ``iso_code``, ``date``, ``column_name`` (the
    reading column), ``reported`` and ``kept`` (the previous total the fact keeps).
    Because silent days carry totals unchanged, the previous day's total is the
    previous row's running total, so no join is needed.
    """
    rows = _running_totals(readings, start, end, seed).where(~F.col("_seed"))
    entries = F.array(*[
        F.struct(F.lit(c.reading).alias("column_name"), F.col(f"v_{c.total}").alias("reported"), F.col(f"p_{c.total}").alias("kept"))
        for c in COUNTERS
    ])
    return rows.select(F.col("_key").alias("iso_code"), F.col("_day").alias("date"), F.inline(entries)).where(
        F.col("reported") < F.col("kept")
    )


# Upper bound used when running totals are kept without a fixed end day.
OPEN_END = dt.date(9999, 12, 30)


def running_totals(readings: DataFrame, start: dt.date, seed: DataFrame | None = None) -> DataFrame:
    """The cumulative fact in sparse form: one row per seed row and per reading day.

    Columns: ``dim_iso_code``, ``reading_day``, ``is_seed``, the four totals, their
    values on the previous row (``previous_<total>``) and the two gauges. Silent days
    are implied: they repeat the previous row. ``expand_running_totals`` turns this
    into daily fact rows up to any end day, so a table of running totals can be
    updated per area as readings arrive.
    """
    rows = _running_totals(readings, start, OPEN_END, seed)
    return rows.select(
        F.col("_key").alias(KEY), F.col("_day").alias("reading_day"), F.col("_seed").alias("is_seed"),
        *[F.col(c.total) for c in COUNTERS], *[F.col(f"p_{c.total}").alias(f"previous_{c.total}") for c in COUNTERS],
        *[F.col(g.fact) for g in GAUGES],
    )


def expand_running_totals(sparse: DataFrame, end: dt.date) -> DataFrame:
    """Daily fact rows up to ``end`` from sparse running totals (seed rows start the day after their own)."""
    rows = sparse.where(F.col("reading_day") <= F.lit(end))
    ordered = Window.partitionBy(KEY).orderBy("reading_day")
    rows = rows.select("*", F.coalesce(F.lead("reading_day").over(ordered), F.lit(end + dt.timedelta(days=1))).alias("_next"))
    first = F.when(F.col("is_seed"), F.date_add(F.col("reading_day"), 1)).otherwise(F.col("reading_day"))
    last = F.date_sub(F.col("_next"), 1)
    expanded = rows.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("_fact_day"))
    reported = (~F.col("is_seed")) & (F.col("_fact_day") == F.col("reading_day"))
    cols = {KEY: F.col(KEY), DAY: F.col("_fact_day")}
    for c in COUNTERS:
        total = F.col(c.total)
        cols[c.total] = total
        cols[c.new] = daily_delta(total, F.when(reported, F.col(f"previous_{c.total}")).otherwise(total))
    for g in GAUGES:
        cols[g.fact] = F.col(g.fact)
    return expanded.select(*_fact_select(cols))


def period_start(day: Column, start: dt.date) -> Column:
    """First day of the part of a month that lies in a range from ``start`` on."""
    return F.greatest(F.trunc(day, "month"), F.lit(start))


def period_openings(readings: DataFrame, start: dt.date, end: dt.date, seed: DataFrame) -> DataFrame:
    """The fact row of the day before each month: (``dim_iso_code``, ``period``, ``opening``).

    Each area's readings of a month are summed up by the largest value of every counter and the
    last gauges. Months follow from the months before them, without going through their days.
    An area has openings from the month after its first row on, and in the first period if seeded.
    """
    totals, gauges = F.struct(*(F.max(c.reading).cast("double").alias(c.total) for c in COUNTERS)), F.struct(*(F.col(g.reading).alias(g.fact) for g in GAUGES))
    days = readings.where(F.col("date").between(F.lit(start), F.lit(end)) & F.col("iso_code").isNotNull())
    months = days.groupBy(F.col("iso_code").alias(KEY), period_start(F.col("date"), start).alias("_period")).agg(totals.alias("_t"), F.max_by(gauges, "date").alias("_g"))
    seeds = seed.where(F.col(KEY).isNotNull()).select(
        KEY, F.lit(start - dt.timedelta(days=1)).alias("_period"), F.struct(*(c.total for c in COUNTERS)).alias("_t"), F.struct(*(g.fact for g in GAUGES)).alias("_g")
    )
    by_month = Window.partitionBy(KEY).orderBy("_period")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.struct(*(F.max(f"_t.{c.total}").over(so_far).alias(c.total) for c in COUNTERS), *(F.col(f"_g.{g.fact}").alias(g.fact) for g in GAUGES))
    # A month's end opens the months after it, up to the next one with readings.
    is_seed = F.col("_period") < F.lit(start)
    following = F.when(is_seed, F.lit(start)).otherwise(F.add_months(F.trunc("_period", "month"), 1))
    until = F.coalesce(F.lead("_period").over(by_month), F.lit(end))
    states = months.unionByName(seeds).select(KEY, closing.alias("opening"), following.alias("_from"), until.alias("_until"))
    firsts = F.array_distinct(F.transform(F.sequence(F.trunc("_from", "month"), F.trunc("_until", "month"), F.expr("interval 1 month")), lambda m: F.greatest(m, F.lit(start))))
    return states.where("_from <= _until").select(KEY, F.explode(firsts).alias("period"), "opening")


def period_facts(readings: DataFrame, openings: DataFrame, periods: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows of single months (``dim_iso_code``, ``period``), each continued from its opening.

    Equal to the rows of ``cumulative_fact_backfill`` in these months, of which alone it reads the days.
    """
    wanted = periods.select(F.col(KEY).alias("_key"), F.col("period").alias("_period"))
    days = readings.where(F.col("date").between(F.lit(start), F.lit(end))).select(
        F.col("iso_code").alias("_key"), period_start(F.col("date"), start).alias("_period"), F.col("date").alias("_day"),
        *[F.col(c.reading).cast("double").alias(f"v_{c.total}") for c in COUNTERS], *[F.col(g.reading).cast("float").alias(f"v_{g.fact}") for g in GAUGES],
        F.lit(False).alias("_seed"),
    )
    before = openings.select(
        F.col(KEY).alias("_key"), F.col("period").alias("_period"), F.date_sub("period", 1).alias("_day"),
        *[F.col(f"opening.{c}").alias(f"v_{c}") for c in [c.total for c in COUNTERS] + [g.fact for g in GAUGES]], F.lit(True).alias("_seed"),
    )
    rows = days.unionByName(before).join(wanted, ["_key", "_period"], "left_semi")
    after_last = F.date_add(F.least(F.last_day("_period"), F.lit(end)), 1)
    return _on_every_day(_with_running_totals(rows, ["_key", "_period"], after_last), F.col("_period")).select(*_expanded_facts())
