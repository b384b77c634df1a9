"""Reporting operators over the cumulative fact, silver readings and raw sources.

All of them are aggregations or windows partitioned by the area (or grouped by day or
month), so they shuffle once on their grouping key and aggregate partially before the
shuffle where Spark can.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import day_start_micros, month_start, utc_date, week_start
from ledgerlake.operators.screening import strip_white_space

KEY = "dim_iso_code"
DAY = "dim_date"

# Continent names recognised by the pivot, with their output column; anything else is 'other'.
CONTINENT_COLUMNS = {
    "africa": "africa",
    "asia": "asia",
    "europe": "europe",
    "north america": "north_america",
    "south america": "south_america",
    "oceania": "oceania",
}


def _trailing_days(days: int, key: str = KEY, day: str = DAY):
    """Window over the same area's rows dated ``day - (days-1)`` to ``day``."""
    return Window.partitionBy(key).orderBy(F.unix_date(F.col(day))).rangeBetween(-(days - 1), 0)


def monthly_continent_summary(facts: DataFrame, continent: str = "continent") -> DataFrame:
    """New cases and deaths per month and continent, plus an 'all' row per month.

    One aggregation over grouping sets (month, continent) and (month); ``grouping()``
    tells a rolled-up NULL from a stored NULL continent.
    """
    df = facts.select(month_start(F.col(DAY)).alias("month"), F.col(continent).alias("continent"), KEY, "m_new_cases", "m_new_deaths")
    agg = df.groupingSets([["month", "continent"], ["month"]], "month", "continent").agg(
        F.sum("m_new_cases").alias("new_cases"), F.sum("m_new_deaths").alias("new_deaths"),
        F.count_distinct(KEY).alias("areas"), F.grouping("continent").alias("_gc"),
    )
    return agg.select(
        "month", F.when(F.col("_gc") == 1, F.lit("all")).otherwise(F.lit("continent")).alias("scope"),
        "continent", "new_cases", "new_deaths", F.col("areas").cast("long").alias("areas"),
    )


def continent_bucket(continent: Column) -> Column:
    """Output column of a continent name after trimming and lower-casing; unknown names give 'other'."""
    norm = F.lower(strip_white_space(continent))
    expr = F.lit("other")
    for name, column in reversed(list(CONTINENT_COLUMNS.items())):
        expr = F.when(norm == F.lit(name), F.lit(column)).otherwise(expr)
    return expr


def new_cases_pivot(facts: DataFrame, continent: str = "continent") -> DataFrame:
    """Monthly new cases with one column per continent (0 when none)."""
    buckets = list(CONTINENT_COLUMNS.values()) + ["other"]
    df = facts.select(month_start(F.col(DAY)).alias("month"), continent_bucket(F.col(continent)).alias("_bucket"), "m_new_cases")
    pivoted = df.groupBy("month").pivot("_bucket", buckets).agg(F.sum("m_new_cases"))
    return pivoted.select("month", *[F.coalesce(F.col(b), F.lit(0.0)).alias(b) for b in buckets])


def per_million(facts: DataFrame, population: str = "population") -> DataFrame:
    """Cases and deaths per million inhabitants for fact rows whose population is above 0."""
    pop = F.col(population)
    return facts.where(pop > 0).select(
        KEY, DAY, (F.col("m_total_cases") / pop * 1_000_000).alias("cases_per_million"),
        (F.col("m_total_deaths") / pop * 1_000_000).alias("deaths_per_million"),
    )


def top_areas_per_day(facts: DataFrame, k: int = 10, measure: str = "m_new_cases") -> DataFrame:
    """The ``k`` areas with the largest measure per day (ties by code); rank 1..k without gaps.

    ``row_number() <= k`` lets Spark insert a partial per-task top-k before the shuffle,
    so a day with very many areas never moves more than ``k`` rows per task.
    """
    w = Window.partitionBy(DAY).orderBy(F.col(measure).desc(), F.col(KEY).asc())
    ranked = facts.where(F.col(measure).isNotNull()).select(DAY, KEY, measure, F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(DAY, F.col("rank").cast("int").alias("rank"), KEY, measure)


def fatality_ratio(facts: DataFrame, day: dt.date) -> DataFrame:
    """Deaths per case of each area on ``day`` (NULL without positive cases)."""
    cases, deaths = F.col("m_total_cases"), F.col("m_total_deaths")
    cfr = F.when((cases > 0) & deaths.isNotNull(), deaths / cases)
    return facts.where(F.col(DAY) == F.lit(day)).select(KEY, "m_total_cases", "m_total_deaths", cfr.alias("cfr"))


def trailing_positivity(facts: DataFrame, days: int = 7) -> DataFrame:
    """New cases over new tests in a trailing window of ``days`` calendar days."""
    w = _trailing_days(days)
    tests = F.sum("m_new_tests").over(w)
    cases = F.sum("m_new_cases").over(w)
    return facts.select(KEY, DAY, F.when(tests > 0, cases / tests).alias("positivity"))


def trailing_average(facts: DataFrame, days: int = 7, measure: str = "m_new_cases") -> DataFrame:
    """Mean of the measure over a trailing window of ``days`` calendar days, with the row count."""
    w = _trailing_days(days)
    return facts.select(
        KEY, DAY, F.avg(measure).over(w).alias("new_cases_7d_avg"), F.count(F.lit(1)).over(w).cast("int").alias("days_in_window")
    )


def weekly_sums(facts: DataFrame) -> DataFrame:
    """New cases and deaths per area and Monday-based week."""
    return facts.groupBy(KEY, week_start(F.col(DAY)).alias("week_start")).agg(
        F.sum("m_new_cases").alias("new_cases"), F.sum("m_new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )


def peak_day(facts: DataFrame, measure: str = "m_new_cases") -> DataFrame:
    """Each area's day with the largest measure, the earliest on ties."""
    best = F.max(F.struct(F.col(measure).alias("v"), (-F.unix_date(F.col(DAY))).alias("neg_day"), F.col(DAY).alias("d")))
    return facts.where(F.col(measure).isNotNull()).groupBy(KEY).agg(best.alias("_b")).select(
        KEY, F.col("_b.d").alias("peak_date"), F.col("_b.v").alias("peak_new_cases")
    )


def first_positive_day(facts: DataFrame) -> DataFrame:
    """Each area's first day with cumulative cases above zero, and that total."""
    first = F.min(F.struct(F.col(DAY).alias("d"), F.col("m_total_cases").alias("t")))
    return facts.where(F.col("m_total_cases") > 0).groupBy(KEY).agg(first.alias("_f")).select(
        KEY, F.col("_f.d").alias("first_date"), F.col("_f.t").alias("first_total")
    )


def doubling_days(facts: DataFrame, measure: str = "m_total_cases") -> DataFrame:
    """Days since the latest earlier day whose total was at most half of the current one.

    Relies on totals never falling within an area (a law of the cumulative fact): then
    ordering an area's rows by total is ordering them by day, and the reference day is
    found by sorting candidate totals and half-totals together and carrying the latest
    candidate day forward; no row is paired with every earlier row.
    """
    t, no_day = F.col(measure), F.lit(None).cast("date")
    # Both rows of a day come from one pass over the facts and stay in the area's partition.
    candidate = F.struct(t.alias("_v"), F.lit(0).alias("_kind"), F.col(DAY).alias("_cand"), no_day.alias("_d"))
    query = F.struct((t / 2).alias("_v"), F.lit(1).alias("_kind"), no_day.alias("_cand"), F.col(DAY).alias("_d"))
    rows = facts.select(F.col(KEY).alias("_k"), F.inline(F.array(candidate, query))).where("_v IS NOT NULL OR _kind = 1")
    w = Window.partitionBy("_k").orderBy(F.col("_v").asc_nulls_first(), "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = rows.select("_k", "_v", "_kind", "_d", F.max("_cand").over(w).alias("_ref"))
    positive = F.col("_v") > 0
    return swept.where(F.col("_kind") == 1).select(
        F.col("_k").alias(KEY), F.col("_d").alias(DAY),
        F.when(positive & F.col("_ref").isNotNull(), F.datediff(F.col("_d"), F.col("_ref"))).cast("int").alias("doubling_days"),
    )


def daily_totals(facts: DataFrame) -> DataFrame:
    """Sums of the fact over all areas per day."""
    return facts.groupBy(DAY).agg(
        F.count(F.lit(1)).cast("long").alias("areas"), F.sum("m_total_cases").alias("total_cases"),
        F.sum("m_new_cases").alias("new_cases"), F.sum("m_total_deaths").alias("total_deaths"), F.sum("m_new_deaths").alias("new_deaths"),
    )


def monthly_rate_stats(readings: DataFrame, rate: str = "reproduction_rate") -> DataFrame:
    """Readings, mean, min and max of a rate per area and month."""
    v = F.col(rate).cast("double")
    return readings.where(F.col("iso_code").isNotNull()).groupBy("iso_code", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("readings"), F.avg(v).alias("avg_rate"), F.min(v).alias("min_rate"), F.max(v).alias("max_rate")
    )


def value_changes(readings: DataFrame, column: str = "stringency_index") -> DataFrame:
    """Per area: readings, how often the value differs from the previous reading, first and last change."""
    w = Window.partitionBy("iso_code").orderBy("date")
    prev = F.lag(column).over(w)
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    flagged = readings.where(F.col("iso_code").isNotNull()).select(
        "iso_code", "date", (has_prev & ~F.col(column).eqNullSafe(prev)).alias("_changed")
    )
    return flagged.groupBy("iso_code").agg(
        F.count(F.lit(1)).cast("long").alias("readings"), F.count_if("_changed").cast("long").alias("changes"),
        F.min(F.when(F.col("_changed"), F.col("date"))).alias("first_change"),
        F.max(F.when(F.col("_changed"), F.col("date"))).alias("last_change"),
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Runs of days without a reading between an area's consecutive readings."""
    w = Window.partitionBy("iso_code").orderBy("date")
    nxt = F.lead("date").over(w)
    pairs = readings.where(F.col("iso_code").isNotNull()).select("iso_code", F.col("date").alias("_a"), nxt.alias("_b"))
    return pairs.where(F.datediff("_b", "_a") > 1).select(
        "iso_code", F.date_add("_a", 1).alias("gap_start"), F.date_sub("_b", 1).alias("gap_end"),
        (F.datediff("_b", "_a") - 1).cast("int").alias("gap_days"),
    )


def stale_areas(allowed: DataFrame, readings: DataFrame, as_of: dt.date, quiet_days: int = 14) -> DataFrame:
    """Allowed areas whose last reading on or before ``as_of`` is missing or older than ``quiet_days - 1`` days."""
    codes = allowed.where(F.col("iso_code").isNotNull()).select("iso_code").distinct()
    last = readings.where(F.col("date") <= F.lit(as_of)).groupBy("iso_code").agg(F.max("date").alias("last_date"))
    j = codes.join(last, "iso_code", "left")
    cutoff = as_of - dt.timedelta(days=quiet_days - 1)
    return j.where(F.col("last_date").isNull() | (F.col("last_date") < F.lit(cutoff))).select(
        "iso_code", "last_date", F.datediff(F.lit(as_of), F.col("last_date")).cast("int").alias("days_since")
    )


def list_coverage(allowed: DataFrame, observations: DataFrame) -> DataFrame:
    """Each non-null code of the list or the source: times listed, rows observed, and which side has it."""
    listed = allowed.where(F.col("iso_code").isNotNull()).groupBy("iso_code").agg(F.count(F.lit(1)).alias("listed_times"))
    observed = observations.where(F.col("iso_code").isNotNull()).groupBy("iso_code").agg(F.count(F.lit(1)).alias("observed_rows"))
    j = listed.join(observed, "iso_code", "full")
    category = (
        F.when(F.col("listed_times").isNotNull() & F.col("observed_rows").isNotNull(), F.lit("both"))
        .when(F.col("listed_times").isNotNull(), F.lit("listed_only"))
        .otherwise(F.lit("observed_only"))
    )
    return j.select(
        "iso_code", F.coalesce("listed_times", F.lit(0)).cast("long").alias("listed_times"),
        F.coalesce("observed_rows", F.lit(0)).cast("long").alias("observed_rows"), category.alias("category"),
    )


def reporting_cadence(readings: DataFrame) -> DataFrame:
    """Per area: readings, span, coverage of the span and the most frequent gap (smallest on ties)."""
    w = Window.partitionBy("iso_code").orderBy("date")
    rd = readings.where(F.col("iso_code").isNotNull()).select("iso_code", "date", F.datediff(F.col("date"), F.lag("date").over(w)).alias("_gap"))
    span = rd.groupBy("iso_code").agg(
        F.count(F.lit(1)).cast("long").alias("readings"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    gap_counts = rd.where(F.col("_gap").isNotNull()).groupBy("iso_code", "_gap").agg(F.count(F.lit(1)).alias("_n"))
    typical = gap_counts.groupBy("iso_code").agg(F.max(F.struct(F.col("_n"), (-F.col("_gap")).alias("_neg"))).alias("_m")).select(
        "iso_code", (-F.col("_m._neg")).cast("int").alias("typical_gap")
    )
    j = span.join(typical, "iso_code", "left")
    return j.select(
        "iso_code", "readings", "first_date", "last_date",
        (F.col("readings") / (F.datediff("last_date", "first_date") + 1)).cast("double").alias("coverage"), "typical_gap",
    )


def late_rows(observations: DataFrame, grace_days: int = 3) -> DataFrame:
    """Per area: rows stored after ``date + grace_days`` at 00:00 UTC, all dated rows, largest delay."""
    rows = observations.where(F.col("iso_code").isNotNull() & F.col("date").isNotNull())
    late = F.unix_micros(F.col("loaded_at")) > day_start_micros(F.col("date"), grace_days)
    delay = F.datediff(utc_date(F.col("loaded_at")), F.col("date"))
    agg = rows.groupBy("iso_code").agg(
        F.count_if(late).cast("long").alias("late_rows"), F.count(F.lit(1)).cast("long").alias("rows"),
        F.max(F.when(late, delay)).cast("int").alias("max_delay_days"),
    )
    return agg.where(F.col("late_rows") > 0)


def _differing(columns: Sequence[str]) -> tuple[Column, Column]:
    """min and max of a struct of columns; they are equal exactly when all rows agree (NULL equal to NULL)."""
    s = F.struct(*[F.col(c) for c in columns])
    return F.min(s), F.max(s)


def duplicate_reports(observations: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per area: rows, distinct days, surplus rows and days whose rows disagree on a measure.

    Each area-day is reduced to its row count and the min and max of its measure
    tuple; both aggregate partially, so a heavily re-sent day costs one row per task.
    """
    lo, hi = _differing(measures)
    days = observations.where(F.col("iso_code").isNotNull() & F.col("date").isNotNull()).groupBy("iso_code", "date").agg(
        F.count(F.lit(1)).alias("_n"), lo.alias("_lo"), hi.alias("_hi")
    )
    return days.groupBy("iso_code").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("days"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("surplus_rows"),
        F.count_if(~F.col("_lo").eqNullSafe(F.col("_hi"))).cast("long").alias("revised_days"),
    )


def published_integrity(published: DataFrame, key: str = KEY, day: str = DAY) -> DataFrame:
    """Per area of a published fact table: span, distinct days, missing days, surplus rows, conflicting days."""
    other = [c for c in published.columns if c not in (key, day)]
    lo, hi = _differing(other)
    days = published.where(F.col(key).isNotNull() & F.col(day).isNotNull()).groupBy(key, day).agg(
        F.count(F.lit(1)).alias("_n"), lo.alias("_lo"), hi.alias("_hi")
    )
    agg = days.groupBy(key).agg(
        F.min(day).alias("first_date"), F.max(day).alias("last_date"), F.count(F.lit(1)).cast("long").alias("days"),
        F.sum("_n").cast("long").alias("_rows"), F.count_if(~F.col("_lo").eqNullSafe(F.col("_hi"))).cast("long").alias("conflicting_days"),
    )
    return agg.select(
        key, "first_date", "last_date", "days",
        (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("long").alias("missing_days"),
        (F.col("_rows") - F.col("days")).cast("long").alias("surplus_rows"), "conflicting_days",
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, NULLs, distinct non-null values, min, max and mean read as double."""
    long_form = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])))
    return long_form.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_if(F.col("value").isNull()).cast("long").alias("nulls"),
        F.count_distinct("value").cast("long").alias("distinct_values"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"),
    )


def key_variants(observations: DataFrame, allowed: DataFrame) -> DataFrame:
    """Raw codes that share their trimmed, upper-cased form with another raw code."""
    obs = observations.where(F.col("iso_code").isNotNull()).groupBy(F.col("iso_code").alias("raw_code")).agg(F.count(F.lit(1)).alias("observed_rows"))
    lst = allowed.where(F.col("iso_code").isNotNull()).groupBy(F.col("iso_code").alias("raw_code")).agg(F.count(F.lit(1)).alias("listed_rows"))
    codes = obs.join(lst, "raw_code", "full").select(
        "raw_code", F.upper(strip_white_space(F.col("raw_code"))).alias("normalized_code"),
        F.coalesce("observed_rows", F.lit(0)).cast("long").alias("observed_rows"),
        F.coalesce("listed_rows", F.lit(0)).cast("long").alias("listed_rows"),
    )
    shared = codes.select("*", F.count(F.lit(1)).over(Window.partitionBy("normalized_code")).alias("_variants"))
    return shared.where(F.col("_variants") > 1).select("raw_code", "normalized_code", "observed_rows", "listed_rows")


def high_water_mark(df: DataFrame, date_col: str = "date") -> DataFrame:
    """One row: the latest non-null date of the whole table and its row count."""
    return df.agg(F.max(date_col).alias("mark"), F.count(F.lit(1)).cast("long").alias("rows"))



def unmatched_versions(facts_with_version: DataFrame, version_column: str = "version_start_date") -> DataFrame:
    """Per area: fact rows with no dimension version in force, and the first and last such day.

    These rows carry no dimension key, which the gate's not-null check on the key reports.
    """
    missing = F.col(version_column).isNull()
    agg = facts_with_version.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"), F.count_if(missing).cast("long").alias("unmatched_rows"),
        F.min(F.when(missing, F.col(DAY))).alias("first_unmatched"), F.max(F.when(missing, F.col(DAY))).alias("last_unmatched"),
    )
    return agg.where(F.col("unmatched_rows") > 0)


def increase_discrepancies(source_latest: DataFrame, facts: DataFrame, source_column: str = "new_cases", fact_column: str = "m_new_cases") -> DataFrame:
    """Area-days whose source-reported daily increase differs (null-safely) from the fact's increase.

    ``source_latest`` holds the surviving source row per area and day; only days on
    which the fact has a row for the area are compared.
    """
    s = source_latest.select(F.col("iso_code").alias("_k"), F.col("date").alias("_d"), F.col(source_column).alias("source_new_cases"))
    j = facts.join(s, (facts[KEY] == s["_k"]) & (facts[DAY] == s["_d"]), "inner")
    return j.where(~F.col("source_new_cases").eqNullSafe(F.col(fact_column))).select(
        F.col(KEY).alias("iso_code"), F.col(DAY).alias("date"), "source_new_cases", F.col(fact_column).alias("fact_new_cases"),
        (F.col("source_new_cases") - F.col(fact_column)).alias("difference"),
    )
