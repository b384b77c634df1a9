"""Slowly changing area dimension.

Snapshots of area attributes arrive weekly to daily. Two dimension shapes are offered:

* ``scd_by_value``: one row per distinct attribute tuple with the first and last day it
  was seen. A tuple that comes back after a change (A, B, A) stays one row whose
  interval spans the change, so intervals of one area can overlap.
* ``scd_by_streak``: a type-2 history with one version per run of consecutive snapshots
  with equal attributes; versions of an area never overlap.

Every windowed step here partitions by the area only, so lag, change flag, running
streak number and the per-streak grouping share one shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.nulls import any_differs, any_differs_plain
from ledgerlake.session import in_small_parts

KEY = "iso_code"
DAY = "date"
TEXT_ATTRIBUTES = ("continent", "location")
NUMERIC_ATTRIBUTES = ("population", "population_density", "median_age", "gdp_per_capita", "life_expectancy")
ATTRIBUTES = TEXT_ATTRIBUTES + NUMERIC_ATTRIBUTES


def daily_snapshots(snapshots: DataFrame, key: str = KEY, day: str = DAY, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One snapshot per area and day, dropping rows with a NULL key or day.

    Exact copies count once; when one day has different rows, the greatest attribute
    tuple (compared column by column in the given order, NULL lowest) wins. The pick
    is a ``max(struct)`` aggregate, so it is partial on the map side.
    """
    best = F.max(F.struct(*[F.col(a) for a in attributes])).alias("_best")
    return (
        snapshots.where(F.col(key).isNotNull() & F.col(day).isNotNull())
        .groupBy(key, day)
        .agg(best)
        .select(key, day, *[F.col(f"_best.{a}").alias(a) for a in attributes])
    )


def with_text_filled(daily: DataFrame, columns: Sequence[str] = TEXT_ATTRIBUTES, key: str = KEY, day: str = DAY) -> DataFrame:
    """Daily snapshots whose NULLs in ``columns`` take the area's nearest earlier value, else the nearest later one."""
    earlier = _area_order(key, day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = _area_order(key, day).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return daily.select(*[
        F.coalesce(F.last(c, ignorenulls=True).over(earlier), F.first(c, ignorenulls=True).over(later)).alias(c) if c in columns else F.col(c)
        for c in daily.columns
    ])


def _area_order(key: str, day: str):
    return Window.partitionBy(key).orderBy(day)


def attribute_lag(daily: DataFrame, columns: Sequence[str] = NUMERIC_ATTRIBUTES, key: str = KEY, day: str = DAY, prefix: str = "prev_") -> DataFrame:
    """Previous snapshot's value of each column per area (NULL on the first), gaps ignored."""
    w = _area_order(key, day)
    return daily.select(key, day, *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in columns])


def with_change_flag(daily: DataFrame, attributes: Sequence[str] = ATTRIBUTES, key: str = KEY, day: str = DAY, null_safe: bool = True) -> DataFrame:
    """Add ``change_flag``: 1 when any attribute differs from the area's previous snapshot.

    With ``null_safe`` (the default) NULL equals NULL and differs from any value; the
    first snapshot of an area has 0. ``null_safe=False`` reproduces plain ``<>``
    comparisons, which miss changes to or from NULL.
    """
    w = _area_order(key, day)
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    pairs = [(F.col(a), F.lag(a).over(w)) for a in attributes]
    changed = any_differs(pairs) if null_safe else any_differs_plain(pairs)
    flag = F.when(has_prev & changed, F.lit(1)).otherwise(F.lit(0))
    return daily.select("*", flag.alias("change_flag"))


def with_streak_id(flagged: DataFrame, key: str = KEY, day: str = DAY, flag: str = "change_flag") -> DataFrame:
    """Add ``streak_id``: the running sum of the change flag, numbering unchanged runs from 0."""
    w = _area_order(key, day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.select("*", F.sum(flag).over(w).cast("int").alias("streak_id"))


def version_id(key: Column, start: Column) -> Column:
    """Stable text key of a dimension version: the area code and start day, '@'-joined.

    The start day always renders as ten characters at the end, so distinct
    (area, start) pairs give distinct keys, and a rebuild gives the same key.
    """
    return F.concat(key, F.lit("@"), start.cast("string"))


def scd_by_value(snapshots: DataFrame, as_of: dt.date, key: str = KEY, day: str = DAY, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per distinct (area, attribute tuple): first and last day seen, stamped ``as_of``."""
    return (
        snapshots.groupBy(key, *attributes)
        .agg(F.min(day).alias("start_date"), F.max(day).alias("end_date"))
        .select(key, *attributes, "start_date", "end_date", F.lit(as_of).alias("current_year"))
    )


def scd_by_streak(snapshots: DataFrame, as_of: dt.date, key: str = KEY, day: str = DAY, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Type-2 history: one version per maximal run of equal (null-safe) attributes.

    ``start_date`` and ``end_date`` are the first and last snapshot day of the run;
    ``dim_country_scd_id`` is fixed by the area and ``start_date``.
    """
    daily = daily_snapshots(snapshots, key, day, attributes)
    streaks = with_streak_id(with_change_flag(daily, attributes, key, day), key, day)
    # Attributes are equal within a streak, so max() returns the shared value.
    versions = streaks.groupBy(key, "streak_id").agg(
        *[F.max(a).alias(a) for a in attributes],
        F.min(day).alias("start_date"),
        F.max(day).alias("end_date"),
    )
    return versions.select(
        key, *attributes, "start_date", "end_date", F.lit(as_of).alias("current_year"),
        version_id(F.col(key), F.col("start_date")).alias("dim_country_scd_id"),
    )


def dimension_as_of(versions: DataFrame, day: dt.date, key: str = KEY, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """The version of each area in force on ``day``: the latest one starting on or before it."""
    best = F.max(F.struct(F.col("start_date"), *[F.col(a) for a in attributes])).alias("_v")
    return (
        versions.where(F.col("start_date") <= F.lit(day))
        .groupBy(key)
        .agg(best)
        .select(key, *[F.col(f"_v.{a}").alias(a) for a in attributes], F.col("_v.start_date").alias("start_date"))
    )


def dimension_current(versions: DataFrame, key: str = KEY, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """The latest version of every area."""
    best = F.max(F.struct(F.col("start_date"), F.col("end_date"), *[F.col(a) for a in attributes])).alias("_v")
    return versions.groupBy(key).agg(best).select(
        key, *[F.col(f"_v.{a}").alias(a) for a in attributes],
        F.col("_v.start_date").alias("start_date"), F.col("_v.end_date").alias("end_date"),
    )


def attach_versions(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    fact_day: str,
    version_columns: dict[str, str],
    key: str = KEY,
    start: str = "start_date",
) -> DataFrame:
    """As-of join: give every fact row the version of its area in force on its day.

    The matching version has the latest ``start`` on or before the fact day, even when
    the fact day lies after that version's last snapshot; with no such version the
    added columns are NULL. ``version_columns`` maps version columns to output names.

    Facts and versions are unioned and ordered per area (versions first on equal
    days); the last version seen is carried onto each fact row. This keeps every fact
    row exactly once and needs one shuffle by area, instead of a range join that
    would pair each fact with every version of its area. Areas stay in small parts, as
    fact rows take far more memory when they are sorted than when they are shuffled.
    """
    fact_cols = facts.columns
    vsel = versions.select(*[F.col(c).alias(c) for c in version_columns])
    vtype = T.StructType([T.StructField(f"v{i}", vsel.schema[c].dataType) for i, c in enumerate(version_columns)])
    ftype = T.StructType([T.StructField(f"f{i}", facts.schema[c].dataType) for i, c in enumerate(fact_cols)])
    fact_events = facts.select(
        F.col(fact_key).alias("_k"), F.col(fact_day).alias("_d"), F.lit(1).alias("_kind"),
        F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fact_cols)]).alias("_f"),
        F.lit(None).cast(vtype).alias("_v"),
    )
    version_events = versions.where(F.col(key).isNotNull() & F.col(start).isNotNull()).select(
        F.col(key).alias("_k"), F.col(start).alias("_d"), F.lit(0).alias("_kind"),
        F.lit(None).cast(ftype).alias("_f"),
        F.struct(*[F.col(c).alias(f"v{i}") for i, c in enumerate(version_columns)]).alias("_v"),
    )
    w = Window.partitionBy("_k").orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = in_small_parts(fact_events.unionByName(version_events), "_k").select(
        "_kind", "_f", F.last("_v", ignorenulls=True).over(w).alias("_cur")
    )
    return carried.where(F.col("_kind") == 1).select(
        *[F.col(f"_f.f{i}").alias(c) for i, c in enumerate(fact_cols)],
        *[F.col(f"_cur.v{i}").alias(out) for i, out in enumerate(version_columns.values())],
    )


def dimension_change_log(daily: DataFrame, key: str = KEY, day: str = DAY, text_attributes: Sequence[str] = TEXT_ATTRIBUTES, numeric_attributes: Sequence[str] = NUMERIC_ATTRIBUTES) -> DataFrame:
    """One row per attribute that changed (null-safely) between consecutive snapshots of an area."""
    w = _area_order(key, day)
    attributes = list(text_attributes) + list(numeric_attributes)
    lagged = daily.select(
        key, day, *attributes, F.lag(F.lit(1)).over(w).isNotNull().alias("_has_prev"),
        *[F.lag(a).over(w).alias(f"_prev_{a}") for a in attributes],
    )
    no_text = F.lit(None).cast("string")
    no_number = F.lit(None).cast("double")
    entries = []
    for a in attributes:
        old, new = F.col(f"_prev_{a}"), F.col(a)
        text = a in text_attributes
        entries.append(F.struct(
            F.lit(a).alias("column_name"),
            (old.cast("string") if text else no_text).alias("old_text"),
            (new.cast("string") if text else no_text).alias("new_text"),
            (no_number if text else old.cast("double")).alias("old_number"),
            (no_number if text else new.cast("double")).alias("new_number"),
            (~new.eqNullSafe(old)).alias("changed"),
        ))
    exploded = lagged.where(F.col("_has_prev")).select(key, day, F.inline(F.array(*entries)))
    return exploded.where(F.col("changed")).select(key, day, "column_name", "old_text", "new_text", "old_number", "new_number")


def overlapping_version_pairs(versions: DataFrame, key: str = KEY, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Per area: number of versions and number of unordered pairs whose intervals overlap.

    Two intervals overlap unless one ends strictly before the other starts. Instead of
    pairing versions, the non-overlapping pairs are counted with a sweep: for each
    start, the number of the area's intervals that ended strictly earlier. Overlaps
    are all pairs minus those. Rows with a NULL key or start are ignored.
    """
    v = versions.where(F.col(key).isNotNull() & F.col(start).isNotNull()).select(key, start, end)
    # On equal days starts sort before ends, so an interval ending on a start day still overlaps.
    events = v.select(F.col(key).alias("_k"), F.col(start).alias("_d"), F.lit(0).alias("_is_end")).unionByName(
        v.select(F.col(key).alias("_k"), F.col(end).alias("_d"), F.lit(1).alias("_is_end"))
    )
    w = Window.partitionBy("_k").orderBy("_d", "_is_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.select("_k", "_is_end", F.sum("_is_end").over(w).alias("_ended_before"))
    per_area = swept.groupBy("_k").agg(
        F.sum(1 - F.col("_is_end")).cast("long").alias("versions"),
        F.sum(F.when(F.col("_is_end") == 0, F.col("_ended_before")).otherwise(0)).cast("long").alias("_apart"),
    )
    return per_area.select(
        F.col("_k").alias(key), "versions",
        (F.col("versions") * (F.col("versions") - 1) / 2 - F.col("_apart")).cast("long").alias("overlapping_pairs"),
    )


def single_snapshot_glitches(versions: DataFrame, key: str = KEY, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Versions seen on one snapshot day whose neighbours carry equal attributes (A, B, A).

    Such a version is usually a glitch in the source rather than a real change; the
    report lists the glitch day and the start days of the surrounding versions.
    """
    w = Window.partitionBy(key).orderBy("start_date")
    same = F.lit(True)
    for a in attributes:
        same = same & F.lag(a).over(w).eqNullSafe(F.lead(a).over(w))
    flagged = versions.select(
        key, "start_date", "end_date", F.lag("start_date").over(w).alias("previous_start_date"),
        F.lead("start_date").over(w).alias("next_start_date"), same.alias("_same"),
    )
    glitch = (F.col("start_date") == F.col("end_date")) & F.col("previous_start_date").isNotNull() & F.col("next_start_date").isNotNull() & F.col("_same")
    return flagged.where(glitch).select(key, F.col("start_date").alias("glitch_date"), "previous_start_date", "next_start_date")
