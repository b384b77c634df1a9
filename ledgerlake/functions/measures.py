"""Measure expressions of the cumulative fact.

Today's reading ``t`` and yesterday's fact value ``y`` come from aligning the two days
on the area key. Totals never fall, deltas are measured against yesterday's total and
gauges carry forward.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def monotonic_total(today: Column, previous: Column) -> Column:
    """The larger of today's reading and yesterday's total; a missing side is skipped."""
    return F.greatest(today, previous)


def daily_delta(total: Column, previous: Column) -> Column:
    """Corrected total minus yesterday's total; with no yesterday the whole total is new."""
    return total - F.coalesce(previous, F.lit(0.0))


def carry_forward(today: Column, previous: Column, reported: Column) -> Column:
    """Today's gauge when the area reported today, else yesterday's (a gauge may fall)."""
    return F.when(reported, today).otherwise(previous)


def roll_forward_date(today_date: Column, previous_date: Column) -> Column:
    """Today's date, or the day after yesterday's for an area that did not report."""
    return F.coalesce(today_date, F.date_add(previous_date, 1))
