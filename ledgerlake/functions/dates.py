"""Date helpers that do not depend on the session time zone.

``loaded_at`` is an instant; its UTC calendar day and hour are computed from epoch
microseconds so results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start_micros(day: Column, plus_days: int = 0) -> Column:
    """Epoch microseconds of 00:00 UTC on ``day + plus_days``."""
    return (F.unix_date(day).cast("long") + F.lit(plus_days)) * F.lit(MICROS_PER_DAY)


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def week_start(day: Column) -> Column:
    """Monday of the week of a date (``dayofweek`` is 1 for Sunday, 2 for Monday)."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))
