"""Null handling and null-safe comparisons."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs_null_safe(left: Column, right: Column) -> Column:
    """True when two values differ, with NULL equal to NULL and different from any value."""
    return ~left.eqNullSafe(right)


def any_differs(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """True when any (current, previous) pair differs null-safely."""
    result = F.lit(False)
    for current, previous in pairs:
        result = result | differs_null_safe(current, previous)
    return result


def any_differs_plain(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """True when any pair differs with SQL ``<>`` (a NULL on either side never counts)."""
    result = F.lit(False)
    for current, previous in pairs:
        result = result | F.coalesce(current != previous, F.lit(False))
    return result
