"""Cleansing of raw observations into silver readings.

Silver holds one typed, filled reading per area and day. The steps are separate
functions so callers can reuse them on any schema; ``silver_cleanse`` chains them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Silver layout: column name and type, in order.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("iso_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("icu_patients", T.DoubleType()),
        T.StructField("stringency_index", T.FloatType()),
        T.StructField("reproduction_rate", T.FloatType()),
        T.StructField("total_cases", T.DoubleType()),
        T.StructField("total_deaths", T.DoubleType()),
        T.StructField("total_tests", T.DoubleType()),
    ]
)

# Values that replace NULL in silver: counters start at 0, the stringency gauge at -1.
SILVER_DEFAULTS: dict[str, float] = {
    "icu_patients": 0.0,
    "total_cases": 0.0,
    "total_deaths": 0.0,
    "total_tests": 0.0,
    "stringency_index": -1.0,
}

# Columns whose NULL or negative values become this floor.
SILVER_FLOORS: dict[str, float] = {"reproduction_rate": 0.0}

# Which source row survives for one area-day: the latest stored, then the largest id.
LATEST_FIRST = ("loaded_at", "obs_id")


def date_slice(df: DataFrame, date_col: str, day: dt.date) -> DataFrame:
    """Keep the rows of one day (pushed down to the Parquet scan)."""
    return df.where(F.col(date_col) == F.lit(day))


def newer_than_mark(df: DataFrame, date_col: str, mark: dt.date | None) -> DataFrame:
    """Keep rows strictly after ``mark``; NULL dates drop out. No mark keeps every dated row."""
    if mark is None:
        return df.where(F.col(date_col).isNotNull())
    return df.where(F.col(date_col) > F.lit(mark))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Expressed as ``max(struct(order..., payload...))`` so Spark aggregates partially
    on the map side: a key that holds a large share of the rows (a feed that re-sends
    the same day many times) is collapsed before the shuffle instead of landing whole
    in one task. ``order_by`` must identify a row within a key for the result to be
    deterministic. NULL keys form a group of their own.
    """
    payload = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in payload]))
    return (
        df.groupBy(*keys)
        .agg(best.alias("_best"))
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c not in keys])
        .select(*df.columns)
    )


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Narrow and rename in one projection: ``{output name: input column}``."""
    return df.select(*[F.col(src).alias(out) for out, src in mapping.items()])


def fill_defaults(df: DataFrame, defaults: Mapping[str, float]) -> DataFrame:
    """Replace NULL per column (NaN is a value and stays)."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c)
            if c in defaults
            else F.col(c)
            for c in df.columns
        ]
    )


def floor_invalid(df: DataFrame, floors: Mapping[str, float]) -> DataFrame:
    """Turn NULL or values below the floor into the floor."""
    out = []
    for c in df.columns:
        if c in floors:
            v = F.col(c)
            lo = F.lit(floors[c]).cast(df.schema[c].dataType)
            out.append(F.when(v.isNull() | (v < lo), lo).otherwise(v).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def cast_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project to ``schema``'s columns in order, casting with ``try_cast`` (bad values become NULL)."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def silver_cleanse(
    bronze: DataFrame,
    run_date: dt.date | None = None,
    keys: Sequence[str] = ("iso_code", "date"),
    order_by: Sequence[str] = LATEST_FIRST,
) -> DataFrame:
    """Bronze observations to silver readings.

    With ``run_date`` only that day is cleansed (the filter reaches the Parquet scan);
    without it every dated row is. Per area and day the latest stored row survives,
    then the columns are cast to the silver types, NULL counters become 0, a NULL
    stringency -1, and a NULL or negative reproduction rate 0.
    """
    needed = sorted(set(SILVER_SCHEMA.fieldNames()) | set(keys) | set(order_by), key=bronze.columns.index)
    df = bronze.select(*needed)
    df = date_slice(df, "date", run_date) if run_date is not None else df.where(F.col("date").isNotNull())
    df = latest_per_key(df, list(keys), list(order_by))
    return floor_invalid(fill_defaults(cast_schema(df, SILVER_SCHEMA), SILVER_DEFAULTS), SILVER_FLOORS)


def allowlist_semi_join(readings: DataFrame, allowed: DataFrame, key: str = "iso_code", allowed_key: str = "iso_code") -> DataFrame:
    """Keep rows whose key equals some allowed key exactly, once each.

    A left semi join never multiplies rows for repeated list entries, and NULL keys
    never match. The list side is reduced to its distinct non-null keys; adaptive execution
    broadcasts it if its measured size allows, and else joins by a shuffle on the key.
    """
    codes = allowed.select(F.col(allowed_key).alias("_allowed_key")).where(F.col("_allowed_key").isNotNull()).distinct()
    return readings.join(codes, readings[key] == codes["_allowed_key"], "left_semi")
