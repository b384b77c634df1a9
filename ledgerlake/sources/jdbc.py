"""JDBC databases as sources and as the warehouse.

Reads are parallel: a numeric column and its bounds split the table into
``num_partitions`` ranges, each read by its own task, and ``where`` filters on the
returned DataFrame are pushed into every range query. Writes go through Spark's JDBC
writer, which commits per partition; replacing one date therefore writes a staging
table first and swaps the rows inside one database transaction on a single
connection, so readers see the old day or the new one, never a mix.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.facts import published_day
from ledgerlake.sources.tables import FACT


def _props(properties: Mapping[str, str] | None) -> dict[str, str]:
    return dict(properties or {})


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str] | None = None) -> tuple[Any, Any]:
    """Smallest and largest value of a column, computed by the database."""
    q = f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}'
    row = spark.read.jdbc(url, f"({q}) b", properties=_props(properties)).first()
    return row[0], row[1]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[Any, Any] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table, in ``num_partitions`` parallel ranges of ``partition_column`` when given.

    Bounds default to the column's minimum and maximum; rows outside them are still
    read (by the first and last range), so the bounds only shape the split.
    """
    props = _props(properties)
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds if bounds is not None else column_bounds(spark, url, table, partition_column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lo, upperBound=max(hi, lo + 1), numPartitions=num_partitions, properties=props
    )


def read_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """The result of a query run by the database (one partition)."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**_props(properties)).load()


def read_day(
    spark: SparkSession,
    url: str,
    table: str,
    date_column: str,
    day: dt.date,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Rows of one day, with the date filter pushed into each parallel range query."""
    return read_table(spark, url, table, properties, partition_column, num_partitions).where(F.col(date_column) == F.lit(day))


def append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Insert rows (the table is created when missing)."""
    df.write.jdbc(url, table, mode="append", properties=_props(properties))


def overwrite(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, truncate: bool = True) -> None:
    """Replace a table's rows; with ``truncate`` the table definition is kept."""
    props = _props(properties)
    props["truncate"] = "true" if truncate else "false"
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def _connection(spark: SparkSession, url: str, properties: Mapping[str, str] | None):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in _props(properties).items():
        props.setProperty(k, v)
    driver = _props(properties).get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def replace_slice(
    spark: SparkSession,
    df: DataFrame,
    url: str,
    table: str,
    column: str,
    value: Any,
    properties: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
) -> None:
    """Replace the rows whose ``column`` equals ``value`` with ``df``, atomically.

    ``df`` is written in parallel to a new staging table; then one connection deletes
    the old slice and copies the staging rows in a single transaction. Any failure
    rolls back and is raised, leaving the table as it was. The staging table created
    here is dropped afterwards.
    """
    cols = list(columns or df.columns)
    staging = f"{table}_staging_{uuid.uuid4().hex[:10]}"
    df.select(*cols).write.jdbc(url, staging, mode="overwrite", properties=_props(properties))
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        quoted = ", ".join(f'"{c}"' for c in cols)
        delete = conn.prepareStatement(f'DELETE FROM {table} WHERE "{column}" = ?')
        if isinstance(value, dt.date):
            delete.setDate(1, spark.sparkContext._jvm.java.sql.Date.valueOf(value.isoformat()))
        else:
            delete.setObject(1, value)
        delete.executeUpdate()
        conn.createStatement().executeUpdate(f"INSERT INTO {table} ({quoted}) SELECT {quoted} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        try:
            conn.setAutoCommit(True)
            conn.createStatement().executeUpdate(f"DROP TABLE {staging}")
        finally:
            conn.close()


class JdbcWarehouse:
    """The star schema's warehouse in a database: same methods as the lake warehouse."""

    def __init__(self, spark: SparkSession, url: str, fact_table: str, dimension_table: str, report_table: str,
                 properties: Mapping[str, str] | None = None, partition_column: str | None = None):
        self.spark = spark
        self.url = url
        self.fact_table = fact_table
        self.dimension_table = dimension_table
        self.report_table = report_table
        self.properties = _props(properties)
        self.partition_column = partition_column

    def facts(self) -> DataFrame:
        return read_table(self.spark, self.url, self.fact_table, self.properties).select(*FACT.fieldNames())

    def has_day(self, day: dt.date) -> bool:
        return not self.facts().where(F.col("dim_date") == F.lit(day)).isEmpty()

    def last_day(self) -> dt.date | None:
        return self.facts().agg(F.max("dim_date")).first()[0]

    def day_facts(self, day: dt.date) -> DataFrame:
        return published_day(self.facts().where(F.col("dim_date") == F.lit(day)), day)

    def publish_day(self, fact_rows: DataFrame, day: dt.date) -> None:
        rows = fact_rows.select(*FACT.fieldNames()).where(F.col("dim_date") == F.lit(day))
        replace_slice(self.spark, rows, self.url, self.fact_table, "dim_date", day, self.properties)

    def replace_dimension(self, dimension: DataFrame) -> None:
        overwrite(dimension, self.url, self.dimension_table, self.properties)

    def keep_report(self, report: DataFrame, day: dt.date | None = None) -> None:
        rows = report.withColumn("run_date", F.lit(day)) if day is not None else report
        days = [r[0] for r in rows.select("run_date").distinct().collect()]
        for d in days:
            slice_rows = rows.where(F.col("run_date") == F.lit(d))
            if not _table_exists(self.spark, self.url, self.report_table, self.properties):
                append(slice_rows.where(F.lit(False)), self.url, self.report_table, self.properties)
            replace_slice(self.spark, slice_rows, self.url, self.report_table, "run_date", d, self.properties)

    def reports(self) -> DataFrame:
        return read_table(self.spark, self.url, self.report_table, self.properties)

    def last_reported_day(self) -> dt.date | None:
        if not _table_exists(self.spark, self.url, self.report_table, self.properties):
            return None
        return self.reports().agg(F.max("run_date")).first()[0]


def _table_exists(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None) -> bool:
    conn = _connection(spark, url, properties)
    try:
        meta = conn.getMetaData()
        rs = meta.getTables(None, None, table.upper(), None)
        found = rs.next()
        if not found:
            rs = meta.getTables(None, None, table, None)
            found = rs.next()
        return bool(found)
    finally:
        conn.close()
