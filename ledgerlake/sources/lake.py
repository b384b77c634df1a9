"""Parquet lake reads and writes, CSV export and SQL over named DataFrames.

Paths are any Hadoop-compatible URI. Writes are plain DataFrame writes; replacing
single partitions uses dynamic partition overwrite set on the write itself, not on
the session.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import temporary_copy


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` itself exists (a sibling that merely shares a prefix does not count).

    Uses the Hadoop file system of the session; where the JVM is not reachable (a remote
    client session) it asks the file source instead, which reports a missing path as
    ``PATH_NOT_FOUND`` when the read is analysed.
    """
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    except Exception:
        try:
            spark.read.format("binaryFile").load(path).schema
            return True
        except AnalysisException as e:
            if (e.getCondition() or "").startswith("PATH_NOT_FOUND"):
                return False
            raise
    return bool(fs.exists(hpath))


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a lake dataset with its stored (or a declared) schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_parquet_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a dataset, or return None when its path does not exist."""
    try:
        return read_parquet(spark, path, schema)
    except AnalysisException as e:
        if (e.getCondition() or "").startswith("PATH_NOT_FOUND"):
            return None
        raise


# Codec of partitioned tables, whose many files hold most of what jobs write.
COMPRESSION = "zstd"


def _columns(partition_by: Sequence[str] | str) -> list[str]:
    return [partition_by] if isinstance(partition_by, str) else list(partition_by)


def rebalanced(df: DataFrame, partition_by: Sequence[str] | str) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    The ``rebalance`` hint lets adaptive execution split a partition value that holds
    many rows into several tasks and merge small ones, so each partition folder gets a
    few files of the advisory size instead of one file per writing task.
    """
    return df.hint("rebalance", *_columns(partition_by))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] | str | None = None) -> None:
    """Write a lake dataset; ``mode`` is 'overwrite' (replace all) or 'append'.

    An overwrite replaces the whole dataset even if the session defaults to dynamic
    partition overwrite; ``overwrite_partitions`` is the partition-scoped variant.
    """
    if partition_by:
        writer = df.transform(rebalanced, partition_by).write.mode(mode).option("compression", COMPRESSION).partitionBy(*_columns(partition_by))
    else:
        writer = df.write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str] | str) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched.

    Spark stages the new files and swaps the touched partition folders at job commit,
    so a failed job leaves the dataset as it was. An empty ``df`` touches nothing;
    to empty a partition, delete it explicitly.
    """
    cols = _columns(partition_by)
    (
        df.transform(rebalanced, cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(*cols)
        .parquet(path)
    )


def clear_partition(spark: SparkSession, path: str, column: str, value: Any, schema) -> None:
    """Leave no rows with this ``value`` (None for NULL) of the partition column."""
    folder = f"{path.rstrip('/')}/{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
    if path_exists(spark, folder):
        write_parquet(spark.createDataFrame([], schema).drop(column), folder, "overwrite")


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole table once its new rows are complete.

    The rows are first written to a work folder, so a plan that fails leaves the old table
    as it was, and a plan may read the table that it replaces.
    """
    with temporary_copy(df, "replacement") as rows:
        write_parquet(rows, path, "overwrite")


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV files with a header line, no index column, quoted fields with doubled quotes.

    Dates render as yyyy-MM-dd and NULLs as empty fields.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV files written by ``export_csv`` back with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def sql_over_frames(spark: SparkSession, query: str, frames: Mapping[str, DataFrame], args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run Spark SQL over named DataFrames without registering global views.

    Frames are referenced as ``{name}`` and values as ``:name`` bound parameters, so
    no value is pasted into SQL text.
    """
    return spark.sql(query, args=dict(args) if args else None, **frames)
