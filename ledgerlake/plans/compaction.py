"""Merging the many small files of a partitioned lake table into few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import stored, temporary_copy
from ledgerlake.sources import lake

ROWS_PER_FILE = 1_000_000


def _files_per_partition(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """(partition, rows, files) from the files' footers and paths."""
    files = lake.read_parquet(spark, path).groupBy(partition, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(partition).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))


def compact_lake(spark: SparkSession, path: str, partition: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the partitions that have more than 1 + rows / ``rows_per_file`` files; all rows stay as they are.

    Returns (partition, rows, files_before, files_after) of every partition. The new files of all
    partitions are complete before the first old one goes, so a failed run leaves the table
    readable, and each partition folder is replaced as a whole. Compact partitions are not touched.
    """
    before = stored(_files_per_partition(spark, path, partition), "files-before")
    most = F.floor(F.col("rows") / rows_per_file) + 1
    # As many values as there are partitions.
    crowded = [r for r in before.where(F.col("files") > most).select(partition, most.alias("most")).collect()]
    if crowded:
        table = lake.read_parquet(spark, path)
        values = [r[0] for r in crowded if r[0] is not None]
        rows = table.where(F.col(partition).isin(values) | (F.col(partition).isNull() & F.lit(len(values) < len(crowded))))
        # Rows of a partition are dealt to as many tasks as it may have files.
        dealt = rows.join(before.select(F.col(partition).alias("_of"), most.alias("_files")), F.col(partition).eqNullSafe(F.col("_of"))).withColumn(
            "_file", F.pmod(F.xxhash64(*[c for c in table.columns if c != partition]), "_files")
        )
        with temporary_copy(dealt.select(*table.columns, "_file"), "merged-files") as merged:
            writer = merged.repartition(sum(r["most"] for r in crowded), partition, "_file").drop("_file").write.mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
    after = _files_per_partition(spark, path, partition).select(F.col(partition).alias("_of"), F.col("rows").alias("_rows"), F.col("files").alias("files_after"))
    return before.join(after, F.col(partition).eqNullSafe(F.col("_of"))).select(partition, F.col("_rows").alias("rows"), F.col("files").alias("files_before"), "files_after")
