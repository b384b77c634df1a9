"""Structured Streaming jobs over the observation feed.

The source is a folder (or glob) of Parquet files whose rows arrive in ``loaded_at``
order; the schema is declared up front, so no file is inferred at start. Every job keeps
its progress in a checkpoint folder: a restart resumes after the last committed batch.

* ``start_bronze_append``: file sink partitioned by date. The sink's own commit log
  makes each batch visible once, so a replayed batch never duplicates rows.
* ``start_latest_upsert``: each batch is merged into a latest-version table (latest
  ``loaded_at``, then largest ``obs_id`` per area and day). The merge is a max, so a
  replayed or reordered batch leaves the same table.
* ``start_quarantine``: rows without a date or stored too late go to a quarantine
  file sink; the others continue to a bronze file sink.
* ``start_area_counts``: every batch stores its own row counts per group and area under its
  number, and readers sum them up. No state is kept between batches, so no row is ever too
  late to be counted, and a replayed batch replaces its own counts. Now and then the counts of
  past batches are folded into one (see ``batches``). The hourly load volume reads that table,
  which also gives exact distinct area counts.
* ``start_day_counts``: the same per observation day; a day is written to the result table
  in the batch with which its lateness allowance has passed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.dates import day_start_micros, month_start, utc_date
from ledgerlake.operators import ingest
from ledgerlake.operators.cleanse import latest_per_key
from ledgerlake.sources import lake
from ledgerlake.streaming.batches import TURNS, add_batch, read_batches

# A report counts for its day only when stored before the day plus this many days at 00:00 UTC.
LATENESS_DAYS = 31

# Layout of the tables beside the counts per day. Progress is kept for the last two batches.
PROGRESS = "last_closed date, batch_id long, turn int"
DAY_COUNTS = "date date, reports long, areas long"


def read_feed(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``source`` (a folder or a glob) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_bronze_append(feed: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the feed to a date-partitioned bronze with exactly-once file commits."""
    writer = (
        feed.writeStream.format("parquet").option("path", bronze_path).option("checkpointLocation", checkpoint)
        .partitionBy("date").outputMode("append")
    )
    return _start(writer, available_now)


def start_latest_upsert(feed: DataFrame, target_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``target_path`` at the latest reading per area and day, merging every batch."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        ingest.merge_latest(batch.sparkSession, batch, target_path)

    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def late_reason(date: Column, loaded_at: Column, lateness_days: int = LATENESS_DAYS) -> Column:
    """'null_date', 'too_late' (stored on or after ``date + lateness_days`` at 00:00 UTC) or NULL."""
    too_late = F.unix_micros(loaded_at) >= day_start_micros(date, lateness_days)
    return F.when(date.isNull(), F.lit("null_date")).when(too_late, F.lit("too_late"))


def start_quarantine(
    feed: DataFrame, quarantine_path: str, bronze_path: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Route undated and too-late rows to a quarantine table and the rest to bronze.

    Two file-sink queries over one labelled stream, each with its own checkpoint
    (``checkpoint``/quarantine and ``checkpoint``/bronze).
    """
    labelled = feed.select("*", late_reason(F.col("date"), F.col("loaded_at")).alias("reason"))
    quarantined = labelled.where(F.col("reason").isNotNull()).select("obs_id", "iso_code", "date", "loaded_at", "reason")
    passed = labelled.where(F.col("reason").isNull()).drop("reason")
    q1 = _start(
        quarantined.writeStream.format("parquet").option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine").outputMode("append"), available_now,
    )
    q2 = _start(
        passed.writeStream.format("parquet").option("path", bronze_path)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/bronze").partitionBy("date").outputMode("append"), available_now,
    )
    return q1, q2


def by_arrival_hour(feed: DataFrame) -> DataFrame:
    """Rows keyed by the UTC hour of ``loaded_at``, stored by its UTC month."""
    hour = F.window("loaded_at", "1 hour").start
    return feed.select(month_start(utc_date(F.col("loaded_at"))).alias("period"), hour.alias("bucket"), "loaded_at", "iso_code")


def by_counted_day(feed: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Rows keyed by the observation day for which they count; undated and too late rows have the day NULL."""
    day = F.when(late_reason(F.col("date"), F.col("loaded_at"), lateness_days).isNull(), F.col("date"))
    return feed.select(month_start(day).alias("period"), day.alias("bucket"), "loaded_at", "iso_code")


def _counts_schema(bucket_type: str) -> str:
    return f"period date, bucket {bucket_type}, iso_code string, n long, max_loaded_at timestamp"


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("period", "bucket", "iso_code").agg(F.sum("n").alias("n"), F.max("max_loaded_at").alias("max_loaded_at"))


def store_area_counts(keyed: DataFrame, batch_id: int, counts_path: str, turns: int = TURNS) -> None:
    """Store the row counts of one batch per (``period``, ``bucket``, ``iso_code``), replacing those of an earlier try."""
    counts = _summed(keyed.withColumn("n", F.lit(1)).withColumnRenamed("loaded_at", "max_loaded_at"))
    add_batch(counts, batch_id, counts_path, _counts_schema(keyed.schema["bucket"].dataType.simpleString()), "period", _summed, turns)


def start_area_counts(keyed: DataFrame, counts_path: str, checkpoint: str, available_now: bool = True, turns: int = TURNS) -> StreamingQuery:
    """Keep row counts per group and area of a feed with the columns of ``by_arrival_hour``.

    NULL area codes count as a group of their own.
    """
    writer = keyed.writeStream.foreachBatch(lambda batch, batch_id: store_area_counts(batch, batch_id, counts_path, turns))
    return _start(writer.option("checkpointLocation", checkpoint), available_now)


def area_counts(spark: SparkSession, counts_path: str, bucket_type: str) -> DataFrame:
    """The stored counts of all batches; none before the first batch."""
    return read_batches(spark, counts_path, _counts_schema(bucket_type), "period")


def totals_of(counts: DataFrame) -> DataFrame:
    """Rows and distinct non-null areas per bucket."""
    return counts.where(F.col("bucket").isNotNull()).groupBy("bucket").agg(
        F.sum("n").cast("long").alias("rows"), F.count_distinct("iso_code").cast("long").alias("areas")
    )


def start_day_counts(
    feed: DataFrame, root: str, checkpoint: str, available_now: bool = True, lateness_days: int = LATENESS_DAYS,
    turns: int = TURNS,
) -> StreamingQuery:
    """Count reports and areas per observation day; write each day to the result table once it is closed.

    A day is closed when the feed has reached the end of its lateness allowance. Rows arrive
    in ``loaded_at`` order; should one for a closed day come later, that day is written again.
    ``day_counts`` reads the results.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store_area_counts(by_counted_day(batch, lateness_days), batch_id, f"{root}/counts", turns)
        counts = area_counts(spark, f"{root}/counts", "date")
        reached, days = counts.where(F.col("batch_id") == batch_id).agg(utc_date(F.max("max_loaded_at")), F.collect_set("bucket")).first()
        if reached is None:
            return
        last_closed = reached - dt.timedelta(days=lateness_days)
        before = lake.read_parquet_if_exists(spark, f"{root}/progress", PROGRESS)
        closed_before = None if before is None else before.where(F.col("batch_id") < batch_id).agg(F.max("last_closed")).first()[0]
        last_closed = max(last_closed, closed_before or last_closed)
        wanted = F.col("bucket") <= F.lit(last_closed)
        if closed_before is not None:
            again = [day for day in days if day <= closed_before]
            first = min([closed_before, *again])
            wanted &= (F.col("period") >= F.lit(first.replace(day=1))) & ((F.col("bucket") > F.lit(closed_before)) | F.col("bucket").isin(again))
        closed = _days_of(counts.where(wanted)).withColumn("period", month_start(F.col("date")))
        add_batch(closed, batch_id, f"{root}/days", f"{DAY_COUNTS}, period date", "period", _newest_days, turns)
        # Noted last: a batch that stops before is tried again with the same progress behind it.
        lake.overwrite_partitions(spark.createDataFrame([(last_closed, batch_id, batch_id % 2)], PROGRESS), f"{root}/progress", "turn")

    return _start(feed.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint), available_now)


def _days_of(counts: DataFrame) -> DataFrame:
    return totals_of(counts).select(F.col("bucket").alias("date"), F.col("rows").alias("reports"), "areas")


def _newest_days(days: DataFrame) -> DataFrame:
    return latest_per_key(days, ["date"], ["batch_id"])


def _closed_days(spark: SparkSession, root: str) -> DataFrame:
    return _newest_days(read_batches(spark, f"{root}/days", f"{DAY_COUNTS}, period date", "period")).select("date", "reports", "areas")


def finish_day_counts(spark: SparkSession, root: str) -> None:
    """Write the days that are still open, once the feed has ended; a feed that goes on replaces them."""
    counts = area_counts(spark, f"{root}/counts", "date")
    still_open = counts.join(_closed_days(spark, root).select(F.col("date").alias("bucket")), "bucket", "left_anti")
    lake.write_parquet(_days_of(still_open), f"{root}/open_days", "overwrite")


def day_counts(spark: SparkSession, root: str) -> DataFrame:
    """The days written so far (date, reports, areas), each as it was written last."""
    closed = _closed_days(spark, root)
    still_open = lake.read_parquet_if_exists(spark, f"{root}/open_days", DAY_COUNTS)
    return closed if still_open is None else closed.unionByName(still_open.join(closed, "date", "left_anti"))


def as_stream_source(path: str) -> str:
    """A file-stream source for a table path that may be a single file.

    The streaming file source lists folders or glob patterns; a trailing ``*`` turns a
    single-file table into a one-file pattern and leaves a folder table a folder.
    """
    return path if any(c in path for c in "*?[") else f"{path.rstrip('/')}*"
