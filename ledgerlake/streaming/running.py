"""Cumulative fact kept current from the arriving feed.

Each micro-batch adds its readings to the table of readings, whose latest version per area and
day counts (so late rows and revisions replace older ones). The areas the batch touched are then
recomputed from their latest readings and the seed, and added to the sparse running-totals table,
in which an area's newest rows count. Both tables only grow between folds (see ``batches``) and are
partitioned by a hash bucket of the area, so a batch reads the buckets of the areas it touched and
writes these areas alone; daily fact rows up to any day are a cheap expansion of the totals
(``facts.expand_running_totals``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators import cleanse, facts
from ledgerlake.session import cut_lineage
from ledgerlake.sources.tables import OBSERVATIONS
from ledgerlake.streaming.batches import TURNS, add_batch, read_batches

# Partitions of both tables, fixed when they are made. More of them make smaller reads.
BUCKETS = 64


def _bucket(area: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(area)), F.lit(buckets)).cast("int")


def _columns(schema: T.StructType) -> str:
    return f"{schema.toDDL()}, bucket int"


def _latest(readings: DataFrame) -> DataFrame:
    return cleanse.latest_per_key(readings, ["bucket", "iso_code", "date"], cleanse.LATEST_FIRST)


def _newest(totals: DataFrame) -> DataFrame:
    """The rows of every area's last recomputation."""
    newest = F.max("batch_id").over(Window.partitionBy("dim_iso_code"))
    return totals.withColumn("newest", newest).where("batch_id = newest").drop("newest")


def readings(spark: SparkSession, readings_path: str) -> DataFrame:
    """The stored readings; an area and day may have several versions until they are folded."""
    return read_batches(spark, readings_path, _columns(OBSERVATIONS), "bucket")


def update(
    batch: DataFrame, batch_id: int, allowed: DataFrame, seed: DataFrame, start: dt.date, readings_path: str, totals_path: str,
    buckets: int = BUCKETS, turns: int = TURNS,
) -> None:
    """Apply one batch: add its readings, recompute the areas it touched, and add their rows."""
    spark = batch.sparkSession
    arrived = batch.where(F.col("iso_code").isNotNull() & F.col("date").isNotNull()).withColumn("bucket", _bucket("iso_code", buckets))
    add_batch(_latest(arrived), batch_id, readings_path, _columns(OBSERVATIONS), "bucket", _latest, turns)
    touched = cut_lineage(cleanse.allowlist_semi_join(arrived.where(F.col("date") >= F.lit(start)).select("iso_code").distinct(), allowed))
    touched_buckets = [r[0] for r in touched.select(_bucket("iso_code", buckets)).distinct().collect()]
    if touched_buckets:
        known = readings(spark, readings_path).where(F.col("bucket").isin(touched_buckets)).join(touched, "iso_code", "left_semi")
        areas = touched.withColumnRenamed("iso_code", "dim_iso_code")
        _add_totals(known, seed.join(areas, "dim_iso_code", "left_semi"), start, batch_id, totals_path, buckets, turns)


def _add_totals(known: DataFrame, seed: DataFrame, start: dt.date, batch_id: int, totals_path: str, buckets: int, turns: int) -> None:
    totals = facts.running_totals(cleanse.silver_cleanse(known), start, seed)
    add_batch(totals.withColumn("bucket", _bucket("dim_iso_code", buckets)), batch_id, totals_path, _columns(totals.schema), "bucket", _newest, turns)


def start_running_totals(
    feed: DataFrame, allowed: DataFrame, seed: DataFrame, start: dt.date, readings_path: str, totals_path: str,
    checkpoint: str, available_now: bool = True, buckets: int = BUCKETS, turns: int = TURNS,
) -> StreamingQuery:
    """Keep the sparse running totals current as batches arrive (see ``update``)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        update(batch, batch_id, allowed, seed, start, readings_path, totals_path, buckets, turns)

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_facts(spark: SparkSession, seed: DataFrame, start: dt.date, totals_path: str, end: dt.date) -> DataFrame:
    """Daily fact rows up to ``end``: the running totals, and the seed of areas that have none yet."""
    untouched = facts.running_totals(spark.createDataFrame([], cleanse.SILVER_SCHEMA), start, seed)
    stored = read_batches(spark, totals_path, _columns(untouched.schema), "bucket").drop("bucket", "turn")
    # Seed rows count as older than any batch, so one shuffle by area serves to choose rows and to expand them.
    newest = _newest(stored.unionByName(untouched.withColumn("batch_id", F.lit(-1).cast("long"))))
    return facts.expand_running_totals(newest.drop("batch_id"), end)
