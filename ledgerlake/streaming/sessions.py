"""Spells of arriving reports per area, kept as event-time state of the stream itself.

A spell ends when its area has been silent for the gap, by the arrival times of the whole feed. Then
it leaves the state and is appended to the result. Spells that may still go on are read from the
state that the last finished batch left in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Two reports less than this many hours apart belong to one spell.
GAP_HOURS = 336
SESSIONS = "iso_code string, session_start timestamp, session_end timestamp, reports long"


def start_feed_sessions(feed: DataFrame, ended_path: str, checkpoint: str, gap_hours: int = GAP_HOURS, available_now: bool = True) -> StreamingQuery:
    """Append every ended spell of an area to ``ended_path``, exactly once across restarts.

    The feed must arrive in the order of ``loaded_at``. Reports without an area code are left out.
    The state holds one row per area that is not silent.
    """
    arrivals = feed.where(F.col("iso_code").isNotNull()).select("iso_code", "loaded_at").withWatermark("loaded_at", "0 seconds")
    # A session window also takes a report that comes exactly at its end.
    gap = f"{gap_hours * 3_600_000_000 - 1} microseconds"
    sessions = arrivals.groupBy("iso_code", F.session_window("loaded_at", gap)).agg(
        F.min("loaded_at").alias("session_start"), F.max("loaded_at").alias("session_end"), F.count(F.lit(1)).alias("reports")
    )
    writer = sessions.select("iso_code", "session_start", "session_end", "reports").writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", ended_path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The spells that may still go on, as of the last finished batch."""
    state = spark.read.format("statestore").load(checkpoint).select("value.*")
    return state.select("iso_code", F.col("min").alias("session_start"), F.col("max").alias("session_end"), F.col("count").alias("reports"))


def feed_sessions(spark: SparkSession, ended_path: str, checkpoint: str) -> DataFrame:
    """All spells so far, ended or not; read it while no batch is running."""
    return spark.read.schema(SESSIONS).parquet(ended_path).unionByName(open_sessions(spark, checkpoint))
