"""Streaming jobs over a feed split into arrival-ordered files, with stops and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerlake.operators import ingest
from ledgerlake.sources import lake
from ledgerlake.sources.tables import FACT, OBSERVATIONS
from ledgerlake.streaming import feeds, running
from tests.helpers import day, fact_row, observations, ts


def _feed_rows(spark):
    # made-up arrivals: revisions, a late row, an undated row and a null code
    return observations(spark, [
        (1, "A", day(1), 1.0, 1.0, 1.0, 10.0, 1.0, 1.0, ts(day(1))),
        (2, "B", day(1), 1.0, 1.0, 1.0, 20.0, 1.0, 1.0, ts(day(1), 9)),
        (3, "A", day(1), 1.0, 1.0, 1.0, 11.0, 1.0, 1.0, ts(day(2))),
        (4, "A", day(2), 1.0, 1.0, 1.0, 12.0, 1.0, 1.0, ts(day(2), 10)),
        (5, None, day(2), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(day(3))),
        (6, "B", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(day(3), 9)),
        (7, "B", day(1), 1.0, 1.0, 1.0, 21.0, 1.0, 1.0, ts(day(20))),
        (8, "C", day(2), 1.0, 1.0, 1.0, 5.0, 1.0, 1.0, ts(day(2).replace(month=3))),
    ])


def _write_feed(spark, rows, folder, parts):
    """Arrival files in loaded_at order, ``parts`` of them."""
    ordered = sorted(rows.collect(), key=lambda r: r.loaded_at)
    size = -(-len(ordered) // parts)
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, OBSERVATIONS).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:03d}"))


def _run(query):
    query.awaitTermination()


def test_hourly_counts_survive_a_restart_between_batches(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    rows = _feed_rows(spark)
    ordered = sorted(rows.collect(), key=lambda r: r.loaded_at)
    feed = os.path.join(root, "feed")
    spark.createDataFrame(ordered[:3], OBSERVATIONS).coalesce(1).write.parquet(os.path.join(feed, "a"))

    def drain():
        keyed = feeds.by_arrival_hour(feeds.read_feed(spark, f"{feed}/*", OBSERVATIONS, 1))
        _run(feeds.start_area_counts(keyed, f"{root}/counts", f"{root}/cp"))

    drain()
    spark.createDataFrame(ordered[3:], OBSERVATIONS).coalesce(1).write.parquet(os.path.join(feed, "b"))
    drain()
    totals = feeds.totals_of(feeds.area_counts(spark, f"{root}/counts", "timestamp"))
    got = {(r.bucket.month, r.bucket.day, r.bucket.hour): (r.rows, r.areas) for r in totals.collect()}
    expected = {}
    for r in ordered:
        expected.setdefault((r.loaded_at.month, r.loaded_at.day, r.loaded_at.hour), []).append(r.iso_code)
    assert got == {k: (len(v), len({c for c in v if c})) for k, v in expected.items()}


def test_bronze_append_exactly_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    source, bronze, cp = (os.path.join(root, n) for n in ("feed", "bronze", "cp"))
    rows = _feed_rows(spark)
    ordered = sorted(rows.collect(), key=lambda r: r.loaded_at)
    _write_feed(spark, spark.createDataFrame(ordered[:4], OBSERVATIONS), source, 2)
    _run(feeds.start_bronze_append(feeds.read_feed(spark, f"{source}/*", OBSERVATIONS, 1), bronze, cp))
    _run(feeds.start_bronze_append(feeds.read_feed(spark, f"{source}/*", OBSERVATIONS, 1), bronze, cp))
    extra = os.path.join(source, "late")
    spark.createDataFrame(ordered[4:], OBSERVATIONS).coalesce(1).write.parquet(extra)
    _run(feeds.start_bronze_append(feeds.read_feed(spark, f"{source}/*", OBSERVATIONS, 1), bronze, cp))
    got = sorted(r.obs_id for r in lake.read_parquet(spark, bronze, OBSERVATIONS).collect())
    assert got == list(range(1, 9))


def test_latest_upsert_equals_batch_merge(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    rows = _feed_rows(spark)
    _write_feed(spark, rows, os.path.join(root, "feed"), 4)
    _run(feeds.start_latest_upsert(feeds.read_feed(spark, f"{root}/feed/*", OBSERVATIONS, 1), f"{root}/latest", f"{root}/cp"))
    ingest.merge_latest(spark, rows, f"{root}/batch")
    stream = sorted(tuple(r) for r in lake.read_parquet(spark, f"{root}/latest", OBSERVATIONS).select("obs_id", "iso_code").collect())
    batch = sorted(tuple(r) for r in lake.read_parquet(spark, f"{root}/batch", OBSERVATIONS).select("obs_id", "iso_code").collect())
    assert stream == batch == [(3, "A"), (4, "A"), (7, "B"), (8, "C")]


def _days(spark, root):
    return {(r.date.month, r.date.day): (r.reports, r.areas) for r in feeds.day_counts(spark, root).collect()}


def test_days_are_counted_when_their_allowance_has_passed(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    ahead = day(3).replace(year=2021)
    # made-up arrivals; the second is dated a year ahead and must not close the days before it
    arrivals = [
        [(1, "A", day(1), ts(day(1))), (2, "A", ahead, ts(day(1), 9))],
        [(3, "B", day(1), ts(day(30))), (4, "B", day(20), ts(day(30)))],
        [(5, "A", day(20), ts(day(2).replace(month=2))), (6, "C", day(1), ts(day(2).replace(month=2)))],
    ]
    seen = []
    for i, rows in enumerate(arrivals):
        batch = observations(spark, [(n, code, d, None, None, None, 1.0, None, None, at) for n, code, d, at in rows])
        batch.coalesce(1).write.parquet(f"{root}/feed/part{i}")
        _run(feeds.start_day_counts(feeds.read_feed(spark, f"{root}/feed/*", OBSERVATIONS, 1), root, f"{root}/cp"))
        seen.append(_days(spark, root))
    assert seen == [{}, {}, {(1, 1): (2, 2)}]
    feeds.finish_day_counts(spark, root)
    assert _days(spark, root) == {(1, 1): (2, 2), (1, 20): (2, 2), (1, 3): (1, 1)}


def test_a_repeated_batch_counts_once(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    for _ in range(2):
        feeds.store_area_counts(feeds.by_counted_day(_feed_rows(spark)), 0, f"{root}/counts")
    totals = feeds.totals_of(feeds.area_counts(spark, f"{root}/counts", "date"))
    assert {r.bucket.day: (r.rows, r.areas) for r in totals.collect()} == {1: (4, 2), 2: (2, 1)}


def test_folded_batches_count_once(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    rows = feeds.by_counted_day(_feed_rows(spark))
    # Batches 2 and 4 are tried twice and batch 3 never comes; with two turns every other batch folds the earlier ones.
    for batch_id in (0, 1, 2, 2, 4, 4, 5):
        feeds.store_area_counts(rows, batch_id, f"{root}/counts", turns=2)
    totals = feeds.totals_of(feeds.area_counts(spark, f"{root}/counts", "date"))
    assert {r.bucket.day: (r.rows, r.areas) for r in totals.collect()} == {1: (4 * 5, 2), 2: (2 * 5, 1)}
    assert sum(len(folders) for _, folders, _ in os.walk(f"{root}/counts")) == 2 + 2 * 3


def test_sessions_end_after_two_silent_weeks_whatever_the_batches(spark):
    from ledgerlake.streaming import sessions

    found = []
    for parts in (1, 6):
        root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
        arrivals = [("A", 1), ("B", 1), ("A", 14), ("A", 14), ("A", 28), ("C", 30), (None, 30), ("B", 31)]
        rows = observations(spark, [(i, code, None, *[None] * 6, ts(day(d))) for i, (code, d) in enumerate(arrivals)])
        _write_feed(spark, rows, os.path.join(root, "feed"), parts)
        # Each start takes one file more, as after a stop.
        for part in range(parts):
            feed = feeds.read_feed(spark, f"{root}/feed/part00[0-{part}]", OBSERVATIONS, 1)
            _run(sessions.start_feed_sessions(feed, f"{root}/ended", f"{root}/cp"))
        found.append(sorted((r.iso_code, r.session_start.day, r.session_end.day, r.reports) for r in sessions.feed_sessions(spark, f"{root}/ended", f"{root}/cp").collect()))
        assert {r.iso_code for r in sessions.open_sessions(spark, f"{root}/cp").collect()} == {"A", "B", "C"}
    # Exactly 14 days apart are two sessions.
    assert found[0] == found[1] == [("A", 1, 14, 3), ("A", 28, 28, 1), ("B", 1, 1, 1), ("B", 31, 31, 1), ("C", 30, 30, 1)]


def test_quarantine(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    rows = _feed_rows(spark)
    _write_feed(spark, rows, os.path.join(root, "feed"), 3)
    q1, q2 = feeds.start_quarantine(feeds.read_feed(spark, f"{root}/feed/*", OBSERVATIONS, 1), f"{root}/q", f"{root}/b", f"{root}/cp2")
    _run(q1)
    _run(q2)
    got = sorted((r.obs_id, r.reason) for r in spark.read.parquet(f"{root}/q").collect())
    assert got == [(6, "null_date"), (8, "too_late")]
    assert spark.read.parquet(f"{root}/b").count() == 6
    assert rows.where(F.col("obs_id") == 8).first().loaded_at.month == 3


def test_running_totals_follow_revisions_across_batches(spark):
    from ledgerlake.operators import cleanse, facts
    from ledgerlake.sources.tables import FACT
    from ledgerlake.streaming import running
    from tests.helpers import fact_row

    root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    rows = _feed_rows(spark)
    _write_feed(spark, rows, os.path.join(root, "feed"), 8)
    allowed = spark.createDataFrame([("A",), ("B",), ("Z",)], "iso_code string")
    seed = spark.createDataFrame([fact_row("Z", day(1), 3.0), fact_row("A", day(1), 9.0)], FACT)
    start = day(2)
    feed = feeds.read_feed(spark, f"{root}/feed/*", OBSERVATIONS, 1)
    # Three turns for eight batches, so rows are folded twice and batches without an allowed area lie between.
    _run(running.start_running_totals(feed, allowed, seed, start, f"{root}/readings", f"{root}/totals", f"{root}/cp", buckets=4, turns=3))
    got = sorted(tuple(r) for r in running.current_facts(spark, seed, start, f"{root}/totals", day(25)).collect())
    readings = cleanse.allowlist_semi_join(cleanse.silver_cleanse(rows), allowed)
    expected = sorted(tuple(r) for r in facts.cumulative_fact_backfill(readings, start, day(25), seed).collect())
    assert got == expected
    assert {r[0] for r in got} == {"A", "Z"}  # B reports only before the start day


def test_current_facts_are_dealt_by_area_once(spark):
    seed = spark.createDataFrame([fact_row("A", day(1), 5.0)], FACT)
    found = running.current_facts(spark, seed, day(2), tempfile.mkdtemp(prefix="ledgerlake-running-") + "/none", day(3))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(dim_iso_code") == 1
    assert [r.dim_date for r in found.orderBy("dim_date").collect()] == [day(2), day(3)]
