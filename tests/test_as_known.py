"""Facts as they were known on earlier days, against facts built from what had arrived by then."""

from __future__ import annotations

import datetime as dt
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs.common import LAST_DAY, RUN_DAY, published_seed, table
from ledgerlake.operators import cleanse, facts
from ledgerlake.plans import as_known
from ledgerlake.sources.tables import FACT
from tests.helpers import day, observations, ts


def _facts_on(observed, allowed, seed, known, start, end):
    """The fact from the reports stored by the end of ``known``."""
    cutoff = dt.datetime.combine(known + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    readings = cleanse.allowlist_semi_join(cleanse.silver_cleanse(observed.where(F.col("loaded_at") < F.lit(cutoff))), allowed)
    return set(facts.cumulative_fact_backfill(readings, start, min(known, end), seed).select("dim_iso_code", "dim_date", *as_known.VALUES).collect())


def _random_reports(spark, seed=1, reports=120):
    """Reports of three areas for ten days, many of them late, repeated or lower than before."""
    rng = random.Random(seed)
    rows = []
    for i in range(reports):
        d = rng.randint(1, 10)
        values = [rng.choice([None, float(rng.randint(0, 40))]) for _ in range(6)]
        rows.append((i, rng.choice(["A", "B", "C", "unlisted", None]), day(d), *values, ts(day(min(31, max(1, d + rng.choice([-1, 0, 0, 1, 5, 12])))), rng.randrange(24))))
    seeds = [("A", day(1), 5.0, 1.0, None, None, 2.0, 0.0, 0.0, 0.0, None, 7.0), ("D", day(1), 9.0, 1.0, 1.0, 0.0, 2.0, 0.0, 0.0, 0.0, 1.0, 7.0)]
    return observations(spark, rows), spark.createDataFrame([("A",), ("B",), ("C",), ("B",)], "iso_code string"), spark.createDataFrame(seeds, FACT)


@pytest.mark.parametrize("seed", [1, 2])
def test_every_day_of_knowledge_can_be_repeated(spark, seed):
    observed, allowed, seeds = _random_reports(spark, seed)
    versions = as_known.facts_as_known(observed, allowed, seeds, day(2), day(9)).cache()
    for d in range(2, 24, 3):
        assert set(as_known.known_on(versions, day(d)).collect()) == _facts_on(observed, allowed, seeds, day(d), day(2), day(9)), d
    rows = sorted(versions.collect(), key=lambda r: (r.dim_iso_code, r.dim_date, r.known_from))
    assert all(r.known_from >= r.dim_date and (r.known_to is None or r.known_to >= r.known_from) for r in rows)
    for a, b in zip(rows, rows[1:]):
        if a[:2] == b[:2]:
            assert a.known_to + dt.timedelta(days=1) == b.known_from and a[4:] != b[4:]


def test_days_of_knowledge_are_added_one_by_one(spark):
    observed, allowed, seeds = _random_reports(spark, 3, 60)
    whole = set(as_known.facts_as_known(observed, allowed, seeds, day(2), day(9)).collect())
    known = observed.where(F.col("loaded_at") < F.lit(ts(day(7), 0)))
    path = tempfile.mkdtemp(prefix="ledgerlake-versions-") + "/facts"
    as_known.write_versions(as_known.facts_as_known(known, allowed, seeds, day(2), day(9)), path, day(6))
    for d in (7, 8, 8, *range(9, 24)):
        as_known.learn_day(spark, path, observed, allowed, seeds, day(d), day(2), day(9))
    assert set(as_known.read_versions(spark, path).collect()) == whole


def test_versions_of_the_input_tables(spark, small_dir):
    observed, allowed = table(spark, small_dir, "observations"), table(spark, small_dir, "allowed_codes")
    seed = published_seed(spark, small_dir, RUN_DAY - dt.timedelta(days=1))
    versions = as_known.facts_as_known(observed, allowed, seed, RUN_DAY, LAST_DAY).cache()
    for known in (RUN_DAY, dt.date(2021, 2, 17), dt.date(2024, 1, 1)):
        assert set(as_known.known_on(versions, known).collect()) == _facts_on(observed, allowed, seed, known, RUN_DAY, LAST_DAY)


def test_only_columns_of_the_fact_are_shuffled(spark):
    observed, _, _ = _random_reports(spark, 4, 30)
    readings = as_known.known_readings(observed, day(2), day(9))
    latest = re.findall(r"max\(struct\(.*", readings._jdf.queryExecution().optimizedPlan().toString())
    assert latest and all("total_tests" in line and "source_note" not in line and "location" not in line for line in latest)
    repeated = as_known.known_readings(observed.unionByName(observed), day(2), day(9))
    assert sorted(repeated.collect(), key=str) == sorted(readings.collect(), key=str)


def test_only_late_arrivals_need_a_step_of_their_own():
    days = np.arange(1, 1001)
    assert as_known.late_arrivals(days, days + 1).tolist() == [1]
    # The reading of day 5 arrives once more on day 9, after that of day 7.
    assert as_known.late_arrivals(np.append(days, 5), np.append(days + 1, 9)).tolist() == [1, 9]
