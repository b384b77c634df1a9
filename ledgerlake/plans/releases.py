"""Numbered releases of the star schema, each a fact and the dimension that belongs to it.

A release is written to folders of its own. Readers follow a small table that names the current
release, and that table only changes once both folders are complete, so nobody sees the fact of one
release beside the dimension of another. Earlier releases stay as they are and can be made current again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources import lake
from ledgerlake.sources.tables import FACT

SWITCHES = "step long, release int"


@dataclass(frozen=True)
class Release:
    number: int
    fact: DataFrame
    dimension: DataFrame


class ReleasedStar:
    """Releases of a fact and a dimension table under one folder, for one publisher at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _switches(self) -> DataFrame:
        noted = lake.read_parquet_if_exists(self.spark, f"{self.root}/switches", SWITCHES)
        return self.spark.createDataFrame([], SWITCHES) if noted is None else noted

    def _folder(self, number: int) -> str:
        return f"{self.root}/release={number}"

    def publish(self, number: int, fact: DataFrame, dimension: DataFrame) -> None:
        """Write both tables, then switch readers to them.

        A stop before the switch leaves readers on their release; publishing the same number
        again then writes it anew. A release that readers have seen is never written again.
        """
        if not self._switches().where(F.col("release") == number).isEmpty():
            raise ValueError(f"release {number} is published already")
        lake.write_parquet(fact.select(*FACT.fieldNames()), f"{self._folder(number)}/fact")
        lake.write_parquet(dimension, f"{self._folder(number)}/dimension")
        self._switch(number)

    def _switch(self, number: int) -> None:
        # One appended row is one new file: readers have it wholly or not at all.
        last = self._switches().agg(F.max("step")).first()[0]
        lake.write_parquet(self.spark.createDataFrame([(0 if last is None else last + 1, number)], SWITCHES).coalesce(1), f"{self.root}/switches", "append")

    def go_back(self, number: int) -> None:
        """Make an earlier release current again; nothing is computed or copied."""
        if self._switches().where(F.col("release") == number).isEmpty():
            raise ValueError(f"release {number} was never published")
        self._switch(number)

    def release(self, number: int) -> Release:
        """The two tables of a release."""
        return Release(number, lake.read_parquet(self.spark, f"{self._folder(number)}/fact", FACT), lake.read_parquet(self.spark, f"{self._folder(number)}/dimension"))

    def current(self) -> Release:
        """What readers see; both tables come from one reading of the current number."""
        latest = self._switches().agg(F.max_by("release", "step")).first()[0]
        if latest is None:
            raise LookupError("nothing has been published yet")
        return self.release(latest)
