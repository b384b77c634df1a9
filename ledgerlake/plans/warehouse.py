"""Warehouse targets for publishing the star schema.

``LakeWarehouse`` keeps the fact table as Parquet partitioned by ``dim_date`` and the
dimension as one Parquet dataset. Publishing a fact day replaces exactly that date's
partition through a dynamic partition overwrite, which Spark commits at the end of the
job: a failed write leaves the previous content, a rerun leaves one copy of the day.
``JdbcWarehouse`` (in ``ledgerlake.sources.jdbc``) offers the same methods for a
database, replacing the day inside one transaction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.facts import published_day
from ledgerlake.session import temporary_copy
from ledgerlake.sources import lake
from ledgerlake.sources.tables import FACT


class LakeWarehouse:
    """Fact and dimension tables under one lake folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fact_path = f"{self.root}/fact"
        self.dimension_path = f"{self.root}/dimension"
        self.reports_path = f"{self.root}/check_reports"
        self.set_aside_path = f"{self.root}/fact_set_aside"

    def facts(self) -> DataFrame:
        """All published fact rows (empty when nothing was published yet)."""
        df = lake.read_parquet_if_exists(self.spark, self.fact_path, FACT)
        if df is None:
            return self.spark.createDataFrame([], FACT)
        return df.select(*FACT.fieldNames())

    def initialise(self, facts: DataFrame) -> None:
        """Load existing fact rows (for example from a previous warehouse) as they are."""
        lake.write_parquet(facts.select(*FACT.fieldNames()), self.fact_path, "overwrite", "dim_date")

    def has_day(self, day: dt.date) -> bool:
        """True when the fact table holds at least one row dated ``day`` (partition pruned)."""
        return not self.facts().where(F.col("dim_date") == F.lit(day)).isEmpty()

    def last_day(self) -> dt.date | None:
        """Latest published fact day."""
        return self.facts().agg(F.max("dim_date")).first()[0]

    def day_facts(self, day: dt.date) -> DataFrame:
        """Published facts of ``day`` reduced to one row per area.

        Only that day's partition folder is listed and read, so the cost does not grow
        with the number of published days.
        """
        folder = f"{self.fact_path}/dim_date={day.isoformat()}"
        if not lake.path_exists(self.spark, folder):
            return published_day(self.spark.createDataFrame([], FACT), day)
        rows = self.spark.read.schema(FACT).option("basePath", self.fact_path).parquet(folder)
        return published_day(rows.select(*FACT.fieldNames()), day)

    def publish_day(self, fact_rows: DataFrame, day: dt.date) -> None:
        """Replace the fact rows of ``day`` with ``fact_rows`` (which must all be dated ``day``); none clear the day."""
        rows = fact_rows.select(*FACT.fieldNames()).where(F.col("dim_date") == F.lit(day))
        if rows.isEmpty():
            self._clear_day(day)
            return
        lake.overwrite_partitions(rows, self.fact_path, "dim_date")

    def _clear_day(self, day: dt.date | None) -> None:
        """Leave no rows for ``day``; None means the rows without a day."""
        lake.clear_partition(self.spark, self.fact_path, "dim_date", day, FACT)

    def replace_rows(self, fact_rows: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Put ``fact_rows`` in place of the rows of the same area and day; all other rows stay.

        Rows with the area and day of a row of ``withdrawn`` go. The new partitions are complete
        before the old ones go. The arguments must not be computed from the fact table itself.
        """
        keys = fact_rows.select("dim_iso_code", "dim_date")
        if withdrawn is not None:
            keys = keys.unionByName(withdrawn.select("dim_iso_code", "dim_date"))
        days = [r[0] for r in keys.select("dim_date").distinct().collect()]
        if not days:
            return
        kept = self.facts().where(F.col("dim_date").isin(days)).join(keys, ["dim_iso_code", "dim_date"], "left_anti")
        with temporary_copy(kept.select(*FACT.fieldNames()).unionByName(fact_rows.select(*FACT.fieldNames())), "fact-rows") as merged:
            lake.overwrite_partitions(merged, self.fact_path, "dim_date")
            left = {r[0] for r in merged.select("dim_date").distinct().collect()} if withdrawn is not None else set(days)
        for day in set(days) - left:
            self._clear_day(day)

    def replace_facts(self, facts: DataFrame) -> None:
        """Replace the whole fact table; ``facts`` may be computed from it.

        All new partitions are written before the first old one goes, so a failed write leaves
        the old table. Days that ``facts`` lacks are cleared last.
        """
        with temporary_copy(facts.select(*FACT.fieldNames()), "facts") as new:
            days = {r[0] for r in new.select("dim_date").distinct().collect()}
            old_days = {r[0] for r in self.facts().select("dim_date").distinct().collect()}
            lake.overwrite_partitions(new, self.fact_path, "dim_date")
        for day in old_days - days:
            self._clear_day(day)

    def replace_dimension(self, dimension: DataFrame) -> None:
        """Replace the whole dimension table; a failed plan leaves the old one."""
        lake.replace_table(dimension, self.dimension_path)

    def dimension(self) -> DataFrame:
        return lake.read_parquet(self.spark, self.dimension_path)

    def keep_report(self, report: DataFrame, day: dt.date | None = None) -> None:
        """Store check reports, replacing earlier reports of the same run dates.

        With ``day`` the report belongs to that run date; without it the report must
        already carry a ``run_date`` column (several days at once).
        """
        rows = report.withColumn("run_date", F.lit(day)) if day is not None else report
        lake.overwrite_partitions(rows, self.reports_path, "run_date")

    def reports(self) -> DataFrame:
        return lake.read_parquet(self.spark, self.reports_path)

    def last_reported_day(self) -> dt.date | None:
        """Latest run date with a kept check report (None before the first report)."""
        reports = lake.read_parquet_if_exists(self.spark, self.reports_path)
        return None if reports is None else reports.agg(F.max("run_date")).first()[0]
