"""Lake I/O: partition overwrite, CSV round trip with awkward text, SQL over named frames."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from ledgerlake.sources import lake


def test_partition_overwrite_touches_only_present_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ledgerlake-lake-"), "t")
    lake.write_parquet(spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "p int, v string"), path, "overwrite", "p")
    lake.overwrite_partitions(spark.createDataFrame([(2, "c")], "p int, v string"), path, "p")
    lake.overwrite_partitions(spark.createDataFrame([], "p int, v string"), path, "p")
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("p", "v").collect()) == [(1, "a"), (2, "c")]


def test_csv_round_trip_quotes_and_nulls(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ledgerlake-csv-"), "out")
    schema = "code string, day date, x double"
    rows = [('Comma, "quoted"', dt.date(2021, 1, 2), 1.5), (None, dt.date(2021, 1, 3), None), ("", None, 2.0)]
    lake.export_csv(spark.createDataFrame(rows, schema), path)
    lines = []
    for name in sorted(f for f in os.listdir(path) if f.endswith(".csv")):
        with open(os.path.join(path, name), encoding="utf-8") as fh:
            file_lines = fh.read().splitlines()
        assert file_lines[0] == "code,day,x"
        lines.extend(file_lines[1:])
    assert sorted(lines) == sorted(['"Comma, ""quoted""",2021-01-02,1.5', ",2021-01-03,", '"",,2.0'])
    back = {r.x: (r.code, r.day) for r in lake.read_csv(spark, path, spark.createDataFrame([], schema).schema).collect()}
    assert back[1.5] == ('Comma, "quoted"', dt.date(2021, 1, 2))
    assert back[None] == (None, dt.date(2021, 1, 3))
    assert back[2.0][1] is None  # Spark's CSV reader returns NULL for a quoted empty field as well


def test_sql_over_frames_binds_values(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    out = lake.sql_over_frames(spark, "SELECT s FROM {t} WHERE n > :low", {"t": df}, {"low": 1})
    assert [r.s for r in out.collect()] == ["b"]


def test_exact_path_existence(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-exists-")
    os.makedirs(os.path.join(root, "bronze_zone"))
    assert lake.path_exists(spark, os.path.join(root, "bronze_zone"))
    assert not lake.path_exists(spark, os.path.join(root, "bronze"))
    assert lake.read_parquet_if_exists(spark, os.path.join(root, "bronze")) is None


def test_csv_keeps_outer_spaces_and_line_breaks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ledgerlake-csv-"), "out")
    codes = [" AB ", "AB", "A\nB", 'A",B', "\tC"]
    lake.export_csv(spark.createDataFrame([(c,) for c in codes], "code string"), path)
    back = lake.read_csv(spark, path, spark.createDataFrame([], "code string").schema)
    assert sorted(r.code for r in back.collect()) == sorted(codes)


def test_partitioned_tables_are_well_compressed(spark):
    path = tempfile.mkdtemp(prefix="ledgerlake-lake-") + "/t"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "p int, v string")
    lake.write_parquet(rows, path, "overwrite", "p")
    lake.overwrite_partitions(rows.where("p = 2"), path, "p")
    files = [name for _, _, names in os.walk(path) for name in names if name.startswith("part-")]
    assert len(files) == 2 and all(".zstd." in name for name in files)
