"""ledgerlake: a Spark-native daily star-schema builder.

Daily per-area observations flow through a bronze/silver/gold Parquet lake into a
cumulative fact table and a slowly changing area dimension, are checked by
rule-driven quality gates and are published into a warehouse (a Parquet folder or a
JDBC database). Every transformation is a plain function from DataFrames to a
DataFrame, so Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
