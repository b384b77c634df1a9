"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (instead of trusting whatever a file footer says)
keeps every downstream plan stable and lets Spark skip schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATIONS = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("iso_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("icu_patients", T.DoubleType()),
        T.StructField("stringency_index", T.FloatType()),
        T.StructField("reproduction_rate", T.FloatType()),
        T.StructField("total_cases", T.DoubleType()),
        T.StructField("total_deaths", T.DoubleType()),
        T.StructField("total_tests", T.DoubleType()),
        T.StructField("new_cases", T.DoubleType()),
        T.StructField("new_deaths", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_note", T.StringType()),
    ]
)

ALLOWED_CODES = T.StructType(
    [
        T.StructField("iso_code", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("note", T.StringType()),
    ]
)

COUNTRY_SNAPSHOTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("population_density", T.DoubleType()),
        T.StructField("median_age", T.DoubleType()),
        T.StructField("gdp_per_capita", T.DoubleType()),
        T.StructField("life_expectancy", T.DoubleType()),
    ]
)

FACT = T.StructType(
    [
        T.StructField("dim_iso_code", T.StringType()),
        T.StructField("dim_date", T.DateType()),
        T.StructField("m_total_cases", T.DoubleType()),
        T.StructField("m_new_cases", T.DoubleType()),
        T.StructField("m_total_deaths", T.DoubleType()),
        T.StructField("m_new_deaths", T.DoubleType()),
        T.StructField("m_total_icu_patients", T.DoubleType()),
        T.StructField("m_new_icu_patients", T.DoubleType()),
        T.StructField("m_total_tests", T.DoubleType()),
        T.StructField("m_new_tests", T.DoubleType()),
        T.StructField("m_reproduction_rate", T.FloatType()),
        T.StructField("m_stringency_index", T.FloatType()),
    ]
)

# The published warehouse fact table has the same layout as the gold fact.
WAREHOUSE_FACTS = FACT

SCHEMAS: dict[str, T.StructType] = {
    "observations": OBSERVATIONS,
    "allowed_codes": ALLOWED_CODES,
    "country_snapshots": COUNTRY_SNAPSHOTS,
    "warehouse_facts": WAREHOUSE_FACTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema (unknown tables keep their footer schema)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
