"""Readers and writers: declared table schemas, the Parquet lake and JDBC databases."""
