"""Runnable jobs: each takes a SparkSession and the folder of input tables and returns a DataFrame."""
