"""Prebuilt jobs and reports for a health-reporting data lake, which also serve as usage examples.

Each takes a SparkSession and the directory containing the lake's tables as ``<name>.parquet``, and
returns a DataFrame. Jobs write any output to a new directory under ``spark.checkpoint.dir``.
Constants ending in ``_SQL`` hold the equivalent DuckDB queries, and the tests compare the results.
"""
