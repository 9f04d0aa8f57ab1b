"""Data-lake ingestion and data quality on Apache Spark.

Files are published to a record stream, landed in a raw zone, promoted to bronze tables and then
profiled, verified and tracked over time. See README.md for an overview.
"""

__version__ = "0.1.0"
