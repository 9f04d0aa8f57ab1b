"""Table readers and shared job constants for the health-reporting data lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakewarden.operators.sizing import ensure_parallelism
from lakewarden.sources.record_stream import read_record_stream
from lakewarden.sources.results import Run

TEAM, DATASET = "engineering", "legislators"
RUN_TIME = dt.datetime(2024, 3, 5, 4, 7)
PROCESSING_DATE = RUN_TIME.date()
BASELINE_END = dt.date(2024, 2, 1)
"""Rows ingested before this date form the baseline that later rows are compared against."""

CASE_FIELDS = (
    *("report_id", "revision", "report_date", "region_code", "site_name", "age_group"),
    *(
        "case_status",
        "new_cases",
        "new_deaths",
        "tests",
        "positivity",
        "provisional",
        "note",
    ),
)


def table_path(lake: str, table_name: str) -> str:
    """Return the Parquet path of a lake table."""
    return f"{lake}/{table_name}.parquet"


def table(spark: SparkSession, lake: str, table_name: str) -> DataFrame:
    """Read a lake table from Parquet."""
    return spark.read.parquet(table_path(lake, table_name))


def read_raw_payloads(spark: SparkSession, lake: str) -> DataFrame:
    """Read the raw zone with enough partitions to parse it in parallel."""
    return ensure_parallelism(table(spark, lake, "raw_zone"))


def record_stream(spark: SparkSession, lake: str) -> DataFrame:
    """Read the ``stream_records`` table as a streaming DataFrame."""
    return read_record_stream(spark, table_path(lake, "stream_records"))


def current_run(table_name: str) -> Run:
    """Return the current quality run's metadata for a table."""
    return Run(TEAM, DATASET, table_name, RUN_TIME)
