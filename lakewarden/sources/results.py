"""The three result tables for data quality runs, with one partition per run."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewarden.functions.dates import utc_time
from lakewarden.sources.storage import Location

SUGGESTIONS = "constraint-suggestion-results"
VERIFICATIONS = "constraints-verification-results"
METRICS = "constraints-analysis-results"

RUN_PARTITIONS = ("team", "dataset", "table", "year", "month", "day", "hour", "min")

_SCHEMAS = {
    SUGGESTIONS: "`column` string, `constraint` string, constraint_code string, "
    "suggestion_hash_key string, enable string, table_hash_key string",
    VERIFICATIONS: "`check` string, check_level string, check_status string, "
    "`constraint` string, constraint_status string, constraint_message string",
    METRICS: "entity string, instance string, name string, value double",
}
# These stored column names are SQL keywords, so they are renamed for reports.
_REPORT_COLUMN_RENAMES = {
    "table": "table_name",
    "column": "column_name",
    "check": "check_name",
    "constraint": "constraint_text",
}
_UNSAFE_PATH_CHARS = re.compile(r"[^\w .\-\x80-\U0010ffff]")


@dataclass(frozen=True)
class Run:
    """Identifies a data quality run by table and timestamp. The time is captured once, in UTC."""

    team: str
    dataset: str
    table: str
    time: dt.datetime = field(default_factory=utc_time)

    def partition(self) -> dict[str, str]:
        """Return the run's eight partition values, with zero-padded time parts."""
        time_parts = f"{utc_time(self.time):%Y %m %d %H %M}".split()
        return dict(
            zip(RUN_PARTITIONS, (self.team, self.dataset, self.table, *time_parts))
        )

    def folder(self, root: str, kind: str) -> str:
        """Return the run's partition path in the ``kind`` result table."""
        segments = (
            f"{name}={_escape_partition_value(value)}"
            for name, value in self.partition().items()
        )
        return "/".join([root.rstrip("/"), kind, *segments])


def table_key(run: Run) -> str:
    """Build the key that identifies the run's table in the suggestions table."""
    return f"{run.team}-{run.dataset}-{run.table}"


def suggestion_key(run: Run, column_name: Column, ordinal: Column) -> Column:
    """Build the key for the run's n-th suggestion: ``##team##dataset##table##column##n``."""
    prefix = F.lit(f"##{run.team}##{run.dataset}##{run.table}##")
    return F.concat(prefix, column_name, F.lit("##"), ordinal.cast("string"))


def with_run_partitions(df: DataFrame, run: Run) -> DataFrame:
    """Add the run's eight partition values as columns."""
    return df.withColumns(
        {name: F.lit(value) for name, value in run.partition().items()}
    )


def write_results(df: DataFrame, root: str, kind: str, run: Run) -> DataFrame:
    """Append one file, with a row per constraint or metric, to the run partition and read it back.

    Files from earlier attempts of the same run are neither modified nor returned. Writing directly
    to the partition directory lets concurrent runs on different tables share a root.
    """
    run_dir = Location(df.sparkSession, run.folder(root, kind))
    old_files = set(run_dir.names())
    columns = StructType.fromDDL(_SCHEMAS[kind]).names
    df.select(*columns).coalesce(1).write.mode("append").parquet(run_dir.path)
    new_files = [
        f for f in run_dir.names() if f.startswith("part-") and f not in old_files
    ]
    return _read_run(
        df.sparkSession, [f"{run_dir.path}/{f}" for f in new_files], kind, run
    )


def read_results(
    spark: SparkSession, root: str, kind: str, run: Run | None = None
) -> DataFrame:
    """Read one run's results, or the full history, with columns renamed for reporting."""
    if run:
        return _read_run(spark, [run.folder(root, kind)], kind, run)
    partition_ddl = ", ".join(f"`{name}` string" for name in RUN_PARTITIONS)
    results_df = spark.read.schema(f"{_SCHEMAS[kind]}, {partition_ddl}").parquet(
        f"{root}/{kind}"
    )
    return results_df.withColumnsRenamed(_REPORT_COLUMN_RENAMES)


def _read_run(spark: SparkSession, paths: list[str], kind: str, run: Run) -> DataFrame:
    results_df = spark.read.schema(_SCHEMAS[kind]).parquet(*paths)
    return with_run_partitions(results_df, run).withColumnsRenamed(
        _REPORT_COLUMN_RENAMES
    )


def _escape_partition_value(value: str) -> str:
    return _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)
