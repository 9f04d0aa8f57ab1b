"""Daily pipeline for a single feed: publish, land, promote and run quality checks.

Each stage reads the previous stage's output and keeps its own checkpoint. A failure stops the
downstream stages, and a rerun resumes from where the pipeline stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewarden.functions.dates import IngestDate, utc_time
from lakewarden.operators.payload_schema import infer_payload_schema
from lakewarden.plans.publish import publish_new_files
from lakewarden.plans.quality_runs import QualityResult, run_quality
from lakewarden.sources.feeds import MARKER_FILE_PATTERNS
from lakewarden.sources.raw_zone import select_dates
from lakewarden.sources.record_stream import read_record_stream
from lakewarden.sources.results import Run
from lakewarden.sources.tables import Options
from lakewarden.streaming.landing import ingest_raw
from lakewarden.streaming.promotion import (
    PayloadSchema,
    promote_bronze,
    promote_widening,
)


@dataclass(frozen=True)
class FeedPaths:
    """Storage paths for a feed's pipeline stages under the data lake root."""

    root: str
    feed: str

    @property
    def stream(self) -> str:
        return f"{self.root}/streams/{self.feed}"

    @property
    def raw_zone(self) -> str:
        return f"{self.root}/raw/{self.feed}"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/{self.feed}"

    @property
    def results(self) -> str:
        """Root path for quality results, shared by all feeds."""
        return f"{self.root}/quality"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/checkpoints/{self.feed}/{stage}"


def land_and_promote(
    stream_df: DataFrame,
    paths: FeedPaths,
    date: IngestDate = None,
    schema: PayloadSchema = infer_payload_schema,
    format: str = "parquet",
    options: Options = None,
    read_options: Options = None,
) -> DataFrame:
    """Land a feed's records in the raw zone, promote them to bronze and return the bronze table.

    An inferred schema evolves with the payloads. ``format`` and ``options`` apply to the bronze
    table, and ``read_options`` to the streaming read of the raw zone.
    """
    ingest_raw(stream_df, paths.feed, paths.raw_zone, paths.checkpoint("land"), date)
    promote = promote_bronze if isinstance(schema, StructType) else promote_widening
    return promote(
        stream_df.sparkSession,
        paths.raw_zone,
        paths.feed,
        paths.bronze,
        paths.checkpoint("promote"),
        date,
        schema=schema,
        format=format,
        options=options,
        read_options=read_options,
    )


def run_daily(
    spark: SparkSession,
    source_dir: str,
    paths: FeedPaths,
    run: Run,
    schema: PayloadSchema = infer_payload_schema,
    format: str = "parquet",
    name_pattern: str = "*",
    *,
    ignore: Sequence[str] = MARKER_FILE_PATTERNS,
    options: Options = None,
    stream_format: str = "parquet",
    stream_options: Options = None,
    read_options: Options = None,
    check_from: dt.date | None = None,
) -> tuple[DataFrame, QualityResult]:
    """Run all four stages on the new files in a feed's ``source_dir``, using one run timestamp.

    Returns the bronze table and its quality results. Set ``check_from`` to check only the ingest
    dates on or after that date, which avoids scanning the full history.
    """
    publish_new_files(
        spark,
        source_dir,
        paths.stream,
        paths.checkpoint("publish"),
        run.time,
        feed=paths.feed,
        name_pattern=name_pattern,
        ignore=ignore,
        format=stream_format,
        options=stream_options,
    )
    stream_df = read_record_stream(
        spark, paths.stream, stream_format, **stream_options or {}
    )
    run_date = utc_time(run.time).date()
    bronze_df = land_and_promote(
        stream_df, paths, run_date, schema, format, options, read_options
    )
    quality_input_df = (
        select_dates(bronze_df, check_from, dt.date.max) if check_from else bronze_df
    )
    return bronze_df, run_quality(quality_input_df, paths.results, run)
