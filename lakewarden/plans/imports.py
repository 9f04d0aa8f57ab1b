"""Import an external table into the lake and verify its constraints on the imported copy."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakewarden.functions.columns import column
from lakewarden.functions.dates import utc_time
from lakewarden.operators.payloads import get_payload_columns
from lakewarden.operators.sizing import ensure_parallelism
from lakewarden.plans.daily import FeedPaths, land_and_promote
from lakewarden.plans.publish import publish_table
from lakewarden.plans.quality_runs import (
    QualityResult,
    run_quality_at,
    verify_suggestions,
)
from lakewarden.sources.record_stream import read_record_stream
from lakewarden.sources.results import Run
from lakewarden.sources.tables import Options, read_table


def import_table(
    spark: SparkSession,
    source_path: str,
    paths: FeedPaths,
    run: Run,
    *,
    format: str = "parquet",
    options: Options = None,
    stream_format: str = "parquet",
    stream_options: Options = None,
    bronze_format: str = "parquet",
    bronze_options: Options = None,
) -> tuple[DataFrame, QualityResult]:
    """Import a table into bronze through the record stream and raw zone, then verify the copy.

    Constraints are suggested from the source. Quality results are stored under ``run`` for the
    source and under the feed name for the copy. Publishing is idempotent for a given run time.

    Returns:
        The bronze table and the result of verifying the source's suggestions against it.
    """
    source_result = run_quality_at(
        spark, source_path, paths.results, run, format, options
    )
    source_df = read_table(spark, source_path, format, options)
    run_time = utc_time(run.time)
    publish_table(
        ensure_parallelism(source_df),
        paths.stream,
        feed=paths.feed,
        delivery=f"import-{run_time:%Y%m%d%H%M}",
        format=stream_format,
        options=stream_options,
    )
    stream_df = read_record_stream(
        spark, paths.stream, stream_format, **stream_options or {}
    )
    bronze_df = land_and_promote(
        stream_df,
        paths,
        run_time.date(),
        source_df.schema,
        bronze_format,
        bronze_options,
    )
    # Columns that were renamed in bronze, such as day, are verified under their source names.
    source_columns = [
        column(f.name).alias(name)
        for name, f in get_payload_columns(bronze_df.schema).items()
    ]
    bronze_run = replace(run, table=paths.feed)
    return bronze_df, verify_suggestions(
        bronze_df.select(*source_columns),
        source_result.suggestions,
        paths.results,
        bronze_run,
    )
