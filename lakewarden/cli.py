"""The command line, through which a scheduler runs the lake's jobs: ``python -m lakewarden``."""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewarden.functions.dates import utc_time
from lakewarden.operators.payload_schema import infer_payload_schema
from lakewarden.plans.catalog_runs import verify_rules
from lakewarden.plans.compaction import compact_table
from lakewarden.plans.daily import FeedPaths, run_daily
from lakewarden.plans.imports import import_table
from lakewarden.plans.maintenance import backfill_bronze
from lakewarden.plans.publish import publish_feed, publish_new_files
from lakewarden.plans.quality_runs import run_quality_at
from lakewarden.plans.suggestion_runs import verify_stored_suggestions
from lakewarden.quality import history, trends
from lakewarden.quality.catalog import load_rules
from lakewarden.quality.checks import ERROR, SUCCESS, WARNING
from lakewarden.session import build_session
from lakewarden.sources.feeds import MARKER_FILE_PATTERNS
from lakewarden.sources.raw_zone import select_dates
from lakewarden.sources.results import (
    METRICS,
    SUGGESTIONS,
    VERIFICATIONS,
    Run,
    read_results,
)
from lakewarden.sources.tables import create_table, read_table
from lakewarden.streaming.landing import land_stream
from lakewarden.streaming.promotion import PayloadSchema, promote_bronze

Arguments = argparse.Namespace

_REPORT_BUILDERS = {
    "status": (VERIFICATIONS, history.latest_status),
    "incidents": (VERIFICATIONS, history.failure_streaks),
    "scorecard": (VERIFICATIONS, history.scorecard),
    "missed-runs": (METRICS, history.missed_runs),
    "changes": (METRICS, trends.metric_changes),
    "anomalies": (METRICS, trends.metric_anomalies),
    "suggestion-changes": (SUGGESTIONS, history.suggestion_changes),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Jobs that verify print their status, and exit with 1 if it is Error."""
    args = _build_parser().parse_args(argv)
    status = args.job(build_session(), args)
    if status:
        print(status)
    return int(status == ERROR)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the drop folder to a record stream."""
    settings = dict(
        ignore=args.ignore, format=args.stream_format, options=dict(args.stream_option)
    )
    if args.checkpoint:
        publish_new_files(spark, args.folder, args.stream, args.checkpoint, **settings)
    else:
        publish_feed(spark, args.folder, args.stream, **settings)


def _land(spark: SparkSession, args: Arguments) -> None:
    """Land a record stream in the raw zone."""
    land_stream(
        spark,
        *(args.stream, args.feed, args.raw_zone, args.checkpoint, args.date),
        format=args.stream_format,
        options=dict(args.stream_option),
        trigger=args.trigger,
    )


def _promote(spark: SparkSession, args: Arguments) -> None:
    """Promote a feed's new raw files to a bronze table."""
    promote_bronze(
        spark,
        *(args.raw_zone, args.feed, args.table, args.checkpoint, args.date),
        schema=_build_schema_inferrer(args),
        format=args.format,
        options=dict(args.option),
        trigger=args.trigger,
        read_options=dict(args.raw_option),
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a date range of a versioned bronze table from the raw zone."""
    first = dt.date.fromisoformat(args.first)
    last = dt.date.fromisoformat(args.last)
    backfill_bronze(spark, args.raw_zone, args.feed, args.table, first, last)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small files of a table."""
    compact_table(spark, args.table, target=args.target)


def _quality(spark: SparkSession, args: Arguments) -> str:
    """Suggest constraints for a table, verify them and store the results."""
    run, options = _build_run(args), dict(args.option)
    return run_quality_at(
        spark, args.table, args.results, run, args.format, options
    ).status()


def _verify(spark: SparkSession, args: Arguments) -> str:
    """Verify a table against the constraint catalog and store the outcome."""
    run = _build_run(args)
    rules = load_rules(read_table(spark, args.catalog), run.table)
    return _worst_status(
        verify_rules(_read_input_table(spark, args), rules, args.results, run)
    )


def _recheck(spark: SparkSession, args: Arguments) -> str:
    """Verify a table's latest days against the suggestions stored before each of them."""
    run = _build_run(args)
    days = select_dates(
        _read_input_table(spark, args), args.check_from or run.time.date(), dt.date.max
    )
    stored = read_results(spark, args.results, SUGGESTIONS)
    return _worst_status(verify_stored_suggestions(days, stored, args.results, run))


def _daily(spark: SparkSession, args: Arguments) -> str:
    """Publish, land, promote and check the new files of one feed."""
    _, result = run_daily(
        spark,
        *(
            args.folder,
            FeedPaths(args.lake, args.feed),
            _build_run(args),
            _build_schema_inferrer(args),
        ),
        format=args.format,
        options=dict(args.option),
        ignore=args.ignore,
        stream_format=args.stream_format,
        stream_options=dict(args.stream_option),
        read_options=dict(args.raw_option),
        check_from=args.check_from,
    )
    return result.status()


def _import(spark: SparkSession, args: Arguments) -> str:
    """Copy another tool's table into the lake and verify its constraints on the copy."""
    _, result = import_table(
        spark,
        *(args.table, FeedPaths(args.lake, args.feed), _build_run(args)),
        format=args.format,
        options=dict(args.option),
        stream_format=args.stream_format,
        stream_options=dict(args.stream_option),
        bronze_format=args.bronze_format,
        bronze_options=dict(args.bronze_option),
    )
    return result.status()


def _report(spark: SparkSession, args: Arguments) -> None:
    """Write a report on the stored quality results as a new table."""
    kind, report = _REPORT_BUILDERS[args.name]
    create_table(report(read_results(spark, args.results, kind)), args.output)


def _read_input_table(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_table(spark, args.table, args.format, dict(args.option))


def _worst_status(verified: DataFrame) -> str:
    statuses = verified.agg(F.collect_set("check_status")).first()[0]
    return next((status for status in (ERROR, WARNING) if status in statuses), SUCCESS)


def _build_run(args: Arguments) -> Run:
    return Run(*args.run, time=utc_time(args.time))


def _build_schema_inferrer(args: Arguments) -> PayloadSchema:
    if args.schema:
        return StructType.fromDDL(args.schema)
    return partial(
        infer_payload_schema, mode=args.infer, as_text=args.as_text, maps=args.map
    )


def _add_options(parser: argparse.ArgumentParser, flag: str, what: str) -> None:
    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=lambda pair: pair.partition("=")[::2],
        metavar="KEY=VALUE",
        help=f"a Spark option for the {what}",
    )


def _build_storage_parser(prefix: str, what: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        f"--{prefix}format", default="parquet", help=f"the {what}'s format"
    )
    _add_options(parser, f"--{prefix}option", what)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    streaming = argparse.ArgumentParser(add_help=False)
    streaming.add_argument(
        "--date", type=dt.date.fromisoformat, help="processing date (today)"
    )
    streaming.add_argument(
        "--trigger", help="keep running, with a batch every e.g. '1 minute'"
    )

    parsing = argparse.ArgumentParser(add_help=False)
    parsing.add_argument("--schema", help="the payload's schema as DDL (inferred)")
    parsing.add_argument(
        "--infer",
        choices=["all", "first"],
        default="all",
        help="which payloads to infer it from",
    )
    parsing.add_argument(
        "--as-text", action="store_true", help="infer names only, as strings"
    )
    parsing.add_argument(
        "--map",
        action="append",
        default=[],
        metavar="PATH",
        help="an object that is keyed by ids",
    )
    _add_options(parsing, "--raw-option", "raw zone, such as maxBytesPerTrigger")

    dropping = argparse.ArgumentParser(add_help=False)
    dropping.add_argument(
        "--ignore",
        action="append",
        default=[*MARKER_FILE_PATTERNS],
        help="hidden names that are no data",
    )
    recent = argparse.ArgumentParser(add_help=False)
    recent.add_argument(
        "--check-from", type=dt.date.fromisoformat, help="first date to check"
    )
    table = _build_storage_parser("", "table")
    stream = _build_storage_parser("stream-", "stream")

    checking = argparse.ArgumentParser(add_help=False)
    checking.add_argument(
        "--run", nargs=3, metavar=("TEAM", "DATASET", "TABLE"), required=True
    )
    checking.add_argument(
        "--time", type=dt.datetime.fromisoformat, help="run time in UTC (now)"
    )

    parser = argparse.ArgumentParser(
        prog="lakewarden", description="Run one of the lake's jobs."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        job: Callable, arguments: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_")
        purpose = job.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        for argument in arguments.split():
            added.add_argument(argument)
        added.set_defaults(job=job)
        return added

    publish = command(_publish, "folder stream", dropping, stream)
    publish.add_argument(
        "--checkpoint", help="publish only the files not noted here yet"
    )
    land = command(_land, "stream raw_zone checkpoint", streaming, stream)
    land.add_argument(
        "--feed", help="land only this feed, and records that name none under it"
    )
    command(_promote, "raw_zone feed table checkpoint", streaming, parsing, table)
    command(_backfill, "raw_zone feed table first last")
    compact = command(_compact, "table")
    compact.add_argument(
        "--target", help="where to write it, unless it is of format 'versioned'"
    )
    command(_quality, "table results", checking, table)
    command(_verify, "table catalog results", checking, table)
    command(_recheck, "table results", checking, table, recent)
    command(
        _daily, "folder feed lake", dropping, stream, parsing, table, checking, recent
    )
    command(
        _import,
        "table feed lake",
        checking,
        table,
        stream,
        _build_storage_parser("bronze-", "copy"),
    )
    command(_report, "results output").add_argument(
        "--name", choices=_REPORT_BUILDERS, default="status"
    )
    return parser
