"""Verify each daily partition of a table against previously stored suggestions.

Suggestions always pass on the data they were derived from, so only later data can reveal drift.
A steward's ``enable`` flag only takes effect in a job that reads the stored suggestions.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.dates import DATE_PARTS, ingest_date
from lakewarden.operators.sizing import collect_metadata, create_metadata_df
from lakewarden.quality import metrics
from lakewarden.quality.checks import (
    DEFAULT_CHECK_NAME,
    ERROR,
    to_check_results,
    with_statuses,
)
from lakewarden.quality.history import run_at
from lakewarden.quality.suggestions import parse_constraint_code
from lakewarden.scratch import materialize
from lakewarden.sources.results import VERIFICATIONS, Run, write_results

_SUGGESTION_KEY_COLUMNS = ["column_name", "constraint_code"]


def verify_stored_suggestions(
    df: DataFrame, stored: DataFrame, root: str, run: Run
) -> DataFrame:
    """Verify each ingest date, as one check, against the table's latest run before that date.

    ``stored`` is the suggestion history and ``run`` identifies the table. A suggestion applies only
    if all its rows in the earlier run are enabled. Suggestions that cannot be parsed or refer to a
    missing column fail with a null metric. Dates with no earlier run are skipped. Results are
    appended to the verification table under ``run`` and returned per date and suggestion.
    """
    applicable_df = materialize(_get_applicable_suggestions(df, stored, run))
    metric_numbers, suggestion_metrics = {}, []
    for column_name, code in sorted(
        collect_metadata(
            applicable_df.select(_SUGGESTION_KEY_COLUMNS).distinct(), "suggestions"
        )
    ):
        row_test, threshold = parse_constraint_code(column_name, code)
        metric_no = metric_numbers.setdefault(
            metrics.passing(row_test), len(metric_numbers)
        )
        suggestion = {"column_name": column_name, "constraint_code": code}
        suggestion_metrics.append(
            {**suggestion, "metric_no": metric_no, "threshold": threshold}
        )
    schema = (
        "column_name string, constraint_code string, metric_no int, threshold double"
    )
    # Metrics shared across runs are computed once, for all dates in a single scan.
    metrics_df = metrics.compute_metrics(df, metric_numbers, by=DATE_PARTS).withColumn(
        "ingest_date", ingest_date()
    )
    constraints_df = (
        applicable_df.join(
            create_metadata_df(df.sparkSession, suggestion_metrics, schema),
            _SUGGESTION_KEY_COLUMNS,
        )
        .join(metrics_df, ["ingest_date", "metric_no"])
        .withColumns(
            {
                "constraint_name": F.concat_ws(
                    " on ", "constraint_text", "ingest_date"
                ),
                "check_name": F.lit(DEFAULT_CHECK_NAME),
                "check_level": F.lit(ERROR),
            }
        )
    )
    verification_df = materialize(
        with_statuses(constraints_df, one_check=[F.col("ingest_date")])
    )
    write_results(to_check_results(verification_df), root, VERIFICATIONS, run)
    return verification_df.select(
        F.lit(run.table).alias("table_name"),
        *("ingest_date", "suggested_at", *_SUGGESTION_KEY_COLUMNS),
        *("metric", "constraint_status", "check_status"),
    )


def _get_applicable_suggestions(
    df: DataFrame, stored: DataFrame, run: Run
) -> DataFrame:
    """Pair each ingest date with the enabled suggestions from the latest run before that date."""
    table_filters = {"team": run.team, "dataset": run.dataset, "table_name": run.table}
    history_df = stored.withColumn("suggested_at", run_at())
    for name, value in table_filters.items():
        history_df = history_df.filter(F.col(name) == value)
    # A table's run times and ingest dates grow with time, not volume, so match them on the driver.
    run_times = sorted(
        t
        for (t,) in collect_metadata(
            history_df.select("suggested_at").distinct(), "runs"
        )
    )
    ingest_dates = collect_metadata(df.select(ingest_date()).distinct(), "ingest dates")
    prior_run_counts = {
        date: bisect_left(run_times, date, key=dt.datetime.date)
        for (date,) in ingest_dates
    }
    previous_runs = [
        {
            "ingest_date": date.isoformat(),
            "suggested_at": run_times[count - 1].isoformat(),
        }
        for date, count in prior_run_counts.items()
        if count
    ]
    suggestions_df = history_df.groupBy("suggested_at", *_SUGGESTION_KEY_COLUMNS).agg(
        F.min("constraint_text").alias("constraint_text"),
        F.bool_and(F.col("enable").eqNullSafe("Y")).alias("is_on"),
    )
    schema = "ingest_date date, suggested_at timestamp_ntz"
    previous_runs_df = create_metadata_df(df.sparkSession, previous_runs, schema)
    return suggestions_df.filter("is_on").join(previous_runs_df, "suggested_at")
