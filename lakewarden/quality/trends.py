"""Change detection, anomaly detection and forecasting over a lake's stored metrics.

A *series* is one metric of one table. It is aggregated to one value per run before any window
function is applied, so its length is bounded by the number of runs rather than the row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.functions.columns import finite_or_null
from lakewarden.quality.history import TABLE, run_at

SERIES_KEY_COLUMNS = (*TABLE, "entity", "instance", "name")

# Prevents floating-point error from flagging a change that is exactly at the threshold.
_CHANGE_TOLERANCE = 1e-7


def metric_series(metrics: DataFrame) -> DataFrame:
    """Return the maximum finite ``value`` per series and ``run_at``."""
    finite_df = metrics.filter(finite_or_null(F.col("value")).isNotNull())
    return finite_df.groupBy(*SERIES_KEY_COLUMNS, run_at()).agg(
        F.max("value").alias("value")
    )


def metric_changes(metrics: DataFrame, least_change: float = 0.1) -> DataFrame:
    """Return values whose relative change from the previous run exceeds ``least_change``."""
    series_window = Window.partitionBy(*SERIES_KEY_COLUMNS).orderBy("run_at")
    delta = F.col("value") - F.col("previous_value")
    baseline = F.abs("previous_value")
    return (
        metric_series(metrics)
        .withColumns(
            {
                "previous_run_at": F.lag("run_at").over(series_window),
                "previous_value": F.lag("value").over(series_window),
            }
        )
        .filter(F.abs(delta) - least_change * baseline > _CHANGE_TOLERANCE)
        .withColumn("relative_change", F.try_divide(delta, baseline))
    )


def metric_anomalies(
    metrics: DataFrame,
    history_runs: int = 14,
    least_history: int = 7,
    deviations: float = 3.0,
    relative_margin: float = 0.001,
) -> DataFrame:
    """Return values outside bounds based on the rolling mean and standard deviation of prior runs.

    ``relative_margin`` widens the bounds so that a tiny change in a constant series is not flagged.
    """
    history_window = (
        Window.partitionBy(*SERIES_KEY_COLUMNS)
        .orderBy("run_at")
        .rowsBetween(-history_runs, -1)
    )
    expected = F.col("expected")
    margin = deviations * F.col("spread") + relative_margin * F.abs(expected)
    return (
        metric_series(metrics)
        .withColumns(
            {
                "expected": F.avg("value").over(history_window),
                "spread": F.stddev_pop("value").over(history_window),
                "known": F.count("value").over(history_window),
            }
        )
        .withColumns(
            {"lower_bound": expected - margin, "upper_bound": expected + margin}
        )
        .filter(F.col("known") >= least_history)
        .filter(~F.col("value").between(F.col("lower_bound"), F.col("upper_bound")))
        .drop("spread", "known")
    )


def forecast_size(
    metrics: DataFrame,
    start_date: dt.date,
    min_dates: int = 14,
    lookback_dates: int = 28,
) -> DataFrame:
    """Return each table's ``actual`` and ``predicted`` size from ``start_date`` onwards.

    The forecast is a linear trend fitted to the sizes before that date. Its slope is the median
    daily growth between matching weekdays, which removes weekly seasonality. Its level is the
    median of the last seven detrended sizes. Medians are robust to empty and duplicate loads.
    """
    sizes_df = (
        metrics.filter(
            (F.col("name") == "Size") & finite_or_null(F.col("value")).isNotNull()
        )
        .groupBy(*TABLE, run_at().cast("date").alias("run_date"))
        .agg(F.max("value").alias("actual"))
        .withColumn("offset", F.date_diff("run_date", F.lit(start_date)))
    )
    size = F.col("actual")
    offset = F.col("offset")
    age = F.col("age")
    is_past = offset < 0
    table_window = Window.partitionBy(*TABLE)
    weekday_window = Window.partitionBy(*TABLE, F.dayofweek("run_date")).orderBy(offset)
    growth = (size - F.lag(size).over(weekday_window)) / (
        offset - F.lag(offset).over(weekday_window)
    )
    trend = F.col("slope") * offset
    return (
        sizes_df.withColumn(
            "age",
            F.when(is_past, F.count_if(is_past).over(table_window.orderBy(-offset))),
        )
        .withColumn("growth", F.when(age <= lookback_dates, growth))
        .withColumns(
            {
                "slope": F.median("growth").over(table_window),
                "dates": F.count(age).over(table_window),
            }
        )
        .withColumn(
            "level", F.median(F.when(age <= 7, size - trend)).over(table_window)
        )
        .filter(~is_past & (F.col("dates") >= min_dates))
        .select(
            *TABLE,
            "run_date",
            "actual",
            F.greatest(finite_or_null(F.col("level") + trend), F.lit(0.0)).alias(
                "predicted"
            ),
        )
    )
