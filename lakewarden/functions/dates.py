"""Date partition columns for the lake's zones, and timezone-naive timestamp helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_PARTS = ("year", "month", "day")

IngestDate = dt.date | Column | None
"""A fixed processing date, a per-row date expression, or None for the current date."""


def utc_time(time: dt.datetime | None = None) -> dt.datetime:
    """Return ``time`` (default: now) as a naive UTC datetime, the lake's storage convention."""
    time = time or dt.datetime.now(dt.timezone.utc)
    return (
        time.astimezone(dt.timezone.utc).replace(tzinfo=None) if time.tzinfo else time
    )


def ingest_date() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` partition columns."""
    return F.make_date(*(F.col(part).cast("int") for part in DATE_PARTS))


def with_ingest_date(df: DataFrame, date: IngestDate = None) -> DataFrame:
    """Set integer ``day``, ``month`` and ``year`` partition columns.

    In a streaming query, the current date is evaluated once per micro-batch.
    """
    date_col = F.current_date() if date is None else F.lit(date)
    return df.withColumns(
        {
            "day": F.dayofmonth(date_col),
            "month": F.month(date_col),
            "year": F.year(date_col),
        }
    )


def format_month(date: Column) -> Column:
    """Format a date or timestamp as YYYY-MM."""
    return F.substring(date.cast("date").cast("string"), 1, 7)


def truncate_to_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(time), time.cast("date").cast("timestamp_ntz")
    )


def truncate_to_minute(time: Column) -> Column:
    """Truncate a timestamp to the minute."""
    return F.timestamp_add("MINUTE", F.minute(time), truncate_to_hour(time))
