"""Building and cleaning bronze rows: payload fields as columns, partitioned by ingest date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewarden.functions import strict_json
from lakewarden.functions.columns import column
from lakewarden.functions.dates import (
    DATE_PARTS,
    IngestDate,
    ingest_date,
    with_ingest_date,
)
from lakewarden.functions.text import parse_iso_date, full_match
from lakewarden.operators.payloads import (
    MEMBERS_COLUMN,
    field_text,
    flatten_payload,
    parse_payload,
    with_members,
)


def bronze_rows(
    raw: DataFrame,
    schema: StructType,
    date: IngestDate,
    corrupt_column: str | None = None,
    lossless: bool = False,
) -> DataFrame:
    """Parse and flatten a feed's raw rows and add the ingest date, one bronze row per raw row."""
    passthrough_cols = [
        column(name) for name in raw.columns if name not in ("feed", *DATE_PARTS)
    ]
    dated = with_ingest_date(raw, date).select(*DATE_PARTS, *passthrough_cols)
    return flatten_payload(parse_payload(dated, schema, corrupt_column, lossless))


def with_rejection_reason(raw: DataFrame, id_field: str) -> DataFrame:
    """Add ``reason``: empty, malformed, missing_id or header_row, or null for a valid payload."""
    identifier = field_text(id_field)
    reason = (
        F.when(strict_json.is_blank(F.col("data")), "empty")
        .when(F.col(MEMBERS_COLUMN).isNull(), "malformed")
        .when(identifier.isNull() | (identifier == ""), "missing_id")
        .when(identifier == id_field, "header_row")
    )
    return with_members(raw).withColumn("reason", reason)


def deduplicate_replayed_rows(bronze: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the earliest ingest date and counting occurrences in ``copies``."""
    payload = [column(name) for name in bronze.columns if name not in DATE_PARTS]
    groups = bronze.groupBy(*payload).agg(
        F.min(ingest_date()).alias("_first_date"), F.count("*").alias("copies")
    )
    return with_ingest_date(groups, F.col("_first_date")).select(
        *payload, *DATE_PARTS, "copies"
    )


def keep_greatest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the greatest row per key, comparing non-key columns in order with nulls lowest.

    Unlike a ranking window, this partially aggregates hot keys before the shuffle.
    """
    value_cols = [column(name) for name in df.columns if name not in keys]
    max_rows = df.groupBy(*map(column, keys)).agg(
        F.max(F.struct(*value_cols)).alias("_winner")
    )
    return max_rows.select(*map(column, keys), "_winner.*")


@dataclass(frozen=True)
class RevisionPolicy:
    """Rules for selecting the latest record per key in an all-string bronze table.

    The highest revision takes precedence. Ties are broken by the latest ingest date, then by the
    greatest ``values`` in column order, so the result is independent of arrival order.
    """

    key: str
    revision: str
    values: Sequence[str]

    def is_usable(self) -> Column:
        """Return whether a row has a non-empty key and a revision of 1 to 18 digits."""
        usable = (column(self.key) != "") & full_match(
            column(self.revision), "[0-9]{1,18}"
        )
        return usable.eqNullSafe(True)

    def candidates(self, bronze: DataFrame) -> DataFrame:
        """Return the usable rows, with columns in ranking order for :func:`keep_greatest`."""
        return bronze.filter(self.is_usable()).select(
            column(self.key),
            column(self.revision).try_cast("bigint").alias(self.revision),
            ingest_date().alias("ingest_date"),
            *map(column, self.values),
        )


def compute_ingest_lateness(
    bronze: DataFrame, date_column: str, late_after_days: int = 3
) -> DataFrame:
    """Compute arrival lag statistics per ingest date, in days since ``date_column``."""
    lag = F.col("lag")
    lags = bronze.select(
        *DATE_PARTS,
        F.date_diff(ingest_date(), parse_iso_date(column(date_column))).alias("lag"),
    )
    return lags.groupBy(*DATE_PARTS).agg(
        F.count("*").alias("row_count"),
        F.count_if(lag.isNull()).alias("undated"),
        F.count_if(lag < 0).alias("future_rows"),
        F.count_if(lag > late_after_days).alias("late_rows"),
        F.avg(F.when(lag >= 0, lag)).alias("mean_lag"),
        F.max(F.when(lag >= 0, lag)).alias("max_lag"),
    )
