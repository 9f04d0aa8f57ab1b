"""Bronze table maintenance: backfills, schema evolution, deduplication, upserts and casting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewarden.functions.columns import column
from lakewarden.functions.dates import DATE_PARTS, ingest_date
from lakewarden.operators.bronze import (
    RevisionPolicy,
    bronze_rows,
    deduplicate_replayed_rows,
    keep_greatest,
)
from lakewarden.operators.payload_schema import collect_field_names, build_string_schema
from lakewarden.operators.payloads import get_payload_columns, get_payload_schema
from lakewarden.operators.sizing import collect_metadata
from lakewarden.quality.profile import storable_types
from lakewarden.session import run_concurrently
from lakewarden.sources.raw_zone import read_raw, select_dates, select_feed
from lakewarden.sources.tables import append_table, create_table, stored_schema
from lakewarden.sources.upserts import upsert
from lakewarden.sources.versioned import VersionedTable

ADDED_IN = "added_in"
"""Column metadata key that records which delivery added the column."""


def split_by_month(df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(YYYY-MM, DataFrame)`` for each month of a date-partitioned table, oldest first.

    An empty table yields one empty delivery, so downstream jobs still create their target.
    """
    months = collect_metadata(df.select("year", "month").distinct(), "months")
    if not months:
        yield "none", df
    for year, month in sorted(months):
        month_df = df.filter((F.col("year") == year) & (F.col("month") == month))
        yield f"{int(year):04d}-{int(month):02d}", month_df


def backfill_bronze(
    spark: SparkSession,
    raw_zone: str,
    feed: str,
    target: str,
    first: dt.date,
    last: dt.date,
) -> DataFrame:
    """Backfill an ingest date range of a versioned bronze table and return the full table.

    Reads only the raw partitions in the range and atomically replaces the matching bronze
    partitions. New fields are added as string columns. A stream that writes to the same table
    should promote with ``date=ingest_date()`` and have already processed the range.
    """
    table = VersionedTable(spark, target, DATE_PARTS)
    raw_df = select_dates(select_feed(read_raw(spark, raw_zone), feed), first, last)
    partitions_in_range = [
        p for p in table.partitions() if first <= dt.date(*map(int, p)) <= last
    ]
    table.replace_partitions(
        _parse_with_schema_evolution(raw_df, target, f"backfill from {first}"),
        also=partitions_in_range,
    )
    return table.read()


def append_with_schema_evolution(raw_df: DataFrame, target: str, delivery: str) -> None:
    """Append raw rows to a bronze table, adding a string column for each new field.

    Rows keep their raw ingest date. Existing files are not rewritten, so their rows are null in
    the new columns. Each new column records ``delivery`` in its metadata.
    """
    append_table(
        _parse_with_schema_evolution(raw_df, target, delivery), target, DATE_PARTS
    )


def write_deduplicated(bronze_df: DataFrame, target: str) -> DataFrame:
    """Write the deduplicated rows to a new table and return it."""
    deduplicated_df = deduplicate_replayed_rows(bronze_df).hint(
        "rebalance", *DATE_PARTS
    )
    return create_table(deduplicated_df, target, DATE_PARTS)


def write_typed(bronze_df: DataFrame, target: str) -> DataFrame:
    """Write a new table, casting each string column to a type that fits all its values."""
    inferred_types = storable_types(bronze_df)
    columns = [
        column(f.name).cast(inferred_types.get(f.name, f.dataType))
        for f in bronze_df.schema
    ]
    return create_table(bronze_df.select(*columns), target, DATE_PARTS)


def merge_revisions(
    bronze_df: DataFrame,
    policy: RevisionPolicy,
    target: str,
    rejects_path: str,
    delivery: str,
) -> None:
    """Upsert a delivery of bronze rows into the table of current revisions.

    The target is partitioned by the ingest date of each current row, and a merge rewrites only the
    partitions in which a higher revision supersedes a row. Invalid rows overwrite the delivery's
    partition in ``rejects_path``, so merges are idempotent and order-independent.
    """
    spark = bronze_df.sparkSession
    candidates_df = policy.candidates(bronze_df)
    rejected_df = bronze_df.filter(~policy.is_usable()).withColumn(
        "delivery", F.lit(delivery)
    )
    keys = [policy.key]
    target_table = VersionedTable(spark, target, ["ingest_date"])
    rejects_table = VersionedTable(spark, rejects_path, ["delivery"])
    jobs = [
        partial(
            upsert, target_table, candidates_df, keys, partial(keep_greatest, keys=keys)
        ),
        partial(rejects_table.replace_partitions, rejected_df, also=[(delivery,)]),
    ]
    run_concurrently(spark, jobs)


def _parse_with_schema_evolution(
    raw_df: DataFrame, target: str, delivery: str
) -> DataFrame:
    existing_schema = get_payload_schema(
        stored_schema(raw_df.sparkSession, target) or StructType()
    )
    new_fields = build_string_schema(
        name
        for name in collect_field_names(raw_df)
        if name not in existing_schema.names
    )
    parsed_df = bronze_rows(
        raw_df, StructType([*existing_schema, *new_fields]), ingest_date()
    )
    # Tagging every payload column is safe: the table preserves the metadata of existing columns.
    tagged_columns = {
        f.name: column(f.name).alias(
            f.name, metadata={**f.metadata, ADDED_IN: delivery}
        )
        for f in get_payload_columns(parsed_df.schema).values()
    }
    return parsed_df.select(
        *(tagged_columns.get(name, column(name)) for name in parsed_df.columns)
    )
