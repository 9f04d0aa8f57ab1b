"""Partition keys, sharding, batching and delivery audits for stream records.

Stream rows that share a ``sequence_no`` are redeliveries of the same record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.columns import byte_length, column, digest
from lakewarden.functions.dates import truncate_to_minute
from lakewarden.operators.ordering import number_rows
from lakewarden.scratch import materialize

REQUEST_SIZE = 500
"""Maximum number of records that a stream service accepts per request."""

_KEY_SEPARATOR = "\x1f"


def partition_key(key_columns: Sequence[str] = ()) -> Column:
    """Return a deterministic SHA-256 of ``key_columns``, or by default a UUID to balance load.

    Null key values are treated as empty strings.
    """
    if not key_columns:
        return F.expr("uuid()")
    parts = [F.coalesce(column(name).cast("string"), F.lit("")) for name in key_columns]
    return F.sha2(F.concat_ws(_KEY_SEPARATOR, *parts), 256)


def with_partition_key(df: DataFrame, key_columns: Sequence[str] = ()) -> DataFrame:
    """Add the column ``partition_key``; see :func:`partition_key`."""
    return df.withColumn("partition_key", partition_key(key_columns))


def assign_shards(df: DataFrame, shards: int) -> DataFrame:
    """Assign a zero-based ``shard`` by splitting the keys' MD5 hash space into equal ranges."""
    hash_prefix = F.conv(F.substring(F.md5("partition_key"), 1, 8), 16, 10).cast(
        "bigint"
    )
    return df.withColumn("shard", F.shiftright(hash_prefix * shards, 32).cast("int"))


def assign_batches(
    df: DataFrame, order_by: Sequence[str], size: int = REQUEST_SIZE
) -> DataFrame:
    """Split each shard's ordered records into batches, adding a zero-based ``batch_no``."""
    numbered_df = number_rows(df, order_by, partition_by=["shard"], name="batch_no")
    return numbered_df.withColumn("batch_no", F.expr(f"(batch_no - 1) div {size:d}"))


def build_send_requests(df: DataFrame, size: int = REQUEST_SIZE) -> DataFrame:
    """Return the record count, sequence number range and payload bytes per shard and batch."""
    deduped_df = df.select(
        "shard", "sequence_no", byte_length("data").alias("bytes")
    ).distinct()
    return (
        assign_batches(deduped_df, ["sequence_no"], size)
        .groupBy("shard", "batch_no")
        .agg(
            F.count("*").alias("records"),
            F.min("sequence_no").alias("first_sequence_no"),
            F.max("sequence_no").alias("last_sequence_no"),
            F.sum("bytes").alias("payload_bytes"),
        )
    )


def summarize_shard_load(df: DataFrame) -> DataFrame:
    """Return each shard's record count and share, bytes, key count, hottest key and peak rate."""
    deduped_df = df.select(
        "sequence_no",
        "shard",
        F.col("partition_key").alias("key"),
        truncate_to_minute(F.col("sent_at")).alias("minute"),
        byte_length("data").alias("bytes"),
    ).distinct()
    counts_df = deduped_df.groupingSets(
        [["shard", "key"], ["shard", "minute"]], "shard", "key", "minute"
    ).agg(
        (F.grouping("key") == 0).alias("is_key"),
        F.count("*").alias("records"),
        F.sum("bytes").alias("bytes"),
    )
    is_key = F.col("is_key")
    record_count = F.col("records")
    shard_stats_df = materialize(
        counts_df.groupBy("shard").agg(
            F.sum(F.when(is_key, record_count)).alias("records"),
            F.sum(F.when(is_key, F.col("bytes"))).alias("payload_bytes"),
            F.count_if(is_key).alias("distinct_keys"),
            F.min(
                F.when(is_key, F.struct((-record_count).alias("negated"), "key"))
            ).alias("top"),
            F.max(F.when(~is_key, record_count)).alias("peak_minute_records"),
        )
    )
    return shard_stats_df.select(
        "shard",
        "records",
        (record_count / shard_stats_df.agg(F.sum("records")).scalar()).alias("share"),
        "payload_bytes",
        "distinct_keys",
        F.col("top.key").alias("top_key"),
        (-F.col("top.negated")).alias("top_key_records"),
        "peak_minute_records",
    )


def audit_delivery(lines_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the lines (``feed, line``) whose counts differ between source files and the stream.

    Only hashes of the stream's payloads are shuffled.
    """
    expected_df = lines_df.groupBy("feed", digest(F.col("line")).alias("digest")).agg(
        F.any_value("line").alias("line"), F.count("*").alias("in_files")
    )
    received_df = (
        records_df.filter(F.col("data").isNotNull())
        .groupBy("feed", digest(F.col("data")).alias("digest"))
        .agg(F.count_distinct("sequence_no").alias("in_stream"))
    )
    expected_count = F.col("in_files")
    received_count = F.col("in_stream")
    status = F.when(received_count < expected_count, "lost").otherwise("repeated")
    return (
        expected_df.join(received_df, ["feed", "digest"], "left")
        .fillna({"in_stream": 0})
        .filter(expected_count != received_count)
        .select("feed", "line", expected_count, received_count, status.alias("status"))
    )
