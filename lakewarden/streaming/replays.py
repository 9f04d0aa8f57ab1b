"""Deduplicate streams, no matter how late the duplicates arrive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.columns import digest
from lakewarden.operators.payloads import decode_payload
from lakewarden.sources.tables import append_table, read_table, stored_schema
from lakewarden.streaming.sinks import for_each_batch


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, keeping only the keys in state across batches and restarts.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that owns its key.
    Deduplicating each Arrow batch first prevents a heavily replayed record from overloading that
    task. This sends the rows through Python, so they should be narrow.
    """
    key_names = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_numbers = pa.array(np.arange(len(batch)))
            indexed_keys = pa.table(batch.select(key_names)).append_column(
                "_row", row_numbers
            )
            groups = indexed_keys.group_by(key_names, use_threads=False)
            yield batch.take(
                groups.aggregate([("_row", "min")])["_row_min"].combine_chunks()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_names
    )


def drop_replays(
    records: DataFrame, target: str, checkpoint: str, trigger: str | None = None
) -> DataFrame:
    """Append non-empty payloads, deduplicated per feed, and return the target table.

    Duplicates within a batch are reduced before the shuffle. The remaining rows are anti-joined
    against the table on feed and 32-byte digest, which also makes batch retries idempotent.
    """
    spark = records.sparkSession
    keys = ["feed", "digest"]

    def append_new_records(batch_df: DataFrame, _: int) -> None:
        new_df = batch_df.dropDuplicates(keys)
        if stored_schema(spark, target):
            existing_keys_df = read_table(spark, target).select(
                F.struct(*keys).alias("seen")
            )
            new_df = new_df.join(
                existing_keys_df, F.struct(*keys) == F.col("seen"), "left_anti"
            )
        append_table(decode_payload(new_df, keep=keys), target)

    payloads_df = records.filter(F.octet_length("data") > 0).select(
        "feed", "data", digest(F.col("data")).alias("digest")
    )
    for_each_batch(payloads_df, append_new_records, [target], checkpoint, trigger)
    return read_table(spark, target).drop("digest")
