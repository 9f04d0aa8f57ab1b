"""Monitoring tables updated incrementally from the record stream, upstream of bronze.

Each monitor reduces a micro-batch to a few partial aggregates and upserts them, so each record is
read once, late records are counted in the correct group and results do not depend on batch
boundaries. Each monitor returns the contents of its table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakewarden.functions import strict_json
from lakewarden.functions.columns import sketch_hash, quote_identifier
from lakewarden.functions.dates import truncate_to_hour
from lakewarden.operators.bronze import keep_greatest
from lakewarden.operators.payload_schema import feed_fields
from lakewarden.operators.payloads import (
    MEMBERS_COLUMN,
    classify_payloads,
    content_aggregates,
    field_text,
    field_token,
    explode_payload_fields,
    with_members,
)
from lakewarden.operators.sizing import create_empty_df, ensure_parallelism
from lakewarden.quality.catalog import CatalogRule
from lakewarden.quality.checks import constraint_status
from lakewarden.scratch import materialize, scratch_folder
from lakewarden.streaming.replays import deduplicate_stream
from lakewarden.streaming.sinks import for_each_batch, upsert_stream


def preview(
    df: DataFrame, n: int = 20, order_by: Sequence[str] = (), per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of a batch or streaming DataFrame, or of each ``per`` group.

    Rows with equal ``order_by`` values are deduplicated. A stream is consumed with a separate
    checkpoint, so the preview does not affect other jobs.
    """
    if per and not order_by:
        raise ValueError("a preview per group needs an order")

    def select_top_n(input_df: DataFrame) -> DataFrame:
        if not order_by:
            return input_df.limit(n)
        # Rank within each partition first to keep at most n distinct rows per partition and group.
        local_rank = F.dense_rank().over(
            Window.partitionBy("_task", *per).orderBy(*order_by)
        )
        candidates_df = (
            input_df.withColumn("_task", F.spark_partition_id())
            .withColumn("_rank", local_rank)
            .filter(F.col("_rank") <= n)
            .drop("_task", "_rank")
            .dropDuplicates([*per, *order_by])
        )
        if not per:
            return candidates_df.orderBy(*order_by).limit(n)
        rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
        return (
            candidates_df.withColumn("_rank", rank)
            .filter(F.col("_rank") <= n)
            .drop("_rank")
        )

    if not df.isStreaming:
        return select_top_n(df)
    top_n_df = create_empty_df(df.sparkSession, df.schema)

    def update_top_n(batch_df: DataFrame, _: int) -> None:
        nonlocal top_n_df
        top_n_df = materialize(select_top_n(top_n_df.union(batch_df)))

    for_each_batch(df, update_top_n, [], scratch_folder(df.sparkSession, "preview"))
    return top_n_df


def track_hourly_health(
    records: DataFrame, target: str, checkpoint: str, trigger: str | None = None
) -> DataFrame:
    """Count records, bytes, and empty, well-formed and other payloads per feed and send hour.

    Redelivered records are deduplicated. Payloads are classified first to avoid shuffling them.
    """
    keys = ["sent_date", "feed", "hour_start"]
    envelope_df = records.select(
        "sequence_no",
        "feed",
        truncate_to_hour(F.col("sent_at")).alias("hour_start"),
        "data",
    )

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return (
            df.select("*", _sent_date("hour_start"))
            .groupBy(*keys)
            .agg(*content_aggregates())
        )

    return upsert_stream(
        deduplicate_stream(classify_payloads(envelope_df), ["sequence_no"]),
        target,
        checkpoint,
        summarise=aggregate_hourly,
        keys=keys,
        combine=lambda df: _sum_counts(df, keys),
        partition_by=["sent_date"],
        trigger=trigger,
    ).drop("sent_date")


def track_rules(
    records: DataFrame,
    rules: Sequence[CatalogRule],
    target: str,
    checkpoint: str,
    trigger: str | None = None,
) -> DataFrame:
    """Track passing row counts and constraint status per send date and supported rule.

    Each rule is evaluated on the top-level payload field named by its column, read as a string.
    """
    keys = ["sent_date", "rule_id"]
    rules = [rule for rule in rules if rule.test.is_known]
    aliases = {
        name: f"field_{i}"
        for i, name in enumerate({rule.test.column for rule in rules})
    }
    thresholds = F.create_map(
        *(F.lit(v) for rule in rules for v in (rule.rule_id, rule.threshold))
    )

    def count_passing_rows(batch_df: DataFrame) -> DataFrame:
        values_df = with_members(ensure_parallelism(batch_df)).select(
            _sent_date(),
            *(field_text(name).alias(alias) for name, alias in aliases.items()),
        )
        pass_counts = [
            F.struct(
                F.lit(r.rule_id),
                F.count_if(r.test.passes_text(F.col(aliases[r.test.column]))),
            )
            for r in rules
        ]
        counts_array = F.array(*pass_counts).cast(
            "array<struct<rule_id:bigint,passing:bigint>>"
        )
        return (
            values_df.groupBy("sent_date")
            .agg(F.count("*").alias("row_count"), counts_array.alias("tallies"))
            .select("sent_date", "row_count", F.inline("tallies"))
        )

    def evaluate_thresholds(df: DataFrame) -> DataFrame:
        totals_df = _sum_counts(df.select(*keys, "row_count", "passing"), keys)
        pass_rate = F.col("passing") / F.col("row_count")
        threshold = thresholds.cast("map<bigint,double>")[F.col("rule_id")]
        return totals_df.withColumns(
            {
                "metric": pass_rate,
                "constraint_status": constraint_status(pass_rate, threshold),
            }
        )

    return upsert_stream(
        records.select("sent_at", "data"),
        target,
        checkpoint,
        summarise=lambda batch_df: evaluate_thresholds(count_passing_rows(batch_df)),
        keys=keys,
        combine=evaluate_thresholds,
        partition_by=["sent_date"],
        trigger=trigger,
    )


def track_landed_fields(
    raw_df: DataFrame, target: str, checkpoint: str, trigger: str | None = None
) -> DataFrame:
    """Track the distinct ``feed, field`` pairs in a raw zone stream, reading each file once."""
    return upsert_stream(
        raw_df.select("feed", "data"),
        target,
        checkpoint,
        summarise=feed_fields,
        keys=["feed", "field"],
        combine=lambda df: df.distinct(),
        trigger=trigger,
    )


def track_new_fields(
    records: DataFrame,
    landed_df: DataFrame,
    target: str,
    checkpoint: str,
    trigger: str | None = None,
) -> DataFrame:
    """Track the row count, first and last send time, and ``is_new`` flag per feed and field.

    ``landed_df`` lists the known fields, without duplicates; see :func:`track_landed_fields`.
    """
    keys = ["feed", "field"]
    known_fields_df = materialize(landed_df.select(*keys, F.lit(False).alias("is_new")))

    def extract_field_occurrences(df: DataFrame) -> DataFrame:
        return explode_payload_fields(
            ensure_parallelism(df), keep=["feed", "sent_at"]
        ).select(
            *keys,
            F.lit(1).cast("bigint").alias("row_count"),
            F.col("sent_at").alias("first_sent_at"),
            F.col("sent_at").alias("last_sent_at"),
            F.lit(True).alias("is_new"),
        )

    def merge_field_stats(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*keys).agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
        return totals_df.join(known_fields_df, keys, "left").fillna({"is_new": True})

    return upsert_stream(
        records.select("feed", "sent_at", "data"),
        target,
        checkpoint,
        summarise=extract_field_occurrences,
        keys=keys,
        combine=merge_field_stats,
        trigger=trigger,
    )


def track_profile(
    records: DataFrame, target: str, checkpoint: str, trigger: str | None = None
) -> DataFrame:
    """Track completeness over all records and approximate distinct count per top-level field.

    The stored state is two counts and one fixed-size HLL sketch per field. Each record is counted
    under its first field, or under null if it has none, so the same pass yields the total count.
    """

    def compute_state(batch_df: DataFrame) -> DataFrame:
        members_df = with_members(ensure_parallelism(batch_df)).select(
            F.posexplode_outer(MEMBERS_COLUMN).alias("place", "key", "token")
        )
        value = strict_json.as_text(F.col("token"))
        return members_df.groupBy(
            strict_json.decode_member_name(F.col("key")).alias("field")
        ).agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("records_led"),
            F.count("token").alias("non_null"),
            F.hll_sketch_agg(sketch_hash(value)).alias("sketch"),
        )

    def merge_states(df: DataFrame) -> DataFrame:
        return df.groupBy("field").agg(
            F.sum("records_led").alias("records_led"),
            F.sum("non_null").alias("non_null"),
            F.hll_union_agg("sketch").alias("sketch"),
        )

    state_df = upsert_stream(
        records.select("data"),
        target,
        checkpoint,
        summarise=compute_state,
        keys=["field"],
        combine=merge_states,
        trigger=trigger,
    )
    return (
        state_df.withColumn("row_count", state_df.agg(F.sum("records_led")).scalar())
        .filter(F.col("field").isNotNull())
        .select(
            "field",
            "row_count",
            "non_null",
            (F.col("non_null") / F.col("row_count")).alias("completeness"),
            F.hll_sketch_estimate("sketch").alias("approx_distinct"),
        )
    )


def track_latest(
    records: DataFrame,
    key_fields: Sequence[str],
    value_fields: Mapping[str, DataType],
    target: str,
    checkpoint: str,
    trigger: str | None = None,
) -> DataFrame:
    """Track the latest values per key by ``sent_at``, breaking ties by highest ``sequence_no``.

    Records missing a key field are skipped. The table is partitioned by send date, so a batch
    rewrites only the partitions that contain one of its keys.
    """
    key_columns = [field_text(name).alias(name) for name in key_fields]
    value_columns = [
        strict_json.cast_token(field_token(name), data_type).alias(name)
        for name, data_type in value_fields.items()
    ]

    def extract_updates(batch_df: DataFrame) -> DataFrame:
        parsed_df = with_members(ensure_parallelism(batch_df))
        df = parsed_df.select(
            *key_columns, "sent_at", "sequence_no", *value_columns, _sent_date()
        )
        return df.dropna(subset=[quote_identifier(name) for name in key_fields])

    return upsert_stream(
        records.select("sent_at", "sequence_no", "data"),
        target,
        checkpoint,
        summarise=extract_updates,
        keys=key_fields,
        combine=lambda df: keep_greatest(df, key_fields),
        partition_by=["sent_date"],
        trigger=trigger,
    ).drop("sent_date")


def _sent_date(timestamp_column: str = "sent_at") -> Column:
    return F.col(timestamp_column).cast("date").alias("sent_date")


def _sum_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    count_columns = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in count_columns))
