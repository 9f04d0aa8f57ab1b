"""Record-level reconciliation from the stream through the raw zone to bronze or quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.columns import digest
from lakewarden.functions.dates import ingest_date
from lakewarden.operators.cells import union_all

STAGES = ("sent", "landed", "promoted", "quarantined")


def trace_records(
    sent_df: DataFrame,
    landed_df: DataFrame,
    promoted_df: DataFrame,
    quarantined_df: DataFrame,
) -> DataFrame:
    """Return the feed, date, per-stage row counts and discrepancy flags for each ``sequence_no``.

    Feed and date come from the earliest row in the first stage containing the record. All four
    tables share one shuffle, with payloads hashed and duplicates partially aggregated beforehand.
    """
    payload_hash = F.coalesce(digest(F.col("data").cast("binary")), F.lit(b""))

    def tag_stage(
        stage: int, df: DataFrame, date: Column, **extra_columns: Column
    ) -> DataFrame:
        stage_info = F.struct(
            F.lit(stage).alias("stage"), date.alias("record_date"), "feed"
        )
        return df.withColumns({"seen": stage_info, **extra_columns}).select(
            "sequence_no", "seen", *extra_columns
        )

    all_stages_df = union_all(
        [
            tag_stage(0, sent_df, F.col("sent_at").cast("date"), as_sent=payload_hash),
            tag_stage(1, landed_df, ingest_date(), as_landed=payload_hash),
            tag_stage(2, promoted_df, ingest_date()),
            tag_stage(3, quarantined_df, ingest_date()),
        ]
    )
    sent_hash = F.min("as_sent")
    records_df = all_stages_df.groupBy("sequence_no").agg(
        F.min("seen").alias("first"),
        *(
            F.count_if(F.col("seen.stage") == i).alias(name)
            for i, name in enumerate(STAGES)
        ),
        ((F.min("as_landed") != sent_hash) | (F.max("as_landed") != sent_hash)).alias(
            "differs"
        ),
    )
    was_sent = F.col("sent") > 0
    has_landed = F.col("landed") > 0
    output_count = F.col("promoted") + F.col("quarantined")
    discrepancies = F.struct(
        (was_sent & ~has_landed).alias("lost_before_raw"),
        (has_landed & (output_count == 0)).alias("lost_after_raw"),
        F.when(has_landed, ~was_sent).otherwise(output_count > 0).alias("unexplained"),
        ((F.col("landed") > 1) | (output_count > 1)).alias("doubled"),
        F.col("differs").eqNullSafe(True).alias("altered"),
    )
    first_seen_columns = ("first.feed", "first.record_date")
    return records_df.select(
        "sequence_no", *first_seen_columns, *STAGES, discrepancies.alias("faults")
    )


def reconcile(traced_df: DataFrame) -> DataFrame:
    """Aggregate :func:`trace_records` output into stage and discrepancy counts by feed and date.

    Discrepancies are detected per record, so missing and extra records never cancel out.
    """
    flag_names = traced_df.schema["faults"].dataType.names
    has_discrepancy = F.greatest(*(F.col("faults")[name] for name in flag_names))
    return traced_df.groupBy("feed", "record_date").agg(
        *(F.count_if(F.col(stage) > 0).alias(stage) for stage in STAGES),
        *(F.count_if(F.col("faults")[name]).alias(name) for name in flag_names),
        F.bool_and(~has_discrepancy).alias("balanced"),
    )
