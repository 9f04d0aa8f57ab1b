"""Streaming jobs that ingest and monitor the lake's record stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from lakewarden.functions.dates import DATE_PARTS
from lakewarden.operators import reconciliation
from lakewarden.operators.payload_schema import feed_fields
from lakewarden.operators.payloads import decode_payload
from lakewarden.plans import daily
from lakewarden.queries import sql_parts as sql
from lakewarden.queries.lake import (
    PROCESSING_DATE,
    read_raw_payloads,
    record_stream,
    table,
)
from lakewarden.queries.verifying import load_table_rules
from lakewarden.scratch import scratch_folder
from lakewarden.sources.raw_zone import select_feed
from lakewarden.streaming import landing, monitors, replays

LAB_PAYLOAD = """
    result_id bigint, lab_code string, collected_at string, assay string, outcome string,
    ct_value double, copies_per_ml bigint, storage_c double, is_repeat boolean,
    barcode decimal(22,0),
    subject struct<age: bigint, sex: string, home: struct<region_code: string, urban: boolean>>,
    targets array<struct<gene: string, ct: double>>
"""

_PROCESSING_DATE = "2024 AS year, 3 AS month, 5 AS day"
_OBJECTS = sql.with_json_object(sql.STREAM_TEXT)


def ingest_raw(spark: SparkSession, lake: str) -> DataFrame:
    """Ingest the daily-cases feed into the raw zone, partitioned by processing date."""
    stream = record_stream(spark, lake)
    return landing.ingest_raw(
        stream, "dailycases", *_new_sink_paths(spark, "raw"), PROCESSING_DATE
    )


INGEST_RAW_SQL = f"""
SELECT feed, {_PROCESSING_DATE}, data FROM {sql.STREAM_TEXT} WHERE feed = 'dailycases'
"""


def ingest_feeds_by_send_date(spark: SparkSession, lake: str) -> DataFrame:
    """Ingest all feeds into one raw zone, partitioned by each record's send date."""
    return landing.ingest_by_send_date(
        record_stream(spark, lake), *_new_sink_paths(spark, "raw")
    )


INGEST_FEEDS_BY_SEND_DATE_SQL = f"""
SELECT feed, year(sent_at)::INT AS year, month(sent_at)::INT AS month, day(sent_at)::INT AS day,
    sequence_no, data
FROM {sql.STREAM_TEXT}
"""


def land_and_promote(spark: SparkSession, lake: str) -> DataFrame:
    """Land the lab feed, then promote it to a typed and nested bronze table."""
    paths = daily.FeedPaths(scratch_folder(spark, "lake"), "labresults")
    bronze = daily.land_and_promote(
        record_stream(spark, lake),
        paths,
        PROCESSING_DATE,
        StructType.fromDDL(LAB_PAYLOAD),
    )
    return bronze.select(
        *DATE_PARTS,
        *("result_id", "lab_code", "collected_at", "outcome"),
        *("ct_value", "copies_per_ml", "is_repeat", "barcode"),
        F.col("subject.age").alias("subject_age"),
        F.col("subject.home.region_code").alias("home_region"),
        F.array_size("targets").alias("target_count"),
    )


LAND_AND_PROMOTE_SQL = f"""
SELECT {_PROCESSING_DATE}, {sql.typed_field("result_id", "BIGINT")} AS result_id,
    doc ->> 'lab_code' AS lab_code, doc ->> 'collected_at' AS collected_at,
    doc ->> 'outcome' AS outcome, {sql.typed_field("ct_value", "DOUBLE")} AS ct_value,
    {sql.typed_field("copies_per_ml", "BIGINT")} AS copies_per_ml,
    {sql.typed_field("is_repeat", "BOOLEAN")} AS is_repeat,
    {sql.typed_field("barcode", "DECIMAL(22, 0)")} AS barcode,
    {sql.typed_field("subject.age", "BIGINT")} AS subject_age,
    doc ->> '$.subject.home.region_code' AS home_region,
    CASE json_type(doc, '$.targets') WHEN 'ARRAY' THEN json_array_length(doc, '$.targets')::INT END
        AS target_count
FROM {_OBJECTS} WHERE feed = 'labresults'
"""


def reconcile_zones(spark: SparkSession, lake: str) -> DataFrame:
    """Count each stage's records, and lost, duplicated or altered records, per feed and day."""
    table_names = (
        "stream_records",
        "landed_records",
        "promoted_records",
        "quarantined_records",
    )
    lineage = reconciliation.trace_records(
        *(table(spark, lake, name) for name in table_names)
    )
    return reconciliation.reconcile(lineage)


RECONCILE_ZONES_SQL = f"""
WITH sightings AS (
    SELECT sequence_no, 0 AS stage, sent_at::DATE AS date, feed FROM stream_records
    UNION ALL SELECT sequence_no, 1, {sql.INGEST_DATE}, feed FROM landed_records
    UNION ALL SELECT sequence_no, 2, {sql.INGEST_DATE}, feed FROM promoted_records
    UNION ALL SELECT sequence_no, 3, {sql.INGEST_DATE}, feed FROM quarantined_records),
records AS (
    SELECT first(feed ORDER BY stage, date, feed) AS feed,
        first(date ORDER BY stage, date) AS record_date,
        count_if(stage = 0) AS s, count_if(stage = 1) AS l,
        count_if(stage = 2) AS p, count_if(stage = 3) AS q,
        sequence_no IN (
            SELECT sequence_no FROM {sql.STREAM_TEXT} a JOIN landed_records b USING (sequence_no)
            WHERE a.data IS DISTINCT FROM b.data) AS differs
    FROM sightings GROUP BY sequence_no)
SELECT feed, record_date, count(*) FILTER (s > 0) AS sent, count(*) FILTER (l > 0) AS landed,
    count(*) FILTER (p > 0) AS promoted, count(*) FILTER (q > 0) AS quarantined,
    count(*) FILTER (s > 0 AND l = 0) AS lost_before_raw,
    count(*) FILTER (l > 0 AND p + q = 0) AS lost_after_raw,
    count(*) FILTER ((l > 0 AND s = 0) OR (p + q > 0 AND l = 0)) AS unexplained,
    count(*) FILTER (l > 1 OR p + q > 1) AS doubled, count(*) FILTER (differs) AS altered,
    lost_before_raw + lost_after_raw + unexplained + doubled + altered = 0 AS balanced
FROM records GROUP BY feed, record_date
"""


def preview_stream(spark: SparkSession, lake: str) -> DataFrame:
    """Return the 20 oldest records of each feed, decoded as text."""
    decoded = decode_payload(
        record_stream(spark, lake), keep=["feed", "sequence_no", "sent_at"]
    )
    oldest_records = monitors.preview(
        decoded, 20, order_by=["sequence_no"], per=["feed"]
    )
    position = F.row_number().over(Window.partitionBy("feed").orderBy("sequence_no"))
    return oldest_records.select(
        "feed", position.alias("position"), "sequence_no", "sent_at", "data"
    )


PREVIEW_STREAM_SQL = f"""
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY sequence_no)::INT AS position,
    sequence_no, sent_at, data
FROM (SELECT DISTINCT * FROM {sql.STREAM_TEXT}) QUALIFY position <= 20
"""


def stream_deduplicate(spark: SparkSession, lake: str) -> DataFrame:
    """Deduplicate payloads across replayed files and redelivered records."""
    return replays.drop_replays(
        record_stream(spark, lake), *_new_sink_paths(spark, "first-seen")
    )


STREAM_DROP_REPLAYS_SQL = (
    f"SELECT DISTINCT feed, data FROM {sql.STREAM_TEXT} WHERE data <> ''"
)


def stream_hourly_health(spark: SparkSession, lake: str) -> DataFrame:
    """Compute hourly traffic and unparsable payload counts for each feed."""
    return monitors.track_hourly_health(
        record_stream(spark, lake), *_new_sink_paths(spark, "health")
    )


STREAM_HOURLY_HEALTH_SQL = f"""
SELECT feed, date_trunc('hour', sent_at) AS hour_start, count(*) AS records,
    count(*) FILTER ({sql.IS_BLANK}) AS empty_payloads, count(doc) AS json_objects,
    records - empty_payloads - json_objects AS other_payloads,
    coalesce(sum(strlen(data)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM {_OBJECTS}) GROUP BY feed, hour_start
"""


def stream_verify_catalog(spark: SparkSession, lake: str) -> DataFrame:
    """Verify the daily-cases stream against its catalog rules per day, upstream of bronze."""
    return monitors.track_rules(
        select_feed(record_stream(spark, lake), "dailycases"),
        load_table_rules(spark, lake, "daily_cases"),
        *_new_sink_paths(spark, "rule-status"),
    )


STREAM_VERIFY_CATALOG_SQL = f"""
SELECT sent_at::DATE AS sent_date, rule_id, count(*) AS row_count,
    count(*) FILTER ({sql.RULE_PASSES}) AS passing, passing / row_count AS metric,
    CASE WHEN metric >= threshold THEN 'Success' ELSE 'Failure' END AS constraint_status
FROM (
    SELECT *, doc ->> ('/' || column_name) AS value FROM {_OBJECTS}, constraint_catalog
    WHERE feed = 'dailycases' AND table_name = 'daily_cases' AND enable = 'Y'
        AND kind IN ('complete', 'integral', 'non_negative', 'in_set')
) GROUP BY sent_date, rule_id, threshold
"""


def stream_new_fields(spark: SparkSession, lake: str) -> DataFrame:
    """List the stream's payload fields and flag those not present in the raw zone."""
    stream = record_stream(spark, lake)
    known_fields = feed_fields(read_raw_payloads(spark, lake))
    return monitors.track_new_fields(
        stream, known_fields, *_new_sink_paths(spark, "fields")
    )


STREAM_NEW_FIELDS_SQL = f"""
SELECT feed, field, count(*) AS row_count, min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at, landed IS NULL AS is_new
FROM {sql.fields(sql.STREAM_TEXT)}
LEFT JOIN (SELECT DISTINCT feed, field, true AS landed FROM {sql.fields("raw_zone")})
    USING (feed, field)
GROUP BY feed, field, landed
"""


def stream_running_profile(spark: SparkSession, lake: str) -> DataFrame:
    """Profile the daily-cases feed incrementally; state does not grow with the record count."""
    stream = select_feed(record_stream(spark, lake), "dailycases")
    return monitors.track_profile(stream, *_new_sink_paths(spark, "running-profile"))


EXACT_STREAM_PROFILE_SQL = f"""
SELECT field, (SELECT count(*) FROM stream_records WHERE feed = 'dailycases') AS row_count,
    count(value) AS non_null,
    count(value) / (SELECT count(*) FROM stream_records WHERE feed = 'dailycases') AS completeness,
    count(DISTINCT value) AS approx_distinct
FROM {sql.fields(sql.STREAM_TEXT)} WHERE feed = 'dailycases' GROUP BY field
"""


def stream_upsert_latest(spark: SparkSession, lake: str) -> DataFrame:
    """Upsert the latest bed count for each ward, handling out-of-order records."""
    return monitors.track_latest(
        select_feed(record_stream(spark, lake), "bedcounts"),
        ["site_code", "ward_type"],
        {"occupied": LongType()},
        *_new_sink_paths(spark, "latest-beds"),
    )


STREAM_UPSERT_LATEST_SQL = f"""
SELECT doc ->> 'site_code' AS site_code, doc ->> 'ward_type' AS ward_type, sent_at, sequence_no,
    {sql.typed_field("occupied", "BIGINT")} AS occupied
FROM {_OBJECTS} WHERE feed = 'bedcounts' AND site_code IS NOT NULL AND ward_type IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_code, ward_type ORDER BY sent_at DESC, sequence_no DESC
) = 1
"""


def _new_sink_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    """Return the table and checkpoint paths for a new streaming sink."""
    work_dir = scratch_folder(spark, label)
    return f"{work_dir}/table", f"{work_dir}/checkpoint"
