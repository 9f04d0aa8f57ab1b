"""Queries that validate incoming feed files, publish tables to the stream and audit delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewarden.operators import payloads, records
from lakewarden.operators.sizing import ensure_parallelism
from lakewarden.plans.publish import publish_table
from lakewarden.queries import sql_parts as sql
from lakewarden.queries.lake import table
from lakewarden.scratch import scratch_folder
from lakewarden.sources import feeds
from lakewarden.sources.record_stream import read_record_stream
from lakewarden.streaming.sinks import append_stream


def validate_feed_files(spark: SparkSession, lake: str) -> DataFrame:
    """Count records per feed file and flag empty files or ragged rows before publishing."""
    return feeds.validate_files(
        table(spark, lake, "feed_files"), table(spark, lake, "feed_lines")
    )


VALIDATE_FEED_FILES_SQL = f"""
SELECT file_id, CASE WHEN object_key ILIKE '%.csv' THEN 'csv' ELSE 'lines' END AS format,
    coalesce(lines, 0) AS line_count,
    CASE format WHEN 'csv' THEN count(*) FILTER (NOT is_header) ELSE line_count END AS record_count,
    max(len(header))::INT AS header_fields,
    count(*) FILTER (len(cells) < len(header)) AS short_rows,
    count(*) FILTER (len(cells) > len(header)) AS long_rows,
    CASE WHEN record_count = 0 THEN 'empty' WHEN short_rows + long_rows > 0 THEN 'ragged'
        ELSE 'ok' END AS status
FROM feed_files LEFT JOIN {sql.CSV_ROWS} USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS lines FROM feed_lines GROUP BY ALL) USING (file_id)
GROUP BY file_id, object_key, lines
"""


def rows_to_json(spark: SparkSession, lake: str) -> DataFrame:
    """Serialize each event to JSON, preserving nulls and microsecond precision."""
    return payloads.rows_to_json(table(spark, lake, "events"))


ROWS_TO_JSON_SQL = """
SELECT to_json(e)::VARCHAR AS data FROM (
    SELECT * REPLACE (
        strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') AS ts,
        if(isfinite(value), to_json(value), to_json(to_json(value)::VARCHAR)) AS value
    ) FROM events
) e
"""


def publish_table_rows(spark: SparkSession, lake: str) -> DataFrame:
    """Publish the daily cases so that all revisions of a report share a partition key."""
    stream_path = scratch_folder(spark, "stream")
    cases_df = table(spark, lake, "daily_cases")
    published_df = publish_table(
        cases_df, stream_path, ["report_id"], feed="dailycases"
    )
    return payloads.decode_payload(published_df, keep=["partition_key"])


PUBLISH_TABLE_ROWS_SQL = """
SELECT sha256(coalesce(report_id, '')) AS partition_key, to_json(daily_cases)::VARCHAR AS data
FROM daily_cases
"""


def copy_typed_table_via_stream(spark: SparkSession, lake: str) -> DataFrame:
    """Round-trip the nested lab results through the stream as JSON without data loss."""
    lab_results_df = table(spark, lake, "lab_results")
    work_dir = scratch_folder(spark, "table-copy")
    publish_table(
        ensure_parallelism(lab_results_df), f"{work_dir}/stream", feed="labresults"
    )
    decoded_df = payloads.decode_payload(
        read_record_stream(spark, f"{work_dir}/stream")
    )
    parsed_df = payloads.rows_from_json(decoded_df, lab_results_df.schema)
    return append_stream(parsed_df, f"{work_dir}/copy", f"{work_dir}/checkpoint")


COPY_TYPED_TABLE_VIA_STREAM_SQL = "SELECT * FROM lab_results"


def assign_batches(spark: SparkSession, lake: str) -> DataFrame:
    """Batch each shard's records in sequence order, with at most 500 per send request."""
    return records.build_send_requests(table(spark, lake, "stream_records"))


_RECORDS = """(
    SELECT DISTINCT *, coalesce(octet_length(data), 0) AS bytes FROM stream_records
)"""

ASSIGN_BATCHES_SQL = f"""
SELECT shard, batch_no, count(*) AS records, min(sequence_no) AS first_sequence_no,
    max(sequence_no) AS last_sequence_no, sum(bytes)::BIGINT AS payload_bytes
FROM (
    SELECT *, (row_number() OVER (PARTITION BY shard ORDER BY sequence_no) - 1) // 500 AS batch_no
    FROM {_RECORDS}
) GROUP BY ALL
"""


def shard_load(spark: SparkSession, lake: str) -> DataFrame:
    """Summarize load skew across shards and identify each shard's hottest partition key."""
    return records.summarize_shard_load(table(spark, lake, "stream_records"))


SHARD_LOAD_SQL = f"""
SELECT shard, count(*) AS records, count(*) / sum(count(*)) OVER () AS share,
    sum(bytes)::BIGINT AS payload_bytes, count(DISTINCT partition_key) AS distinct_keys,
    first(partition_key ORDER BY with_key DESC, partition_key) AS top_key,
    max(with_key) AS top_key_records, max(in_minute) AS peak_minute_records
FROM (
    SELECT *, count(*) OVER (PARTITION BY shard, partition_key) AS with_key,
        count(*) OVER (PARTITION BY shard, date_trunc('minute', sent_at)) AS in_minute
    FROM {_RECORDS}
) GROUP BY shard
"""


def reshard_stream(spark: SparkSession, lake: str) -> DataFrame:
    """Compute the send requests needed if the stream were hash-partitioned into 32 shards."""
    resharded_df = records.assign_shards(
        table(spark, lake, "stream_records"), shards=32
    )
    return records.build_send_requests(resharded_df)


RESHARD_STREAM_SQL = f"""
WITH resharded AS (
    SELECT * REPLACE ((('0x' || md5(partition_key)[:8])::BIGINT * 32 >> 32)::INT AS shard)
    FROM stream_records
) {ASSIGN_BATCHES_SQL.replace("stream_records", "resharded")}
"""


def audit_delivery(spark: SparkSession, lake: str) -> DataFrame:
    """Find lines from non-CSV files that the publisher lost or duplicated."""
    files_df = table(spark, lake, "feed_files")
    lines_df = table(spark, lake, "feed_lines")
    return records.audit_delivery(
        feeds.filter_lines_by_format(files_df, lines_df, "lines"),
        table(spark, lake, "stream_records"),
    )


AUDIT_DELIVERY_SQL = f"""
SELECT l.feed, line, in_files, count(DISTINCT sequence_no) AS in_stream,
    CASE WHEN in_stream < in_files THEN 'lost' ELSE 'repeated' END AS status
FROM (SELECT feed, line, count(*) AS in_files FROM {sql.PLAIN_LINES} GROUP BY ALL) l
LEFT JOIN stream_records s ON s.feed = l.feed AND s.data = encode(line)
GROUP BY l.feed, line, in_files HAVING in_stream <> in_files
"""
