"""Schema inference, profiling and parsing queries for raw zone payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewarden.operators import payload_schema, payloads
from lakewarden.operators.ordering import number_rows
from lakewarden.queries import sql_parts as sql
from lakewarden.queries.lake import read_raw_payloads, table
from lakewarden.sources.raw_zone import RAW_PARTITIONS, select_feed

LAB_SUMMARY_FIELDS = "result_id bigint, outcome string, ct_value double, copies_per_ml bigint, is_repeat boolean"


def number_raw_rows(spark: SparkSession, lake: str) -> DataFrame:
    """Assign consecutive row numbers to all raw rows, ordered by feed, landing date and ID."""
    sort_columns = [*RAW_PARTITIONS, "raw_id"]
    numbered_df = number_rows(
        table(spark, lake, "raw_zone").select(*sort_columns), sort_columns
    )
    return numbered_df.select("raw_id", "feed", "row_num")


NUMBER_RAW_ROWS_SQL = """
SELECT raw_id, feed, row_number() OVER (ORDER BY feed, year, month, day, raw_id) AS row_num
FROM raw_zone
"""


def sample_payload(spark: SparkSession, lake: str) -> DataFrame:
    """Return the lab feed's first non-empty JSON object, the sample for a frozen schema."""
    raw_df = select_feed(read_raw_payloads(spark, lake), "labresults")
    return payload_schema.sample_payload(raw_df, order_by=["raw_id"]).select(
        "raw_id", "data"
    )


SAMPLE_PAYLOAD_SQL = f"""
SELECT raw_id, data FROM {sql.with_json_object("raw_zone")}
WHERE feed = 'labresults' AND len(json_keys(doc)) > 0 ORDER BY raw_id LIMIT 1
"""


def infer_payload_schema(spark: SparkSession, lake: str) -> DataFrame:
    """Infer each feed's top-level fields, widening each type to fit all observed values."""
    return payload_schema.profile_field_types(read_raw_payloads(spark, lake))


INFER_PAYLOAD_SCHEMA_SQL = f"""
SELECT feed, field, CASE
        WHEN count(DISTINCT value_type) = 1 THEN min(value_type)
        WHEN bool_and(value_type IN ('bigint', 'decimal')) THEN 'decimal'
        WHEN bool_and(value_type IN ('bigint', 'decimal', 'double')) THEN 'double'
        ELSE 'string'
    END AS merged_type, count(*) AS present, count(value_type) AS non_null
FROM {sql.fields("raw_zone")} GROUP BY ALL
"""


def discover_payload_paths(spark: SparkSession, lake: str) -> DataFrame:
    """List every JSON path in each feed's payloads with its observed value types."""
    return payload_schema.profile_payload_paths(read_raw_payloads(spark, lake))


DISCOVER_PAYLOAD_PATHS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT raw_id, feed, '' AS path, doc AS node FROM {sql.with_json_object("raw_zone")}
    UNION ALL
    SELECT raw_id, feed,
        n.path || CASE json_type(node) WHEN 'ARRAY' THEN '[]' ELSE '/' || e.key END, e.value
    FROM nodes n, json_each(node) e WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT feed, path, CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node))
    END AS kind, count(*) AS occurrences, count(DISTINCT raw_id) AS payloads
FROM nodes WHERE path <> '' GROUP BY ALL
"""


def frozen_schema_loss(spark: SparkSession, lake: str) -> DataFrame:
    """Count values bronze would lose if each feed's schema were frozen from its first record."""
    return payload_schema.measure_frozen_schema_loss(
        read_raw_payloads(spark, lake), order_by="raw_id"
    )


FROZEN_SCHEMA_LOSS_SQL = f"""
WITH fields AS {sql.fields("raw_zone")},
frozen AS (
    SELECT feed, field, coalesce(value_type, 'string') AS frozen_type
    FROM fields QUALIFY raw_id = min(raw_id) OVER (PARTITION BY feed)
)
SELECT feed, field, frozen_type, count(value_type) AS non_null, count(value_type) FILTER (CASE
        WHEN frozen_type IS NULL THEN true
        WHEN frozen_type = 'string' THEN false
        WHEN frozen_type IN ('double', 'decimal')
            THEN value_type NOT IN ('bigint', 'decimal', 'double')
        ELSE value_type <> frozen_type
    END) AS lost
FROM fields LEFT JOIN frozen USING (feed, field) GROUP BY ALL
"""


def schema_drift_by_day(spark: SparkSession, lake: str) -> DataFrame:
    """Detect daily schema drift per feed: added fields, removed fields and type changes."""
    return payload_schema.detect_schema_drift(read_raw_payloads(spark, lake))


SCHEMA_DRIFT_BY_DAY_SQL = f"""
WITH daily AS (
    SELECT feed, {sql.INGEST_DATE} AS date, field, array_to_string(list_sort(list(DISTINCT CASE
            WHEN value_type = 'struct' THEN 'object'
            WHEN value_type IN ('bigint', 'decimal', 'double') THEN 'number'
            ELSE value_type
        END)), ',') AS kinds
    FROM {sql.fields("raw_zone")} WHERE value_type IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT feed, {sql.INGEST_DATE} AS landing_date,
        lag(landing_date) OVER (PARTITION BY feed ORDER BY landing_date) AS earlier
    FROM {sql.with_json_object("raw_zone")} WHERE doc IS NOT NULL GROUP BY feed, landing_date
    QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT feed, landing_date, field, max(kinds) FILTER (date = earlier) AS kinds_before,
        max(kinds) FILTER (date = landing_date) AS kinds_after
    FROM pairs JOIN daily USING (feed) WHERE date IN (earlier, landing_date) GROUP BY ALL
)
SELECT feed, landing_date, field, CASE
        WHEN kinds_before IS NULL THEN 'added'
        WHEN kinds_after IS NULL THEN 'removed'
        ELSE 'retyped'
    END AS change, kinds_before, kinds_after
FROM compared WHERE kinds_before IS DISTINCT FROM kinds_after
"""


def parse_payloads(spark: SparkSession, lake: str) -> DataFrame:
    """Parse the lab feed with an explicit schema; keep valid fields and flag corrupt records."""
    schema = StructType.fromDDL(LAB_SUMMARY_FIELDS)
    raw_df = select_feed(read_raw_payloads(spark, lake), "labresults").select(
        "raw_id", "data"
    )
    parsed_df = payloads.flatten_payload(
        payloads.parse_payload(raw_df, schema, "corrupt_data")
    )
    is_corrupt = F.col("corrupt_data").isNotNull().alias("corrupt")
    return parsed_df.select("raw_id", *schema.names, is_corrupt, "corrupt_data")


PARSE_PAYLOADS_SQL = f"""
SELECT raw_id, {sql.typed_field("result_id", "BIGINT")} AS result_id, doc ->> 'outcome' AS outcome,
    {sql.typed_field("ct_value", "DOUBLE")} AS ct_value,
    {sql.typed_field("copies_per_ml", "BIGINT")} AS copies_per_ml,
    {sql.typed_field("is_repeat", "BOOLEAN")} AS is_repeat,
    (doc IS NULL AND NOT {sql.IS_BLANK})
        OR (result_id IS NULL AND (doc ->> 'result_id') IS NOT NULL)
        OR (ct_value IS NULL AND (doc ->> 'ct_value') IS NOT NULL)
        OR (copies_per_ml IS NULL AND (doc ->> 'copies_per_ml') IS NOT NULL)
        OR (is_repeat IS NULL AND (doc ->> 'is_repeat') IS NOT NULL) AS corrupt,
    CASE WHEN corrupt THEN data END AS corrupt_data
FROM {sql.with_json_object("raw_zone")} WHERE feed = 'labresults'
"""


def flatten_payload(spark: SparkSession, lake: str) -> DataFrame:
    """Flatten each event's JSON properties into columns using an inferred schema."""
    events_df = table(spark, lake, "events").select(
        "event_id", F.col("props").alias("data")
    )
    schema = payload_schema.infer_payload_schema(events_df, allow_empty=True)
    return payloads.flatten_payload(payloads.parse_payload(events_df, schema))


FLATTEN_PAYLOAD_SQL = "SELECT event_id, (props ->> 'k')::BIGINT AS k FROM events"
