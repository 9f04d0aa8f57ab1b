"""Jobs that verify the lake's tables against hand-written checks and the constraint catalog."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakewarden.functions.dates import DATE_PARTS
from lakewarden.operators.cells import union_all
from lakewarden.operators.payload_schema import infer_payload_schema
from lakewarden.operators.payloads import flatten_payload, parse_payload, rows_to_json
from lakewarden.operators.sizing import ensure_parallelism
from lakewarden.plans import catalog_runs
from lakewarden.quality import catalog, checks
from lakewarden.quality.checks import (
    DEFAULT_CHECK_NAME,
    ERROR,
    WARNING,
    Check,
    Constraint,
)
from lakewarden.quality.metrics import (
    completeness,
    compliance,
    distinctness,
    passing,
    size,
)
from lakewarden.quality.row_tests import RowTest
from lakewarden.queries import sql_parts as sql
from lakewarden.queries.lake import current_run, table
from lakewarden.scratch import scratch_folder
from lakewarden.session import run_concurrently
from lakewarden.sources.results import METRICS, read_results, write_results

EVENT_TYPES = ("click", "view", "purchase", "signup")
LAB_OUTCOMES = ("negative", "positive", "inconclusive", "void")
CATALOG_TABLES = ("daily_cases", "site_survey")

EVENTS_CHECK = Check(
    DEFAULT_CHECK_NAME,
    ERROR,
    [
        Constraint("event_id_complete", completeness("event_id")),
        # JSON encodes NaN and infinity as strings, so the field may be inferred as a string.
        Constraint(
            "value_non_negative",
            compliance(
                "value is not negative",
                "value IS NULL OR try_cast(value AS double) >= 0",
            ),
        ),
        Constraint(
            "event_type_known", passing(RowTest("event_type", "in_set", EVENT_TYPES))
        ),
    ],
)

LAB_CHECKS = (
    Check(
        "identity",
        ERROR,
        [
            Constraint("has_rows", size()),
            Constraint("id_filled", completeness("result_id"), 0.99),
            Constraint("id_distinct", distinctness("result_id"), 0.9),
        ],
    ),
    Check(
        "measurements",
        ERROR,
        [
            Constraint(
                "copies_non_negative", passing(RowTest("copies_per_ml", "non_negative"))
            ),
            Constraint(
                "storage_non_negative", passing(RowTest("storage_c", "non_negative"))
            ),
        ],
    ),
    Check(
        "coding",
        WARNING,
        [
            Constraint(
                "outcome_known", passing(RowTest("outcome", "in_set", LAB_OUTCOMES))
            ),
            Constraint("kit_filled", completeness("kit_lot")),
        ],
    ),
)

_VERDICTS = """
    CASE WHEN bool_and(coalesce(metric >= threshold, false)) OVER same_check
        THEN 'Success' ELSE check_level END AS check_status,
    metric, CASE WHEN metric >= threshold THEN 'Success' ELSE 'Failure' END AS constraint_status
"""
_CASE_RULES = (
    "(FROM constraint_catalog WHERE table_name = 'daily_cases' AND enable = 'Y')"
)
_RULE_METRICS = f"""(
    SELECT r.*, avg(({sql.RULE_PASSES})::INT) FILTER (c.column_name IS NOT NULL) AS metric
    FROM constraint_catalog r LEFT JOIN (
        SELECT 'daily_cases' AS table_name, * FROM {sql.unpivot("daily_cases")}
        UNION ALL SELECT 'site_survey', * FROM {sql.unpivot("site_survey")}
    ) c USING (table_name, column_name)
    WHERE enable = 'Y' AND r.table_name IN {CATALOG_TABLES} GROUP BY ALL
)"""


def check_events_feed(spark: SparkSession, lake: str) -> DataFrame:
    """Verify constraints on the events table after a JSON round trip."""
    payloads = rows_to_json(ensure_parallelism(table(spark, lake, "events")))
    schema = infer_payload_schema(payloads, allow_empty=True)
    events = flatten_payload(parse_payload(payloads, schema))
    return checks.verify(events, [EVENTS_CHECK]).drop(
        "rule_id", "threshold", "constraint_message"
    )


CHECK_EVENTS_FEED_SQL = f"""
WITH measured AS (
    SELECT avg((event_id IS NOT NULL)::INT) AS event_id_complete,
        avg((value IS NULL OR value >= 0)::INT) AS value_non_negative,
        avg((event_type IS NULL OR event_type IN {EVENT_TYPES})::INT) AS event_type_known
    FROM events
), constraints AS (
    SELECT *, 'data constraints' AS check_name, 'Error' AS check_level, 1 AS threshold
    FROM measured UNPIVOT INCLUDE NULLS (metric FOR constraint_name IN (COLUMNS(*)))
)
SELECT constraint_name, check_name, check_level, {_VERDICTS}
FROM constraints WINDOW same_check AS ()
"""


def verify_checks(spark: SparkSession, lake: str) -> DataFrame:
    """Run hand-written checks of different severity levels on the lab results."""
    return checks.verify(table(spark, lake, "lab_results"), LAB_CHECKS).drop(
        "rule_id", "threshold"
    )


VERIFY_CHECKS_WITHOUT_MESSAGES_SQL = f"""
WITH constraints AS (
    SELECT unnest([
        {{constraint_name: 'has_rows', check_name: 'identity', check_level: 'Error',
            threshold: 1.0, metric: count(*)::DOUBLE}},
        ('id_filled', 'identity', 'Error', 0.99, count(result_id) / count(*)),
        ('id_distinct', 'identity', 'Error', 0.9, count(DISTINCT result_id) / count(result_id)),
        ('copies_non_negative', 'measurements', 'Error', 1,
            avg(coalesce(copies_per_ml >= 0, true)::INT)),
        ('storage_non_negative', 'measurements', 'Error', 1,
            avg(coalesce(storage_c >= 0, true)::INT)),
        ('outcome_known', 'coding', 'Warning', 1,
            avg(coalesce(outcome IN {LAB_OUTCOMES}, true)::INT)),
        ('kit_filled', 'coding', 'Warning', 1, NULL)
    ], recursive := true) FROM lab_results
)
SELECT constraint_name, check_name, check_level, {_VERDICTS}
FROM constraints WINDOW same_check AS (PARTITION BY check_name)
"""


def success_metrics(spark: SparkSession, lake: str) -> DataFrame:
    """Write the metrics for the lab checks and read them back with the run's partition columns."""
    root = scratch_folder(spark, "quality")
    metrics = checks.analyze(table(spark, lake, "lab_results"), LAB_CHECKS)
    write_results(
        checks.to_success_metrics(metrics), root, METRICS, current_run("lab_results")
    )
    return read_results(spark, root, METRICS)


SUCCESS_METRICS_SQL = f"""
SELECT entity, instance, name, metric AS value, 'engineering' AS team, 'legislators' AS dataset,
    'lab_results' AS table_name, '2024' AS year, '03' AS month, '05' AS day, '04' AS hour,
    '07' AS min
FROM ({VERIFY_CHECKS_WITHOUT_MESSAGES_SQL}) JOIN (VALUES
    ('has_rows', 'Dataset', '*', 'Size'),
    ('id_filled', 'Column', 'result_id', 'Completeness'),
    ('id_distinct', 'Column', 'result_id', 'Distinctness'),
    ('copies_non_negative', 'Column', 'copies_per_ml is not negative', 'Compliance'),
    ('storage_non_negative', 'Column', 'storage_c is not negative', 'Compliance'),
    ('outcome_known', 'Column', 'outcome is a known value', 'Compliance')
) labels (constraint_name, entity, instance, name) USING (constraint_name)
"""


def verify_catalog(spark: SparkSession, lake: str) -> DataFrame:
    """Verify each table against its enabled catalog rules and store the results."""
    return _run_on_catalog_tables(spark, lake, catalog_runs.verify_rules)


VERIFY_CATALOG_WITHOUT_MESSAGES_SQL = f"""
SELECT rule_id, table_name, column_name, check_name, check_level, {_VERDICTS}
FROM {_RULE_METRICS} WINDOW same_check AS (PARTITION BY table_name, check_name, check_level)
"""


def analyze_catalog(spark: SparkSession, lake: str) -> DataFrame:
    """Compute and store each distinct metric required by the enabled catalog rules."""
    metrics = _run_on_catalog_tables(spark, lake, catalog_runs.analyze_rules)
    return metrics.withColumnRenamed("column_name", "instance")


ANALYZE_CATALOG_SQL = f"""
SELECT min(rule_id) AS rule_id, count(*) AS rule_count, table_name, 'Column' AS entity,
    column_name AS instance,
    CASE kind WHEN 'complete' THEN 'Completeness' ELSE 'Compliance' END AS name, metric AS value
FROM {_RULE_METRICS} WHERE metric IS NOT NULL
GROUP BY table_name, column_name, kind, CASE WHEN kind = 'in_set' THEN allowed END, metric
"""


def gate_daily_partitions(spark: SparkSession, lake: str) -> DataFrame:
    """Publish only the daily-cases partitions that pass the error-level catalog rules."""
    work_dir = scratch_folder(spark, "gate")
    return catalog_runs.gate_partitions(
        table(spark, lake, "daily_cases"),
        load_table_rules(spark, lake, "daily_cases"),
        published=f"{work_dir}/published",
        failure_log=f"{work_dir}/failures",
    )


GATE_DAILY_PARTITIONS_SQL = f"""
WITH days AS (
    SELECT year, month, day, {sql.INGEST_DATE} AS date, count(*) AS row_count
    FROM daily_cases GROUP BY ALL
), passed AS (
    SELECT date, rule_id
    FROM {_CASE_RULES} JOIN {sql.unpivot("daily_cases", date=sql.INGEST_DATE)} USING (column_name)
    GROUP BY date, rule_id, threshold HAVING avg(({sql.RULE_PASSES})::INT) >= threshold
)
SELECT year, month, day, row_count, count(*) FILTER (check_level = 'Error') AS failed_errors,
    count(*) FILTER (check_level <> 'Error') AS failed_warnings,
    CASE WHEN failed_errors > 0 THEN 'held' ELSE 'published' END AS decision
FROM days LEFT JOIN (
    FROM (SELECT date, rule_id, check_level FROM days, {_CASE_RULES})
    ANTI JOIN passed USING (date, rule_id)
) USING (date)
GROUP BY year, month, day, row_count
"""


def quarantine_violating_rows(spark: SparkSession, lake: str) -> DataFrame:
    """Split the daily cases into valid and quarantined rows, and return the quarantined ones."""
    cases = table(spark, lake, "daily_cases")
    rules = load_table_rules(spark, lake, "daily_cases")
    _, quarantined = catalog_runs.quarantine_rows(
        cases, rules, scratch_folder(spark, "judged")
    )
    return quarantined.select("report_id", "revision", *DATE_PARTS, "failed_rules")


_CASE_ROW = "struct_pack(report_id, revision, year, month, day)"

QUARANTINE_VIOLATING_ROWS_SQL = f"""
SELECT unnest(case_row), string_agg(rule_id, ',' ORDER BY rule_id) AS failed_rules
FROM {_CASE_RULES}
JOIN {sql.unpivot("daily_cases", row_no="row_number() OVER ()", case_row=_CASE_ROW)}
    USING (column_name)
WHERE NOT {sql.RULE_PASSES} GROUP BY row_no, case_row
"""


def locate_violations(spark: SparkSession, lake: str) -> DataFrame:
    """Return the five regions with the most daily-cases violations for each catalog rule."""
    top_regions = catalog.locate_violations(
        table(spark, lake, "daily_cases"),
        load_table_rules(spark, lake, "daily_cases"),
        by="region_code",
    )
    return top_regions.withColumnRenamed("group_rows", "region_rows")


LOCATE_VIOLATIONS_SQL = f"""
WITH failures AS (
    SELECT rule_id, region, count(*) FILTER (NOT {sql.RULE_PASSES}) AS failing_rows,
        count(*) AS region_rows
    FROM {_CASE_RULES} JOIN {sql.unpivot("daily_cases", region="region_code")} USING (column_name)
    GROUP BY rule_id, region HAVING failing_rows > 0
)
SELECT rule_id,
    row_number() OVER (PARTITION BY rule_id ORDER BY failing_rows DESC, region)::INT AS position,
    region AS region_code, failing_rows, region_rows,
    failing_rows / sum(failing_rows) OVER (PARTITION BY rule_id) AS share_of_failures
FROM failures QUALIFY position <= 5
"""


def load_table_rules(
    spark: SparkSession, lake: str, table_name: str
) -> list[catalog.CatalogRule]:
    """Load a table's enabled rules from the lake's constraint catalog."""
    return catalog.load_rules(table(spark, lake, "constraint_catalog"), table_name)


def _run_on_catalog_tables(
    spark: SparkSession, lake: str, job: Callable[..., DataFrame]
) -> DataFrame:
    root = scratch_folder(spark, "quality")

    def run_job(name: str) -> DataFrame:
        return job(
            table(spark, lake, name),
            load_table_rules(spark, lake, name),
            root,
            current_run(name),
        )

    return union_all(
        run_concurrently(spark, [partial(run_job, name) for name in CATALOG_TABLES])
    )
