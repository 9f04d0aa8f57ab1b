"""Pieces of DuckDB SQL that the statements beside the queries share."""

from __future__ import annotations

INTEGRAL = "'[+-]?[0-9]+'"
NUMERAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'"
INGEST_DATE = "make_date(year::INT, month::INT, day::INT)"
RUN_AT = "make_timestamp(year::INT, month::INT, day::INT, hour::INT, min::INT, 0)"
CASE_TEXT = "(SELECT * EXCLUDE (year, month, day) FROM daily_cases)"
STREAM_TEXT = "(SELECT * REPLACE (decode(data) AS data) FROM stream_records)"
IS_BLANK = r"(data IS NULL OR regexp_full_match(data, '[ \t\r\n]*'))"

RULE_PASSES = f"""CASE kind
    WHEN 'complete' THEN value IS NOT NULL
    WHEN 'in_set' THEN value IS NULL OR coalesce(list_contains(allowed, value), false)
    WHEN 'integral' THEN value IS NULL OR regexp_full_match(value, {INTEGRAL})
    WHEN 'non_negative' THEN value IS NULL
        OR (regexp_full_match(value, {NUMERAL}) AND try_cast(value AS DOUBLE) >= 0)
END"""

INFERRED_TYPE = f"""CASE
    WHEN count(value) = 0 THEN 'Unknown'
    WHEN bool_and(regexp_full_match(value, {INTEGRAL})) THEN 'Integral'
    WHEN bool_and(regexp_full_match(value, {NUMERAL})) THEN 'Fractional'
    WHEN bool_and(value IN ('true', 'false')) THEN 'Boolean'
    ELSE 'String'
END"""

CSV_ROWS = r"""(
    WITH counted AS (
        SELECT *, coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
            PARTITION BY file_id ORDER BY line_no ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
        ), 0) % 2 = 0 AS starts_row
        FROM feed_lines JOIN feed_files USING (file_id) WHERE object_key ILIKE '%.csv'
    ), joined AS (
        SELECT file_id, feed, row_no, string_agg(line, chr(10) ORDER BY line_no) AS text FROM (
            SELECT *, sum(starts_row::INT) OVER (PARTITION BY file_id ORDER BY line_no) AS row_no
            FROM counted
        ) GROUP BY ALL HAVING text <> ''
    ), split AS (
        SELECT file_id, feed, row_no, [
            CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(',' || text, ',((?:"[^"]*")+|[^,]*)', 1)
        ] AS cells FROM joined
    )
    SELECT file_id, feed, cells, first(cells) OVER w AS header, row_number() OVER w = 1 AS is_header
    FROM split WINDOW w AS (PARTITION BY file_id ORDER BY row_no)
)"""

PLAIN_LINES = """(
    FROM feed_lines JOIN feed_files USING (file_id) WHERE object_key NOT ILIKE '%.csv'
)"""


def unpivot(rows: str, **keep: str) -> str:
    """One row of ``column_name, value`` per cell of ``rows``, with the named expressions."""
    kept = "".join(f", {expression} AS {name}" for name, expression in keep.items())
    exclude = f" EXCLUDE ({', '.join(keep)})" if keep else ""
    return f"""(
        FROM (SELECT COLUMNS(*)::VARCHAR{kept} FROM {rows})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*{exclude})))
    )"""


def with_json_object(rows: str) -> str:
    """``rows`` with ``doc``: the payload if it is a JSON object, else null."""
    return f"""(
        SELECT *, CASE WHEN json_valid(data) THEN
            CASE WHEN json_type(data) = 'OBJECT' THEN data::JSON END END AS doc
        FROM {rows}
    )"""


def fields(rows: str) -> str:
    """``rows`` once per top-level ``field``, with its ``value`` as text and its ``value_type``."""
    return f"""(
        SELECT p.*, e.key AS field, e.value ->> '$' AS value, CASE
            WHEN e.type = 'NULL' THEN NULL
            WHEN e.type = 'VARCHAR' THEN 'string'
            WHEN e.type = 'OBJECT' THEN 'struct'
            WHEN e.type IN ('ARRAY', 'BOOLEAN') THEN lower(e.type)
            WHEN NOT regexp_full_match(e.value::VARCHAR, '-?[0-9]{{1,38}}') THEN 'double'
            WHEN try_cast(e.value::VARCHAR AS BIGINT) IS NULL THEN 'decimal'
            ELSE 'bigint' END AS value_type
        FROM {with_json_object(rows)} p, json_each(p.doc) e
    )"""


def typed_field(path: str, sql_type: str) -> str:
    """The value at ``path`` in ``doc`` if its JSON spelling suits the type, else null."""
    spelling = {"DOUBLE": "-?[0-9].*", "BOOLEAN": "true|false"}.get(
        sql_type, "-?[0-9]+"
    )
    text = f"(doc -> '$.{path}')::VARCHAR"
    return f"if(regexp_full_match({text}, '{spelling}'), try_cast({text} AS {sql_type}), NULL)"


def lower_confidence_bound(share: str, rows: str) -> str:
    """The lower end of a share's 95% interval, cut down to two places."""
    margin = f"1.96 * sqrt({share} * (1 - {share}) / {rows})"
    return f"greatest(floor(({share} - {margin}) * 100 + 1e-11) / 100, 0)"


def ranked_values(rows: str) -> str:
    """Each non-null value of each column with its count, its rank and facts about its column."""
    return f"""(
        WITH counts AS (SELECT column_name, value, count(*) AS k FROM {unpivot(rows)} GROUP BY ALL),
        facts AS (
            SELECT column_name, sum(k) AS n, count(value) AS set_size,
                sum(k) FILTER (value IS NOT NULL) / sum(k) AS filled,
                count(value) FILTER (k = 1) / count(value) AS singletons,
                min(try_cast(value AS DOUBLE)) AS lowest, {INFERRED_TYPE} AS inferred
            FROM counts GROUP BY ALL
        )
        SELECT *, row_number() OVER w AS position, sum(k) OVER w - k < 0.9 * n AS is_top,
            column_type = 'VARCHAR' AND inferred = 'String' AND set_size <= 120 AS is_categorical
        FROM counts JOIN facts USING (column_name)
            JOIN (SELECT column_name, column_type FROM (DESCRIBE FROM {rows})) USING (column_name)
        WHERE value IS NOT NULL
        WINDOW w AS (PARTITION BY column_name ORDER BY k DESC, value)
    )"""


def suggestions(rows: str) -> str:
    """One row per column of ``rows`` and default rule that fires."""
    return f"""(
        WITH facts AS (
            SELECT column_name, n, filled, singletons, lowest, inferred, is_categorical,
                column_type = 'VARCHAR' AS is_text,
                regexp_matches(column_type, '^(BIGINT|INTEGER|DOUBLE|DECIMAL.*)$') AS is_numeric,
                sum(k) FILTER (is_top) / max(n) AS covered,
                list(value) FILTER (is_categorical) AS all_values,
                list(value) FILTER (is_categorical AND is_top) AS top_values
            FROM {ranked_values(rows)} GROUP BY ALL
        ),
        fired AS (
            SELECT *, 1 AS rule_no, 'complete' AS rule, filled AS p FROM facts WHERE filled = 1
            UNION ALL SELECT *, 2, 'completeness_floor', filled FROM facts
                WHERE filled > 0.2 AND filled < 1
            UNION ALL SELECT *, 3, 'type', 1 FROM facts WHERE is_text AND inferred <> 'String'
            UNION ALL SELECT *, 4, 'value_range', 1 FROM facts
                WHERE is_categorical AND singletons <= 0.1
            UNION ALL SELECT *, 5, 'fractional_range', covered FROM facts
                WHERE is_categorical AND singletons <= 0.4 AND covered >= 0.9 AND covered < 1
            UNION ALL SELECT *, 6, 'non_negative', 1 FROM facts
                WHERE (is_numeric OR inferred IN ('Integral', 'Fractional')) AND lowest >= 0
        )
        SELECT *, {lower_confidence_bound("p", "n")} AS threshold FROM fired
    )"""
