"""URL allowlists and blocklists, applied by a sort-merge range join using only the DataFrame API.

Reversing the host turns a rule such as ``example.org/en/`` into the key ``org.example /en/``, and
the URLs it matches form the interval of keys with that prefix. These intervals are either nested or
disjoint. A sweep over rules and URLs in key order can therefore push a rule at its interval's start
and pop it at the end, leaving the longest matching rule on top of the stack. A URL gets one probe
key for each suffix of its host that has as many labels as some rule's host.

The rules table is never broadcast, so it can be as large as the crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakewarden.functions.columns import column
from lakewarden.llm.frames import join_results, row_key, temp_column_name
from lakewarden.llm.ranges import HIGHEST_HASH, LOWEST_HASH, KeyRanges

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host: string, path: string, verdict: string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PUSH, _LOOK, _POP = 1, 0, -1
# Sentinel bytes that never occur in UTF-8: one terminates the host, the other sorts after any path.
_HOST_END, _AFTER_ALL = b"\xfe", b"\xff"


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has host, path and verdict columns. A rule matches its host and all subdomains if its
    path is a prefix of the URL's path. The longest rule takes precedence. Ties go to the longer
    host, then to the blocking rule. If no rule matches, the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. A rule
    without a host or verdict is ignored, and one without a path matches every path. Each input row
    produces one output row, including duplicates and rows with no id or a very long URL, so empty
    input gives empty output. Existing columns with the same names as the outputs are replaced.
    """
    host, path = _extract_host_and_path(url_column)
    key = row_key(id_column, url_column)
    urls = pages.select(key.alias("row"), host.alias("host"), path.alias("path"))
    address_column = temp_column_name(pages, "address")
    parsed = pages.withColumn(address_column, F.array(host, path))
    joined = join_results(parsed, key, _match_rules(urls, _build_rule_intervals(rules)))
    return joined.withColumns(
        {
            "host": F.col(address_column)[0],
            "path": F.col(address_column)[1],
            "verdict": F.coalesce("verdict", F.lit(default)),
        }
    ).drop(address_column)


def _extract_host_and_path(url_column: str) -> tuple[Column, Column]:
    url = F.coalesce(column(url_column), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return _lower_ascii(host), path


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _build_sort_key(labels: Column, path: Column) -> Column:
    return F.concat(
        F.array_join(labels, ".").cast("binary"), F.lit(_HOST_END), path.cast("binary")
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Build each rule's key interval, ``low`` to ``high``. A higher ``ranked`` takes precedence."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    low = _build_sort_key(_reversed_labels(host), path)
    name = F.concat(host, path)
    return rules.filter((host != "") & F.col("verdict").isNotNull()).select(
        low.alias("low"),
        F.concat(low, F.lit(_AFTER_ALL)).alias("high"),
        F.size(_reversed_labels(host)).alias("n_labels"),
        F.length(path).alias("path_length"),
        F.struct(F.length(name), F.length(host), name.alias("rule"), "verdict").alias(
            "ranked"
        ),
    )


def _build_probe_keys(urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build the probe keys for each URL, truncating its path to the maximum rule path length."""
    depths, max_path_len = intervals.agg(
        F.collect_set("n_labels"), F.max("path_length")
    ).first()
    domains = urls.select(
        "row",
        _reversed_labels(F.col("host")).alias("labels"),
        F.left("path", F.lit(max_path_len or 0)).alias("path"),
    ).withColumn("depth", F.explode(F.lit(sorted(depths)).cast("array<int>")))
    key = _build_sort_key(F.slice("labels", 1, F.col("depth")), F.col("path"))
    return domains.filter(F.col("depth") <= F.size("labels")).select(
        "row", key.alias("key")
    )


def _match_rules(urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the best matching rule and its verdict for each row that has a match."""
    probes = _build_probe_keys(urls, intervals)
    ranges = KeyRanges(probes.select("key").union(intervals.select("low")))
    probe_events = probes.withColumns(
        {"block": ranges.block(F.col("key"), F.xxhash64("row")), "move": F.lit(_LOOK)}
    )
    # Replicate each rule to every block it overlaps, so each sweep can start with an empty stack.
    first_block = ranges.block(F.col("low"), F.lit(LOWEST_HASH))
    last_block = ranges.block(F.col("high"), F.lit(HIGHEST_HASH))
    endpoints = F.array(
        F.struct(F.col("low").alias("key"), F.lit(_PUSH).alias("move")),
        F.struct(F.col("high").alias("key"), F.lit(_POP).alias("move")),
    )
    rule_events = intervals.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    ).select("block", "ranked", F.inline(endpoints))
    matches = _sweep_intervals(
        probe_events.unionByName(rule_events, allowMissingColumns=True)
    )
    best_matches = matches.groupBy("row").agg(F.max("top").alias("winner"))
    return best_matches.select("row", "winner.rule", "winner.verdict")


def _sweep_intervals(events: DataFrame) -> DataFrame:
    """Return the matching probe events, each with the rule on ``top`` of the stack.

    The stack height is the running sum of ``move``, and the top is the last rule pushed at that
    height. Both windows share one shuffle.
    """

    def running_window(*partition_cols: str) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(
            "key", F.desc("move"), "ranked"
        )
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    pushed = F.when(F.col("move") == _PUSH, F.col("ranked"))
    return (
        events.withColumn("height", F.sum("move").over(running_window("block")))
        .filter(F.col("height") > 0)
        .withColumn(
            "top",
            F.last(pushed, ignorenulls=True).over(running_window("block", "height")),
        )
        .filter(F.col("move") == _LOOK)
    )
