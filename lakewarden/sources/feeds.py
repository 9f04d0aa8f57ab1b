"""Readers for the drop folder, which has one subfolder of CSV and line-delimited files per feed.

Files are read as splittable text, so multiple tasks can read a large file in parallel. Each row has
a ``source`` column with the file's path relative to the input directory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.csv_cells import strip_trailing_cr
from lakewarden.operators import csv_rows
from lakewarden.operators.payloads import flatten_payload
from lakewarden.operators.sizing import lookup_join
from lakewarden.session import default_settings
from lakewarden.sources.storage import Location
from lakewarden.sources.tables import file_stream_options, listing_settings

FEED_FORMATS = ("csv", "lines")
CSV_GLOB = "*.[cC][sS][vV]"
MARKER_FILE_PATTERNS = (
    "_SUCCESS",
    "_temporary",
    ".*.crc",
    ".DS_Store",
    ".keep",
    ".gitkeep",
)
"""Glob patterns for the hidden marker files that common tools write alongside their data."""
LINES_PER_BLOCK = 100_000

_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_SMALL_FILE_SETTINGS = {
    # Block locations make up much of a file listing, and a task's many files have no common host.
    "spark.sql.sources.ignoreDataLocality": "true",
    # At Spark's default of 4 MB, a task reads at most 32 files however small they are.
    "spark.sql.files.openCostInBytes": "256k",
}


class HiddenFilesError(ValueError):
    """Raised when the drop folder contains hidden files that Spark would silently skip."""


def infer_feed_format(file_name: Column) -> Column:
    """Return ``csv`` if the file name ends in .csv (case-insensitive), otherwise ``lines``."""
    return F.when(F.lower(file_name).endswith(".csv"), "csv").otherwise("lines")


def infer_format_from_glob(name_pattern: str) -> str | None:
    """Return ``csv`` if the glob's suffix matches only CSV files, or None to infer per file."""
    csv_suffixes = (".csv", CSV_GLOB.removeprefix("*").lower())
    return "csv" if name_pattern.lower().endswith(csv_suffixes) else None


def extract_feed_name(source: Column) -> Column:
    """Extract the feed from the first path segment: ``<name>`` or ``feed=<percent-encoded name>``."""
    folder = F.substring_index(source, "/", 1)
    encoded_name = F.substr(folder, F.lit(len("feed=") + 1))
    return F.when(folder.startswith("feed="), _percent_decode(encoded_name)).otherwise(
        folder
    )


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily list and read files with fewer tasks, unless session settings override this.

    Each task reports to the driver, which costs several times as much as one file listing entry.
    """
    return default_settings(spark, {**_SMALL_FILE_SETTINGS, **listing_settings(spark)})


def scan_files(
    spark: SparkSession,
    path: str,
    name_pattern: str = "*",
    streaming: bool = False,
    ignore: Sequence[str] = MARKER_FILE_PATTERNS,
) -> DataFrame:
    """Return ``source, block, line`` for files at or under ``path`` that match ``name_pattern``.

    Lines are split on LF only. Spark skips files and directories whose names start with ``_`` or
    ``.``, so such files raise :class:`HiddenFilesError` unless an ``ignore`` glob matches the name.
    """
    location = Location(spark, path)
    base_dir = location.parent() if location.is_file() else location
    if hidden := sorted(set(_find_hidden_files(location, name_pattern, ignore))):
        raise HiddenFilesError(
            f"rename or ignore {len(hidden)} hidden files in {path}: {hidden[:20]}"
        )
    reader = (
        spark.readStream.options(**file_stream_options(spark))
        if streaming
        else spark.read
    )
    with small_file_settings(spark):
        lines = reader.options(**_TEXT_OPTIONS, pathGlobFilter=name_pattern).text(
            location.path
        )
    encoded_path = F.substr("_metadata.file_path", F.lit(len(base_dir.uri()) + 2))
    return lines.select(
        _percent_decode(encoded_path).alias("source"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def file_payloads(scan: DataFrame, format: str | None = None) -> DataFrame:
    """Convert :func:`scan_files` output to ``source, data``: CSV rows as JSON, other lines as text."""
    if format not in (None, *FEED_FORMATS):
        raise ValueError(f"format must be one of {FEED_FORMATS}, not {format!r}")
    is_csv = (F.lit(format) if format else infer_feed_format(F.col("source"))) == "csv"
    lines = scan.filter(~is_csv).select(
        "source", strip_trailing_cr(F.col("line")).alias("data")
    )
    if format == "lines":
        return lines
    return csv_rows.rows_to_payloads(
        _assemble_csv_rows(scan.filter(is_csv))
    ).unionByName(lines)


def read_feed(spark: SparkSession, path: str, format: str | None = None) -> DataFrame:
    """Read payloads from a file or directory. By default, infer ``format`` from each extension."""
    return file_payloads(scan_files(spark, path), format)


def read_line_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as one payload, including empty lines."""
    return read_feed(spark, path, "lines")


def read_csv_feed(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Read the CSV files at or under ``path`` into one DataFrame of strings, by column name.

    Line breaks inside a field are normalized to LF, regardless of the file's line endings.

    Args:
        columns: Columns to select. Defaults to the union of the headers of all files with rows.
        keep_empty: Keep empty fields as ``""`` instead of converting them to null.
    """
    rows = _assemble_csv_rows(scan_files(spark, path, name_pattern=CSV_GLOB))
    rows = rows.withColumn("row", F.replace("row", F.lit("\r\n"), F.lit("\n")))
    column_names = csv_rows.collect_header_names(rows) if columns is None else columns
    return flatten_payload(
        csv_rows.rows_to_structs(rows, column_names, keep_empty), reserved=()
    )


def filter_lines_by_format(
    files: DataFrame, lines: DataFrame, format: str
) -> DataFrame:
    """Return the lines of files in the given format, joined with each file's ``feed``.

    For drop folders that are catalogued in tables: ``files`` has ``file_id, feed, object_key`` and
    ``lines`` has ``file_id, line_no, line``.
    """
    matching_files = files.filter(
        infer_feed_format(F.col("object_key")) == format
    ).select("file_id", "feed")
    return lookup_join(lines, matching_files, on=["file_id"], spread_by=["line_no"])


def validate_files(
    files: DataFrame, lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return line and record counts and a status (ok, empty or ragged) per catalogued file."""
    csv_lines = filter_lines_by_format(files, lines, "csv").select(
        F.col("file_id").alias("source"),
        F.expr(f"line_no div {lines_per_block:d}").alias("block"),
        F.col("line_no").alias("position"),
        "line",
    )
    csv_stats = csv_rows.compute_file_stats(csv_lines).withColumnRenamed(
        "source", "file_id"
    )
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("line_count"))
    record_count = F.when(F.col("format") == "csv", F.col("record_count")).otherwise(
        F.col("line_count")
    )
    is_ragged = F.col("short_rows") + F.col("long_rows") > 0
    return (
        files.select("file_id", infer_feed_format(F.col("object_key")).alias("format"))
        .join(line_counts, "file_id", "left")
        .join(csv_stats, "file_id", "left")
        .fillna(0, ["line_count", "record_count", "short_rows", "long_rows"])
        .select(
            "file_id",
            "format",
            "line_count",
            record_count.alias("record_count"),
            "header_fields",
            "short_rows",
            "long_rows",
            F.when(record_count == 0, "empty")
            .when(is_ragged, "ragged")
            .otherwise("ok")
            .alias("status"),
        )
    )


def _percent_decode(text: Column) -> Column:
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)


def _find_hidden_files(
    location: Location, name_pattern: str, ignore: Sequence[str]
) -> Iterator[str]:
    """Yield matching files with a hidden path segment. Only hidden entries are passed to Python."""

    def is_unexpected_hidden(name: str) -> bool:
        is_hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
        return is_hidden and not any(fnmatchcase(name, pattern) for pattern in ignore)

    def glob_recursive(root: Location, pattern: str) -> Iterator[Location]:
        if root.is_file() and fnmatchcase(root.name, pattern):
            yield root
        prefix = ""
        while root.last_name(f"{prefix}*"):
            yield from (root / path for path in root.glob(prefix + pattern))
            prefix += "*/"

    for entry in glob_recursive(location, "[_.]*"):
        if is_unexpected_hidden(entry.name):
            files = (
                match
                for match in glob_recursive(entry, name_pattern)
                if match.is_file()
            )
            yield from (file.path.removeprefix(f"{location.path}/") for file in files)


def _assemble_csv_rows(scan: DataFrame) -> DataFrame:
    # Input splits depend on the cores available when a job starts, and the executor count may change
    # between passes. Planning the scan once, in the JVM, gives all passes the same splits.
    spark, jdf = scan.sparkSession, scan._jdf
    planned_scan = DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
    lines = planned_scan.withColumn(
        "position", F.monotonically_increasing_id()
    ).withColumn("block", F.struct("block", F.expr(f"position div {LINES_PER_BLOCK}")))
    return csv_rows.assemble_rows(lines)
