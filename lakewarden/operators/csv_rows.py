"""Parse lines from multiple CSV files into records, using each file's own header.

Spark's multi-line CSV reader reads each file in a single task and applies one header to all files.
Here a file is read as lines, with one block per input split. A line starts inside a quoted cell if
and only if an odd number of quotes precedes it, so a running count avoids a sequential read.

Input *lines* have the columns ``source`` (the file), ``block`` and ``position`` (which together
give the order within the file) and ``line``. *Rows* are the output of :func:`assemble_rows`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.functions.columns import literal
from lakewarden.functions.csv_cells import (
    has_odd_quotes,
    split_cells,
    strip_trailing_cr,
)
from lakewarden.operators.ordering import exclusive_cumsum
from lakewarden.operators.sizing import (
    broadcast_if_small,
    collect_metadata,
    lookup_join,
)
from lakewarden.scratch import materialize

MAX_ROW_BYTES = 64 * 1024 * 1024


def assemble_rows(lines: DataFrame, max_row_bytes: int = MAX_ROW_BYTES) -> DataFrame:
    """Return ``source, row, is_header`` for each CSV row, merging rows that span multiple lines.

    A first pass finds blocks that start outside quotes and have no line with an odd quote count.
    Their lines are already complete rows and need no shuffle. Only the remaining blocks are
    shuffled, and only those blocks and the headers are checkpointed.

    Empty lines between rows are skipped. A multi-line row over ``max_row_bytes`` fails the job, as
    it indicates an unclosed quote that would consume the rest of the file. The job also fails if a
    line's position was not seen in the first pass.
    """
    line = F.col("line")
    is_odd = has_odd_quotes(F.col("line"))
    annotated = _with_block_metadata(lines)
    is_plain_row = F.col("is_plain") & ~F.col("is_header")
    plain = annotated.filter(is_plain_row & ~_is_empty(line)).withColumn(
        "is_header", F.lit(False)
    )

    block_window = Window.partitionBy("source", "block").orderBy("position")
    odd_before = F.col("odd_before") + exclusive_cumsum(
        is_odd.cast("int"), block_window
    )
    remaining = annotated.filter(~is_plain_row).drop("is_plain")
    # Materialize so the window runs once for both the single-line and multi-line branches.
    counted = materialize(remaining.withColumn("odd_before", odd_before))
    is_fragment = (F.col("odd_before") % 2 == 1) | is_odd
    output_cols = ("source", line.alias("row"), "is_header")
    single_line = counted.filter(~is_fragment & ~_is_empty(line)).select(*output_cols)
    multiline = materialize(
        _merge_multiline_rows(counted.filter(is_fragment), max_row_bytes)
    )
    rows = plain.select(*output_cols).union(single_line).union(multiline)
    return rows.withColumn("row", strip_trailing_cr(F.col("row")))


def rows_to_payloads(rows: DataFrame) -> DataFrame:
    """Return ``source, data``: each data row as a JSON object of strings, in header order.

    Empty cells become ``""``, missing cells become null and extra cells are dropped. Duplicate
    header names are suffixed with their position, as in ``note#7``.
    """
    width = F.size("header")
    padded = F.concat("cells", F.array_repeat(F.lit(None).cast("string"), width))
    record = F.map_from_arrays("header", F.slice(padded, 1, width))
    return _with_header(rows, _disambiguate_names).select(
        "source", F.to_json(record).alias("data")
    )


def rows_to_structs(
    rows: DataFrame, names: Sequence[str], keep_empty: bool
) -> DataFrame:
    """Return ``source, data``: each data row as a struct of the named cells.

    Header positions are resolved once per file, not once per row.
    """

    def find_indices(header: Column) -> Column:
        fields = literal(list(names), "array<string>")
        return F.transform(
            fields, lambda name: (F.array_position(header, name) - 1).cast("int")
        )

    def get_cell(index: Column) -> Column:
        text = F.get("cells", index)
        return text if keep_empty else F.when(text != "", text)

    selected = _with_header(rows, find_indices).select(
        "source", F.transform("header", get_cell).alias("cells")
    )
    data = F.struct(*(F.get("cells", i).alias(name) for i, name in enumerate(names)))
    return selected.select("source", data.alias("data"))


def collect_header_names(rows: DataFrame) -> list[str]:
    """Return the sorted, distinct header names of all files that have data rows."""
    names = _with_header(rows, F.array_distinct).select(F.explode("header")).distinct()
    return sorted(name for (name,) in collect_metadata(names, "header names"))


def compute_file_stats(lines: DataFrame) -> DataFrame:
    """Compute ``header_fields, record_count, short_rows, long_rows`` per file with a header."""
    width = F.size(split_cells(F.col("row"))).alias("width")
    widths = assemble_rows(lines).groupBy("source", "is_header", width).count()
    header_width = F.max(F.when(F.col("is_header"), F.col("width")))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        widths.withColumn(
            "header_fields", header_width.over(Window.partitionBy("source"))
        )
        .groupBy("source", "header_fields")
        .agg(
            count_rows_where(~F.col("is_header")).alias("record_count"),
            count_rows_where(F.col("width") < F.col("header_fields")).alias(
                "short_rows"
            ),
            count_rows_where(F.col("width") > F.col("header_fields")).alias(
                "long_rows"
            ),
        )
    )


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _with_block_metadata(lines: DataFrame) -> DataFrame:
    """Add ``is_header`` and the block-level ``odd_before`` and ``is_plain`` to each line."""
    position = F.col("position")
    file_window = Window.partitionBy("source").orderBy("block")
    n_odd = F.count_if(has_odd_quotes(F.col("line")))
    is_nonempty = ~_is_empty(F.col("line"))
    blocks = materialize(
        lines.groupBy("source", "block").agg(
            F.min(position).alias("first"),
            F.max(position).alias("last"),
            n_odd.alias("n_odd"),
            exclusive_cumsum(n_odd, file_window).alias("odd_before"),
            F.min(F.when(is_nonempty, position)).alias("first_filled"),
            exclusive_cumsum(F.count_if(is_nonempty), file_window).alias(
                "filled_before"
            ),
        )
    )
    error = F.concat(
        F.col("source").cast("string"), F.lit(" was split differently in two passes")
    )
    in_bounds = position.between(F.col("first"), F.col("last"))
    is_plain = (F.col("n_odd") == 0) & (F.col("odd_before") % 2 == 0)
    is_header = F.col("filled_before").eqNullSafe(0) & position.eqNullSafe(
        F.col("first_filled")
    )
    return lines.join(broadcast_if_small(blocks), ["source", "block"], "left").select(
        *("source", "block", "position", "line", "odd_before"),
        F.when(in_bounds, is_plain).otherwise(F.raise_error(error)).alias("is_plain"),
        is_header.alias("is_header"),
    )


def _with_header(
    rows: DataFrame, transform_header: Callable[[Column], Column]
) -> DataFrame:
    """Join each data row's ``cells`` to its file's ``header``, after ``transform_header``."""
    cells = split_cells(F.col("row"))
    headers = rows.filter("is_header").select("source", cells.alias("header"))
    header_lookup = materialize(
        headers.withColumn("header", transform_header(F.col("header")))
    )
    data = rows.filter(~F.col("is_header"))
    joined = lookup_join(
        data, header_lookup, on=["source"], spread_by=[F.spark_partition_id()]
    )
    return joined.select("source", "header", cells.alias("cells"))


def _merge_multiline_rows(fragments: DataFrame, max_row_bytes: int) -> DataFrame:
    """Merge the lines from each unbalanced opening quote through its closing quote into one row."""
    fragments = fragments.withColumn("span", F.shiftright("odd_before", 1))
    row_bytes = F.sum(F.octet_length("line") + 1).over(
        Window.partitionBy("source", "span")
    )
    error = F.raise_error(
        F.concat(F.lit("unclosed quote in "), F.col("source").cast("string"))
    )
    validated = fragments.withColumn(
        "line", F.when(row_bytes > max_row_bytes, error).otherwise(F.col("line"))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "position", "line")))
    return (
        validated.groupBy("source", "span")
        .agg(
            F.array_join(sorted_lines["line"], "\n").alias("row"),
            F.bool_or("is_header").alias("is_header"),
        )
        .drop("span")
    )


def _disambiguate_names(names: Column) -> Column:
    return F.transform(
        names,
        lambda name, i: F.when(F.array_position(names, name) == i + 1, name).otherwise(
            F.format_string("%s#%d", name, i + 1)
        ),
    )
