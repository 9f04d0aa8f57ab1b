"""DataFrame helpers shared by the corpus operators: text metrics, row keys and sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakewarden.functions.columns import column
from lakewarden.llm.words import chunk_bounds

TextMetricsFn = Callable[[pa.Array], Mapping[str, Any]]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already used in ``df``, ignoring case."""
    existing_names = {col_name.lower() for col_name in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def sanitize_text(text_column: str) -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(column(text_column).cast("string")), F.lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key from the id and text hash, so that duplicate or null ids can be joined."""
    return F.struct(
        column(id_column).alias("id"), F.xxhash64(column(text_column)).alias("text")
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing a column of the same name."""
    struct_col = temp_column_name(df, "fields")
    nested_df = df.withColumn(struct_col, struct)
    fields = nested_df.schema[struct_col].dataType.names
    return nested_df.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a byte limit.

    With whole documents, Spark's default of 10,000 rows per batch uses hundreds of MB of off-heap
    memory per task. Plans are evaluated lazily, so the setting is left in place on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def compute_text_metrics(
    df: DataFrame, text_column: str, metrics_fn: TextMetricsFn, schema: str
) -> Column:
    """Apply ``metrics_fn`` to batches of whole texts, returning a struct column with ``schema``.

    Only the text column is sent to Python, with nulls as empty strings. No shuffle is needed.
    """
    configure_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_batch_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in chunk_bounds(texts):
                metrics = metrics_fn(texts[start:end])
                values = [pa.array(metrics[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(values, fields=fields)

    return F.arrow_udf(compute_batch_metrics, return_type)(sanitize_text(text_column))


def with_text_metrics(
    df: DataFrame, text_column: str, metrics_fn: TextMetricsFn, schema: str
) -> DataFrame:
    """Add the fields returned by :func:`compute_text_metrics` as columns."""
    return with_struct_fields(
        df, compute_text_metrics(df, text_column, metrics_fn, schema)
    )


def join_results(df: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` by matching ``join_key`` to its ``row`` column, which must be unique."""
    key_col = temp_column_name(df, "row")
    result_col = temp_column_name(df, "found")
    nested_results = results.select(
        F.col("row").alias(key_col),
        F.struct(*results.drop("row").columns).alias(result_col),
    )
    joined_df = df.withColumn(key_col, join_key).join(nested_results, key_col, "left")
    return with_struct_fields(joined_df, F.col(result_col)).drop(key_col, result_col)


def hash_sample(
    df: DataFrame, row_hash: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest 64-bit ``row_hash``.

    ``total_rows`` may be approximate. The sample is independent of partitioning. Pre-filtering on
    the hash avoids having every task send its own lowest ``sample_size`` rows.
    """
    fraction = (2 * sample_size + 100) / max(total_rows, 1)
    candidates = (
        df if fraction >= 1 else df.where(row_hash < int((fraction - 0.5) * 2**64))
    )
    return candidates.orderBy(row_hash).limit(sample_size)
