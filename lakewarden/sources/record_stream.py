"""The record stream: keyed binary payloads, appended by publishers and read from the beginning.

By default the stream is a directory with one subdirectory of Parquet files per delivery, and
supports one publisher at a time. Any Spark connector with the same column names can be used instead
through ``format`` and options.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.dates import utc_time
from lakewarden.operators.records import REQUEST_SIZE
from lakewarden.sources.storage import Location
from lakewarden.sources.tables import FILE_FORMATS, file_stream_options

ENVELOPE_FIELDS = {
    "sequence_no": "bigint",
    "feed": "string",
    "shard": "string",
    "partition_key": "string",
    "sent_at": "timestamp_ntz",
    "data": "binary",
    "source": "string",
    "delivery": "string",
    "request_id": "bigint",
}
"""The envelope schema shared by all publishers. Columns that a publisher omits are null."""

_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ENVELOPE_FIELDS.items()
)
# The low 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


def publish_records(
    records: DataFrame,
    target: str,
    format: str = "parquet",
    delivery: str | None = None,
    sent_at: dt.datetime | None = None,
    request_size: int = REQUEST_SIZE,
    **options: str,
) -> None:
    """Append rows with ``partition_key`` and ``data`` to the stream as a single delivery.

    Each task batches its rows, without a shuffle, into requests of at most ``request_size`` rows
    that share a ``request_id``. For file formats, a missing ``sequence_no`` column is generated
    above the current maximum; deliveries are atomic, and passing ``delivery`` makes the call
    idempotent. Connectors assign their own sequence numbers and take the request size from
    ``options``.
    """
    spark = records.sparkSession
    delivery = delivery or uuid.uuid4().hex
    row_id = F.col("_row_id")
    exprs = {
        "sent_at": F.lit(utc_time(sent_at).isoformat()),
        **{name: F.col(name) for name in ENVELOPE_FIELDS if name in records.columns},
        "delivery": F.lit(delivery),
        "request_id": row_id - row_id.bitwiseAND(_ROW_INDEX_MASK) % request_size,
    }
    if format in FILE_FORMATS and "sequence_no" not in exprs:
        exprs["sequence_no"] = row_id + _next_sequence_no(spark, target, format)
    envelope_df = records.withColumn("_row_id", F.monotonically_increasing_id()).select(
        *(
            F.lit(exprs.get(name)).cast(dtype).alias(name)
            for name, dtype in ENVELOPE_FIELDS.items()
        )
    )
    writer = envelope_df.write.format(format).options(**options)
    if format not in FILE_FORMATS:
        writer.mode("append").save(target)
        return
    stream_dir = Location(spark, target)
    delivery_dir = stream_dir / f"delivery-{delivery}"
    if not delivery_dir.exists():
        staging_dir = stream_dir / f"_draft-{uuid.uuid4().hex}"
        writer.save(staging_dir.path)
        staging_dir.move_to(delivery_dir)


def read_records(
    spark: SparkSession, source: str, format: str = "parquet", **options: str
) -> DataFrame:
    """Read all records currently in the stream as a batch DataFrame."""
    reader = spark.read.format(format).options(**options)
    if format in FILE_FORMATS:
        reader = reader.schema(_SCHEMA).option("recursiveFileLookup", True)
    return reader.load(source)


def read_record_stream(
    spark: SparkSession, source: str | None, format: str = "parquet", **options: str
) -> DataFrame:
    """Stream records, starting from the earliest. ``maxBytesPerTrigger`` sets the micro-batch size.

    ``source`` may be None for connectors whose options specify the stream and starting position.
    """
    reader = spark.readStream.format(format)
    if format not in FILE_FORMATS:
        return reader.options(**options).load(source)
    if Location(spark, source).is_file():
        # The file stream source accepts a directory or a glob, but not a plain file path.
        parent_dir, separator, file_name = source.rpartition("/")
        source = f"{parent_dir}{separator}{{{file_name}}}"
    reader = reader.options(
        **file_stream_options(spark, options), recursiveFileLookup=True
    )
    return reader.schema(_SCHEMA).load(source)


def _next_sequence_no(spark: SparkSession, source: str, format: str) -> int:
    if not Location(spark, source).exists():
        return 1
    return (
        read_records(spark, source, format).agg(F.max("sequence_no")).first()[0] or 0
    ) + 1
