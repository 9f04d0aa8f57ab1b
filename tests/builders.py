"""Test data builders and pure-Python reference implementations for verifying the Spark code."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import math
import statistics
from collections.abc import Iterable, Iterator, Sequence
from itertools import takewhile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakewarden.sources.record_stream import publish_records, read_record_stream
from lakewarden.streaming.landing import ingest_by_send_date

RECORD_SCHEMA = (
    "sequence_no bigint, feed string, shard string, partition_key string, "
    "sent_at timestamp_ntz, data binary"
)
MARCH_1 = dt.datetime(2024, 3, 1)

# Synthetic payloads that are deliberately malformed, or valid but unusual.
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " \t\r\n",
        "{}",
        " { } ",
        "null",
        "42",
        '"text"',
        "[1, 2]",
        '[{"a":1}]',
    ),
    *(
        "upstream timed out",
        "{",
        '{"a"',
        '{"a":',
        '{"a":"x',
        '{"a":1',
        '{"a":{"b":1}',
        "}",
    ),
    *(
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1},{"end":null}]',
    ),
    *(
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
        '{"a":01}',
        '{"a":+1}',
        '{"a":1.}',
        '{"a":.5}',
        '{"a":tru}',
    ),
    *(
        '{"a":NaN}',
        '{"a":-Infinity}',
        '{"a":[1,]}',
        '{"a":"\\x"}',
        '{"a":"\\u12"}',
        '{"a":1}/**/',
    ),
    *(
        '{"a":"line\nbreak"}',
        '{"a":"\\x","b":"y"}',
        '\ufeff{"a":1}',
        '\x0c{"a":1}',
        '{"a":1}\x00',
    ),
    *(
        '{"a":1,"a":"two"}',
        '{"a":1,"a":null}',
        '{"a":1,"\\u0061":2}',
        '{"a":1,"A":2}',
        '{"":0}',
    ),
    *(
        '{"a":"7","b":7}',
        '{"a":" padded "," a":""}',
        '{"a":"true","b":true}',
        '{"a":"{}","b":{}}',
    ),
    *(
        '{"a":"\\\\","b":"\\"","c":"\\\\\\""}',
        '{"a":"\\u00e9\\n🧪"}',
        '{"end":null}',
        '{"a.b`":1}',
    ),
    *(
        '{"a":9223372036854775807,"b":9223372036854775808,"c":-9223372036854775808}',
        '{"a":1.0}',
    ),
    '{"a":' + "9" * 38 + ',"b":' + "9" * 39 + "}",
    '{"a":{"b":[1,{"c":null,"c":[[]]},"x"],"q":"say \\"hi\\""},"a/b":[2]}',
    '{"a":"' + 'long \\" ' * 8000 + '"}',
]


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_payload_df(spark: SparkSession, payloads: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "id int, data string", enumerate(payloads))


def make_record(
    sequence_no: int,
    data: str | None,
    feed: str = "cases",
    sent_at: dt.datetime = MARCH_1,
) -> tuple:
    payload = None if data is None else data.encode()
    return sequence_no, feed, "shard-0", f"key-{sequence_no}", sent_at, payload


def send_records(
    spark: SparkSession, base_dir: Path, records: Iterable[tuple]
) -> DataFrame:
    """Publish one batch of records to the stream under ``base_dir`` and return the stream."""
    publish_records(
        make_df(spark, RECORD_SCHEMA, records).coalesce(1), f"{base_dir}/stream"
    )
    return read_record_stream(spark, f"{base_dir}/stream", maxFilesPerTrigger="1")


def land_records(spark: SparkSession, base_dir: Path, records: Iterable[tuple]) -> str:
    """Publish records, ingest them partitioned by send date, and return the raw zone path."""
    ingest_by_send_date(
        send_records(spark, base_dir, records), f"{base_dir}/raw", f"{base_dir}/landing"
    )
    return f"{base_dir}/raw"


def uncommit_last_batch(checkpoint: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    last_commit = max(
        (checkpoint / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def physical_plan(query: DataFrame | StreamingQuery) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        query.explain()
    return output.getvalue()


@contextlib.contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the stages run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []

    def iter_stages_newest_first() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iter = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stage_iter.hasNext():
            yield stage_iter.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    yield stages
    stages += takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    )


def parse_strict_json_object(text: str | None) -> dict | None:
    """Parse ``text`` into a dict, or return None unless it is exactly one RFC 8259 object."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_type(value: object) -> str:
    """Infer the column type for a parsed JSON value."""
    if type(value) is int:
        overflow_type = "decimal" if abs(value) < 10**38 else "double"
        return "bigint" if -(2**63) <= value < 2**63 else overflow_type
    type_names = {
        str: "string",
        bool: "boolean",
        float: "double",
        dict: "struct",
        list: "array",
    }
    return type_names.get(type(value), "null")


def sigma_clip(values: Iterable[float | None], max_passes: int = 10) -> tuple:
    """Run iterative sigma clipping in pure Python, as a reference implementation."""
    finite_values = inliers = [v for v in values if v is not None and math.isfinite(v)]
    passes = 0
    converged = not inliers
    bounds = (None, None)
    while not converged and passes < max_passes:
        mean, max_deviation = statistics.mean(inliers), 3 * statistics.pstdev(inliers)
        remaining = [v for v in inliers if abs(v - mean) <= max_deviation]
        passes, converged, inliers = (
            passes + 1,
            len(remaining) == len(inliers),
            remaining,
        )
        bounds = (mean - max_deviation, mean + max_deviation)
    return passes, converged, *bounds, len(inliers), len(finite_values) - len(inliers)
