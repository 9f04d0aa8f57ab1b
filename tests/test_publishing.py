import datetime as dt
import hashlib
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakewarden.operators import records
from lakewarden.plans.publish import publish_feed, publish_new_files, publish_table
from lakewarden.sources.feeds import CSV_GLOB
from lakewarden.sources.raw_zone import tag_feed
from lakewarden.sources.record_stream import (
    publish_records,
    read_record_stream,
    read_records,
)
from lakewarden.streaming.landing import land_stream
from lakewarden.streaming.monitors import preview, track_hourly_health
from tests.builders import (
    MARCH_1,
    RECORD_SCHEMA,
    finished_stages,
    uncommit_last_batch,
    make_df,
    make_record,
)
from tests.compare import assert_rows


def drop(base_dir, relative_path, content):
    path = base_dir / "drop" / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)
    return path


def test_large_file_is_fully_published_in_bounded_requests(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 100_000)
    row_count = 100_001
    drop(tmp_path, "ids/long.csv", "id\n" + "".join(f"{i}\n" for i in range(row_count)))
    published_df = publish_feed(
        spark, f"{tmp_path}/drop", f"{tmp_path}/stream", MARCH_1
    )

    rows = published_df.select(F.col("data").cast("string"), "partition_key").collect()
    assert sorted(row.data for row in rows) == sorted(
        f'{{"id":"{i}"}}' for i in range(row_count)
    )
    assert len({row.partition_key for row in rows}) == row_count
    assert_rows(published_df.select("feed", "sent_at").distinct(), [("ids", MARCH_1)])

    request_sizes = sorted(
        row["count"] for row in published_df.groupBy("request_id").count().collect()
    )
    footers = [pq.read_metadata(path) for path in tmp_path.glob("stream/*/*.parquet")]
    row_group_sizes = [
        f.row_group(i).num_rows for f in footers for i in range(f.num_row_groups)
    ]
    assert request_sizes[-1] == 500
    assert max(row_group_sizes) > 500


def test_files_are_published_exactly_once_across_runs_and_crashes(spark, tmp_path):
    def run_publish():
        published_df = publish_new_files(
            spark, *(f"{tmp_path}/{n}" for n in ("drop", "stream", "note"))
        )
        return published_df.select("source", F.col("data").cast("string"))

    (tmp_path / "drop").mkdir()
    assert_rows(run_publish(), [])
    drop(tmp_path, "a/one.log", "same\n")
    assert_rows(run_publish(), [("a/one.log", "same")])

    backdated_file = drop(tmp_path, "a/two.log", "same\n")
    os.utime(backdated_file, (0, backdated_file.stat().st_mtime - 365 * 86400))
    drop(tmp_path, "b/three.csv", "x\n1\n")
    expected = [
        ("a/one.log", "same"),
        ("a/two.log", "same"),
        ("b/three.csv", '{"x":"1"}'),
    ]
    assert_rows(run_publish(), expected)
    uncommit_last_batch(tmp_path / "note")
    assert_rows(run_publish(), expected)


@pytest.mark.parametrize("only_new", [True, False])
def test_file_listing_does_not_launch_one_task_per_directory(
    spark, tmp_path, configure, only_new
):
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    configure(parallelism_key, 1)
    spark.conf.unset(parallelism_key)
    file_names = [f"a/{i}/one.log" for i in range(600)]
    for name in file_names:
        drop(tmp_path, name, name)
    paths = (f"{tmp_path}/drop", f"{tmp_path}/stream")

    with finished_stages(spark) as stages:
        if only_new:
            published_df = publish_new_files(spark, *paths, f"{tmp_path}/note")
        else:
            published_df = publish_feed(spark, *paths)
    assert_rows(
        published_df.select("source", F.col("data").cast("string")),
        [(n, n) for n in file_names],
    )
    assert 0 < sum(stage.numCompleteTasks() for stage in stages) < len(file_names) / 3
    assert 0 < sum(stage.resultSize() for stage in stages) < 2500 * len(file_names)
    assert spark.conf.get(parallelism_key, None) is None


def test_csv_glob_skips_text_file_scan(spark, tmp_path):
    drop(tmp_path, "f/a.csv", 'x,y\n1,\n1,\n\n2\n"two\n\nlines",3,surplus\n')
    drop(tmp_path, "f/b.CSV", "z\n4\n")
    drop(tmp_path, "f/empty.csv", "")
    payloads = ['{"x":"1","y":""}'] * 2 + ['{"x":"2","y":null}', '{"z":"4"}']
    payloads.append(r'{"x":"two\n\nlines","y":"3"}')

    def publish_and_count_input_records(run_name, pattern):
        paths = (
            f"{tmp_path}/drop",
            f"{tmp_path}/{run_name}/stream",
            f"{tmp_path}/{run_name}/checkpoint",
        )
        with finished_stages(spark) as stages:
            published_df = publish_new_files(spark, *paths, name_pattern=pattern)
        assert_rows(
            published_df.select(F.col("data").cast("string")),
            [(text,) for text in payloads],
        )
        return sum(stage.inputRecords() for stage in stages)

    assert publish_and_count_input_records(
        "csv", CSV_GLOB
    ) < publish_and_count_input_records("any", "*")


def test_feed_name_is_derived_from_top_level_directory(spark, tmp_path):
    for feed_dir in ("50%", "feed=_lab%2Fx", "feed="):
        drop(tmp_path, f"{feed_dir}/deep/a.log", "x")
    published_df = publish_feed(spark, f"{tmp_path}/drop", f"{tmp_path}/stream")
    assert_rows(published_df.select("feed"), [("50%",), ("_lab/x",), ("",)])


def test_publishes_single_file_with_explicit_feed(spark, tmp_path):
    file_path = drop(tmp_path, "a.csv", "x\n1\n")
    published_df = publish_feed(
        spark, str(file_path), f"{tmp_path}/stream", feed="cases"
    )
    assert_rows(
        published_df.select("feed", "source", "data"),
        [("cases", "a.csv", b'{"x":"1"}')],
    )


def test_failed_write_raises_and_publishes_nothing(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "disk full").isNull()
    )
    with pytest.raises(PySparkException, match="disk full"):
        publish_table(failing_df, str(tmp_path))
    assert read_records(spark, str(tmp_path)).count() == 3


def test_partition_keys_from_columns_are_deterministic(spark, tmp_path):
    source_df = make_df(spark, "id string, data int", [("é", 1), ("é", 2), (None, 3)])
    published_df = publish_table(source_df, str(tmp_path), ["id"])
    expected = [(hashlib.sha256(key.encode()).hexdigest(),) for key in ("é", "é", "")]
    assert_rows(published_df.select("partition_key"), expected)


def test_published_records_have_sequence_numbers_for_monitoring(spark, tmp_path):
    publish_table(spark.range(0, 6, 1, 3), f"{tmp_path}/stream")
    published_df = publish_table(spark.range(6, 9), f"{tmp_path}/stream").orderBy(
        "sequence_no"
    )
    assert [bytes(row.data) for row in published_df.collect()] == [
        b'{"id":%d}' % i for i in range(9)
    ]

    stream_df = tag_feed(read_record_stream(spark, f"{tmp_path}/stream"), "ids")
    health_df = track_hourly_health(
        stream_df, f"{tmp_path}/health", f"{tmp_path}/checkpoint"
    )
    assert_rows(health_df.agg(F.sum("records"), F.sum("json_objects")), [(9, 9)])


def test_mixed_sources_share_a_stream_and_preserve_feed_names(spark, tmp_path):
    stream_path = f"{tmp_path}/stream"
    make_df(spark, RECORD_SCHEMA, [make_record(41, "old")]).write.parquet(stream_path)
    drop(tmp_path, "files/a.log", "line\n")
    publish_feed(spark, f"{tmp_path}/drop", stream_path)
    published_df = publish_table(spark.range(1), stream_path, feed="table").orderBy(
        "sequence_no"
    )
    assert [row.feed for row in published_df.collect()] == ["cases", "files", "table"]

    all_feeds_df = land_stream(
        spark, stream_path, None, f"{tmp_path}/all", f"{tmp_path}/c1"
    )
    table_feed_df = land_stream(
        spark, stream_path, "table", f"{tmp_path}/one", f"{tmp_path}/c2"
    )
    expected = [("cases", "old"), ("files", "line"), ("table", '{"id":0}')]
    assert_rows(all_feeds_df.select("feed", "data"), expected)
    assert_rows(table_feed_df.select("feed", "data"), expected[2:])


def test_stream_file_format_is_configurable(spark, tmp_path):
    publish_records(
        make_df(spark, RECORD_SCHEMA, [make_record(1, "x")]),
        str(tmp_path),
        format="orc",
    )
    stream_df = read_record_stream(spark, str(tmp_path), format="orc")
    assert_rows(preview(stream_df).select("data"), [(b"x",)])


def test_stream_supports_non_file_connectors(spark, tmp_path):
    publish_records(
        make_df(spark, RECORD_SCHEMA, [make_record(1, "x")]),
        f"{tmp_path}/unused",
        format="noop",
    )
    assert not (tmp_path / "unused").exists()
    stream_df = read_record_stream(
        spark, None, format="rate-micro-batch", rowsPerBatch="3"
    )
    assert_rows(preview(stream_df).select("value"), [(0,), (1,), (2,)])


def test_shards_cover_equal_hash_key_ranges(spark):
    sharded_df = records.assign_shards(
        make_df(spark, RECORD_SCHEMA, [make_record(i, "") for i in range(200)]), 4
    )
    for row in sharded_df.collect():
        assert (
            row.shard
            == int(hashlib.md5(row.partition_key.encode()).hexdigest(), 16) >> 126
        )


def test_send_requests_batch_deduplicated_records_in_order(spark):
    rows = [make_record(i, None if i == 10 else "ab") for i in (50, 10, 40, 20, 20, 30)]
    assert_rows(
        records.build_send_requests(make_df(spark, RECORD_SCHEMA, rows), size=2).drop(
            "shard"
        ),
        [(0, 2, 10, 20, 2), (1, 2, 30, 40, 4), (2, 1, 50, 50, 2)],
    )


def test_shard_load_breaks_ties_by_key_and_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    in_dst_gap = dt.datetime(2024, 3, 10, 2, 5)
    after_dst_gap = dt.datetime(2024, 3, 10, 3, 5)
    rows = [
        (1, "f", "s1", "b", in_dst_gap, b"xy"),
        (1, "f", "s1", "b", in_dst_gap, b"xy"),
        (2, "f", "s1", "a", after_dst_gap, None),
        (3, "f", "s2", "c", after_dst_gap, b"z"),
        (4, "f", "s2", "c", after_dst_gap.replace(second=59), b"z"),
    ]
    assert_rows(
        records.summarize_shard_load(make_df(spark, RECORD_SCHEMA, rows)),
        [("s1", 2, 0.5, 2, 2, "a", 1, 1), ("s2", 2, 0.5, 2, 1, "c", 2, 2)],
    )


def test_delivery_audit_detects_missing_and_duplicate_lines(spark):
    lines = ["a", "a", "b", "", "c"]
    lines_df = make_df(
        spark, "feed string, line string", [("cases", line) for line in lines]
    )
    sent_records = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "b"),
        (4, None),
        (5, "c"),
        (6, "", "other"),
        (7, "z"),
    ]
    sent_df = make_df(
        spark, RECORD_SCHEMA, [make_record(*fields) for fields in sent_records]
    )
    assert_rows(
        records.audit_delivery(lines_df, sent_df).drop("feed"),
        [("a", 2, 1, "lost"), ("b", 1, 2, "repeated"), ("", 1, 0, "lost")],
    )
