"""Tests for raw ingestion and bronze promotion, with a focus on restart recovery."""

import datetime as dt
import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql.types import StructType

from lakewarden.operators.bronze import bronze_rows
from lakewarden.operators.payload_schema import NoPayloadSchemaError
from lakewarden.plans.compaction import compact_table
from lakewarden.sources.raw_zone import (
    RAW_PARTITIONS,
    read_raw,
    select_dates,
    select_feed,
    stream_raw,
)
from lakewarden.sources.tables import read_table
from lakewarden.sources.versioned import VersionedTable
from lakewarden.streaming import promotion
from lakewarden.streaming.landing import ingest_raw
from lakewarden.streaming.sinks import CheckpointMismatch
from tests.builders import (
    EDGE_CASE_PAYLOADS,
    uncommit_last_batch,
    land_records,
    physical_plan,
    make_record,
    send_records,
)
from tests.compare import assert_rows

MARCH_5 = dt.date(2024, 3, 5)
MARCH_6 = dt.date(2024, 3, 6)


def test_payloads_are_ingested_unmodified_exactly_once(spark, tmp_path):
    run = partial(
        ingest_raw, feed="cases", target=f"{tmp_path}/raw", checkpoint=f"{tmp_path}/c"
    )
    stream = send_records(
        spark,
        tmp_path,
        [
            *(make_record(1, p) for p in EDGE_CASE_PAYLOADS),
            make_record(2, "x", "Cases"),
        ],
    )
    expected = [("cases", 2024, 3, 5, payload) for payload in EDGE_CASE_PAYLOADS]
    assert_rows(run(stream, date=MARCH_5), expected)
    assert_rows(run(stream, date=MARCH_6), expected)

    uncommit_last_batch(tmp_path / "c")
    stream = send_records(spark, tmp_path, [make_record(3, "later")])
    assert_rows(run(stream, date=MARCH_6), [*expected, ("cases", 2024, 3, 6, "later")])


def test_ingestion_adds_missing_feed_column_and_defaults_to_current_date(
    spark, tmp_path
):
    stream = send_records(spark, tmp_path, [make_record(1, "x")]).drop("feed")
    start_date = dt.datetime.now(dt.timezone.utc).date()
    row = ingest_raw(stream, "007", f"{tmp_path}/raw", f"{tmp_path}/c").first()
    assert row.feed == "007"
    assert 0 <= (dt.date(row.year, row.month, row.day) - start_date).days <= 1


def test_partitioning_preserves_feed_names_and_late_record_dates(spark, tmp_path):
    feeds = ["", "a/b=c", " é %41", "_hidden", "A", "a"]
    land_records(spark, tmp_path, [make_record(1, "x", feed) for feed in feeds])
    raw_path = land_records(
        spark,
        tmp_path,
        [make_record(2, "late", "a", dt.datetime(2019, 12, 31, 23, 59))],
    )
    expected = [(feed, 2024, 3, 1, 1, "x") for feed in feeds]
    assert_rows(read_raw(spark, raw_path), [*expected, ("a", 2019, 12, 31, 2, "late")])


def test_uncommitted_batch_files_are_ignored(spark, tmp_path):
    raw_path = land_records(spark, tmp_path, [make_record(1, '{"a":1}')])
    orphan_file = tmp_path / "raw/feed=cases/year=2024/month=3/day=1/part-stray.json"
    orphan_file.write_text(json.dumps({"data": '{"stray":1}'}))
    assert read_raw(spark, raw_path).count() == 1
    bronze_df = promotion.promote_bronze(
        spark, raw_path, "cases", f"{tmp_path}/b", f"{tmp_path}/c"
    )
    assert_rows(bronze_df.drop("year", "month", "day"), [(1, 1)])


def test_ingestion_rejects_mismatched_checkpoint_and_table(spark, tmp_path):
    stream = send_records(spark, tmp_path, [make_record(1, "x")])
    for name in "ab":
        ingest_raw(
            stream, None, f"{tmp_path}/raw-{name}", f"{tmp_path}/checkpoint-{name}"
        )
    for zone, checkpoint in [("a", "new"), ("new", "a"), ("a", "b")]:
        paths = f"{tmp_path}/raw-{zone}", f"{tmp_path}/checkpoint-{checkpoint}"
        with pytest.raises(CheckpointMismatch):
            ingest_raw(stream, None, *paths)


def test_ingestion_rejects_target_with_externally_written_files(spark, tmp_path):
    spark.range(1).write.json(f"{tmp_path}/raw")
    stream = send_records(spark, tmp_path, [make_record(1, "x")])
    with pytest.raises(ValueError, match="would hide"):
        ingest_raw(stream, None, f"{tmp_path}/raw", f"{tmp_path}/c")


def test_feed_and_date_filters_prune_partitions(spark, tmp_path, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    raw_df = read_raw(spark, land_records(spark, tmp_path, [make_record(1, "x")]))
    plan = physical_plan(select_dates(select_feed(raw_df, "cases"), MARCH_5, MARCH_6))
    partition_filters = plan.partition("PartitionFilters")[2].partition(
        "PushedFilters"
    )[0]
    assert "= cases" in partition_filters and "make_date" in partition_filters


def test_streaming_parse_skips_other_feeds_and_avoids_shuffle(spark, tmp_path):
    raw_path = land_records(
        spark, tmp_path, [make_record(1, "{}"), make_record(2, "{}", "other")]
    )
    raw_df = select_feed(stream_raw(spark, raw_path), "cases")
    bronze_df = bronze_rows(raw_df, StructType.fromDDL("a string"), MARCH_5)
    writer = bronze_df.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=f"{tmp_path}/c")
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 1
    assert "Exchange" not in physical_plan(query)


def test_infers_schema_for_externally_written_raw_zone(spark, tmp_path):
    partition_path = tmp_path / "feed=cases/year=2024/month=3/day=5"
    partition_path.mkdir(parents=True)
    (partition_path / "part.json").write_text('{"data":"x"}')
    assert_rows(read_raw(spark, str(tmp_path)), [("cases", 2024, 3, 5, "x")])


@pytest.mark.parametrize("format", ["parquet", "orc", "versioned"])
def test_promotion_resumes_with_initial_schema(spark, tmp_path, format):
    raw_path = land_records(
        spark,
        tmp_path,
        [make_record(1, '{"n":1,"day":"mon"}'), make_record(2, '{"z":1}', "other")],
    )
    paths = f"{tmp_path}/bronze", f"{tmp_path}/c"
    run = partial(
        promotion.promote_bronze, spark, raw_path, "cases", *paths, format=format
    )
    assert run(MARCH_5).columns == [
        "year",
        "month",
        "day",
        "sequence_no",
        "payload_day",
        "n",
    ]

    uncommit_last_batch(tmp_path / "c")
    land_records(
        spark,
        tmp_path,
        [make_record(3, '{"n":"text","day":"tue","new":1}'), make_record(4, "{cut")],
    )
    expected = [
        (2024, 3, 5, 1, "mon", 1),
        (2024, 3, 6, 3, "tue", None),
        (2024, 3, 6, 4, None, None),
    ]
    assert_rows(run(MARCH_6), expected)
    assert_rows(run(MARCH_6), expected)


def test_explicit_schema_can_add_fields_between_runs(spark, tmp_path):
    def ingest_and_promote(sequence_no, schema):
        raw_path = land_records(
            spark, tmp_path, [make_record(sequence_no, '{"a":1,"b":2}')]
        )
        paths = f"{tmp_path}/bronze", f"{tmp_path}/c"
        return promotion.promote_bronze(spark, raw_path, "cases", *paths, schema=schema)

    ingest_and_promote(1, StructType.fromDDL("a bigint"))
    assert_rows(
        ingest_and_promote(2, StructType.fromDDL("a bigint, b int")).select("a", "b"),
        [(1, None), (1, 2)],
    )


def test_promotion_resumes_after_compaction(spark, tmp_path):
    target = f"{tmp_path}/bronze"
    for sequence_no in range(3):
        raw_path = land_records(
            spark, tmp_path, [make_record(sequence_no, f'{{"n":{sequence_no}}}')]
        )
        promotion.promote_bronze(
            spark,
            raw_path,
            "cases",
            target,
            f"{tmp_path}/c",
            MARCH_5,
            format="versioned",
        )
        if sequence_no == 1:
            assert_rows(compact_table(spark, target), [(2024, 3, 5, 2, 1)])
            uncommit_last_batch(tmp_path / "c")
    assert_rows(read_table(spark, target).select("n"), [(0,), (1,), (2,)])


def test_promotion_without_json_objects_fails_before_writing(spark, tmp_path):
    raw_path = land_records(spark, tmp_path, [make_record(1, "plain text")])
    with pytest.raises(NoPayloadSchemaError):
        promotion.promote_bronze(
            spark, raw_path, "cases", f"{tmp_path}/bronze", f"{tmp_path}/c"
        )
    assert not (tmp_path / "bronze").exists()


def test_retry_after_quarantine_write_failure_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    reasons = {
        '{"id":7}': None,
        '{"id":"","id":"x"}': None,
        None: "empty",
        " \n": "empty",
        '{"id":"1"} x': "malformed",
        '{"ID":"1"}': "missing_id",
        '{"id":""}': "missing_id",
        '{"id":"id"}': "header_row",
    }
    raw_path = land_records(
        spark, tmp_path, [make_record(i, data) for i, data in enumerate(reasons)]
    )
    paths = [f"{tmp_path}/{name}" for name in ("bronze", "quarantine", "c")]
    options = {"id_field": "id", "schema": StructType.fromDDL("id string")}
    run = partial(
        promotion.promote_with_quarantine, spark, raw_path, "cases", *paths, **options
    )
    stage = VersionedTable.stage

    def fail_on_quarantine(table, df):
        if "reason" in df.columns:
            raise OSError("storage is away")
        return stage(table, df)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage is away"
    ):
        patch.setattr(VersionedTable, "stage", fail_on_quarantine)
        run()

    bronze_df, quarantine_df = run()
    assert_rows(bronze_df.select("id"), [("7",), ("x",)])
    assert_rows(
        quarantine_df.select("data", "reason"),
        [item for item in reasons.items() if item[1]],
    )


def test_promotes_each_feed_to_separate_table_with_nested_schema(spark, tmp_path):
    records = [
        make_record(1, '{"s":{"n":1}}', "lab/x"),
        make_record(2, "started", "log"),
    ]
    raw_path = land_records(
        spark,
        tmp_path,
        [*records, make_record(3, '{"s":{"n":0.5,"l":[true]}}', "lab/x")],
    )
    run = partial(
        promotion.promote_all_feeds, spark, raw_path, f"{tmp_path}/b", f"{tmp_path}/c"
    )
    run()
    land_records(spark, tmp_path, [make_record(4, '{"x":1}', "new")])
    tables = {
        feed: df.drop("year", "month", "day", "sequence_no")
        for feed, df in run().items()
    }
    assert_rows(tables["lab/x"], [(None, (None, 1.0)), (None, ([True], 0.5))])
    assert_rows(tables["log"], [("started",)])
    assert_rows(tables["new"], [(None, 1)])


def test_struct_incompatible_objects_fall_back_to_json_strings(spark, tmp_path):
    payload = '{"twins":{"a":1,"A":2},"unnamed":{"":1},"none":{}}'
    raw_path = land_records(spark, tmp_path, [make_record(1, payload)])
    bronze_df = promotion.promote_bronze(
        spark, raw_path, "cases", f"{tmp_path}/b", f"{tmp_path}/c"
    )
    assert_rows(
        bronze_df.select("twins", "unnamed", "none"),
        [('{"a":1,"A":2}', '{"":1}', "{}")],
    )


def test_infers_types_for_thirty_nesting_levels(spark, tmp_path):
    payload = (
        '{"l":' + "[" * 29 + "2" + "]" * 29 + ',"d":' + '{"d":' * 29 + "1" + "}" * 30
    )
    raw_path = land_records(spark, tmp_path, [make_record(1, payload)])
    bronze_df = promotion.promote_all_feeds(
        spark, raw_path, f"{tmp_path}/b", f"{tmp_path}/c"
    )["cases"]
    leaves_df = bronze_df.selectExpr(
        ".".join("d" * 30), "l" + "[0]" * 29, "unparsed_data"
    )
    assert_rows(leaves_df, [(1, 2, None)])


@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_schema_evolution_adds_columns_and_preserves_mismatched_payloads(
    spark, tmp_path, format
):
    mismatched_payloads = ['{"a":"two"}', '{"s":{"l":[{"x":0.5}]}}', '{"s":{"L":1}}']
    evolved_payload = '{"a":3,"s":{"l":[{"x":2,"y":true}]},"b":"new"}'
    initial_payload = '{"a":2,"s":{"l":[{"x":1}]}}'
    for payloads in (
        ["timeout"],
        [initial_payload],
        [evolved_payload],
        mismatched_payloads,
    ):
        raw_path = land_records(
            spark, tmp_path, [make_record(1, payload) for payload in payloads]
        )
        paths = f"{tmp_path}/b", f"{tmp_path}/c"
        bronze_df = promotion.promote_all_feeds(spark, raw_path, *paths, format=format)[
            "cases"
        ]
        uncommit_last_batch(tmp_path / "c/feed=cases/payload-schema")
    assert_rows(
        bronze_df.selectExpr("a", "s.l", "b", "unparsed_data"),
        [
            (None, None, None, "timeout"),
            (2, [(1, None)], None, None),
            (3, [(2, True)], "new", None),
            (None, None, None, mismatched_payloads[0]),
            (None, [(None, None)], None, mismatched_payloads[1]),
            (None, None, None, mismatched_payloads[2]),
        ],
    )


def test_feed_with_dynamic_keys_fails_in_isolation_and_succeeds_as_map(spark, tmp_path):
    keyed_payload = json.dumps({"by": {f"id{i}": {"n": i} for i in range(50_001)}})
    raw_path = land_records(
        spark,
        tmp_path,
        [make_record(1, keyed_payload, "a"), make_record(2, '{"x":1}', "b")],
    )
    run = partial(
        promotion.promote_all_feeds, spark, raw_path, f"{tmp_path}/b", f"{tmp_path}/c"
    )
    with pytest.raises(Exception, match="keyed by ids"):
        run()
    assert_rows(read_table(spark, f"{tmp_path}/b/feed=b").select("x"), [(1,)])
    assert_rows(run(maps={"a": ["/by"]})["a"].selectExpr("by['id7'].n"), [(7,)])


def test_files_with_old_modification_times_are_ingested_and_promoted(spark, tmp_path):
    def backdate_files():
        for path in (
            *tmp_path.glob("stream/**/part-*"),
            *tmp_path.glob("copy/**/part-*"),
        ):
            os.utime(path, (0, time.time() - 30 * 86400))

    for sequence_no in (1, 2):
        stream = send_records(
            spark, tmp_path, [make_record(sequence_no, f'{{"n":{sequence_no}}}')]
        )
        if sequence_no == 2:
            backdate_files()
        raw_df = ingest_raw(
            stream, None, f"{tmp_path}/raw", f"{tmp_path}/l", keep=["sequence_no"]
        )
        writer = raw_df.filter(f"sequence_no = {sequence_no}").write.partitionBy(
            *RAW_PARTITIONS
        )
        writer.json(f"{tmp_path}/copy", mode="append")
        if sequence_no == 2:
            backdate_files()
        paths = f"{tmp_path}/b", f"{tmp_path}/c"
        bronze_df = promotion.promote_bronze(spark, f"{tmp_path}/copy", "cases", *paths)
    assert_rows(bronze_df.select("n"), [(1,), (2,)])


def test_job_with_processing_time_trigger_runs_until_stopped(spark, tmp_path):
    stream = send_records(spark, tmp_path, [make_record(1, "x")])
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            ingest_raw,
            stream,
            None,
            f"{tmp_path}/raw",
            f"{tmp_path}/c",
            trigger="1 second",
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            send_records(spark, tmp_path, [make_record(2, "y")])
            while read_raw(spark, f"{tmp_path}/raw").count() < 2 and query.isActive:
                query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(job.result().select("data"), [("x",), ("y",)])
