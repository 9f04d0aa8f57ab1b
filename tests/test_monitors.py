"""Test each monitor on two batches, the second with late data, simulating a crash after each."""

import datetime as dt

import pytest
from pyspark.sql.types import LongType

from lakewarden.quality.catalog import CatalogRule
from lakewarden.quality.row_tests import RowTest
from lakewarden.sources.raw_zone import stream_raw
from lakewarden.streaming import monitors
from lakewarden.streaming.replays import drop_replays
from tests.builders import (
    RECORD_SCHEMA,
    uncommit_last_batch,
    make_df,
    land_records,
    make_record,
    send_records,
)
from tests.compare import assert_rows

NOW = dt.datetime(2024, 3, 4, 10, 30)
LONG_AGO = dt.datetime(2020, 1, 1, 0, 59, 59)


def make_records_sent_at(sent_at, *records):
    return [make_record(*fields, sent_at=sent_at) for fields in records]


@pytest.fixture
def run_with_crashes(spark, tmp_path):
    def run(job, *batches):
        paths = f"{tmp_path}/table", f"{tmp_path}/checkpoint"
        for batch in batches:
            stream_df = send_records(spark, tmp_path, batch)
            job(stream_df, *paths)
            uncommit_last_batch(tmp_path / "checkpoint")
        return job(stream_df, *paths)

    return run


def test_replays_are_dropped_regardless_of_lateness(run_with_crashes):
    deduplicated_df = run_with_crashes(
        drop_replays,
        make_records_sent_at(
            NOW, (1, "a"), (2, "a"), (3, None), (4, ""), (5, "a", "other")
        ),
        make_records_sent_at(LONG_AGO, (6, "a"), (7, " a"), *[(8, "hot")] * 25_000),
    )
    assert_rows(
        deduplicated_df,
        [("cases", "a"), ("other", "a"), ("cases", " a"), ("cases", "hot")],
    )


def test_hourly_health_counts_each_record_once_by_event_time(run_with_crashes):
    health_df = run_with_crashes(
        monitors.track_hourly_health,
        make_records_sent_at(NOW, (1, "{}"), (1, "{}"), (2, None)),
        make_records_sent_at(NOW, (1, "{}"), (3, "é"))
        + make_records_sent_at(LONG_AGO, (4, " ")),
    )
    assert_rows(
        health_df,
        [
            ("cases", dt.datetime(2024, 3, 4, 10), 3, 1, 1, 1, 4),
            ("cases", dt.datetime(2020, 1, 1, 0), 1, 1, 0, 0, 1),
        ],
    )


def test_rules_are_verified_per_send_date(run_with_crashes):
    rules = [
        CatalogRule(1, "c", "Error", RowTest("n", "complete"), 0.75),
        CatalogRule(2, "c", "Error", RowTest("n", "non_negative"), 1.0),
        CatalogRule(3, "c", "Error", RowTest("N", "in_set"), 1.0),
        CatalogRule(4, "c", "Error", RowTest("n", "unheard of"), 1.0),
    ]
    status_df = run_with_crashes(
        lambda stream_df, *paths: monitors.track_rules(stream_df, rules, *paths),
        make_records_sent_at(NOW, (1, '{"n":1}'), (1, '{"n":1}')),
        make_records_sent_at(NOW, (2, '{"n":"-1"}'), (3, "broken"))
        + make_records_sent_at(LONG_AGO, (4, '{"N":""}')),
    )
    assert_rows(
        status_df,
        [
            (NOW.date(), 1, 4, 3, 0.75, "Success"),
            (NOW.date(), 2, 4, 3, 0.75, "Failure"),
            (NOW.date(), 3, 4, 4, 1.0, "Success"),
            (LONG_AGO.date(), 1, 1, 0, 0.0, "Failure"),
            (LONG_AGO.date(), 2, 1, 1, 1.0, "Success"),
            (LONG_AGO.date(), 3, 1, 0, 0.0, "Failure"),
        ],
    )


def test_unquoted_json_numbers_are_validated_as_raw_text(run_with_crashes):
    rules = [CatalogRule(1, "c", "Error", RowTest("n", "non_negative"), 1.0)]
    status_df = run_with_crashes(
        lambda stream_df, *paths: monitors.track_rules(stream_df, rules, *paths),
        make_records_sent_at(NOW, (1, '{"n":0.0005}'))
        + make_records_sent_at(LONG_AGO, (2, '{"n":1e3}')),
    )
    assert_rows(
        status_df,
        [
            (NOW.date(), 1, 1, 1, 1.0, "Success"),
            (LONG_AGO.date(), 1, 1, 0, 0.0, "Failure"),
        ],
    )


def test_fields_not_previously_landed_are_flagged_as_new(
    spark, tmp_path, run_with_crashes
):
    history_dir = tmp_path / "past"
    for record in (
        make_record(1, '{"a":null}'),
        make_record(2, '{"b":1}', "other"),
        make_record(3, '{"a":1}'),
    ):
        raw_df = stream_raw(spark, land_records(spark, history_dir, [record]))
        landed_fields_df = monitors.track_landed_fields(
            raw_df, f"{history_dir}/fields", f"{history_dir}/checkpoint"
        )
    fields_df = run_with_crashes(
        lambda stream_df, *paths: monitors.track_new_fields(
            stream_df, landed_fields_df, *paths
        ),
        make_records_sent_at(NOW, (1, '{"a":1,"a":2,"b":null}')),
        make_records_sent_at(LONG_AGO, (2, '{"b":1}'), (3, '{"c":')),
    )
    expected = [
        ("cases", "a", 1, NOW, NOW, False),
        ("cases", "b", 2, LONG_AGO, NOW, True),
    ]
    assert_rows(fields_df, expected)


def test_running_profile_counts_all_records(run_with_crashes):
    profile_df = run_with_crashes(
        monitors.track_profile,
        make_records_sent_at(NOW, (1, '{"a":3,"z":null}'), (2, "broken"), (3, "{}")),
        make_records_sent_at(NOW, (4, '{"b":"","a":"3"}'), (5, '{"a":"\\u0034"}')),
    )
    assert_rows(
        profile_df, [("a", 5, 3, 0.6, 2), ("b", 5, 1, 0.2, 1), ("z", 5, 0, 0.0, 0)]
    )


def test_late_record_does_not_overwrite_newer_record(run_with_crashes):
    latest_df = run_with_crashes(
        lambda stream_df, *paths: monitors.track_latest(
            stream_df, ["k"], {"n": LongType()}, *paths
        ),
        make_records_sent_at(
            NOW, (1, '{"k":"a","n":1}'), (2, '{"k":"b","n":2}'), (3, '{"k":null,"n":3}')
        ),
        make_records_sent_at(LONG_AGO, (4, '{"k":"a","n":4}'))
        + make_records_sent_at(NOW, (5, '{"k":"b","n":"5"}')),
    )
    assert_rows(latest_df, [("a", NOW, 1, 1), ("b", NOW, 5, None)])


def test_preview_matches_for_streaming_and_batch_input(spark, tmp_path):
    first_batch = make_records_sent_at(
        NOW, (5, "e"), (3, "c"), (3, "c"), (9, "z", "other")
    )
    second_batch = make_records_sent_at(NOW, (4, "d"), (1, None), (3, "c"))
    send_records(spark, tmp_path, first_batch)
    for source_df in (
        send_records(spark, tmp_path, second_batch),
        make_df(spark, RECORD_SCHEMA, first_batch + second_batch),
    ):
        preview_df = monitors.preview(
            source_df, 2, order_by=["sequence_no"], per=["feed"]
        )
        expected = [("cases", 1), ("cases", 3), ("other", 9)]
        assert_rows(preview_df.select("feed", "sequence_no"), expected)
        assert_rows(
            monitors.preview(source_df, 1, ["sequence_no"]).select("sequence_no"),
            [(1,)],
        )
        assert monitors.preview(source_df, 5).count() == 5
