"""Tests for reconciling records across zones and recovering missing records."""

import datetime as dt

import pytest

from lakewarden.operators.reconciliation import reconcile, trace_records
from lakewarden.plans import recovery
from lakewarden.sources.raw_zone import read_raw
from lakewarden.sources.tables import read_table
from tests.builders import (
    MARCH_1,
    RECORD_SCHEMA,
    finished_stages,
    make_df,
    land_records,
    make_record,
)
from tests.compare import assert_rows

MARCH_2 = dt.datetime(2024, 3, 2)
MARCH_5 = dt.date(2024, 3, 5)


def stage(spark, *rows):
    schema = (
        "sequence_no bigint, feed string, day int, data string, year int, month int"
    )
    return make_df(spark, schema, [(*row, 2024, 3) for row in rows])


def test_missing_and_extra_records_do_not_offset_each_other(spark):
    sent_records = [
        make_record(1, "a"),
        make_record(2, None),
        make_record(3, "c"),
        *[make_record(4, None, "sound")] * 2,
    ]
    landed_df = stage(
        spark, (2, "x", 9, ""), (3, "x", 2, "c"), (3, "x", 3, "c"), (4, "x", 2, None)
    )
    promoted_rows = [
        (3, "x", 2, None),
        (4, "x", 2, None),
        (5, "b", 7, None),
        (5, "a", 8, None),
    ]
    promoted_df = stage(spark, *promoted_rows)
    quarantined_df = stage(spark, (5, "a", 6, None))
    assert_rows(
        reconcile(
            trace_records(
                make_df(spark, RECORD_SCHEMA, sent_records),
                landed_df,
                promoted_df,
                quarantined_df,
            )
        ),
        [
            ("cases", MARCH_1.date(), 3, 2, 1, 0, 1, 1, 0, 1, 1, False),
            ("sound", MARCH_1.date(), 1, 1, 1, 0, 0, 0, 0, 0, 0, True),
            ("b", dt.date(2024, 3, 7), 0, 0, 1, 1, 0, 0, 1, 1, 0, False),
        ],
    )


def test_recovery_is_idempotent_after_partial_failure(spark, tmp_path, monkeypatch):
    landed_records = [
        make_record(1, "{}"),
        make_record(2, '{"a":2}', "z"),
        make_record(2, "{cut", "a", MARCH_2),
    ]
    raw_zone = land_records(
        spark, tmp_path, [*landed_records, make_record(3, None), make_record(3, "{}")]
    )
    missing_records = [
        *[make_record(4, '{"b":1.50}', "new/feed")] * 2,
        make_record(5, "text"),
        make_record(6, "{}"),
    ]
    sent_df = make_df(spark, RECORD_SCHEMA, landed_records + missing_records)
    processed_df = make_df(spark, "sequence_no bigint", [(1,), (6,)])
    job = recovery.Recovery(
        spark, raw_zone, f"{tmp_path}/bronze", f"{tmp_path}/quarantine"
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(recovery, "bronze_rows", lambda *_, **__: 1 / 0)
        job.run(sent_df, processed_df, MARCH_5)

    for _ in range(2):
        assert_rows(
            job.run(sent_df, processed_df, MARCH_5),
            [
                (2, "z", False, "bronze", '{"a":2}'),
                (3, "cases", False, "quarantine", None),
                (4, "new/feed", True, "bronze", '{"b":1.50}'),
                (5, "cases", True, "quarantine", "text"),
                (6, "cases", True, None, "{}"),
            ],
        )
    assert read_raw(spark, raw_zone).count() == 8
    assert_rows(
        read_table(spark, f"{tmp_path}/bronze/feed=z"), [(2024, 3, 5, 2, None, 2)]
    )
    reasons_df = read_table(spark, f"{tmp_path}/quarantine").select(
        "sequence_no", "reason"
    )
    assert_rows(reasons_df, [(3, "empty"), (5, "malformed")])


def test_recovery_scans_raw_zone_at_most_twice(spark, tmp_path):
    raw_zone = land_records(
        spark, tmp_path, [make_record(sequence_no, "{}") for sequence_no in range(1000)]
    )
    sent_df = make_df(spark, RECORD_SCHEMA, [make_record(1000, "{}")])
    processed_df = make_df(
        spark, "sequence_no bigint", [(sequence_no,) for sequence_no in range(1, 1000)]
    )
    job = recovery.Recovery(
        spark, raw_zone, f"{tmp_path}/bronze", f"{tmp_path}/quarantine"
    )
    with finished_stages(spark) as stages:
        assert_rows(
            job.run(sent_df, processed_df, MARCH_5),
            [
                (0, "cases", False, "bronze", "{}"),
                (1000, "cases", True, "bronze", "{}"),
            ],
        )
    assert sum(spark_stage.inputRecords() for spark_stage in stages) < 2100


@pytest.mark.parametrize("stage_by_stage", [False, True])
def test_recovery_ignores_duplicates_and_null_sequence_numbers(
    spark, tmp_path, stage_by_stage
):
    landed_records = [
        make_record(None, "{}"),
        *[make_record(1, "")] * 2,
        make_record(2, "{}"),
        make_record(3, "{}", "b"),
    ]
    raw_zone = land_records(
        spark, tmp_path, [*landed_records, make_record(3, None, "a")]
    )
    sent_df = make_df(
        spark,
        RECORD_SCHEMA,
        [
            make_record(None, "{}"),
            make_record(1, "{}"),
            *[make_record(4, "{}", "")] * 2,
        ],
    )
    processed_df = make_df(spark, "sequence_no bigint", [(None,), (2,), (2,), (9,)])
    job = recovery.Recovery(
        spark, raw_zone, f"{tmp_path}/bronze", f"{tmp_path}/quarantine"
    )

    def recover(records_df):
        if not stage_by_stage:
            return job.run(records_df, processed_df, MARCH_5)
        job.land_missing(records_df, MARCH_5)
        job.promote_stuck(processed_df, MARCH_5)
        return job.recovered()

    for records_df in (sent_df, sent_df.limit(0)):
        assert_rows(
            recover(records_df),
            [
                (1, "cases", False, "quarantine", ""),
                (3, "a", False, "quarantine", None),
                (4, "", True, "bronze", "{}"),
            ],
        )
    assert read_raw(spark, raw_zone).count() == 7
    assert_rows(
        read_table(spark, f"{tmp_path}/quarantine"),
        [(1, "cases", "", "empty", 5, 3, 2024), (3, "a", None, "empty", 5, 3, 2024)],
    )
