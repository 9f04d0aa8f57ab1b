import datetime as dt
from functools import partial

from lakewarden.operators.bronze import RevisionPolicy, compute_ingest_lateness
from lakewarden.operators.payloads import get_payload_columns
from lakewarden.plans import maintenance
from lakewarden.sources.tables import read_table
from tests.builders import make_df, land_records, make_record
from tests.compare import assert_rows

DATE_PARTITION_SCHEMA = "year int, month int, day int"


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def make_record_on_day(day, sequence_no, data):
        return make_record(sequence_no, data, sent_at=dt.datetime(2024, 1, day))

    raw_zone = land_records(
        spark,
        tmp_path,
        [
            make_record_on_day(1, 1, '{"a":1}'),
            make_record_on_day(2, 2, "cut"),
            make_record_on_day(3, 3, '{"a":3}'),
        ],
    )
    run_backfill = partial(
        maintenance.backfill_bronze, spark, raw_zone, "cases", f"{tmp_path}/bronze"
    )
    original_files = set(run_backfill(dt.date.min, dt.date.max).inputFiles())

    land_records(
        spark,
        tmp_path,
        [
            make_record_on_day(2, 4, '{"b":4}'),
            make_record_on_day(3, 5, '{"outside":5}'),
        ],
    )
    bronze_df = run_backfill(dt.date(2024, 1, 2), dt.date(2024, 1, 2))
    assert_rows(
        bronze_df.drop("year", "month"),
        [(1, 1, "1", None), (2, 2, None, None), (2, 4, None, "4"), (3, 3, "3", None)],
    )
    assert {path for path in original_files if "day=2" not in path} < set(
        bronze_df.inputFiles()
    )


def test_schema_evolution_adds_columns_without_rewriting_files(spark, tmp_path):
    payloads = {
        1: '{"day":"x","b":null}',
        2: "cut",
        3: '{"B":1,"a":"","payload_day":"y"}',
    }
    raw_df = make_df(
        spark,
        f"{DATE_PARTITION_SCHEMA}, data string",
        [(2024, m, 9, p) for m, p in payloads.items()],
    )
    previous_files = set()
    for month, batch_df in maintenance.split_by_month(raw_df):
        maintenance.append_with_schema_evolution(batch_df, str(tmp_path), month)
        table_df = read_table(spark, str(tmp_path))
        assert previous_files < set(table_df.inputFiles())
        previous_files = set(table_df.inputFiles())

    columns = get_payload_columns(table_df.schema)
    assert [
        (name, f.name, f.metadata[maintenance.ADDED_IN]) for name, f in columns.items()
    ] == [
        ("b", "b", "2024-01"),
        ("day", "payload_day", "2024-01"),
        ("B", "payload_B", "2024-03"),
        ("a", "a", "2024-03"),
        ("payload_day", "payload_payload_day", "2024-03"),
    ]
    assert_rows(
        table_df,
        [
            (2024, 1, 9, None, "x", None, None, None),
            (2024, 2, 9, None, None, None, None, None),
            (2024, 3, 9, None, None, "1", "", "y"),
        ],
    )


def test_deduplication_keeps_one_row_in_earliest_partition(spark, tmp_path):
    rows = [
        (None, 2024, 1, 2),
        (None, 2023, 12, 31),
        ("", 2024, 1, 1),
        ("A", 2024, 1, 1),
    ]
    bronze_df = make_df(
        spark, f"`a.b` string, {DATE_PARTITION_SCHEMA}", [*rows, ("A", 2024, 1, 1)]
    )
    assert_rows(
        maintenance.write_deduplicated(bronze_df, f"{tmp_path}/clean"),
        [(None, 2023, 12, 31, 2), ("", 2024, 1, 1, 1), ("A", 2024, 1, 1, 2)],
    )


def test_columns_are_cast_only_when_all_values_are_castable(spark, tmp_path):
    column_names = ["count", "huge", "share", "flag", "padded", "blank"]
    rows = [
        ("+07", str(2**63), "1.", "true", "1\n", None, 2024, 1, 1),
        (str(-(2**63)), "1", "-.5", None, "2", None, 2024, 1, 1),
        (None, "2", "3", "false", "3", None, 2024, 1, 2),
    ]
    bronze_df = make_df(
        spark,
        ", ".join(
            [*(f"{name} string" for name in column_names), DATE_PARTITION_SCHEMA]
        ),
        rows,
    )
    assert_rows(
        maintenance.write_typed(bronze_df, f"{tmp_path}/typed").select(column_names),
        [
            (7, str(2**63), 1.0, True, "1\n", None),
            (-(2**63), "1", -0.5, None, "2", None),
            (None, "2", 3.0, False, "3", None),
        ],
    )


def test_revision_merge_is_order_independent_and_idempotent(spark, tmp_path):
    valid_rows = [
        ("a", "10", "new", 2024, 1, 5),
        ("a", "9", "late but lower", 2024, 2, 1),
        ("b", "01", "z", 2024, 1, 5),
        ("b", "1", None, 2024, 2, 1),
        ("b", "1", "a", 2024, 2, 1),
    ]
    invalid_rows = [
        (key, revision, "x", 2024, 1, 5)
        for key, revision in [("", "1"), (None, "1"), ("c", "-1")]
    ]
    invalid_rows += [("c", None, "x", 2024, 2, 1), ("c", "1" * 19, "x", 2024, 2, 1)]
    bronze_df = make_df(
        spark,
        f"id string, rev string, v string, {DATE_PARTITION_SCHEMA}",
        valid_rows + invalid_rows,
    )
    january, february = maintenance.split_by_month(bronze_df)
    for scenario, batches in {
        "forward": [january, february],
        "again": [february, january] * 2,
    }.items():
        target_path = f"{tmp_path}/{scenario}"
        rejects_path = f"{tmp_path}/{scenario}-rejects"
        for month, batch_df in batches:
            maintenance.merge_revisions(
                batch_df,
                RevisionPolicy("id", "rev", ["v"]),
                target_path,
                rejects_path,
                month,
            )
        assert_rows(
            read_table(spark, target_path),
            [("a", 10, dt.date(2024, 1, 5), "new"), ("b", 1, dt.date(2024, 2, 1), "a")],
        )
        assert_rows(read_table(spark, rejects_path).drop("delivery"), invalid_rows)

    original_files = read_table(spark, target_path).inputFiles()
    for month, batch_df in (january, february):
        policy = RevisionPolicy("id", "rev", ["v"])
        maintenance.merge_revisions(batch_df, policy, target_path, rejects_path, month)
    assert sorted(read_table(spark, target_path).inputFiles()) == sorted(original_files)


def test_lateness_counts_only_valid_iso_dates(spark):
    invalid_dates = [
        None,
        "2023-02-29",
        "10/03/2024",
        " 2024-03-09",
        "2024-3-9",
        "2024-03-09\n",
    ]
    dates = ["2024-03-10", "2024-03-07", "2024-03-01", "2024-03-11", *invalid_dates]
    bronze_df = make_df(
        spark, f"d string, {DATE_PARTITION_SCHEMA}", [(d, 2024, 3, 10) for d in dates]
    )
    assert_rows(
        compute_ingest_lateness(bronze_df, "d"), [(2024, 3, 10, 10, 6, 1, 1, 4.0, 9)]
    )
