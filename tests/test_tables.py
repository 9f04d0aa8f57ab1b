from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakewarden.operators.bronze import keep_greatest
from lakewarden.plans import compaction
from lakewarden.plans.compaction import CompactionFailed, compact_table
from lakewarden.sources import upserts
from lakewarden.sources.tables import append_table, create_table, read_table
from lakewarden.sources.versioned import VersionedTable
from lakewarden.streaming.promotion import promote_bronze
from tests.builders import MARCH_1, make_df, land_records, make_record
from tests.compare import assert_rows

ROW_SCHEMA = "key string, version int, part string"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def upsert(table, rows, batch_id=None):
    updates_df = make_df(table.spark, ROW_SCHEMA, rows)
    upserts.upsert(
        table, updates_df, ["key"], lambda df: keep_greatest(df, ["key"]), batch_id
    )


def test_create_table_preserves_column_types_even_when_empty(spark, tmp_path):
    df = make_df(spark, "month string, n int", [("03", 1)])
    assert_rows(create_table(df, f"{tmp_path}/full", ["month"]), [("03", 1)])
    assert create_table(df.limit(0), f"{tmp_path}/empty", ["month"]).dtypes == df.dtypes


def test_externally_written_table_is_readable_but_rejected_as_versioned_table(
    spark, path
):
    spark.range(2).write.orc(path)
    assert read_table(spark, path, "orc").count() == 2
    with pytest.raises(ValueError, match="not a versioned table"):
        VersionedTable(spark, path)


def test_replace_partitions_preserves_other_partitions_and_earlier_snapshots(
    spark, path
):
    rows = [("a", 1, "x/y=1 %é"), ("b", 1, None), ("c", 1, "007"), ("d", 1, "gone")]
    table = VersionedTable(spark, path, ["part"])
    table.append(make_df(spark, ROW_SCHEMA, rows))
    snapshot_df = table.read()
    replacement_df = make_df(spark, ROW_SCHEMA, [("e", 2, "x/y=1 %é"), ("f", 2, None)])
    table.replace_partitions(replacement_df, also=[("gone",)])
    assert_rows(
        read_table(spark, path), [("c", 1, "007"), ("e", 2, "x/y=1 %é"), ("f", 2, None)]
    )
    assert_rows(snapshot_df, rows)
    assert len(table.unused_folders()) == 3


def test_upsert_rewrites_only_partitions_with_superseded_rows(spark, path):
    table = VersionedTable(spark, path, ["part"])
    upsert(table, [("a", 1, "jan"), (None, 1, "feb"), ("c", 5, "mar"), ("d", 1, "apr")])
    unchanged_folders = table.folders_of([("mar",), ("apr",)])
    upsert(table, [("a", 2, "apr"), (None, 2, "may"), ("c", 4, "may")])
    assert_rows(
        table.read(),
        [("a", 2, "apr"), (None, 2, "may"), ("c", 5, "mar"), ("d", 1, "apr")],
    )
    assert set(unchanged_folders) < set(table.manifest.folders)


def test_internal_columns_do_not_shadow_user_columns(spark, path):
    rows = [("a", "b", "c"), ("d", "e", "f")]
    schema = "write string, version string, _metadata string"
    for row in rows:
        VersionedTable(spark, path).append(make_df(spark, schema, [row]))
    assert_rows(compact_table(spark, path), [(2, 1)])
    assert_rows(read_table(spark, path), rows)


def test_writes_are_idempotent_per_batch_id(spark, path):
    upsert(VersionedTable(spark, path), [("a", 1, "p")], batch_id=0)
    upsert(VersionedTable(spark, path), [("a", 2, "p")], batch_id=0)
    VersionedTable(spark, path).append(
        make_df(spark, ROW_SCHEMA, [("b", 1, "p")]), batch_id=0
    )
    assert_rows(read_table(spark, path), [("a", 1, "p")])


def test_uncommitted_and_conflicting_writes_are_not_visible(spark, path):
    writer = VersionedTable(spark, path)
    stale_writer = VersionedTable(spark, path)
    writer.append(spark.range(1))
    writer.stage(spark.range(10, 20))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(20, 30))
    assert_rows(read_table(spark, path), [(0,)])


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, path):
    table = VersionedTable(spark, path)
    table.append(make_df(spark, "a int", [(1,)]))
    table.append(make_df(spark, "b string, a int", [("x", 2)]))
    assert_rows(table.read(), [(1, None), (2, "x")])
    with pytest.raises(ValueError, match="column a is stored as int"):
        table.append(make_df(spark, "a string", [("3",)]))


@pytest.fixture
def fragmented(spark, path):
    """Return a table with one large and one small partition, each with twelve files."""
    table = VersionedTable(spark, path, ["part"])
    partition_col = (
        F.when(F.col("id") % 100 == 0, "small").otherwise("large").alias("part")
    )
    text_col = F.sha2(F.hex("id"), 256).alias("text")
    for _ in range(3):
        table.append(spark.range(0, 4000, 1, 4).select(text_col, partition_col))
    return table


def test_compaction_uses_target_file_size_and_preserves_rows(spark, path, fragmented):
    rows = fragmented.read().collect()
    large_bytes = sum(
        file.stat().st_size for file in Path(path).glob("_data/*/part=large/*.parquet")
    )
    assert_rows(
        compact_table(spark, path, large_bytes // 3 + 1),
        [("large", 12, 3), ("small", 12, 1)],
    )
    assert_rows(read_table(spark, path), rows)

    small_files_df = (
        read_table(spark, path).filter("part = 'small'").select(F.input_file_name())
    )
    files_before = small_files_df.distinct().collect()
    assert_rows(compact_table(spark, path), [("large", 3, 1), ("small", 1, 1)])
    assert files_before[0][0] in read_table(spark, path).inputFiles()


def test_compaction_that_loses_rows_is_not_committed(
    spark, path, fragmented, monkeypatch
):
    stage = VersionedTable.stage
    monkeypatch.setattr(
        VersionedTable, "stage", lambda self, df: stage(self, df.limit(11_999))
    )
    with pytest.raises(CompactionFailed):
        compact_table(spark, path)
    assert VersionedTable(spark, path).manifest == fragmented.manifest


@pytest.mark.parametrize("settings", [{}, {"format": "orc"}])
def test_streaming_sink_table_is_compacted_to_new_target(
    spark, tmp_path, path, monkeypatch, settings
):
    sink_paths = path, f"{tmp_path}/c"
    for sequence_no in range(3):
        raw_path = land_records(
            spark, tmp_path, [make_record(sequence_no, f'{{"n":{sequence_no}}}')]
        )
        bronze_df = promote_bronze(
            spark, raw_path, "cases", *sink_paths, MARCH_1.date(), **settings
        )
    target = f"{tmp_path}/compacted"
    with pytest.raises(ValueError, match="needs a target"):
        compact_table(spark, path)
    with monkeypatch.context() as patch, pytest.raises(CompactionFailed):
        patch.setattr(
            compaction,
            "create_table",
            lambda df, *args: create_table(df.limit(2), *args),
        )
        compact_table(spark, path, target=target)

    assert_rows(compact_table(spark, path, target=target), [(2024, 3, 1, 3, 1)])
    assert_rows(read_table(spark, target), bronze_df.collect())
    assert read_table(spark, target).schema == bronze_df.schema
    with pytest.raises(ValueError, match="would hide"):
        append_table(bronze_df, path)


def test_compacts_unpartitioned_table(spark, path):
    VersionedTable(spark, path).append(spark.range(0, 10, 1, 5))
    assert_rows(compact_table(spark, path), [(5, 1)])
