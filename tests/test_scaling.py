"""Tests for the utilities that distribute skewed keys and large join inputs across tasks."""

import random
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakewarden.operators.ordering import number_rows
from lakewarden.operators.sizing import (
    collect_metadata,
    lookup_join,
    ensure_parallelism,
)
from lakewarden.scratch import materialize, shared_folder
from lakewarden.session import default_settings, run_concurrently
from tests.builders import finished_stages, make_df, physical_plan
from tests.compare import assert_rows


def get_largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def uncoalesced(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_number_rows_follows_global_order_across_partitions(spark, uncoalesced):
    values = random.Random(0).sample(range(10**6), 5000)
    numbered_df = number_rows(make_df(spark, "v int", [(v,) for v in values]), ["v"])
    assert_rows(numbered_df, [(v, i + 1) for i, v in enumerate(sorted(values))])
    assert get_largest_partition_fraction(numbered_df) < 0.25


def test_number_rows_distributes_skewed_group_across_partitions(spark, uncoalesced):
    group_sizes = {"hot": 4000, "cold": 3, None: 2}
    rows = [(group, v) for group, size in group_sizes.items() for v in range(size)]
    numbered_df = number_rows(
        make_df(spark, "g string, v int", rows), ["v"], partition_by=["g"]
    )
    assert_rows(numbered_df, [(group, v, v + 1) for group, v in rows])
    assert get_largest_partition_fraction(numbered_df) < 0.25


def test_number_rows_defaults_to_input_order(spark):
    assert_rows(number_rows(spark.range(0, 50, 1, 7)), [(i, i + 1) for i in range(50)])
    assert_rows(
        number_rows(spark.range(0, 50, 1, 7).filter("id IN (20, 49)")),
        [(20, 1), (49, 2)],
    )
    assert_rows(number_rows(spark.range(0), ["id"]), [])


def test_lookup_is_broadcast_only_within_size_limit(spark, uncoalesced):
    df = spark.range(4000).select("id", (F.col("id") < 10).cast("int").alias("key"))
    lookup_df = make_df(spark, "key int, label string", [(0, "hot"), (1, "cold")])
    expected = [(int(i < 10), i, "cold" if i < 10 else "hot") for i in range(4000)]

    broadcast_join_df = lookup_join(df, lookup_df, ["key"], spread_by=["id"])
    shuffle_join_df = lookup_join(
        df, lookup_df, ["key"], spread_by=["id"], limit_bytes=10
    )
    assert "Broadcast" in physical_plan(broadcast_join_df)
    assert "Broadcast" not in physical_plan(shuffle_join_df)
    assert_rows(broadcast_join_df, expected)
    assert_rows(shuffle_join_df, expected)
    assert get_largest_partition_fraction(shuffle_join_df) < 0.3


def test_lookup_size_limit_overrides_auto_broadcast(spark):
    df = spark.range(4000).withColumn("key", F.col("id") % 100)
    lookup_df = spark.range(100)
    joined_df = lookup_join(
        df, lookup_df.toDF("key"), ["key"], spread_by=["id"], limit_bytes=10
    )
    assert_rows(joined_df, [(i % 100, i) for i in range(4000)])
    assert "Broadcast" not in physical_plan(joined_df)


def test_large_lookup_is_replicated_only_for_skewed_keys(spark, uncoalesced):
    df = spark.range(20_000).withColumn("key", F.least("id", F.lit(9999)).cast("int"))
    lookup_df = spark.range(10_000).toDF("key")
    with finished_stages(spark) as stages:
        joined_df = lookup_join(
            df, lookup_df, ["key"], spread_by=["id"], limit_bytes=10
        )
        assert_rows(joined_df, [(min(i, 9999), i) for i in range(20_000)])
    assert 30_000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 50_000
    assert get_largest_partition_fraction(joined_df) < 0.3
    assert_rows(
        lookup_join(df.limit(0), lookup_df, ["key"], spread_by=["id"], limit_bytes=10),
        [],
    )


def test_collect_metadata_returns_all_rows_or_raises_over_limit(spark):
    assert len(collect_metadata(spark.range(3), "things", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_metadata(spark.range(4), "things", limit=3)


def test_ensure_parallelism_repartitions_only_inputs_with_few_partitions(spark):
    assert "Exchange" in physical_plan(ensure_parallelism(spark.range(0, 99, 1, 1)))
    assert "Exchange" not in physical_plan(
        ensure_parallelism(spark.range(0, 99, 1, 64))
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionNum"
    with default_settings(spark, {configured_key: "999", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_overlapping_default_settings_apply_until_last_context_exits(spark):
    key = "spark.sql.files.maxPartitionNum"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(default_settings(spark, {key: "5"}))
        second.enter_context(default_settings(spark, {key: "6"}))
        first.close()
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
