from pyspark.sql import functions as F

from lakewarden.llm.components import find_connected_components
from lakewarden.llm.frames import hash_sample
from lakewarden.llm.ranges import KeyRanges
from lakewarden.llm.skew import with_group_totals
from tests.builders import make_df
from tests.compare import assert_rows


def make_skewed_df(spark, n_rows):
    """Build a DataFrame where half the rows share key 0 and the rest have unique keys."""
    return spark.range(n_rows).withColumn("key", F.col("id") * (F.col("id") % 2))


def test_group_totals_spread_hot_key_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 8)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    totals_df = with_group_totals(
        make_skewed_df(spark, 20_000), "key", "id", size=F.count("*")
    )
    assert_rows(totals_df.groupBy("size").count(), [(1, 10_000), (10_000, 10_000)])
    assert (
        totals_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 4_500
    )


def test_key_ranges_preserve_order_and_split_hot_key(spark):
    skewed_df = make_skewed_df(spark, 20_000).withColumn("tie", F.xxhash64("id"))
    block_col = KeyRanges(skewed_df.select("key")).block(F.col("key"), F.col("tie"))
    block_ids = [
        row[0] for row in skewed_df.orderBy("key", "tie").select(block_col).collect()
    ]
    assert block_ids == sorted(block_ids)
    assert max(map(block_ids.count, set(block_ids))) < 5_000


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        hash_sample(
            spark.range(0, 9_000, 1, n_partitions), F.xxhash64("id"), 50, 9_000
        ).collect()
        for n_partitions in (1, 7)
    ]
    assert (
        samples[0]
        == samples[1]
        == spark.range(9_000).orderBy(F.xxhash64("id")).take(50)
    )


def test_connected_components_handle_chains_stars_and_self_loops(spark, rng):
    chain = rng.sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (7, 7),
        (-3, 2),
    ]
    expected = [(node, 100) for node in chain] + [
        (node, 500) for node in [*range(500, 900), 999]
    ]
    components_df = find_connected_components(
        make_df(spark, "a bigint, b bigint", edges + edges[:5])
    )
    assert_rows(components_df, [*expected, (-3, -3), (2, -3)])
