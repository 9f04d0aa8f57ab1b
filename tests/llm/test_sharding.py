from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakewarden.llm.sharding import Permutation, assign_shards, write_shards
from tests.builders import make_df, physical_plan
from tests.llm.corpus import collect_sorted_by_id, make_documents


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = Permutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.apply(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.invert(positions), indices)


def test_positions_are_uncorrelated_and_depend_on_seed():
    indices = np.arange(20_000)
    first, second = (Permutation(len(indices), seed).apply(indices) for seed in (0, 1))
    for a, b in ((indices, first), (first[1:], first[:-1]), (first, second)):
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03


def test_large_permutation_supports_random_access():
    permutation = Permutation(10**15)
    indices = np.array([0, 10**15 - 1])
    assert np.array_equal(permutation.invert(permutation.apply(indices)), indices)
    with pytest.raises(ValueError):
        permutation.apply(np.array([-1]))


@pytest.mark.parametrize("partitions", [1, 11])
def test_shard_and_slot_are_derived_from_id_rank(spark, configure, rng, partitions):
    configure("spark.sql.shuffle.partitions", partitions)
    rows = [(doc_id, "text") for doc_id in rng.sample(range(-(10**12), 10**12), 1003)]
    docs = make_df(spark, "doc_id bigint, text string", rows).repartition(partitions)
    sharded_df = assign_shards(docs, n_shards=7, seed=5)
    positions = Permutation(1003, 5).apply(np.arange(1003)).tolist()
    assert [row[2:] for row in collect_sorted_by_id(sharded_df)] == [
        (rank, position % 7, position // 7) for rank, position in enumerate(positions)
    ]
    assert "SinglePartition, ENSURE_REQUIREMENTS" not in physical_plan(sharded_df)


def test_skewed_or_null_ids_produce_balanced_shards_without_gaps(spark):
    skewed_id = F.when(F.col("id") % 3 > 0, F.col("id") * (F.col("id") % 3 - 1)).cast(
        "string"
    )
    docs = spark.range(3000).select(
        skewed_id.alias("doc_id"), F.expr("string(id % 700) AS text")
    )
    slot_counts = Counter(
        (row.shard, row.slot) for row in assign_shards(docs, 40).collect()
    )
    assert slot_counts == Counter(
        (shard, slot) for shard in range(40) for slot in range(75)
    )


def test_written_files_preserve_slot_order(spark, tmp_path):
    docs = make_documents(spark, map(str, range(101)))
    write_shards(assign_shards(docs, 2), f"{tmp_path}/shards", rows_per_file=20)
    files = sorted(tmp_path.glob("shards/shard=0/part=*/*.parquet"))
    written_texts = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert len(files) == 3
    assert written_texts == list(
        map(str, Permutation(101).invert(np.arange(0, 101, 2)))
    )
