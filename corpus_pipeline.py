"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shuffle.

Each stage takes ``(spark, docs, corpus)``, where ``corpus`` is the directory of auxiliary tables.
All but the last return the columns of ``docs``, so stages can be run, inspected or rerun
independently. Every stage reads the full text regardless of length, passes extra columns through
regardless of their names or nulls, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm import queries
from lakewarden.llm.decontamination import drop_contaminated
from lakewarden.llm.jaccard_join import drop_near_duplicates
from lakewarden.llm.mixing import mix_sources, assign_round_robin_weights
from lakewarden.llm.quality_classifier import filter_by_quality
from lakewarden.llm.sharding import assign_shards, sort_by_shard, write_shards
from lakewarden.queries.lake import table
from lakewarden.scratch import scratch_folder
from lakewarden.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset.

    Nothing is dropped if there are no labels. Null text is scored as an empty string. The threshold
    is inclusive, and duplicate rows are preserved.
    """
    model = queries.train_quality_model(docs, table(spark, corpus, "labels"))
    return filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and blank texts are not clustered and are kept. Null ids sort last, and identical rows are
    reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null, blank and duplicate clean rows are kept."""
    return drop_contaminated(
        docs, table(spark, corpus, "benchmark"), queries.LEAK_SEARCH_CONFIG
    )


def mix(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Downsample or upsample each source to its word budget. Upsampled documents keep their ids.

    Null is treated as its own source. Texts with no words are dropped, and each source's last text
    is truncated to fit the budget.
    """
    mixed_df = mix_sources(
        docs,
        assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS),
        epoch_column=None,
    )
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def shard(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Shuffle rows into shards, adding ``row_number``, ``shard`` and ``slot`` columns.

    Existing columns with those names are overwritten. Null and duplicate rows also get a slot.
    """
    return sort_by_shard(assign_shards(docs, queries.N_SHARDS))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, corpus: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to shared scratch as Parquet."""
    docs = table(spark, corpus, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, corpus).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn the documents of a corpus folder into a new folder of shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("shards", help="the folder to create")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.corpus), args.shards)


if __name__ == "__main__":
    main()
