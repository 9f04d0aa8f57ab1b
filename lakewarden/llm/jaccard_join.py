"""An exact Jaccard self-join on word shingles, using set-relation skipping.

The method follows Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join" (2017), implemented as Spark stages:

1. Deduplicate identical shingle sets, then prune sets that have too many unique shingles to match
   any other set. This eliminates most of a corpus.
2. Sort each remaining set's shared shingles by ascending frequency, and keep one representative of
   the sets with the same shared shingles and size. Pack similar sets into blocks of bounded size,
   delta-encoded against a common anchor (see :mod:`lakewarden.llm.set_blocks`).
3. *Index-level skipping.* Split each posting list of the prefix index by set size into runs sorted
   by position. A probe skips runs whose sets are too large, and stops scanning the others at the
   first entry that fails the position filter.
4. *Answer-level skipping.* Compare only the anchors of two candidate blocks, and derive the results
   for all members from that comparison. Sets close to the same anchor are not compared at all.

Document pairs are never enumerated. Shingles are hashed to 64 bits, and sets to 128 bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakewarden.llm import set_blocks
from lakewarden.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    flag_segment_duplicates,
    segment_sums,
)
from lakewarden.llm.components import find_connected_components
from lakewarden.llm.frames import (
    join_results,
    row_key,
    temp_column_name,
    with_text_metrics,
)
from lakewarden.llm.ranges import bisect_array
from lakewarden.llm.skew import SkewedJoinLookup, with_group_totals
from lakewarden.llm.words import TokenizedTexts
from lakewarden.operators.sizing import broadcast_if_small
from lakewarden.scratch import materialize

_SHINGLES_PER_SLOT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. ``block_size`` limits work per task and never affects results."""

    shingle_words: int = 5
    threshold: float = 0.8
    block_size: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.block_size) < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and sizes must be at least 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def link_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``n_links`` (the number of linked rows) to each row.

    Each text has A-Z lowercased, is split on ASCII whitespace and becomes a set of word shingles.
    A text shorter than a shingle yields one shingle of all its words. Two rows are linked if the
    Jaccard similarity of their sets is at least the threshold. ``component_id`` is the smallest id
    in the row's connected component, including its own.

    Texts are never truncated. Null or blank texts have an empty set and no links. Duplicate rows
    and rows with null ids are linked normally; a component containing only null ids has a null
    ``component_id``. Empty input gives empty output. Existing columns with the same names as the
    outputs are replaced.
    """
    join_key = row_key(id_column, text_column)
    linked_df = _link_texts(
        docs.select(join_key, docs[text_column]).toDF("row", "text"), similarity
    )
    outputs = (
        F.col("size").alias("n_shingles"),
        F.col("first.row.id").alias("component_id"),
    )
    return join_results(docs, join_key, linked_df.select("row", *outputs, "n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :func:`link_documents` component.

    Rows with the same id and text are also deduplicated, even if the text is blank.
    """
    join_key = row_key(id_column, text_column)
    key_col = temp_column_name(docs, "row")
    linked_df = _link_texts(
        docs.select(join_key, docs[text_column]).toDF("row", "text"), similarity
    )
    flagged_df = linked_df.withColumn("stays", F.col("row") == F.col("first.row"))
    duplicates = materialize(
        flagged_df.where("NOT stays OR repeats > 1").select("row", "stays")
    )
    duplicate_keys, retained_keys = (
        broadcast_if_small(df.select(F.col("row").alias(key_col)))
        for df in (duplicates, duplicates.where("stays"))
    )
    keyed_df = docs.withColumn(key_col, join_key)
    deduplicated_df = keyed_df.join(retained_keys, key_col, "left_semi").dropDuplicates(
        [key_col]
    )
    return (
        keyed_df.join(duplicate_keys, key_col, "left_anti")
        .union(deduplicated_df)
        .drop(key_col)
    )


def _link_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``repeats``, ``size``, ``n_links`` and the component's ``first`` row per row key."""
    rows = materialize(_with_shingle_sets(texts, similarity, share=0).drop("shingles"))
    sort_key = F.struct(F.isnull("row.id").alias("unnamed"), "row")
    non_blank_rows = rows.where("size > 0")
    distinct_sets = non_blank_rows.groupBy("digest", "size").agg(
        F.count("*").alias("copies"), F.min(sort_key).alias("own_first")
    )
    sets = materialize(
        _flag_candidate_sets(distinct_sets, texts, similarity).withColumn(
            "set_id", F.monotonically_increasing_id()
        )
    )

    candidates = _build_ordered_sets(sets.where("may_link"), texts, similarity)
    lookup = SkewedJoinLookup.of(
        sets.join(_link_sets(candidates, similarity), "set_id", "left").select(
            "digest",
            F.coalesce("first", "own_first").alias("first"),
            (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
            F.col("copies").alias("n_rows"),
        )
    )
    blank_rows = rows.where("size = 0").withColumns(
        {"first": sort_key, "n_links": F.lit(0)}
    )
    linked_df = lookup.join(non_blank_rows, "digest", "row").unionByName(blank_rows)
    return linked_df.groupBy("row", "size", "first", "n_links").agg(
        F.count("*").alias("repeats")
    )


def _link_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``n_links`` to other sets and the component's ``first`` row for each linked set.

    Sets share a ``twin`` key if they have the same size and differ only in their unique shingles,
    such as pages generated from one template. They have the same overlap with any other set, so
    only one representative per key goes through the similarity join.
    """
    num, denom = similarity.ratio.as_integer_ratio()
    group_key = F.struct(F.xxhash64("shingles"), F.xxhash64("size", "shingles")).alias(
        "twin"
    )
    representatives = materialize(
        sets.groupBy("size", "shingles", "family").agg(
            F.min("set_id").alias("set_id"),
            F.sum("copies").alias("copies"),
            F.min("own_first").alias("own_first"),
            F.count("*").alias("n_twins"),
        )
    )
    blocks = _pack(representatives, similarity)
    links = materialize(
        _link_tight_clusters(blocks).union(_compared_answers(blocks, similarity))
    )
    roots = find_connected_components(links.select("set_id", "partner")).toDF(
        "set_id", "root"
    )
    is_group_linked = (denom + num) * F.size("shingles").cast(
        "bigint"
    ) >= 2 * num * F.col("size")
    groups = representatives.select("*", group_key, is_group_linked.alias("twins_link"))
    groups_with_roots = materialize(
        groups.drop("shingles", "family")
        .join(roots, "set_id", "left")
        .join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("to_others")),
            "set_id",
            "left",
        )
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    group_lookup = SkewedJoinLookup.of(
        with_group_totals(
            groups_with_roots, "root", "set_id", first=F.min("own_first")
        ).selectExpr(
            "twin",
            "first",
            "to_others",
            "twins_link",
            "copies AS all_copies",
            "n_twins AS n_rows",
        )
    )
    n_group_links = F.when(
        F.col("twins_link"), F.col("all_copies") - F.col("copies")
    ).otherwise(0)
    return (
        group_lookup.join(sets.select(group_key, "set_id", "copies"), "twin", "set_id")
        .select(
            "set_id",
            "first",
            (n_group_links + F.coalesce("to_others", F.lit(0))).alias("n_links"),
        )
        .where("n_links > 0")
    )


def _with_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, share: float
) -> DataFrame:
    """Replace ``text`` with the ``size``, ``digest`` and ``shingles`` of its shingle set.

    ``shingles`` only includes hashes in the lowest ``share`` fraction of the hash space.
    """
    shingle_words = similarity.shingle_words

    def compute_shingle_sets(chunk: pa.Array) -> dict:
        hashes, counts = TokenizedTexts(pc.ascii_lower(chunk)).shingles(shingle_words)
        is_distinct = ~flag_segment_duplicates(hashes, lengths_to_segment_ids(counts))[
            1
        ]
        shingles = hashes[is_distinct]
        sizes = segment_sums(is_distinct, lengths_to_offsets(counts))
        offsets = lengths_to_offsets(sizes)
        is_sampled = shingles < int(share * 2**64)
        digest_parts = [
            segment_sums(values, offsets).view(np.int64)
            for values in (shingles, mix64(shingles))
        ]
        return {
            "size": sizes,
            "digest": pa.StructArray.from_arrays(digest_parts, ["high", "low"]),
            "shingles": pa.ListArray.from_arrays(
                lengths_to_offsets(segment_sums(is_sampled, offsets)),
                shingles[is_sampled].view(np.int64),
            ),
        }

    schema = (
        "size bigint, digest struct<high: bigint, low: bigint>, shingles array<bigint>"
    )
    return with_text_metrics(texts, "text", compute_shingle_sets, schema).drop("text")


def _flag_candidate_sets(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``may_link``, which is false only if a set has too many unique shingles to match another.

    A set can be pruned if more than ``1 - threshold`` of its shingles occur in no other set.
    Sampling a somewhat larger fraction of the hash space proves this for most sets, so only that
    sample is shuffled. All other sets remain candidates.
    """
    num, denom = similarity.ratio.as_integer_ratio()
    sampled_sets = _with_shingle_sets(
        texts, similarity, share=min(1, 1.6 * (1 - similarity.threshold))
    )
    shingle_owners = (
        sampled_sets.select(
            F.col("digest.high").alias("holder"), F.explode("shingles").alias("shingle")
        )
        .groupBy("shingle")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("last_holder"))
    )
    unique_counts = (
        shingle_owners.where("holder = last_holder")
        .groupBy("holder")
        .agg(F.count("*").alias("n_own"))
    )
    max_overlap = F.col("size") - F.coalesce("n_own", F.lit(0))
    return sets.join(
        unique_counts, F.col("digest.high") == F.col("holder"), "left"
    ).select(
        *sets.columns, (denom * max_overlap >= num * F.col("size")).alias("may_link")
    )


def _build_ordered_sets(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return sets with enough shared ``shingles``, sorted rarest first, and their ``family``.

    ``family`` is a blocking key that similar sets tend to share: the minimum hash among shingles
    about as frequent as the last prefix shingle. Shingles from edits are rarer than that, and
    boilerplate shingles are more common.
    """
    num, denom = similarity.ratio.as_integer_ratio()
    candidate_keys = broadcast_if_small(sets.select("own_first.row", "set_id"))
    candidates = _with_shingle_sets(
        texts.join(candidate_keys, "row"), similarity, share=1
    )
    full_sets = materialize(candidates.select("set_id", "shingles").distinct())
    postings = full_sets.select("set_id", F.explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").count()
    shared_lookup = SkewedJoinLookup.of(
        counts.where("count > 1").withColumn("n_rows", F.col("count"))
    )
    ordered_sets = (
        shared_lookup.join(postings, "shingle", "set_id")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ranked"))
        .join(sets.select("set_id", "copies", "size", "own_first"), "set_id")
        .withColumn("needed", F.expr(f"int((size * {num} + {denom - 1}) div {denom})"))
        .where(F.size("ranked") >= F.col("needed"))
        .withColumn("typical", F.element_at("ranked", -F.col("needed"))["count"])
    )
    typical_freq = F.col("typical")
    typical_entries = F.filter(
        "ranked",
        lambda entry: entry["count"].between(typical_freq / 2, typical_freq * 2),
    )
    blocking_key = F.array_min(typical_entries["shingle"]).alias("family")
    shingles = F.col("ranked.shingle").alias("shingles")
    return materialize(
        ordered_sets.select(
            "set_id", "copies", "size", "own_first", shingles, blocking_key
        )
    )


def _pack(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition each ``family`` into groups of bounded size and pack them into blocks.

    Large sets count as multiple slots towards the size limit.
    """
    ratio = similarity.ratio
    slots = 1 + F.size("shingles") / _SHINGLES_PER_SLOT
    n_parts = F.ceil(F.sum(slots) / similarity.block_size)
    groups = (
        with_group_totals(sets, "family", "set_id", n_parts=n_parts)
        .withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("n_parts")))
        .groupBy("family", "part")
    )
    schema = from_arrow_schema(set_blocks.BLOCK_SCHEMA)
    return materialize(
        groups.applyInArrow(lambda group: set_blocks.pack_blocks(group, ratio), schema)
    )


def _link_tight_clusters(blocks: DataFrame) -> DataFrame:
    """Derive links within tight clusters from per-block totals, since all their sets match."""
    tight_blocks = blocks.where("tight")
    cluster_window = Window.partitionBy("cluster")
    block_copies = F.aggregate(
        "sets.copies", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    totals = tight_blocks.select(
        "cluster", "block_id", block_copies.alias("copies")
    ).select(
        "block_id",
        F.min("block_id").over(cluster_window).alias("partner"),
        F.sum("copies").over(cluster_window).alias("total"),
    )
    return (
        tight_blocks.join(totals, "block_id")
        .select(
            "partner", "total", F.inline(F.arrays_zip("sets.set_id", "sets.copies"))
        )
        .select(
            "set_id", "partner", (F.col("total") - F.col("copies")).alias("n_links")
        )
    )


def _find_candidate_cluster_pairs(blocks: DataFrame, block_size: int) -> DataFrame:
    """Probe the prefix index for pairs of distinct clusters whose sets may match.

    An entry's position is encoded as ``reach``, which decreases as the position increases. Posting
    lists longer than ``block_size`` are hash-partitioned into segments, all of which are probed.
    """
    entries = materialize(
        blocks.select("cluster", "prefix.*")
        .select("cluster", F.inline(F.arrays_zip("shingle", "size", "reach")))
        .groupBy("shingle", "cluster")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    posting_counts = (
        entries.groupBy("shingle").agg(F.count("*").alias("n_rows")).where("n_rows > 1")
    )
    segment_lookup = SkewedJoinLookup.of(
        posting_counts.withColumn("n_segments", F.ceil(F.col("n_rows") / block_size))
    )
    postings = materialize(segment_lookup.join(entries, "shingle", "cluster"))
    index = (
        postings.where("reach >= size")
        .withColumn("segment", F.pmod(F.xxhash64("cluster"), F.col("n_segments")))
        .groupBy("shingle", "segment", F.col("size").alias("run_size"))
        .agg(
            F.sort_array(F.collect_list(F.struct("reach", "cluster")), asc=False).alias(
                "run"
            )
        )
    )
    probes = postings.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.col("n_segments") - 1))
    )
    n_candidates = bisect_array(
        F.col("run"), lambda entry: entry["reach"] >= F.col("size")
    )
    return (
        probes.join(index, ["shingle", "segment"])
        .where(F.col("run_size") <= F.least("size", "reach"))
        .select(
            "cluster",
            F.explode(F.slice("run", 1, n_candidates)["cluster"]).alias("other"),
        )
        .where("cluster != other")
        .select(F.least("cluster", "other"), F.greatest("cluster", "other"))
        .distinct()
    )


def _compared_answers(blocks: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find links by comparing blocks across candidate clusters and within non-tight clusters."""
    self_pairs = (
        blocks.where("NOT tight")
        .select("cluster", F.col("cluster").alias("same"))
        .distinct()
    )
    pairs = _find_candidate_cluster_pairs(blocks, similarity.block_size).union(
        self_pairs
    )
    pairs = pairs.toDF("left_cluster", "right_cluster")
    for side in ("left", "right"):
        block_ids = blocks.select("cluster", "block_id").toDF(
            f"{side}_cluster", f"{side}_id"
        )
        pairs = pairs.join(block_ids, f"{side}_cluster")
    pairs = pairs.where("left_cluster != right_cluster OR left_id <= right_id")
    for side in ("left", "right"):
        pairs = pairs.join(
            blocks.select("block_id", "sets").toDF(f"{side}_id", side), f"{side}_id"
        )
    # Pairs are expensive to compare relative to their size in bytes, so set an explicit partition
    # count to stop Spark from coalescing partitions.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ratio = similarity.ratio
    schema = from_arrow_schema(set_blocks.LINK_SCHEMA)
    return (
        pairs.repartition(n_partitions, "left_id", "right_id")
        .select("left", "right")
        .mapInArrow(lambda batches: set_blocks.compare_blocks(batches, ratio), schema)
    )
