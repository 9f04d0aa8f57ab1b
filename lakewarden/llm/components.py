"""Connected components of a graph, computed entirely with DataFrames."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.skew import SkewedJoinLookup
from lakewarden.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to its ``root``, the smallest node id in its component.

    ``edges`` has two integer columns. Each iteration hooks every node to its smallest neighbour,
    shortcuts it to that neighbour's parent, and rewires the remaining edges (Liu and Tarjan, 2019),
    until every component is a star. This converges in about log n iterations, even for a chain.
    Edges of high-degree nodes stay distributed across tasks to avoid skew.
    """
    edges = _normalise_edges(edges)
    while True:
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        root_lookup = SkewedJoinLookup.of(
            endpoints.groupBy("node").agg(
                F.min("low").alias("root"), F.count("*").alias("n_rows")
            ),
            inner_nodes=F.count_if(
                (F.col("root") < F.col("node")) & (F.col("n_rows") > 1)
            ),
        )
        if not root_lookup.facts["inner_nodes"]:
            return root_lookup.table.drop("n_rows")
        for join_key, other_endpoint in (("high", "low"), ("low", "high")):
            endpoint_lookup = replace(
                root_lookup,
                table=root_lookup.table.toDF(join_key, f"{join_key}_root", "n_rows"),
            )
            edges = endpoint_lookup.join(edges, join_key, other_endpoint)
        is_parent_edge = F.col("high_root") == F.col("low")
        new_endpoint = F.when(is_parent_edge, F.col("high")).otherwise(
            F.col("high_root")
        )
        edges = _normalise_edges(edges.select(new_endpoint, "low_root"))


def _normalise_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.toDF("a", "b").select(
        F.greatest("a", "b"), F.least("a", "b")
    )
    return materialize(
        oriented_edges.toDF("high", "low").filter("high > low").distinct()
    )
