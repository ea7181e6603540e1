"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.scratch import ScratchSpace, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with its `component` (minimum node ID) and component `size`.

    Each iteration merges every node into its lowest-hash neighbour. The graph shrinks by a constant
    factor regardless of topology, so a chain of n nodes takes O(log n) iterations and the total cost
    is a small multiple of the first. High-degree nodes are handled safely: minima are pre-aggregated,
    and all joins read materialized tables, so adaptive query execution can split skewed partitions.
    """
    with ScratchSpace(edges_df.sparkSession) as scratch:
        edges_df = scratch.materialize(edges_df.select("a", "b"))
        mapping_dfs = []
        for seed in count():
            mapping_dfs.append(
                scratch.materialize(_select_merge_targets(edges_df, seed))
            )
            edges_df = scratch.materialize(_contract_edges(edges_df, mapping_dfs[-1]))
            if edges_df.isEmpty():
                break
        roots_df = materialize(_resolve_final_targets(mapping_dfs))
    components_df = roots_df.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return roots_df.join(materialize(components_df), "target").drop("target")


def _select_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a merge `target`, its lowest-hash neighbour.

    Even iterations include the node itself as a candidate, which guarantees progress. Odd iterations
    exclude it, which merges all leaves of a hub at once instead of half of them.
    """

    def hash_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("target"),
        )

    candidate = (
        F.least(hash_sort_key("node"), hash_sort_key("neighbour"))
        if seed % 2 == 0
        else hash_sort_key("neighbour")
    )
    bidirectional_df = edges_df.union(edges_df.select("b", "a")).toDF(
        "node", "neighbour"
    )
    return bidirectional_df.groupBy("node").agg(
        F.min(candidate)["target"].alias("target")
    )


def _contract_edges(edges_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Replace edge endpoints with their merge targets, dropping self-loops and duplicates."""
    return (
        edges_df.join(targets_df.toDF("a", "target_a"), "a")
        .join(targets_df.toDF("b", "target_b"), "b")
        .filter("target_a != target_b")
        .selectExpr(
            "least(target_a, target_b) AS a", "greatest(target_a, target_b) AS b"
        )
        .distinct()
    )


def _resolve_final_targets(mapping_dfs: list[DataFrame]) -> DataFrame:
    """Resolve each node to its root. Joining in reverse order bounds each join by that iteration's size."""
    roots_df = mapping_dfs[-1]
    for mapping_df in reversed(mapping_dfs[:-1]):
        joined_df = mapping_df.join(roots_df.toDF("target", "root"), "target", "left")
        roots_df = joined_df.selectExpr("node", "coalesce(root, target) AS target")
    return roots_df
