"""Connected components by randomized contraction (after Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from rosterlink.operators.joins import lookup
from rosterlink.session import materialize_iteration, materialize


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` id that two rows share if and only if `edges` connect their nodes.

    `edges` has two non-null columns of the same type as `node_col`. Each iteration merges every
    node into its lowest-hash neighbor and keeps only the edges between different merged nodes. The
    graph shrinks by a constant factor per iteration, so even long chains converge quickly. Finished
    components add no further cost, and a node's neighbors are only aggregated, never collected.
    """
    parent_maps = []
    edges = _normalize_edges(edges.toDF("source", "target"))
    while edges.count():
        # Reusing the seed for a second iteration lets a hub merge with its lower-hash leaves.
        parent_map = materialize(
            _merge_into_min_neighbor(edges, seed=len(parent_maps) // 2)
        )
        parent_maps.append(parent_map)
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "source", parent_map), "target", parent_map
            )
        )

    labelled_df = df.withColumn("component", col(node_col))
    if not parent_maps:
        return labelled_df
    # Compose the mappings in reverse order so that the smallest tables are joined first.
    root_map = parent_maps.pop()
    while parent_maps:
        root_map = _relabel_nodes(parent_maps.pop(), "parent", root_map)
    return _relabel_nodes(labelled_df, "component", root_map)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered_edges = edges.selectExpr(
        "least(source, target) source", "greatest(source, target) target"
    )
    return materialize_iteration(ordered_edges.filter("source != target").distinct())


def _merge_into_min_neighbor(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = (
        f"if(xxhash64({seed}, source) <= xxhash64({seed}, target), source, target)"
    )
    candidates = edges.selectExpr(
        "explode(array(source, target)) AS node", f"{min_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(offer, xxhash64({seed}, offer)) AS parent")
    )


def _relabel_nodes(df: DataFrame, column: str, parent_map: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, leaving unmapped nodes unchanged."""
    joined_df = lookup(df, parent_map.toDF(column, "_merged_into"), column)
    return joined_df.withColumn(column, coalesce("_merged_into", column)).drop(
        "_merged_into"
    )
