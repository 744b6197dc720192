"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starmill.operators.joins import lookup
from starmill.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_cleanup,
)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    a, b = (col(name) for name in edges.columns)
    return (
        edges.filter(a != b)
        .select(least(a, b).alias("a"), greatest(a, b).alias("b"))
        .distinct()
    )


def _representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbors, seeding the hash with ``iteration``."""
    a_has_min_hash = xxhash64(lit(iteration), "a") <= xxhash64(lit(iteration), "b")
    candidate = when(a_has_min_hash, col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), candidate.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", xxhash64(lit(iteration), "offer")).alias("parent")
    )


def _contract_and_label(
    edges: DataFrame,
    edge_threshold: int,
    label_small_graph: Callable[[DataFrame], DataFrame] | None,
) -> DataFrame:
    edges, num_edges = materialize_with_count(_distinct_edges(edges))
    parent_maps = []
    while num_edges > edge_threshold:
        parent_maps.append(_representatives(edges, len(parent_maps)))
        parents = {
            side: parent_maps[-1].toDF(side, f"{side}_parent") for side in ("a", "b")
        }
        edges, num_edges = materialize_with_count(
            _distinct_edges(lookup(edges, parents).select("a_parent", "b_parent"))
        )
    if num_edges:
        parent_maps.append(label_small_graph(edges))

    labels = (parent_maps.pop() if parent_maps else edges).toDF("node", "component")
    for parent_map in reversed(parent_maps):
        joined = lookup(
            parent_map, {"parent": materialize(labels).toDF("parent", "component")}
        )
        labels = joined.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels


def connected_components(
    edges: DataFrame,
    edge_threshold: int = 0,
    label_small_graph: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the ``component`` of each connected ``node`` in a two-column edge list of 64-bit ids.

    A component's id is one of its nodes, chosen deterministically. Each iteration merges nodes into a
    neighbor and shrinks the graph by a constant factor on average, so even a long chain takes a
    logarithmic number of iterations and the total cost is a small multiple of the first iteration's.
    Once at most ``edge_threshold`` edges remain, ``label_small_graph`` computes their components.
    Only the result is kept in shared scratch storage; intermediate results are cleaned up.
    """
    return materialize_with_cleanup(
        edges.sparkSession,
        lambda: _contract_and_label(edges, edge_threshold, label_small_graph),
    )


def label_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_id``, the smallest node id in each row's connected component, and ``group_size``.

    The first column of ``nodes`` must be a unique node id.
    """
    node_col = nodes.columns[0]
    components = connected_components(edges).toDF(node_col, "component")
    groups = components.groupBy("component").agg(
        F.min(node_col).alias("group_id"), count("*").alias("group_size")
    )
    return nodes.join(
        lookup(components, {"component": groups}), node_col, "left"
    ).select(
        *nodes.columns,
        coalesce("group_id", node_col).alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def build_shared_key_edges(df: DataFrame, node_col: str, key: str) -> DataFrame:
    """Build edges that connect each node to the smallest node with the same non-null ``key``."""
    hubs = (
        df.groupBy(key)
        .agg(F.min(node_col).alias("_hub"), F.max(node_col).alias("_last"))
        .filter("_hub < _last")
    )
    edges = lookup(df.select(node_col, key), {key: hubs.select(key, "_hub")}).select(
        node_col, "_hub"
    )
    return edges.filter(col(node_col) != col("_hub"))
