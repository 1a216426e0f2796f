"""Connected components and root finding. Both take O(log n) iterations, each materialized to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, xxhash64

from rosterflow.operators.joins import lookup_join
from rosterflow.storage.scratch import materialize


def build_star_edges(
    members_df: DataFrame, group_col: str, node_col: str, max_size: int | None = None
) -> DataFrame:
    """Build edges (`a`, `b`) linking each group's distinct members to its minimum node: n - 1 edges instead of n^2.

    Groups with more than `max_size` members produce no edges.
    """
    hubs_df = (
        members_df.groupBy(group_col)
        .agg(F.min(node_col).alias("a"), count("*").alias("size"))
        .filter("size > 1")
    )
    if max_size is not None:
        hubs_df = hubs_df.filter(col("size") <= max_size)
    return (
        lookup_join(members_df, hubs_df, group_col)
        .select("a", col(node_col).alias("b"))
        .filter("a != b")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` linked to another by an edge (`a`, `b`) with its `component`, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): each
    node takes the label of its lowest-hash neighbour, including itself, and nodes with the same label are merged.
    The graph shrinks by a constant factor per iteration regardless of topology, and never grows.
    """
    labels_by_level: list[DataFrame] = []
    edges_df = materialize(edges_df.filter("a != b"))
    while not edges_df.isEmpty():
        neighbours_df = edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        priority = struct(xxhash64(lit(len(labels_by_level)), "neighbour"), "neighbour")
        labels_df = materialize(
            neighbours_df.groupBy("node").agg(
                min_by("neighbour", priority).alias("component")
            )
        )
        labels_by_level.append(labels_df)
        contracted_df = _relabel(
            _relabel(edges_df, "a", labels_df), "b", labels_df
        ).filter("a != b")
        edges_df = materialize(
            contracted_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
    if not labels_by_level:
        return edges_df.selectExpr("a AS node", "a AS component")
    components_df = labels_by_level.pop()
    for labels_df in reversed(labels_by_level):
        components_df = _relabel(labels_df, "component", components_df)
    return components_df


def _relabel(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    lookup_df = labels_df.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    return (
        lookup_join(df, lookup_df, node_col, "left")
        .withColumn(node_col, coalesce("_label", node_col))
        .drop("_label")
    )


def with_components(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add a `component` column to `nodes_df`. An isolated node is its own component."""
    return _relabel(
        nodes_df.withColumn("component", col(node_col)),
        "component",
        connected_components(edges_df),
    )


def find_roots(links_df: DataFrame) -> DataFrame:
    """Follow each `node`'s single `parent` link to its `root` (a node with no parent), counting hops as `depth`.

    Uses pointer doubling: each iteration doubles the jump distance and resolves all nodes within it. Depths are
    contiguous, so if an iteration resolves nothing, all remaining nodes lead into a cycle. Those nodes are dropped.
    """
    pointers_df = materialize(
        links_df.selectExpr("node", "parent AS root", "1L AS depth", "false AS settled")
    )
    unresolved_count = pointers_df.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        next_hop_df = pointers_df.selectExpr(
            "node AS root", "struct(root, depth, settled) AS next"
        )
        advanced_df = lookup_join(
            pointers_df.filter("NOT settled"), next_hop_df, "root", "left"
        ).selectExpr(
            "node",
            "coalesce(next.root, root) AS root",
            "depth + coalesce(next.depth, 0) AS depth",
            "coalesce(next.settled, true) AS settled",
        )
        pointers_df = materialize(
            pointers_df.filter("settled").unionByName(advanced_df)
        )
        unresolved_count, previous_count = (
            pointers_df.filter("NOT settled").count(),
            unresolved_count,
        )
    return pointers_df.filter("settled").drop("settled")
