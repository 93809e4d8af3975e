"""Iterative algorithms on the bipartite user-team graph."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.operators.totals import with_group_totals
from streamtally.workspace import materialize, scratch_folder

# Nodes with more edges than this are salted to avoid join skew.
EDGES_PER_PART = 100_000
_CHECKPOINT_INTERVAL = 5


def find_connected_components(
    memberships: DataFrame, node: str, member: str
) -> DataFrame:
    """Label each ``node`` with the minimum node reachable through shared members.

    Returns ``(node, component)``. A member's nodes are linked to their minimum rather than
    pairwise, so edges never outnumber memberships. The edges are then reduced to stars with the
    alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), whose iteration count is logarithmic in the longest path length.
    """
    self_loops = memberships.select(
        member, F.col(node).alias("high"), F.col(node).alias("low")
    )
    edges = (
        with_group_totals(self_loops, [member], ["high"], {"low": F.min})
        .drop(member)
        .where(F.col("high") != F.col("low"))
        .distinct()
    )
    with scratch_folder(memberships.sparkSession, "components") as folder:
        edges = materialize(edges, f"{folder}/start")
        for iteration in itertools.count():
            if _is_star_forest(edges):
                break
            edges = materialize(
                _apply_large_star(edges), f"{folder}/larger-{iteration}"
            )
            edges = materialize(
                _apply_small_star(edges), f"{folder}/smaller-{iteration}"
            )
        labels = (
            edges.unionByName(self_loops.drop(member)).groupBy("high").agg(F.min("low"))
        )
        return materialize(labels.toDF(node, "component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (("high", "low"), ("low", "high"))
    pairs = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in directions
    )
    return edges.select(F.inline(F.array(*pairs)))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    adjacency = _symmetrize_edges(edges).withColumn("low", F.least("node", "neighbour"))
    return (
        with_group_totals(adjacency, ["node"], ["neighbour"], {"low": F.min})
        .where(F.col("neighbour") > F.col("node"))
        .select(F.col("neighbour").alias("high"), "low")
        .distinct()
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_with_min = with_group_totals(
        edges.withColumn("least", F.col("low")), ["high"], ["low"], {"least": F.min}
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = edges_by_node.agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("neighbour") < F.col("node")).alias("is_leaf"),
    )
    return degrees.where(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()


def compute_bipartite_pagerank(
    edges: DataFrame, node: str, group: str, steps: int, damping: float
) -> DataFrame:
    """Compute personalized PageRank on a weighted bipartite graph, returning ``(node, value)``.

    ``edges`` has one row per node and group, with a ``weight`` and the node's ``start`` value.
    Each step propagates rank from nodes to groups and back, in proportion to edge weight. A node's
    new rank is ``damping * incoming + (1 - damping) * start``.
    """
    for endpoint in (node, group):
        edges = _normalize_edge_weights(
            edges, endpoint, other=group if endpoint == node else node
        )
    with scratch_folder(edges.sparkSession, "spread") as folder:
        edges = materialize(edges, f"{folder}/edges")
        ranks = _aggregate_messages(edges, node, F.max("start"))
        for step in range(1, steps + 1):
            group_ranks = _aggregate_messages(
                _send_messages(ranks, edges, node), group, F.sum("value")
            )
            damped_rank = damping * F.sum("value") + (1 - damping) * F.max("start")
            ranks = _aggregate_messages(
                _send_messages(group_ranks, edges, group), node, damped_rank
            )
            if step % _CHECKPOINT_INTERVAL == 0 and step < steps:
                ranks = materialize(ranks, f"{folder}/step-{step}")
        return materialize(ranks.select(node, "value"))


def _normalize_edge_weights(edges: DataFrame, endpoint: str, other: str) -> DataFrame:
    """Add each edge's weight normalized per ``endpoint``, plus its salt and salt bucket count."""
    edge_stats = edges.withColumns({"_weight": F.col("weight"), "_degree": F.lit(1)})
    n_buckets = F.ceil(F.col("_degree") / EDGES_PER_PART)
    return (
        with_group_totals(
            edge_stats, [endpoint], [other], {"_weight": F.sum, "_degree": F.sum}
        )
        .withColumns(
            {
                f"{endpoint}_share": F.col("weight") / F.col("_weight"),
                f"{endpoint}_parts": n_buckets,
                f"{endpoint}_part": F.pmod(F.xxhash64(other), n_buckets),
            }
        )
        .drop("_weight", "_degree")
    )


def _aggregate_messages(edges: DataFrame, endpoint: str, value: Column) -> DataFrame:
    return edges.groupBy(endpoint).agg(
        value.alias("value"), F.max(f"{endpoint}_parts").alias("parts")
    )


def _send_messages(ranks: DataFrame, edges: DataFrame, endpoint: str) -> DataFrame:
    """Distribute each endpoint's rank across its edges by weight, using a salted join."""
    salt = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias(
        f"{endpoint}_part"
    )
    joined_df = edges.join(
        ranks.select(endpoint, salt, "value"), [endpoint, f"{endpoint}_part"]
    )
    return joined_df.withColumn("value", F.col("value") * F.col(f"{endpoint}_share"))
