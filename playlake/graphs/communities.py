"""Parallel Louvain community detection (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. After a few passes the graph is
coarsened by collapsing each community into one node, and the process repeats until modularity stops improving.

Every pass sends node tables across the cluster, so names are replaced with numeric ids in the same sort order.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    stack,
    when,
    xxhash64,
    zeroifnull,
)

from playlake.operators.joins import lookup_join
from playlake.operators.ranking import first_per_key, number_rows
from playlake.storage import scratch

logger = logging.getLogger(__name__)

# Skip one in this many nodes per pass to prevent neighbours from swapping communities indefinitely.
_SKIP_MOVE_ONE_IN = 4


@dataclass(frozen=True)
class _Graph:
    """A graph with symmetric edges and each node's strength and name. Self-loops hold intra-community weight."""

    edges: DataFrame
    nodes: scratch.Measured
    total_weight: float
    modularity: float

    @classmethod
    def of(cls, symmetric_edges: DataFrame, node_names: DataFrame) -> "_Graph":
        merged_edges = symmetric_edges.groupBy("src", "dst").agg(
            F.sum("weight").alias("weight")
        )
        self_loop_weight = when(col("src") == col("dst"), col("weight"))
        edges = scratch.materialize_with_stats(
            merged_edges, weight=F.sum("weight"), inner=F.sum(self_loop_weight)
        )
        strengths = edges.rows.groupBy(col("src").alias("node")).agg(
            F.sum("weight").alias("strength")
        )
        named_nodes = strengths.join(node_names.hint("merge"), "node")
        nodes = scratch.materialize_with_stats(
            named_nodes.withColumn("community", col("node")),
            squares=F.sum(F.pow("strength", 2)),
        )
        total_weight = float(edges.totals["weight"] or 1)
        modularity = (edges.totals["inner"] or 0) / total_weight - (
            nodes.totals["squares"] or 0
        ) / total_weight**2
        return cls(edges.rows, nodes, total_weight, modularity)


def louvain(
    edges: DataFrame, passes_per_level: int = 4, min_gain: float = 0.02
) -> DataFrame:
    """Return the `strength` and `community` of each `node`, given undirected edges (`src`, `dst`, `weight`).

    Each community is labelled with its smallest node. A level that lowers modularity is discarded, and
    iteration stops once a level improves it by less than `min_gain`.
    """
    symmetric_pairs = stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    with scratch.scope() as keep:
        indexed_edges, node_names = _index_nodes(edges)
        graph = _Graph.of(indexed_edges.select(symmetric_pairs, "weight"), node_names)
        keep(graph.edges, graph.nodes.rows)
    members = scratch.materialize(graph.nodes.rows)
    level = 0
    gain = min_gain
    while gain >= min_gain:
        with scratch.scope() as keep:
            assignment = _run_local_moving(
                graph,
                seeds=range(level * passes_per_level, (level + 1) * passes_per_level),
            )
            coarse_graph = _Graph.of(
                _build_community_edges(graph.edges, assignment),
                graph.nodes.rows.select("node", "name"),
            )
            level, gain = level + 1, coarse_graph.modularity - graph.modularity
            if gain > 0:
                relabelled = scratch.materialize(
                    _relabel(members, "community", assignment)
                )
                scratch.release(members, graph.edges, graph.nodes.rows)
                members, graph = relabelled, coarse_graph
                keep(members, graph.edges, graph.nodes.rows)
    logger.info(
        "%d communities with modularity %.3f", graph.nodes.count, graph.modularity
    )

    scratch.release(graph.edges, graph.nodes.rows)
    labels = members.groupBy("community").agg(F.min("name").alias("first"))
    return lookup_join(members, labels, ["community"]).selectExpr(
        "name AS node", "strength", "first AS community"
    )


def _index_nodes(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges with numeric node ids, and a lookup table from `node` id to `name`."""
    edges = scratch.materialize(edges.select("src", "dst", "weight"))
    endpoints = edges.select(explode(array("src", "dst")).alias("name")).distinct()
    node_names = scratch.materialize_with_stats(
        number_rows(endpoints, ["name"], "node")
    )
    return (
        _build_community_edges(edges, node_names.select(node="name", community="node")),
        node_names.rows,
    )


def _run_local_moving(graph: _Graph, seeds: range) -> scratch.Measured:
    """Run one local-moving pass per seed and return each node's community assignment."""
    assignment = graph.nodes
    for seed in seeds:
        with scratch.scope() as keep:
            prev_assignment, assignment = assignment, _move_nodes(
                graph, assignment, seed
            )
            keep(assignment.rows)
        if prev_assignment is not graph.nodes:
            scratch.release(prev_assignment.rows)
    return assignment


def _move_nodes(
    graph: _Graph, assignment: scratch.Measured, seed: int
) -> scratch.Measured:
    is_movable = pmod(xxhash64("name", lit(seed)), lit(_SKIP_MOVE_ONE_IN)) > 0
    neighbour_edges = _relabel(
        graph.edges.filter(col("src") != col("dst")), "dst", assignment
    )
    current_communities = assignment.rows.selectExpr(
        "node AS src", "community AS dst", "0 AS weight", "strength AS own"
    )
    candidates = (
        current_communities.unionByName(neighbour_edges, allowMissingColumns=True)
        .groupBy(col("src").alias("node"), col("dst").alias("community"))
        .agg(F.sum("weight").alias("weight"), F.sum("own").alias("own"))
    )
    volumes = scratch.materialize_with_stats(
        assignment.rows.groupBy("community").agg(F.sum("strength").alias("volume"))
    )
    movable_nodes = replace(
        graph.nodes, rows=graph.nodes.rows.filter(is_movable)
    ).select("node", "strength")
    # For nodes skipped in this pass, the only candidate is their current community.
    valid_moves = lookup_join(candidates, movable_nodes, ["node"]).filter(
        "strength IS NOT NULL OR own IS NOT NULL"
    )
    with_strength = valid_moves.withColumns(
        {"strength": coalesce("strength", "own"), "own": zeroifnull("own")}
    )
    with_volume = lookup_join(with_strength, volumes, ["community"])
    expected_weight = (
        col("strength") / graph.total_weight * (col("volume") - col("own"))
    )
    best_moves = first_per_key(
        with_volume,
        ["node"],
        [desc(col("weight") - expected_weight), desc("own"), "community"],
    )
    return scratch.materialize_with_stats(
        best_moves.select("node", "strength", "community")
    )


def _build_community_edges(edges: DataFrame, assignment: scratch.Measured) -> DataFrame:
    return _relabel(_relabel(edges, "src", assignment), "dst", assignment)


def _relabel(df: DataFrame, node_col: str, assignment: scratch.Measured) -> DataFrame:
    """Replace each node in `node_col` with its assigned community."""
    labelled = lookup_join(
        df,
        assignment.select(**{node_col: "node"}, label="community"),
        [node_col],
        "inner",
    )
    return labelled.withColumn(node_col, col("label")).drop("label")
