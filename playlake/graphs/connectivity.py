"""Connected components and hop distances."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, least, lit

from playlake.operators.joins import lookup_join
from playlake.storage import scratch

# Completed BFS levels are compacted into one table once there are this many, to keep query plans small.
_LEVELS_PER_TABLE = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`src`, `dst`) with its smallest reachable node as `component`.

    Uses hooking and pointer jumping. In each iteration, every edge between two trees attaches the larger
    parent to the smaller, and every node is repointed to its grandparent. This halves path lengths, so even
    a long chain converges in a logarithmic number of iterations.
    """
    edges = scratch.materialize(edges)
    endpoints = edges.select(
        explode(array("src", "dst")).alias("node"), least("src", "dst").alias("parent")
    )
    parents = scratch.materialize_with_stats(
        endpoints.groupBy("node").agg(F.min("parent").alias("parent")), moved=count("*")
    )
    while parents.totals["moved"]:
        with scratch.scope() as keep:
            labeled_edges = lookup_join(
                edges, parents.select(src="node", one="parent"), ["src"], "inner"
            )
            labeled_edges = lookup_join(
                labeled_edges,
                parents.select(dst="node", other="parent"),
                ["dst"],
                "inner",
            )
            cross_edges = labeled_edges.filter("one != other")
            hooks = cross_edges.selectExpr(
                "greatest(one, other) AS node", "least(one, other) AS offer"
            )
            grandparents = parents.select(parent="node", offer="parent")
            jumps = lookup_join(
                parents.rows.select("node", "parent"), grandparents, ["parent"]
            )
            candidates = jumps.unionByName(hooks, allowMissingColumns=True)
            updated = candidates.groupBy("node").agg(
                F.min("offer").alias("parent"), F.max("parent").alias("former")
            )
            previous, parents = parents, scratch.materialize_with_stats(
                updated, moved=count_if(col("parent") != col("former"))
            )
            keep(parents.rows)
        scratch.release(previous.rows)
    scratch.release(edges)
    return parents.select("node", component="parent").rows


def compute_hop_distances(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the minimum `hops` from the items in `sources` to every reachable `item`, with no depth limit.

    Items are one hop apart when they share a `basket`. The breadth-first search alternates between items and
    baskets, which avoids a self-join on `basket`. `memberships` is read in every iteration.
    """
    frontier = scratch.materialize_with_stats(
        sources.select("item", lit(0).alias("hops"))
    )
    previous_level = frontier.rows.limit(0)
    levels = [frontier.rows]
    hops = 0
    while frontier.count:
        hops += 1
        with scratch.scope() as keep:
            frontier_memberships = lookup_join(
                memberships, frontier, ["item"], "left_semi"
            )
            baskets = scratch.materialize_with_stats(
                frontier_memberships.select("basket").distinct()
            )
            members = lookup_join(memberships, baskets, ["basket"], "left_semi")
            neighbours = members.select("item", lit(hops).alias("hops"))
            # The graph is undirected, so a neighbour is either unvisited or in one of the last two levels.
            min_hops = (
                neighbours.union(frontier.rows)
                .union(previous_level)
                .groupBy("item")
                .agg(F.min("hops").alias("hops"))
            )
            previous_level, frontier = frontier.rows, scratch.materialize_with_stats(
                min_hops.filter(col("hops") == hops)
            )
            keep(frontier.rows)
        levels.append(frontier.rows)
        if len(completed := levels[:-2]) == _LEVELS_PER_TABLE:
            levels[:-2] = [scratch.materialize(reduce(DataFrame.union, completed))]
            scratch.release(*completed)
    return reduce(DataFrame.union, levels)
