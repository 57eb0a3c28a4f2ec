"""Weighted PageRank."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playlake.operators.joins import lookup_join
from playlake.session import get_shuffle_partitions
from playlake.storage import scratch

# To limit skew, a node with more outgoing edges than this has them salted into buckets of about this size.
EDGES_PER_PARTITION = 100_000


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    part_edges: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Compute the `score` of each `node` from directed edges (`src`, `dst`, `weight`). Scores sum to 1.

    A dangling node (no outgoing edges) distributes its score uniformly. The edges are partitioned and
    sorted once, so each iteration shuffles only the scores.
    """
    links = scratch.materialize_with_stats(
        _links(scratch.materialize(edges), part_edges), nodes=count("dst_parts")
    )
    node_count = max(links.totals["nodes"], 1)
    num_partitions = min(
        get_shuffle_partitions(edges.sparkSession), links.count // part_edges + 1
    )
    partitioned_links = links.rows.repartition(
        num_partitions, "src", "part"
    ).sortWithinPartitions("src", "part")
    partitioned_links.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        state = links.rows.filter(col("dst_parts").isNotNull())
        score = lit(1 / node_count)
        for iteration in range(iterations):
            salt = explode(sequence(lit(0), col("dst_parts") - 1))
            scores = state.select(
                col("dst").alias("src"), salt.alias("part"), score.alias("score")
            )
            inflows = (
                partitioned_links.join(scores, ["src", "part"])
                .groupBy("dst")
                .agg(
                    F.sum(col("score") * col("share")).alias("inflow"),
                    F.max("dst_parts").alias("dst_parts"),
                )
            )
            next_state = scratch.materialize_with_stats(inflows, flow=F.sum("inflow"))
            if iteration:
                scratch.release(state)
            # Redistribute the rank mass lost to damping and dangling nodes uniformly across all nodes.
            base_score = (1 - damping * (next_state.totals["flow"] or 0.0)) / node_count
            state, score = next_state.rows, base_score + damping * col("inflow")
    finally:
        partitioned_links.unpersist()
    return state.select(col("dst").alias("node"), score.alias("score"))


def _links(edges: DataFrame, part_edges: int) -> DataFrame:
    """Return the edges with their weight normalized per source (`share`) and their salt bucket (`part`).

    Each node also gets a zero-weight self-loop, which keeps it in the result when it has no incoming edges
    and carries `dst_parts`, the number of salt buckets that its score must be replicated to.
    """
    endpoints = edges.select("src", "weight").unionByName(
        edges.select(col("dst").alias("src")), True
    )
    num_buckets = (floor(count("weight") / part_edges) + 1).alias("parts")
    nodes = scratch.materialize_with_stats(
        endpoints.groupBy("src").agg(F.sum("weight").alias("outgoing"), num_buckets)
    )
    normalized_edges = lookup_join(edges, nodes, ["src"], "inner").select(
        "src",
        pmod(xxhash64("dst"), "parts").alias("part"),
        "dst",
        (col("weight") / col("outgoing")).alias("share"),
    )
    self_loops = nodes.rows.selectExpr(
        "src", "0L AS part", "src AS dst", "0D AS share", "parts AS dst_parts"
    )
    return normalized_edges.unionByName(self_loops, allowMissingColumns=True)
