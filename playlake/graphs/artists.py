"""Artist graphs built from play transitions, shared names and joint credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    desc,
    explode,
    lit,
    lower,
    sha2,
    split,
    transform,
    trim,
    unhex,
)

from playlake.behaviour import sessions
from playlake.functions.nulls import all_not_null
from playlake.graphs.communities import louvain
from playlake.graphs.connectivity import connected_components, compute_hop_distances
from playlake.graphs.pagerank import pagerank
from playlake.operators.cooccurrence import count_cooccurring_items
from playlake.operators.joins import lookup_join
from playlake.storage import scratch

# Delimiter between performers in a joint credit.
CREDIT_SEPARATOR = ";"


def build_transition_edges(log: DataFrame) -> DataFrame:
    """Build edges (`src`, `dst`, `weight`), weighted by the number of in-session transitions between artists."""
    return sessions.moves(log, "artist").toDF("src", "dst", "weight")


def rank(log: DataFrame) -> DataFrame:
    """Compute each artist's PageRank `score` in the transition graph."""
    return pagerank(build_transition_edges(log)).withColumnRenamed("node", "artist")


def detect_communities(log: DataFrame) -> DataFrame:
    """Detect genre-like communities of artists with more transitions between them than expected by chance."""
    return louvain(build_transition_edges(log)).withColumnRenamed("node", "artist")


def resolve_artist_identities(artists: DataFrame) -> DataFrame:
    """Group artist ids transitively by shared name, and label each with its group's minimum id and size."""
    id_names = artists.filter(all_not_null("artist_id")).select(
        "artist_id", trim(lower("artist_name")).alias("name")
    )
    id_names = scratch.materialize(id_names.distinct())
    # Link each id to the minimum id for its name, which connects the group without generating all pairs.
    min_ids = (
        id_names.filter(col("name") != "")
        .groupBy("name")
        .agg(F.min("artist_id").alias("first_id"))
    )
    edges = lookup_join(id_names, min_ids, ["name"], "inner").filter(
        col("artist_id") != col("first_id")
    )
    components = connected_components(
        edges.selectExpr("artist_id AS src", "first_id AS dst")
    )

    component_sizes = components.groupBy("component").count()
    artist_groups = lookup_join(
        components, component_sizes, ["component"]
    ).withColumnRenamed("node", "artist_id")
    return (
        id_names.select("artist_id")
        .distinct()
        .join(artist_groups, "artist_id", "left")
        .select(
            "artist_id",
            coalesce("component", "artist_id").alias("group_id"),
            coalesce("count", lit(1)).alias("group_size"),
        )
    )


def compute_collaboration_distance(artists: DataFrame) -> DataFrame:
    """Compute each performer's degree in the joint-credit graph and `hops` from the highest-degree performer."""
    credits = (
        artists.filter(all_not_null("artist_name")).select("artist_name").distinct()
    )
    performers = array_remove(
        transform(split("artist_name", CREDIT_SEPARATOR), lambda name: trim(name)), ""
    )
    credit_hash = unhex(sha2("artist_name", 256))
    baskets = credits.select(
        credit_hash.alias("basket"), array_distinct(performers).alias("item")
    )
    memberships = scratch.materialize(baskets.withColumn("item", explode("item")))

    degrees = scratch.materialize(count_cooccurring_items(memberships))
    hub = degrees.orderBy(desc("partners"), "item").limit(1)
    return degrees.join(
        compute_hop_distances(hub, memberships), "item", "left"
    ).withColumnRenamed("item", "performer")
