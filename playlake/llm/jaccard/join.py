"""Group near-duplicate documents into connected components without materializing the pairs within a component.

Documents with identical shingle sets are deduplicated first. Similar sets are grouped into clusters (`family`) of
bounded weight, which are indexed and compared as units. Clustering is only an optimization: every link (a pair
that meets the similarity threshold) is found and counted once, regardless of how sets are assigned.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from playlake.graphs.connectivity import connected_components
from playlake.llm.frames import (
    NULL_ID_SENTINEL,
    document_key,
    unique_column_name,
    materialize_step,
    text_bytes,
)
from playlake.llm.jaccard.answers import link_sets
from playlake.llm.jaccard.index import find_candidate_clusters
from playlake.llm.jaccard.shingles import Similarity, compute_profiles
from playlake.storage import scratch

# A set's weight is its text size in bytes. This minimum ensures the number of sets per cluster is also bounded.
_MIN_WEIGHT = 4096

# A cluster id packs log2 of the cluster's weight into the high bits and a hash into this many low bits.
_CLUSTER_ID_BITS = 56


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), group_size: int = 1024
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    Words are split on ASCII whitespace, and A to Z are lowercased. `component_id` is the smallest id in the connected
    component, and `n_links` counts the other rows that a document matches directly. A task compares about
    `group_size` sets or index entries with as many others at a time, and fewer when texts are long.

    Null texts and texts without words have no shingles and match nothing. Duplicate rows match each other. Rows are keyed
    by id and text, so a shared id does not imply a match. `component_id` is null only if all ids in the component are.
    """
    components = _assign_components(docs, similarity, group_size, count_links=True)
    min_id = col("component.id")
    return components.select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(min_id == NULL_ID_SENTINEL, col("doc_id"))
        .otherwise(min_id)
        .alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), group_size: int = 1024
) -> DataFrame:
    """Keep the row with the smallest id in each component from `find_near_duplicates`, preserving all columns.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.

    Links are not counted, so clusters already known to be in the same component are not compared. For a large group of
    distinct near-duplicates of one text, the number of comparisons therefore grows linearly rather than quadratically.
    """
    key_col = unique_column_name(docs, "key")
    components = _assign_components(docs, similarity, group_size, count_links=False)
    duplicates = components.filter("component != key").select(col("key").alias(key_col))
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(duplicates, key_col, "left_anti")
        .drop(key_col)
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, group_size: int, count_links: bool
) -> DataFrame:
    """Return each row's `key`, `size`, `component` and `n_links`. Without `count_links`, `n_links` is a lower bound."""
    target_weight = group_size * _MIN_WEIGHT
    texts = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        text_bytes().alias("bytes"),
    )
    profiles = compute_profiles(texts, similarity)
    members = _cluster_distinct_sets(profiles.filter("size > 0"), target_weight)
    prefixes = profiles.select("key", "prefix").dropDuplicates(["key"])
    candidates = find_candidate_clusters(
        members.join(prefixes, "key"), similarity, group_size
    )
    find_links = partial(
        link_sets, texts=texts, similarity=similarity, meeting_weight=target_weight
    )
    links = (
        find_links(members, candidates)
        if count_links
        else _find_spanning_links(members, candidates, find_links, target_weight)
    )
    scratch.release(candidates)
    components = _find_components(links)
    link_counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    set_components = members.join(
        link_counts.join(components, "key"), "key", "left"
    ).filter("copies > 1 OR links > 0")
    set_components = set_components.selectExpr(
        "digest",
        "coalesce(component, key) AS first",
        "copies - 1 + nvl(links, 0) AS links",
    )
    return profiles.join(set_components, "digest", "left").selectExpr(
        "doc_id",
        "key",
        "size",
        "coalesce(first, key) AS component",
        "nvl(links, 0) AS n_links",
    )


def _find_spanning_links(
    members: DataFrame,
    candidates: DataFrame,
    find_links: Callable[[DataFrame, DataFrame], DataFrame],
    target_weight: int,
) -> DataFrame:
    """Find a subset of links sufficient to connect every component.

    Large near-duplicate groups are split into full clusters, each first compared with a single host. Their other pairs
    are deferred to a second pass, and skipped if both clusters lie entirely in one component, where a link is redundant.
    """
    is_full = (
        shiftright("guest", _CLUSTER_ID_BITS) >= (target_weight // 2).bit_length() - 1
    )
    full_cluster_pairs = candidates.filter(is_full)
    initial_pairs = full_cluster_pairs.groupBy("guest").agg(F.max("host").alias("host"))
    deferred_pairs = full_cluster_pairs.join(
        initial_pairs, ["host", "guest"], "left_anti"
    )
    if deferred_pairs.isEmpty():
        return find_links(members, candidates)
    links = find_links(members, candidates.filter(~is_full).unionByName(initial_pairs))
    labeled = members.join(_find_components(links), "key", "left").withColumn(
        "component", coalesce("component", "key")
    )
    min_label = F.min("component")
    max_label = F.max("component")
    cluster_labels = materialize_step(
        labeled.groupBy("family").agg(
            when(min_label == max_label, min_label).alias("home")
        )
    )
    pairs = deferred_pairs.join(cluster_labels.toDF("host", "ours"), "host").join(
        cluster_labels.toDF("guest", "theirs"), "guest"
    )
    unresolved_pairs = materialize_step(
        pairs.filter("NOT coalesce(ours = theirs, false)").select("host", "guest")
    )
    if not unresolved_pairs.isEmpty():
        unresolved_clusters = unresolved_pairs.select(
            explode(array("host", "guest")).alias("family")
        ).distinct()
        links = links.union(
            find_links(
                members.join(unresolved_clusters, "family", "left_semi"),
                unresolved_pairs,
            )
        )
    scratch.release(cluster_labels, unresolved_pairs)
    return links


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.filter("key != root").selectExpr("key AS src", "root AS dst")
    return connected_components(edges).withColumnRenamed("node", "key")


def _cluster_distinct_sets(profiles: DataFrame, target_weight: int) -> DataFrame:
    """Return one row per distinct set, with its smallest document `key`, `copies`, `weight` and cluster id (`family`)."""
    sets = materialize_step(
        profiles.groupBy("digest").agg(
            F.min("key").alias("key"),
            count("*").alias("copies"),
            greatest(F.max("n_bytes"), lit(_MIN_WEIGHT)).alias("weight"),
            *(first(name).alias(name) for name in ("size", "seed")),
        )
    )
    seed_weights = materialize_step(
        sets.groupBy("seed").agg(F.sum("weight").alias("total"))
    )
    num_clusters = ceil(col("total") / target_weight)
    cluster_hash = xxhash64("seed", pmod(xxhash64("digest"), num_clusters))
    # A heavier cluster gets a larger id and becomes the host, so the lighter one is replicated as the guest.
    log_weight = floor(log2(col("total") / num_clusters))
    cluster_id = shiftleft(log_weight, _CLUSTER_ID_BITS) + shiftrightunsigned(
        cluster_hash, 64 - _CLUSTER_ID_BITS
    )
    members = materialize_step(
        sets.join(seed_weights, "seed")
        .withColumn("family", cluster_id)
        .drop("seed", "total")
    )
    scratch.release(sets, seed_weights)
    return members
