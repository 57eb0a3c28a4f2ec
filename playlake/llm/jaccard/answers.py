"""Candidate verification, one cluster of similar sets (`family`) at a time.

A host cluster's sets are compared with each other and, in bounded groups, with those of its candidate (guest) clusters.
Overlaps are computed once for the cluster's pivot set, then adjusted for the few shingles in which each member differs.
"""

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from playlake.llm.batches import Batches, run_slices, tidy, rebatch_by_group
from playlake.llm.frames import KEY_TYPE, bitmap_prefilter, materialize_step
from playlake.llm.jaccard.shingles import Similarity, shingle_sets
from playlake.session import get_shuffle_partitions
from playlake.storage import scratch

# Maximum number of cells in a set-by-shingle incidence matrix.
_TABLE_CELLS = 1 << 21


def link_sets(
    members: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    meeting_weight: int,
) -> DataFrame:
    """Return the `key`, local component `root` and match count (`links`) of each matched set, per comparison group.

    Each pair of sets is compared in at most one group, so `links` can be summed. It counts documents, including duplicates.
    """
    assignments = _assign_comparison_groups(
        members.select("family", "key", "copies", "weight"), candidates, meeting_weight
    )
    assigned_texts = (
        bitmap_prefilter(texts.select("key", "bytes"), assignments, "key")
        .join(assignments, "key")
        .dropDuplicates(["meeting", "key"])
    )
    groups = assigned_texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "meeting"
    )
    groups = groups.sortWithinPartitions("meeting", desc("hosting"), "key")
    verify = partial(_verify_comparison_groups, similarity=similarity)
    links = materialize_step(
        groups.mapInArrow(verify, f"key {KEY_TYPE}, root {KEY_TYPE}, links long")
    )
    scratch.release(assignments)
    return links


def _assign_comparison_groups(
    members: DataFrame, candidates: DataFrame, meeting_weight: int
) -> DataFrame:
    """Assign sets to comparison groups (`meeting`): host sets to all of their cluster's, guest sets to one per host."""
    guests = candidates.join(
        members.withColumnRenamed("family", "guest"), "guest"
    ).drop("guest")
    hosts = members.withColumnRenamed("family", "host")
    all_members = hosts.withColumn("hosting", lit(True)).unionByName(
        guests.withColumn("hosting", lit(False))
    )
    is_host = col("hosting")
    num_groups = col("turns")
    guest_weight = F.sum(when(~is_host, col("weight")))
    group_counts = all_members.groupBy("host").agg(
        count("*").alias("sets"),
        coalesce(ceil(guest_weight / meeting_weight), lit(1)).alias("turns"),
    )
    group_counts = materialize_step(group_counts.filter("sets > 1"))
    salts = when(is_host, sequence(lit(0), num_groups - 1)).otherwise(
        array(pmod(xxhash64("key"), num_groups))
    )
    assignments = all_members.join(group_counts, "host").withColumn(
        "turn", explode(salts)
    )
    assignments = materialize_step(
        assignments.select(
            "key", "copies", is_host, "turn", xxhash64("host", "turn").alias("meeting")
        )
    )
    scratch.release(group_counts)
    return assignments


@tidy
def _verify_comparison_groups(batches: Batches, similarity: Similarity) -> Batches:
    numerator, denominator = similarity.ratio
    for batch in rebatch_by_group(batches, "meeting"):
        is_host = batch["hosting"].to_numpy(zero_copy_only=False)
        copies = batch["copies"].to_numpy()
        salts = batch["turn"].to_numpy()
        all_sets = shingle_sets(batch["bytes"], similarity.words)
        roots = np.zeros(len(batch), np.int64)
        link_counts = np.zeros(len(batch), np.int64)
        for group in run_slices(batch["meeting"].to_numpy()):
            sets = list(islice(all_sets, group.stop - group.start))
            num_hosts = np.count_nonzero(is_host[group])
            sizes = np.array([len(shingles) for shingles in sets])
            adjacency = derive_overlaps(sets, num_hosts) * (
                numerator + denominator
            ) >= numerator * (sizes[:num_hosts, None] + sizes)
            # Count each pair within the host cluster only once, in the cluster's first group.
            adjacency[:, :num_hosts] &= np.tri(num_hosts, k=-1, dtype=bool) & (
                salts[group.start] == 0
            )
            link_counts[group] = copies[group][:num_hosts] @ adjacency
            link_counts[group][:num_hosts] += adjacency @ copies[group]
            roots[group] = group.start + _find_component_roots(adjacency)
        matched_idx = np.flatnonzero(link_counts)
        columns = [
            batch["key"].take(matched_idx),
            batch["key"].take(roots[matched_idx]),
            link_counts[matched_idx],
        ]
        yield pa.record_batch(columns, ["key", "root", "links"])


def derive_overlaps(sets: list[np.ndarray], num_hosts: int) -> np.ndarray:
    """Compute the intersection size of each of the first `num_hosts` sets with every other set.

    The pivot is the set of shingles found in a majority of hosts. A host's overlap with a set is the pivot's, plus one
    for each of that set's shingles in the host but not the pivot, minus one for each in the pivot but not the host.
    """
    set_idx = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, shingle_idx, set_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    host_counts = np.bincount(
        shingle_idx[set_idx < num_hosts], minlength=len(set_counts)
    )
    in_pivot = 2 * host_counts > num_hosts
    overlaps = np.tile(
        np.bincount(set_idx[in_pivot[shingle_idx]], minlength=len(sets)), (num_hosts, 1)
    )
    in_delta = (host_counts > 0) & (host_counts < num_hosts) & (set_counts > 1)
    set_idx = set_idx[in_delta[shingle_idx]]
    col_idx = (np.cumsum(in_delta) - 1)[shingle_idx[in_delta[shingle_idx]]]
    in_pivot = in_pivot[in_delta]
    chunk_size = max(1, _TABLE_CELLS // len(sets))
    for start in range(0, len(in_pivot), chunk_size):
        pivot = in_pivot[start : start + chunk_size]
        in_chunk = (col_idx >= start) & (col_idx < start + chunk_size)
        incidence = np.zeros((len(sets), len(pivot)), np.float32)
        incidence[set_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlaps += ((incidence[:num_hosts] - pivot) @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each set's connected component. Row `i` and column `i` refer to the same set."""
    num_hosts, num_sets = adjacency.shape
    roots = np.arange(num_sets, dtype=np.int32)
    while True:
        new_roots = np.minimum(
            roots, np.where(adjacency, roots[:num_hosts, None], num_sets).min(axis=0)
        )
        new_roots[:num_hosts] = np.minimum(
            new_roots[:num_hosts], np.where(adjacency, new_roots, num_sets).min(axis=1)
        )
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots[new_roots]
