"""An inverted index over set prefixes, scanned with block skipping.

A posting list has one entry per cluster of similar sets (`family`), not per set, so near-duplicates add few entries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from playlake.llm.batches import (
    Batches,
    slice_by_size,
    expand_ranges,
    run_starts,
    tidy,
    rebatch_by_group,
)
from playlake.llm.frames import bitmap_prefilter, materialize_step
from playlake.llm.jaccard.shingles import Similarity
from playlake.storage import scratch

# Limit on the number of entry pairs examined in one batch of a scan.
_PAIRS_PER_BATCH = 1 << 19


def find_candidate_clusters(
    members: DataFrame, similarity: Similarity, entries_per_band: int
) -> DataFrame:
    """Return the cluster pairs that may contain matching sets, as `host` (larger id) and `guest` (smaller id).

    `members` has the `family`, `size` and `prefix` of each set. A posting list longer than `entries_per_band` is
    split into bands, and each pair of bands is scanned as a separate list.
    """
    size = col("size")
    shingles = members.repartition("family").select(
        "family", size, posexplode("prefix").alias("at", "shingle")
    )
    entries = materialize_step(
        shingles.groupBy("family", "shingle").agg(
            F.min(size).alias("size"),
            F.max(similarity.largest_partner(size, col("at"))).alias("reach"),
        )
    )
    shared_shingles = materialize_step(
        entries.groupBy("shingle").count().filter("count > 1")
    )
    num_bands = ceil(col("count") / entries_per_band)
    banded_entries = (
        bitmap_prefilter(entries, shared_shingles, "shingle")
        .join(shared_shingles, "shingle")
        .select(
            *entries.columns,
            pmod(xxhash64("family"), num_bands).alias("band"),
            explode(sequence(lit(0), num_bands - 1)).alias("facing"),
        )
    )
    list_id = xxhash64("shingle", least("band", "facing"), greatest("band", "facing"))
    posting_lists = (
        banded_entries.withColumn("list", list_id).drop("shingle").repartition("list")
    )
    hits = posting_lists.sortWithinPartitions("list", "size", desc("reach")).mapInArrow(
        _scan_posting_lists, "host long, guest long, size long"
    )
    pairs = hits.groupBy("host", "guest").agg(
        (count("*") >= similarity.witnesses(F.min(size))).alias("enough")
    )
    candidates = materialize_step(pairs.filter("enough").drop("enough"))
    scratch.release(entries, shared_shingles)
    return candidates


@tidy
def _scan_posting_lists(batches: Batches) -> Batches:
    for batch in rebatch_by_group(batches, "list"):
        list_ids, clusters, sizes, max_partner_sizes, bands, partner_bands = (
            batch[name].to_numpy()
            for name in ("list", "family", "size", "reach", "band", "facing")
        )
        for left, right in iter_size_filtered_pairs(list_ids, sizes, max_partner_sizes):
            is_candidate = (bands[left] == partner_bands[right]) & (
                clusters[left] != clusters[right]
            )
            left = left[is_candidate]
            right = right[is_candidate]
            columns = [
                np.maximum(clusters[left], clusters[right]),
                np.minimum(clusters[left], clusters[right]),
                sizes[left],
            ]
            yield pa.record_batch(columns, ["host", "guest", "size"])


def iter_size_filtered_pairs(
    list_ids: np.ndarray, sizes: np.ndarray, max_partner_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within a posting list where neither entry exceeds the other's maximum partner size.

    Each list must be sorted into blocks of equal size, ascending. A block is ordered by the shingle's position in its
    set, i.e. by descending maximum partner size. A probe can therefore stop at the first block whose size is too large,
    and skip the rest of each block from the first entry whose maximum partner size is too small.
    """
    size_keys = np.cumsum(run_starts(list_ids)) << 40 | sizes
    is_block_start = run_starts(size_keys)
    block_ids = np.cumsum(is_block_start) - 1
    block_starts = np.flatnonzero(is_block_start)
    position_keys = (block_ids << 40) - max_partner_sizes
    scan_ends = np.searchsorted(
        size_keys, size_keys - sizes + max_partner_sizes, "right"
    )
    scan_lengths = scan_ends - np.arange(len(sizes)) - 1
    all_probes = np.flatnonzero(scan_lengths > 0)
    for chunk in slice_by_size(scan_lengths[all_probes], _PAIRS_PER_BATCH):
        probes = all_probes[chunk]
        probe_idx, probed_blocks = expand_ranges(
            block_ids[probes], block_ids[scan_ends[probes] - 1] - block_ids[probes] + 1
        )
        probes = probes[probe_idx]
        starts = np.maximum(block_starts[probed_blocks], probes + 1)
        ends = np.searchsorted(
            position_keys, (probed_blocks << 40) - sizes[probes], "right"
        )
        range_idx, partners = expand_ranges(starts, np.maximum(ends - starts, 0))
        yield probes[range_idx], partners
