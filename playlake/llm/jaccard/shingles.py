"""Word shingling and the global shingle ordering used for prefix filtering.

The similarity join is exact under any ordering, but is faster when rare shingles come first. The most frequent
shingles are counted and sorted last. The rest are sorted longest first, since long words tend to be rare.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, least, lit, log2
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from playlake.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    byte_lengths,
    mix_bits,
    slice_by_size,
    run_starts,
    tidy,
)
from playlake.llm.frames import KEY_TYPE, materialize_step
from playlake.storage import scratch

# Maximum number of shingles in the broadcast frequency table.
MAX_FREQUENT_SHINGLES = 1 << 20

# Number of shingles a task buffers for counting, and the minimum document frequency it reports from each buffer.
_CENSUS_SHINGLES, _CENSUS_DOCUMENTS = 1 << 21, 3

# Block sizes for profiling and hashing, and the maximum word length for vectorized hashing.
_BLOCK_BYTES = 2 << 20
_HASHED_BYTES = 1 << 16
_SHORT_WORD_BYTES = 32

# Shingles are encoded as integers: `max(_LONGEST - length, 0)` in the high bits, a hash in the low `_HASH_BITS`.
_LONGEST, _HASH_BITS = 63, 57

# The prefix filter requires one extra match per this many shingles of minimum overlap.
_WITNESS_STRIDE = 40

_PROFILES = f"doc_id long, key {KEY_TYPE}, n_bytes long, size long, digest binary, seed long, prefix array<long>"

Number = TypeVar("Number", int, Column)


def _int_divide(dividend: Number, divisor: int) -> Number:
    return (
        call_function("div", dividend, lit(divisor))
        if isinstance(dividend, Column)
        else dividend // divisor
    )


class Similarity:
    """Match criterion: sets of `words`-word shingles with an exact Jaccard similarity of at least `threshold`."""

    def __init__(self, words: int = 5, threshold: float = 0.8):
        fraction = Fraction(threshold).limit_denominator(1_000_000)
        if words < 1 or not 0 < fraction <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )
        self.words = words
        self.ratio = fraction.as_integer_ratio()

    def least_overlap(self, size: Number) -> Number:
        """Return the minimum number of shingles a set of this size shares with any matching set."""
        numerator, denominator = self.ratio
        return _int_divide(size * numerator + denominator - 1, denominator)

    def witnesses(self, size: Number) -> Number:
        """Return the prefix overlap the index is guaranteed to find for matching sets of at least this size."""
        return 1 + _int_divide(self.least_overlap(size), _WITNESS_STRIDE)

    def prefix_length(self, size: int) -> int:
        """Return the prefix length needed to guarantee the required prefix overlap."""
        return size - self.least_overlap(size) + self.witnesses(size)

    def largest_partner(self, size: Column, position: Column) -> Column:
        """Return the largest candidate size for which the shingle at 0-based `position` counts as a prefix match."""
        numerator, denominator = self.ratio
        max_overlap = least(size, size - position + self.witnesses(size) - 1)
        return _int_divide(max_overlap * (numerator + denominator), numerator) - size


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingles of each text as sorted integers, longest shingle first.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    for block in slice_by_size(byte_lengths(texts), _HASHED_BYTES):
        values = texts[block].to_pylist()
        starts, lengths, hashes = _words(b" ".join([b"", *values, b" " * 8]).lower())
        shingles = _shingles(lengths, hashes, width)
        doc_boundaries = np.searchsorted(
            starts, np.cumsum([0, *(len(value) + 1 for value in values)])
        )
        for start, stop in pairwise(doc_boundaries.tolist()):
            if stop - start >= width:
                doc_shingles = np.sort(shingles[start : stop - width + 1])
                yield doc_shingles[run_starts(doc_shingles)]
            else:
                yield _shingles(
                    lengths[start:stop], hashes[start:stop], max(stop - start, 1)
                )


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's offset, length and hash. `data` must have one leading and eight trailing spaces."""
    codes = np.frombuffer(data, np.uint8)
    boundaries = np.flatnonzero(
        run_starts((codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D)))
    )
    starts = boundaries[1::2]
    lengths = boundaries[2::2] - boundaries[1::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.view(np.uint64) * HASH_MULTIPLIER
    pending = np.arange(len(starts))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0).view(np.uint64)
        hashes[pending] = mix_bits(
            mix_bits(
                hashes[pending] ^ uint64_view[starts[pending] + offset] << excess_bits
            )
        )
        pending = pending[lengths[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return starts, lengths, hashes


def _shingles(lengths: np.ndarray, hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(hashes) - width + 1, 0)
    combined, length = hashes[:count], lengths[:count]
    for i in range(1, width):
        combined = combined * HASH_MULTIPLIER + hashes[i : i + count]
        length = length + lengths[i : i + count]
    return np.maximum(_LONGEST - length, 0) << _HASH_BITS | (
        combined >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)


def compute_profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the `size`, `digest`, ordered `prefix` and `seed` of each document's shingle set.

    Expects `doc_id`, `key` and `bytes` columns. The seed is a MinHash, so highly similar sets usually share it.
    """
    frequencies = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(texts, similarity.words)
    )

    @tidy
    def profile_partition(batches: Batches) -> Batches:
        for batch in batches:
            for block in slice_by_size(byte_lengths(batch["bytes"]), _BLOCK_BYTES):
                yield _profile_block(batch[block], similarity, *frequencies.value)

    profiles = materialize_step(texts.mapInArrow(profile_partition, _PROFILES))
    frequencies.unpersist()
    return profiles


def _profile_block(
    block: pa.RecordBatch,
    similarity: Similarity,
    frequent_shingles: np.ndarray,
    log_counts: np.ndarray,
) -> pa.RecordBatch:
    sizes, digests, seeds, prefixes = [], [], [], []
    for shingles in shingle_sets(block["bytes"], similarity.words):
        indices = np.searchsorted(frequent_shingles, shingles)
        log_count = log_counts[indices] * (frequent_shingles[indices] == shingles)
        # Take the MinHash over the majority group (frequent or rare shingles), so that boilerplate does not
        # group unrelated documents and small edits do not separate near-duplicates.
        mostly_frequent = 2 * np.count_nonzero(log_count) > len(shingles)
        hashes = shingles[(log_count > 0) == mostly_frequent] & (1 << _HASH_BITS) - 1
        sizes.append(len(shingles))
        digests.append(xxh3_128_digest(shingles))
        seeds.append(hashes.min(initial=1 << _HASH_BITS))
        prefixes.append(
            shingles[
                np.argsort(log_count, kind="stable")[
                    : similarity.prefix_length(len(shingles))
                ]
            ]
        )
    columns = [
        block["doc_id"],
        block["key"],
        byte_lengths(block["bytes"]),
        sizes,
        digests,
        seeds,
    ]
    names = ["doc_id", "key", "n_bytes", "size", "digest", "seed", "prefix"]
    return pa.record_batch([*columns, pa.array(prefixes, pa.list_(pa.int64()))], names)


def _find_frequent_shingles(
    texts: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `MAX_FREQUENT_SHINGLES` sorted shingles and their log2 counts, followed by a sentinel."""
    partials = texts.select("bytes").mapInArrow(
        partial(_count_shingles, width=width), "shingle long, documents long"
    )
    counts = materialize_step(
        partials.groupBy("shingle").agg(
            log2(F.sum("documents")).cast("byte").alias("level")
        )
    )
    remaining, min_level = MAX_FREQUENT_SHINGLES, 64
    for level, shingles in sorted(
        counts.groupBy("level").count().collect(), reverse=True
    ):
        if (remaining := remaining - shingles) >= 0:
            min_level = level
    table = counts.filter(col("level") >= min_level).toArrow().sort_by("shingle")
    scratch.release(counts)
    shingles = table["shingle"].to_numpy()
    log_counts = table["level"].to_numpy()
    return np.append(shingles, np.iinfo(np.int64).max), np.append(
        log_counts, np.int8(0)
    )


@tidy
def _count_shingles(batches: Batches, width: int) -> Batches:
    doc_sets = (s for batch in batches for s in shingle_sets(batch["bytes"], width))
    lag = _CENSUS_DOCUMENTS - 1
    for first_set in doc_sets:
        buffer, buffer_size = [first_set], len(first_set)
        while (
            buffer_size < _CENSUS_SHINGLES
            and (next_set := next(doc_sets, None)) is not None
        ):
            buffer.append(next_set)
            buffer_size += len(next_set)
        shingles = np.concatenate(buffer)
        shingles.sort()
        frequent, counts = np.unique(
            shingles[lag:][shingles[lag:] == shingles[:-lag]], return_counts=True
        )
        yield pa.record_batch([frequent, counts + lag], ["shingle", "documents"])
