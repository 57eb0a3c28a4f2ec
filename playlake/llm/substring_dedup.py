"""Exact substring deduplication across a corpus, using blockwise suffix arrays.

A window is a substring of `min_bytes` bytes. Its anchor is its minimizer: the smallest hash of the shorter
substrings it contains. Identical windows have the same anchor, so the corpus can be partitioned by anchor into
independently sorted blocks. Windows whose anchor occurs only once are unique and are never shuffled.
Consecutive windows with the same anchor are shuffled together as one segment. Hashes only determine
partitioning; duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)

from playlake.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    byte_lengths,
    buffer_to_binary,
    binary_to_buffer,
    mix_bits,
    slice_by_size,
    expand_ranges,
    run_starts,
    rebatch_by_group,
)
from playlake.llm.frames import KEY_TYPE, document_key, materialize_step, text_bytes
from playlake.llm.suffixes import BlockwiseSorter
from playlake.storage import scratch

# Long enough that an anchor is unlikely to recur by chance.
_ANCHOR_BYTES = 64

# Each split of a skewed anchor divides the number of candidate anchors per window by this factor.
_NARROWING = 6

# Windows hashed per chunk, bytes per block, and suffixes sorted per bucket.
_PIECE_WINDOWS = 1 << 15
_BLOCK_BYTES = 1 << 18
_BUCKET_SUFFIXES = 1 << 14

_LOW_32_MASK = np.uint64(0xFFFFFFFF)

_LOCATIONS_SCHEMA = f"key {KEY_TYPE}, start int, size int, anchor long, occurrences int"
_SEGMENTS_SCHEMA = f"key {KEY_TYPE}, start int, anchor long, bytes binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, max_anchor_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never
    cross document boundaries. Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans`
    (end exclusive) and the `kept` bytes, which may be cut mid-character. A skewed anchor, one with more than
    `max_anchor_bytes` of distinct segments, is split using longer anchors until it fits in a task.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Long texts are hashed in chunks.
    Duplicate rows count as repeats of each other. Ids may be null or duplicated.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        text_bytes().alias("bytes"),
    )
    choices = min_bytes - min(_ANCHOR_BYTES, (min_bytes + 2) // 3) + 1
    segments = _segments_with_shared_anchors(texts.drop("doc_id"), min_bytes, choices)
    temp_tables, unskewed_segments = [segments], []
    while choices > 1:
        anchor_sizes = (
            segments.select("anchor", "digest", "size")
            .distinct()
            .groupBy("anchor")
            .agg(F.sum("size").alias("n"))
        )
        skewed_anchors = materialize_step(
            anchor_sizes.filter(col("n") > max_anchor_bytes).select("anchor")
        )
        temp_tables.append(skewed_anchors)
        if skewed_anchors.isEmpty():
            break
        choices = max(1, choices // _NARROWING)
        unskewed_segments.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        split_segments = partial(_extract_segments, window=min_bytes, choices=choices)
        segments = _materialize_segments(
            segments.join(skewed_anchors, "anchor", "left_semi").mapInArrow(
                split_segments, _SEGMENTS_SCHEMA
            )
        )
        temp_tables.append(segments)
    repeats = materialize_step(
        _find_repeated_spans(
            reduce(DataFrame.unionByName, unskewed_segments, segments), min_bytes
        )
    )
    scratch.release(*temp_tables)
    return (
        texts.join(repeats, "key", "left")
        .select("doc_id", "bytes", "spans")
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _segments_with_shared_anchors(
    texts: DataFrame, window: int, choices: int
) -> DataFrame:
    locations = materialize_step(
        texts.mapInArrow(
            partial(_locate_segments, window=window, choices=choices), _LOCATIONS_SCHEMA
        )
    )
    shared_anchors = materialize_step(
        locations.groupBy("anchor")
        .agg(F.sum("occurrences").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    locations_by_doc = locations.join(shared_anchors, "anchor", "left_semi").groupBy(
        "key"
    )
    candidates = materialize_step(
        locations_by_doc.agg(
            sort_array(collect_set(struct("start", "size", "anchor"))).alias("segments")
        )
    )
    scratch.release(locations, shared_anchors)
    segments = _materialize_segments(
        texts.join(candidates, "key").mapInArrow(_cut, _SEGMENTS_SCHEMA)
    )
    scratch.release(candidates)
    return segments


def _materialize_segments(segments: DataFrame) -> DataFrame:
    digest = unhex(substring(sha2("bytes", 256), 1, 32))
    return materialize_step(
        segments.withColumns({"digest": digest, "size": octet_length("bytes")})
    )


def _find_repeated_spans(segments: DataFrame, window: int) -> DataFrame:
    """Return the `spans` of repeated windows per document. Duplicate segments are counted and sorted only once."""
    distinct_segments = segments.groupBy("anchor", "digest", "bytes").agg(
        count("*").alias("copies")
    )
    blocks = distinct_segments.repartition("anchor").sortWithinPartitions("anchor")
    segment_spans = blocks.mapInArrow(
        partial(_find_repeats_in_batches, window=window),
        "digest binary, first int, last int",
    )
    span = expr("struct(start + first AS start, start + last AS end)")
    doc_spans = segments.select("key", "start", "digest").join(segment_spans, "digest")
    return doc_spans.groupBy("key").agg(sort_array(collect_set(span)).alias("spans"))


def _rolling_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash the `length`-byte substring at each position by combining the hashes of its two halves."""
    width = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
        np.uint64
    )
    while width < length:
        step = min(width, length - width)
        hashes = mix_bits(hashes[:-step]) * HASH_MULTIPLIER + hashes[step:]
        width = width + step
    return mix_bits(hashes)


def _sliding_argmin(hashes: np.ndarray, choices: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `choices` hashes, by their upper 32 bits."""
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < choices:
        step = min(width, choices - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima & _LOW_32_MASK


def _segment_texts(
    texts: pa.Array, window: int, choices: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split texts into segments, yielding arrays of row index, start, size, anchor and anchor occurrence count."""
    data, offsets = binary_to_buffer(texts)
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    rows, chunk_numbers = expand_ranges(0, -(-window_counts // _PIECE_WINDOWS))
    chunk_offsets = chunk_numbers * _PIECE_WINDOWS
    chunk_sizes = (
        np.minimum(window_counts[rows] - chunk_offsets, _PIECE_WINDOWS) + window - 1
    )
    for part in slice_by_size(chunk_sizes, _PIECE_WINDOWS):
        buffer = _gather_bytes(
            data, offsets[rows[part]] + chunk_offsets[part], chunk_sizes[part]
        )
        ends = np.cumsum(chunk_sizes[part])
        starts = ends - chunk_sizes[part]
        hashes = _rolling_hashes(buffer, window - choices + 1)
        anchor_positions = _sliding_argmin(hashes, choices)
        is_run_start = run_starts(anchor_positions)
        is_run_start[starts] = True
        positions = np.flatnonzero(is_run_start)
        positions = positions[
            positions + window <= ends[np.searchsorted(ends, positions, "right")]
        ]
        chunk_indices = np.searchsorted(ends, positions, "right")
        anchor = hashes[anchor_positions[positions]].view(np.int64)
        first_indices = np.flatnonzero(run_starts(anchor) | run_starts(chunk_indices))
        occurrences = np.diff(first_indices, append=len(positions))
        positions = positions[first_indices]
        chunk_indices = chunk_indices[first_indices]
        size = (
            np.minimum(
                np.append(positions[1:] + window - 1, len(buffer)), ends[chunk_indices]
            )
            - positions
        )
        yield rows[part][chunk_indices], positions - starts[
            chunk_indices
        ] + chunk_offsets[part][chunk_indices], size, anchor[first_indices], occurrences


def _gather_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> bytes:
    view = memoryview(data)
    return b"".join(
        [
            view[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
    )


def _to_int32_array(values: np.ndarray) -> pa.Array:
    return pa.array(values, pa.int32())


def _locate_segments(batches: Batches, window: int, choices: int) -> Batches:
    for batch in batches:
        if parts := list(_segment_texts(batch["bytes"], window, choices)):
            row, start, size, anchor, occurrences = map(np.concatenate, zip(*parts))
            columns = [
                batch["key"].take(row),
                _to_int32_array(start),
                _to_int32_array(size),
                anchor,
                _to_int32_array(occurrences),
            ]
            yield pa.record_batch(
                columns, ["key", "start", "size", "anchor", "occurrences"]
            )


def _segment_batch(
    keys: pa.Array, start: np.ndarray, anchor: np.ndarray, segment_bytes: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        [keys, _to_int32_array(start), anchor, segment_bytes],
        ["key", "start", "anchor", "bytes"],
    )


def _cut(batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = binary_to_buffer(batch["bytes"])
        row = batch["segments"].value_parent_indices().to_numpy()
        start, size, anchor = (
            field.to_numpy() for field in batch["segments"].flatten().flatten()
        )
        for part in slice_by_size(size, _BLOCK_BYTES):
            segment_bytes = buffer_to_binary(
                _gather_bytes(data, offsets[row[part]] + start[part], size[part]),
                size[part],
            )
            yield _segment_batch(
                batch["key"].take(row[part]), start[part], anchor[part], segment_bytes
            )


def _extract_segments(batches: Batches, window: int, choices: int) -> Batches:
    for batch in batches:
        data, offsets = binary_to_buffer(batch["bytes"])
        for row, start, size, anchor, _ in _segment_texts(
            batch["bytes"], window, choices
        ):
            segment_bytes = buffer_to_binary(
                _gather_bytes(data, offsets[row] + start, size), size
            )
            yield _segment_batch(
                batch["key"].take(row),
                batch["start"].to_numpy()[row] + start,
                anchor,
                segment_bytes,
            )


def _find_repeats_in_batches(batches: Batches, window: int) -> Batches:
    for batch in rebatch_by_group(batches, "anchor"):
        # Skip sorting when an anchor's only segment is duplicated: all of its windows are known repeats.
        is_group_start = run_starts(batch["anchor"].to_numpy())
        skip_sort = (
            is_group_start
            & np.roll(is_group_start, -1)
            & (batch["copies"].to_numpy() > 1)
        )
        duplicates = batch.filter(skip_sort)
        to_sort = batch.filter(~skip_sort)
        yield _span_batch(
            duplicates["digest"],
            np.zeros(len(duplicates), np.int64),
            byte_lengths(duplicates["bytes"]),
        )
        group_offsets = np.append(
            np.flatnonzero(run_starts(to_sort["anchor"].to_numpy())), len(to_sort)
        )
        for part in slice_by_size(
            np.add.reduceat(byte_lengths(to_sort["bytes"]), group_offsets[:-1]),
            _BLOCK_BYTES,
        ):
            yield _find_repeated_windows(
                to_sort[group_offsets[part.start] : group_offsets[part.stop]], window
            )


def _find_repeated_windows(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return segment-relative spans of repeated windows by comparing adjacent entries in the block's suffix array."""
    data, offsets = binary_to_buffer(block["bytes"])
    segment_indices, starts = expand_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[starts] = block["copies"].to_numpy()[segment_indices] > 1
    sorter, order = BlockwiseSorter(data), starts[:0]
    for bucket in sorter.buckets(starts, _BUCKET_SUFFIXES):
        order = np.concatenate([order[-1:], bucket])
        matches_next = sorter.same_as_next(order, window)
        is_repeated[order[:-1][matches_next]] = is_repeated[order[1:][matches_next]] = (
            True
        )
    segment_indices = segment_indices[is_repeated[starts]]
    starts = starts[is_repeated[starts]]
    first_indices = np.flatnonzero(
        run_starts(segment_indices) | run_starts(starts - np.arange(len(starts)))
    )
    span_starts = starts[first_indices] - offsets[segment_indices[first_indices]]
    span_ends = span_starts + np.diff(first_indices, append=len(starts)) + window - 1
    return _span_batch(
        block["digest"].take(segment_indices[first_indices]), span_starts, span_ends
    )


def _span_batch(
    digests: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [digests, _to_int32_array(starts), _to_int32_array(ends)],
        ["digest", "first", "last"],
    )


def _remove_spans(batches: Batches) -> Batches:
    """Merge overlapping or adjacent spans and remove them from the text. Spans must be sorted."""
    for batch in (
        input_batch[part]
        for input_batch in batches
        for part in slice_by_size(byte_lengths(input_batch["bytes"]), _BLOCK_BYTES)
    ):
        data, offsets = binary_to_buffer(batch["bytes"])
        row, _ = expand_ranges(
            0, batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        start, end = (field.to_numpy() for field in batch["spans"].flatten().flatten())
        is_new_span = run_starts(row) | (start > np.roll(end, 1))
        row = row[is_new_span]
        start = start[is_new_span]
        end = end[np.roll(is_new_span, -1)]
        keep_mask = np.ones(len(data), bool)
        for span_start, span_end in zip(
            (offsets[row] + start).tolist(), (offsets[row] + end).tolist()
        ):
            keep_mask[span_start:span_end] = False
        span_offsets = np.searchsorted(row, np.arange(len(offsets)))
        output_offsets = offsets - np.append(0, np.cumsum(end - start))[span_offsets]
        spans = pa.StructArray.from_arrays(
            [_to_int32_array(start), _to_int32_array(end)], ["start", "end"]
        )
        output_bytes = buffer_to_binary(data[keep_mask], np.diff(output_offsets))
        columns = [
            batch["doc_id"],
            np.diff(offsets),
            pa.ListArray.from_arrays(_to_int32_array(span_offsets), spans),
            output_bytes,
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
