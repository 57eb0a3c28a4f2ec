"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from playlake.llm.batches import (
    Batches,
    byte_lengths,
    buffer_to_binary,
    slice_by_size,
    expand_ranges,
    tidy,
)
from playlake.llm.frames import materialize_step, text_or_empty
from playlake.llm.vocabulary import BLOCK_BYTES, Vocabulary

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    Only a document's first piece can be shorter than `capacity`. Returns `doc_id`, `piece` (0-based), `start` (token
    offset in the document), `length`, and `token_ids` as little-endian uint32 values. Does not shuffle.

    A null or empty text produces one piece containing only `eos_id`. Each row is processed independently,
    including duplicate rows and rows with null ids.
    """

    @tidy
    def tokenize(batches: Batches) -> Batches:
        encoder = vocabulary.encoder()
        for batch in batches:
            for block in slice_by_size(byte_lengths(batch["text"]), BLOCK_BYTES):
                yield _split_block(
                    batch["doc_id"][block],
                    encoder.encode(batch["text"][block]),
                    eos_id,
                    capacity,
                )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(tokenize, _PIECES_SCHEMA)


def _split_block(
    doc_ids: pa.Array, encoded: pa.LargeListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    token_counts = encoded.value_lengths().to_numpy() + 1
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(token_counts - 1), eos_id
    ).astype("<u4", copy=False)
    piece_counts = -(-token_counts // capacity)
    row, piece = expand_ranges(0, piece_counts)
    end = token_counts[row] - (piece_counts[row] - 1 - piece) * capacity
    length = np.minimum(end, capacity)
    columns = [
        doc_ids.take(row),
        piece.astype(np.int32),
        end - length,
        length,
        buffer_to_binary(ids, ids.itemsize * length),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])


def pack_best_fit(
    pieces: DataFrame, capacity: int, open_bins: int = 4096, lane_pieces: int = 65_536
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, leaving no gaps between pieces.

    Full-length pieces form their own sequences and are not shuffled. The rest are hashed into buckets (lanes) of
    about `lane_pieces` rows, each packed in one pass with at most `open_bins` open sequences. A lane is processed
    in groups of about `open_bins` pieces, longest first, which wastes as little capacity as a global sort.

    Other columns are preserved; existing `sequence_id` and `offset` columns are replaced. Ties go to the most
    recently used sequence. Duplicate rows are packed separately. Raises `ValueError` if a `length` is null or
    not between 1 and `capacity`.
    """
    length = col("piece.length")
    piece_struct = struct(
        *(col(f"`{name}`") for name in pieces.drop("sequence_id", "offset").columns)
    )
    # Materialize the generated ids so they stay stable across task retries and recomputation.
    indexed = materialize_step(
        pieces.select(
            piece_struct.alias("piece"), monotonically_increasing_id().alias("number")
        )
    )
    n_total, n_valid, n_short = indexed.agg(
        count("*"), count_if(length.between(1, capacity)), count_if(length < capacity)
    ).first()
    if n_valid < n_total:
        raise ValueError(
            f"{n_total - n_valid} pieces do not have a length from 1 to {capacity}"
        )
    n_buckets = max(1, math.ceil(n_short / lane_pieces))
    n_sort_groups = max(1, math.ceil(n_short / n_buckets / open_bins))
    bucketed = indexed.filter(length < capacity).withColumn(
        "lane", pmod(xxhash64("number"), lit(n_buckets))
    )
    sorted_pieces = bucketed.repartition(n_buckets, "lane").sortWithinPartitions(
        "lane", pmod(F.hash("number"), lit(n_sort_groups)), length.desc(), "number"
    )
    schema = (
        StructType([indexed.schema["piece"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    packed = sorted_pieces.mapInArrow(
        partial(_pack_lanes, capacity=capacity, open_bins=open_bins), schema
    )
    full_pieces = indexed.filter(length == capacity).select(
        "piece", "number", lit(0).cast("long")
    )
    return packed.union(full_pieces).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `length`, per-piece `doc_ids` and `offsets`, and all `token_ids`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate("parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "token_ids"
        ),
    )


class OpenBins:
    """Tracks up to `limit` open sequences. Bit `n` of a bitset is set if one has exactly `n` tokens of free space."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._rooms, self._count = 0, 0
        self._by_room: dict[int, list[int]] = {}

    def __len__(self) -> int:
        return self._count

    def place(self, length: int, new_id: int) -> tuple[int, int]:
        """Add a piece to the best-fitting sequence and return the sequence id and offset.

        If none fits, open `new_id`, first evicting the fullest sequence if the limit has been reached.
        """
        if candidate_mask := self._rooms >> length << length:
            free_space, sequence_id = self._take_fullest(candidate_mask)
        else:
            if self._count == self._limit:
                self._take_fullest(self._rooms)
            free_space, sequence_id = self._capacity, new_id
        if remaining := free_space - length:
            self._by_room.setdefault(remaining, []).append(sequence_id)
            self._rooms |= 1 << remaining
            self._count += 1
        return sequence_id, self._capacity - free_space

    def _take_fullest(self, candidate_mask: int) -> tuple[int, int]:
        free_space = (candidate_mask & -candidate_mask).bit_length() - 1
        sequence_id = self._by_room[free_space].pop()
        if not self._by_room[free_space]:
            self._rooms ^= 1 << free_space
        self._count -= 1
        return free_space, sequence_id


@tidy
def _pack_lanes(batches: Batches, capacity: int, open_bins: int) -> Batches:
    """Pack each lane independently. A sequence's id is the `number` of its first piece."""
    current_lane, bins = None, None
    for batch in batches:
        assignments = np.empty((2, len(batch)), np.int64)
        columns = (batch["lane"], batch["piece"].field("length"), batch["number"])
        for row, (lane, length, piece_id) in enumerate(
            zip(*(column.to_numpy().tolist() for column in columns))
        ):
            if lane != current_lane:
                current_lane = lane
                bins = OpenBins(capacity, open_bins)
            assignments[:, row] = bins.place(length, piece_id)
        yield pa.record_batch(
            [batch["piece"], *assignments], ["piece", "sequence_id", "offset"]
        )
