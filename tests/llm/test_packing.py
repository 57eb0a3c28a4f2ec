"""Test that chunking and packing preserve all tokens, fill sequences densely without gaps, and bound open bins."""

import random
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pytest

from playlake.llm import queries
from playlake.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    pack_best_fit,
)
from playlake.llm.vocabulary import Vocabulary
from tests.llm.brute_force import token_ids
from tests.llm.corpus import documents, make_edge_case_rows, read_stored_rows


def split_into_token_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = [*token_ids(queries.TRAINING_VOCABULARY, text), 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, struct.pack(
                f"<{end - start}I", *ids[start:end]
            )


def count_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(size <= capacity for size in sequence_lengths.values())
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, queries.TRAINING_VOCABULARY, word_by_word=True)


def test_open_bins_match_reference_best_fit():
    rng = random.Random(1)
    bins = OpenBins(50, 4)
    reference_bins = []
    for i in range(3000):
        length = rng.randint(1, 50)
        candidates = [entry for entry in reference_bins if entry[0] >= length]
        free_space, sequence_id = min(
            candidates, key=lambda entry: entry[0], default=(50, i)
        )
        if candidates or len(reference_bins) == 4:
            reference_bins.remove(
                min(candidates or reference_bins, key=lambda entry: entry[0])
            )
        if free_space > length:
            reference_bins.insert(0, (free_space - length, sequence_id))
        assert (
            bins.place(length, i) == (sequence_id, 50 - free_space)
            and len(bins) == len(reference_bins) <= 4
        )


def test_edge_case_rows_round_trip_through_sequences(spark, vocabulary):
    packed_df = pack_best_fit(
        tokenize_and_split(documents(spark, make_edge_case_rows()), vocabulary, 2, 300),
        300,
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(packed_rows, 300) == len(sequences)
    actual = Counter(
        (
            *row[:4],
            bytes(
                sequences[row.sequence_id].token_ids[
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            ),
        )
        for row in packed_rows
    )
    assert actual == Counter(split_into_token_chunks(make_edge_case_rows(), 300))


def test_multiple_shards_with_duplicate_rows_and_conflicting_columns(spark):
    chunks_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 25, pmod(hash(id), 100) + 1) AS length",
        "'x' AS offset",
        "1 AS number",
        "2 AS lane",
    )
    packed_rows = pack_best_fit(
        chunks_df, 100, open_bins=256, lane_pieces=1500
    ).collect()
    assert len(packed_rows) == 6000 and {
        (row.number, row.lane) for row in packed_rows
    } == {(1, 2)}
    assert count_sequences(packed_rows, 100) <= 1.02 * best_fit_decreasing(
        [row.length for row in packed_rows], 100
    )


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(spark.sql("SELECT explode(array(5, 0, 11, NULL)) AS length"), 10)


def test_empty_input(spark, vocabulary):
    assert pack_best_fit(
        tokenize_and_split(documents(spark, []), vocabulary, 2, 300), 300
    ).isEmpty()


def test_packed_pieces_query(spark, small_dir):
    packed_rows = queries.packed_pieces(spark, small_dir).collect()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in split_into_token_chunks(read_stored_rows(small_dir), 1024)
    ]
    assert Counter(row[:5] for row in packed_rows) == Counter(expected)
    assert count_sequences(packed_rows, 1024) <= best_fit_decreasing(
        [row.length for row in packed_rows], 1024
    )
