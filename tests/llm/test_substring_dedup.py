"""Test substring deduplication against brute-force counts of every byte window."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from playlake.llm import queries
from playlake.llm.substring_dedup import remove_repeated_substrings
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


def assert_matches_brute_force(spark, rows, width, **options):
    result = remove_repeated_substrings(
        documents(spark, rows), width, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )
    assert actual == Counter(remove_duplicate_substrings(rows, width))


def test_min_length_boundary_and_edge_case_rows(spark):
    passage = generate_text(1, 80).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{passage[300:499]}>"),
        (4, f"[{passage[300:499]}]"),
        (5, "a" * 200),
        (6, "b" * 201),
        (7, "xyz" * 30_000),
        (8, f"{generate_text(8, 50)} | {generate_text(8, 50)}"),
        (9, make_edge_case_rows()[-1][1][30_000:70_000]),
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_splitting_skewed_anchors_does_not_change_result(spark):
    rng = random.Random(2)
    boilerplate = generate_text(2, 22)
    padding = ["".join(rng.choices("ab", k=40)) for _ in range(600)]
    rows = [
        (doc_id, padding[doc_id] + boilerplate + padding[-doc_id])
        for doc_id in range(300)
    ]
    assert_matches_brute_force(spark, rows, 180, max_anchor_bytes=1000)


@pytest.mark.parametrize("width", [1, 11])
def test_short_windows(spark, width):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 90))))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(spark, [*rows, (40, "c")], width)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)


def test_substring_dedup_query(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in remove_duplicate_substrings(
            read_stored_rows(small_dir), 200
        )
    ]
    assert collect_multiset(queries.substring_dedup(spark, small_dir)) == Counter(
        expected
    )
