"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm import queries
from playlake.llm.jaccard.answers import derive_overlaps, link_sets
from playlake.llm.jaccard.index import iter_size_filtered_pairs
from playlake.llm.jaccard.join import drop_near_duplicates, find_near_duplicates
from playlake.llm.jaccard.shingles import Similarity
from tests.llm.brute_force import find_jaccard_clusters
from tests.llm.corpus import (
    collect_multiset,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


def assert_matches_brute_force(spark, rows, shingle_size, threshold, **options):
    result = find_near_duplicates(
        documents(spark, rows), Similarity(shingle_size, float(threshold)), **options
    )
    assert collect_multiset(result) == Counter(
        find_jaccard_clusters(rows, shingle_size, threshold)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-1, 1), st.integers(1, 6), st.integers(0, 8)),
        min_size=1,
        max_size=40,
    )
)
def test_block_skipping_preserves_all_candidate_pairs(entries):
    entries.sort(key=lambda entry: (entry[0], entry[1], -entry[2]))
    list_ids, sizes, size_limits = np.array(entries).T
    pairs = [
        pair
        for batch in iter_size_filtered_pairs(list_ids, sizes, size_limits)
        for pair in zip(*batch)
    ]
    assert pairs == [
        (i, j)
        for i, j in combinations(range(len(entries)), 2)
        if list_ids[i] == list_ids[j]
        and sizes[i] <= size_limits[j]
        and sizes[j] <= size_limits[i]
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=4, max_size=9),
    st.integers(1, 4),
)
def test_derived_overlaps_match_intersection_sizes(sets, num_probes):
    overlaps = derive_overlaps(
        [np.array(sorted(shingles)) for shingles in sets], num_probes
    )
    for (i, j), overlap in np.ndenumerate(overlaps):
        assert i == j or overlap == len(sets[i] & sets[j])


def test_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = generate_text(1, 600).split()
    texts = [
        *(" ".join(words[:count]) for count in (103, 88, 72)),
        *(" ".join(words[start : start + 100]) for start in range(480, 120, -6)),
        "Two Words",
        "two\n\twords ",
        "two words more",
        "É",
        "é",
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], 4, "0.85"
    )


def test_large_duplicate_clusters_with_small_group_size(spark):
    base = generate_text(1, 150)
    boilerplate = generate_text(2, 60)
    texts = [
        *[base] * 30,
        *(replace_words(base, seed, 1 + seed % 4) for seed in range(120)),
        *(
            f"{boilerplate} {generate_text(seed, 1 + seed % 14)}"
            for seed in range(200, 280)
        ),
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 4, "0.85", group_size=16)


@pytest.mark.parametrize("threshold", ["0.5", "1"])
def test_dense_random_sets(spark, threshold):
    rng = random.Random(3)
    words = generate_text(3, 160).split()
    rows = [
        (size, " ".join(rng.sample(words[: size + 3], size // 2 + rng.randint(1, 3))))
        for size in range(150)
    ]
    rows += [
        (200 + i, " ".join(rng.sample(words, rng.randint(70, 130)))) for i in range(60)
    ]
    assert_matches_brute_force(spark, rows, 1, threshold, group_size=4)


def test_keeps_smallest_id_per_cluster(spark):
    base = generate_text(1, 200)
    rows = [
        (5, base),
        (3, replace_words(base, 1, 1)),
        (None, base),
        (7, "other"),
        (7, "other"),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_multiset(deduped_df, "doc_id", "key") == Counter(
        (doc_id, "key") for doc_id in (3, 7, 8, 9)
    )


def assert_keeps_first_per_cluster(spark, rows, **options):
    expected = {
        component for _, _, component, _ in find_jaccard_clusters(rows, 5, "0.8")
    }
    assert collect_multiset(
        drop_near_duplicates(documents(spark, rows), **options), "doc_id"
    ) == Counter(zip(expected))


@pytest.fixture
def visits(monkeypatch) -> list[tuple[int, int]]:
    """Record the number of groups (`family` values) and candidate group pairs in each `link_sets` call."""
    calls = []

    def link_sets_spy(members, candidates, **options):
        calls.append((members.select("family").distinct().count(), candidates.count()))
        return link_sets(members, candidates, **options)

    monkeypatch.setattr("playlake.llm.jaccard.join.link_sets", link_sets_spy)
    return calls


def test_deduplicates_large_cluster_with_one_comparison_per_group(spark, visits):
    base = generate_text(1, 200)
    rows = [(doc_id, f"{base} signed{doc_id}") for doc_id in range(160)]
    assert_keeps_first_per_cluster(spark, rows, group_size=4)
    [(num_groups, num_pairs)] = visits
    assert num_pairs < num_groups and num_groups > 30


def test_second_pass_finds_edges_missed_by_first_pass(spark, visits):
    # Each text meets the similarity threshold only with the other text generated from the same seed.
    base = generate_text(1, 200)
    texts = [
        f"{base} {generate_text(seed, 30)} {suffix}"
        for seed in range(2, 42)
        for suffix in ("one", "other")
    ]
    assert_keeps_first_per_cluster(spark, list(enumerate(texts)), group_size=4)
    assert len(visits) == 2


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 5, "0.8")


def test_jaccard_components_query(spark, small_dir):
    expected = find_jaccard_clusters(read_stored_rows(small_dir), 4, "0.85")
    assert collect_multiset(queries.jaccard_components(spark, small_dir)) == Counter(
        expected
    )
