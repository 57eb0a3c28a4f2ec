"""Tests that operators which avoid all-pairs comparison match brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations, product

import pytest

from playlake.operators.cooccurrence import Baskets, count_cooccurring_items
from playlake.operators.nearest import nearest_join, match_within_one_edit
from playlake.operators.similarity import find_similar_sets
from tests.compare import assert_rows, collect_sorted_rows
from tests.samples import make_df

_rng = random.Random(5)
_ITEMS = ["", " ", "\uff5e", "\U0001f3b5", *(f"item {i}" for i in range(16))]

# Includes single-item baskets, duplicate baskets, and two baskets containing all of _ITEMS.
BASKETS = [
    set(_rng.sample(_ITEMS, _rng.choice([1, 2, 3, 5, 8, 12]))) for _ in range(50)
]
BASKETS += [*BASKETS[:5], set(_ITEMS), set(_ITEMS), {"alone"}]


@pytest.fixture
def memberships(spark):
    return make_df(
        spark,
        [(n, item) for n, basket in enumerate(BASKETS) for item in basket],
        "basket int, item string",
    )


@pytest.mark.parametrize(("min_support", "short_basket"), [(1, 2), (4, 2), (4, 100)])
def test_frequent_itemsets_match_brute_force(memberships, min_support, short_basket):
    counts = Counter(
        itemset
        for basket in BASKETS
        for size in (2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (*(*itemset, None)[:3], count)
        for itemset, count in counts.items()
        if count >= min_support
    ]
    assert_rows(
        Baskets(memberships, min_support, short_basket).pairs_and_triples(), expected
    )


def test_large_basket_is_counted_without_enumerating_pairs(spark):
    # Enumerating this basket's pairs would produce 5 billion rows.
    large_basket_df = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    df = large_basket_df.union(
        make_df(
            spark,
            [(1, 5), (1, 6), (2, 5), (2, 6), (2, -1)],
            "basket bigint, item bigint",
        )
    )
    assert_rows(Baskets(df, min_support=3).pairs_and_triples(), [(5, 6, None, 3)])
    assert_rows(
        count_cooccurring_items(df).groupBy("partners").count(),
        [(2, 1), (99_999, 99_998), (100_000, 2)],
    )


def test_counts_distinct_cooccurring_items(memberships):
    cooccurring = {
        item: set().union(*(basket for basket in BASKETS if item in basket))
        for item in [*_ITEMS, "alone"]
    }
    assert_rows(
        count_cooccurring_items(memberships),
        [(item, len(items) - 1) for item, items in cooccurring.items()],
    )


@pytest.mark.parametrize(("threshold", "min_size"), [(0.5, 1), (0.6, 3), (1.0, 1)])
def test_similar_sets_match_brute_force_jaccard(memberships, threshold, min_size):
    sets = [
        (basket_id, basket)
        for basket_id, basket in enumerate(BASKETS)
        if len(basket) >= min_size
    ]
    pairs = [
        (m, n, len(a & b), len(a & b) / len(a | b))
        for (m, a), (n, b) in combinations(sets, 2)
    ]
    expected = [pair for pair in pairs if pair[3] >= threshold]
    assert expected
    assert_rows(
        find_similar_sets(memberships.toDF("owner", "item"), threshold, min_size),
        expected,
    )


@pytest.mark.parametrize("end_chars", [1, 2, 32])
def test_finds_all_matches_within_one_edit(spark, monkeypatch, end_chars):
    monkeypatch.setattr("playlake.operators.nearest._END_CHARS", end_chars)

    def is_within_one_edit(a: str, b: str) -> bool:
        return any(
            a[:i] == b[:i]
            and (a[i + 1 :] in (b[i:], b[i + 1 :]) or a[i:] == b[i + 1 :])
            for i in range(len(a) + 1)
        )

    words = [
        "".join(letters)
        for size in range(7)
        for letters in product("a\U0001f3b5", repeat=size)
    ]
    probe_df = make_df(
        spark, [(1, word) for word in words] + [(2, "a")], "key int, heard string"
    )
    target_df = make_df(spark, [(1, word) for word in words], "key int, title string")
    expected = [
        (1, a, b, int(a != b))
        for a, b in product(words, words)
        if is_within_one_edit(a, b)
    ]
    assert_rows(
        match_within_one_edit(probe_df, target_df, ["key"], "heard", "title"), expected
    )


@pytest.mark.parametrize("ends", [1, 40])
def test_shared_prefix_and_suffix_do_not_cause_all_pairs_comparison(spark, ends):
    # An all-pairs join would require 900 million comparisons.
    title_expr = f"repeat('<', {ends}) || repeat(string(id + 10000), 2) || repeat('>', {ends}) AS title"
    titles_df = spark.range(30_000).selectExpr("1 AS key", title_expr)
    matches_df = match_within_one_edit(
        titles_df.toDF("key", "heard"), titles_df, ["key"], "heard", "title"
    )
    assert_rows(matches_df.groupBy("edits").count(), [(0, 30_000)])


def test_nearest_join_finds_closest_target_within_tolerance(spark):
    extremes = [math.nan, math.inf, -math.inf, 1e300]
    probe_values = [i / 4 for i in range(-40, 80)] + extremes
    target_values = [-4.0, 0.0, 0.25, 3.75, 4.0, 12.0, *extremes]
    probe_df = make_df(
        spark, [(1, value) for value in probe_values], "key int, asked double"
    )
    target_df = make_df(
        spark,
        [(1, value) for value in target_values] + [(2, 8.0)],
        "key int, offered double",
    )
    matches = collect_sorted_rows(
        nearest_join(probe_df, target_df, ["key"], "asked", "offered", within=2.0)
    )
    for value in probe_values:
        min_distance = min(
            (
                abs(target - value)
                for target in target_values
                if abs(target - value) <= 2
            ),
            default=None,
        )
        assert (
            min(
                (abs(target - probe) for _, probe, target in matches if probe == value),
                default=None,
            )
            == min_distance
        )
