"""Tests for suffix sorting, checked against a naive sort of the suffixes."""

from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm.suffixes import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    BlockwiseSorter,
    lcp_array,
    suffix_array,
)

# Long periodic segments produce common prefixes much longer than the difference cover period.
REPEATED_SEGMENTS = st.lists(
    st.tuples(st.text("ab\0é", max_size=5), st.integers(1, 90)), max_size=5
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    order = suffix_array(np.array(symbols, np.int64))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected_lcp = [
        len(commonprefix([symbols[i:], symbols[j:]]))
        for i, j in pairwise([len(symbols), *order])
    ]
    assert lcp_array(np.array(symbols, np.int64), order).tolist() == expected_lcp


@settings(deadline=None, database=None, max_examples=60)
@given(REPEATED_SEGMENTS, st.integers(1, 200))
def test_buckets_are_bounded_and_in_suffix_order(segments, bucket_size):
    text = "".join(segment * repeats for segment, repeats in segments).encode()
    buckets = list(
        BlockwiseSorter(np.frombuffer(text, np.uint8)).buckets(
            np.arange(len(text)), bucket_size
        )
    )
    assert all(len(bucket) <= bucket_size for bucket in buckets)
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
