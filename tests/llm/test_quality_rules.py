"""Test repetition metrics against brute-force n-gram counts, and the quality thresholds applied to them."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm import queries
from playlake.llm.quality_rules import (
    evaluate_quality,
    filter_by_quality,
    find_maximal_repeats,
    compute_block_metrics,
)
from tests.compare import physical_plan
from tests.llm.brute_force import compute_repetition_stats
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

METRIC_COLUMNS = list(compute_repetition_stats(""))


def expected_metrics(rows):
    return Counter(
        (doc_id, *compute_repetition_stats(text).values()) for doc_id, text in rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aé#  \n\x0b\x1c", max_size=120), min_size=1, max_size=4),
    st.integers(1, 3),
)
def test_block_metrics_are_computed_independently_per_text(texts, width):
    metrics = compute_block_metrics(pa.array(texts), width).to_pylist()
    assert [{name: row[name] for name in METRIC_COLUMNS} for row in metrics] == [
        compute_repetition_stats(text, width) for text in texts
    ]


def test_returns_only_maximal_repeats():
    starts, lengths = find_maximal_repeats(
        np.array([1, 2, 3, 4, 9, 1, 2, 3, 4, 8, 3, 4]), 2
    )
    assert list(zip(starts, lengths)) == [(0, 4), (5, 4), (10, 2)]


def test_enforces_each_threshold(spark):
    long_words = " ".join(f"{'long' * 20}{i}" for i in range(5))
    texts_by_flags = {
        (False, True): [
            generate_text(1, 10),
            f"a b c d e {generate_text(3, 40)} a b c d e",
        ],
        (True, False): [
            generate_text(4, 9),
            f"a b c d e {generate_text(3, 39)} a b c d e",
            None,
        ],
        (False, False): [
            f"{long_words} {generate_text(5, 90)} {long_words}",
            f"{generate_text(6, 201)} {generate_text(6, 5000)}",
        ],
    }
    cases = list(
        enumerate(
            (flags, text) for flags, texts in texts_by_flags.items() for text in texts
        )
    )
    evaluated_df = evaluate_quality(
        documents(spark, [(doc_id, text) for doc_id, (_, text) in cases])
    )
    assert collect_multiset(evaluated_df, "doc_id", "base_failed", "kept") == Counter(
        (doc_id, *flags) for doc_id, (flags, _) in cases
    )


def test_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    evaluated_df = evaluate_quality(docs)
    filtered_df = filter_by_quality(docs)
    assert collect_multiset(
        evaluated_df, "doc_id", *METRIC_COLUMNS
    ) == expected_metrics(make_edge_case_rows())
    assert filtered_df.schema == docs.schema and collect_multiset(
        filtered_df, "doc_id"
    ) == collect_multiset(evaluated_df.filter("kept"), "doc_id")
    assert physical_plan(filtered_df).count("measure_repetition") == 1


def test_empty_input(spark):
    assert (
        evaluate_quality(documents(spark, [])).isEmpty()
        and filter_by_quality(documents(spark, [])).isEmpty()
    )


def test_repetition_verdicts_query(spark, small_dir):
    evaluated_df = queries.repetition_verdicts(spark, small_dir)
    assert (
        "Exchange" not in physical_plan(evaluated_df)
        and physical_plan(evaluated_df).count("measure_repetition") == 1
    )
    assert collect_multiset(
        evaluated_df, "doc_id", *METRIC_COLUMNS
    ) == expected_metrics(read_stored_rows(small_dir))
