"""Tests for the ranking, sequence and span operators against pure Python reference results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from playlake.functions.utc import HOUR_MS, MINUTE_MS
from playlake.operators import ranking, sequences, spans
from tests.compare import assert_rows, physical_plan
from tests.samples import make_df

_rng = random.Random(3)

# Key 0 is a hot key with many ties, positions may be negative, and key 9 has a single row.
STEPS = sorted(
    [(_rng.choice([0, 0, 1, 2]), _rng.randrange(-60, 90), n) for n in range(200)]
    + [(9, 5, 200)]
)

# Spans in whole minutes, including zero-length, multi-hour and pre-epoch spans.
SPANS = [
    (n % 3, start := _rng.randrange(-200, 900), start + _rng.choice([0, 1, 5, 60, 200]))
    for n in range(60)
]


@pytest.fixture
def steps(spark):
    return make_df(
        spark,
        random.Random(4).sample(STEPS, len(STEPS)),
        "key int, at bigint, value bigint",
    )


@pytest.fixture
def span_rows(spark):
    rows = [(key, start * MINUTE_MS, end * MINUTE_MS) for key, start, end in SPANS]
    return make_df(spark, rows, "key int, start_ms bigint, end_ms bigint")


def test_top_k_limits_groups_before_shuffle(steps):
    top_df = ranking.top_k(steps, ["key"], ["at", "value"], 2)
    groups = [[row for row in STEPS if row[0] == key] for key in (0, 1, 2, 9)]
    assert_rows(
        top_df,
        [(*row, rank) for group in groups for rank, row in enumerate(group[:2], 1)],
    )
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_number_rows_is_consecutive_across_partitions(steps, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = ranking.number_rows(steps, ["key", "at", "value"], "number")
    assert_rows(
        numbered_df, [(*row, row_number) for row_number, row in enumerate(STEPS, 1)]
    )
    assert_rows(ranking.number_rows(steps.limit(0), ["key"], "number"), [])


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_lead_and_lag_cross_bucket_boundaries(steps, width):
    def with_lead_value(rows):
        return [
            (*a, b[2] if a[0] == b[0] else None)
            for a, b in zip(rows, [*rows[1:], (None,) * 3])
        ]

    args = (steps, ["key"], ["at", "value"], {"other": "value"}, width)
    assert_rows(sequences.with_next(*args), with_lead_value(STEPS))
    assert_rows(sequences.with_previous(*args), with_lead_value(STEPS[::-1]))


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_tied_rows_share_next_position_and_running_total(steps, width):
    next_positions = [
        (*a, min((b[1] for b in STEPS if b[0] == a[0] and b[1] > a[1]), default=None))
        for a in STEPS
    ]
    assert_rows(
        sequences.with_next_position(steps, ["key"], "at", "next", width),
        next_positions,
    )
    totals = [
        (*a, sum(b[2] for b in STEPS if b[0] == a[0] and b[1] <= a[1])) for a in STEPS
    ]
    assert_rows(
        sequences.with_running_total(
            steps, ["key"], "at", col("value"), "total", width
        ),
        totals,
    )


def test_hourly_coverage_does_not_double_count_overlaps(span_rows):
    minutes = {
        (key, minute) for key, start, end in SPANS for minute in range(start, end)
    }
    hours = Counter((key, minute // 60 * HOUR_MS) for key, minute in minutes)
    assert_rows(
        spans.compute_hourly_coverage(span_rows, ["key"]),
        [(*hour, n * MINUTE_MS) for hour, n in hours.items()],
    )


def test_counts_concurrent_spans_across_hour_boundaries(span_rows):
    starts = Counter(start for _, start, end in SPANS if end > start)
    expected = [
        (ts * MINUTE_MS, n, sum(start <= ts < end for _, start, end in SPANS))
        for ts, n in starts.items()
    ]
    assert_rows(spans.count_concurrent_at_starts(span_rows), expected)


def test_run_number_measures_gap_from_latest_span_end(spark):
    expected = [
        (1, 0, 100, 0),
        (1, 5, 6, 0),
        (1, 110, 110, 0),
        (1, 121, 130, 1),
        (2, 105, 105, 0),
    ]
    df = make_df(spark, expected, "key int, start_ms bigint, end_ms bigint")
    assert_rows(spans.with_run_number(df, ["key"], max_gap_ms=10), expected)
