"""Tests that approximate results stay within their stated error bounds."""

import math

import pytest

from playlake.estimates import queries, sketches
from tests.compare import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_listener_counts(spark, data_dir):
    sql = """
        SELECT artist, period, count(*), count(DISTINCT userId)
        FROM (SELECT *, unnest([strftime(event_time, '%Y-%m'), 'all']) AS period FROM ($timed_events))
        WHERE page = 'NextSong' AND userId <> '' AND artist IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ALL
    """
    exact_counts = sorted(fetch_sql_rows(data_dir, sql))
    estimates = collect_sorted_rows(queries.approx_listener_counts(spark, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
    for (*_, estimate), (*_, listeners) in zip(estimates, exact_counts):
        assert estimate >= 1 and abs(estimate - listeners) <= max(2, 0.05 * listeners)


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    log = spark.range(500_000).selectExpr(
        "'NextSong' AS page", "string(id) AS userId", "'Moss' AS artist", "id AS ts"
    )
    monthly_sketches = sketches.audience_sketches(log)
    assert len(monthly_sketches.first().sketch) < 17_000
    assert all(
        abs(row.listeners - 500_000) < 15_000
        for row in sketches.estimate_audiences(monthly_sketches).collect()
    )


def test_session_quantiles(spark, data_dir):
    sql = """
        SELECT month_start, list(duration ORDER BY duration) FROM (
            SELECT date_trunc('month', min(event_time))::date AS month_start, max(ts) - min(ts) AS duration
            FROM ($timed_events)
            WHERE userId <> '' AND sessionId IS NOT NULL AND event_time IS NOT NULL
            GROUP BY userId, sessionId
        ) GROUP BY month_start
    """
    durations_by_month = dict(fetch_sql_rows(data_dir, sql))
    rows = collect_sorted_rows(queries.approx_session_quantiles(spark, data_dir))
    expected = [
        (month, percentile, len(durations_by_month[month]))
        for month in sorted(durations_by_month)
        for percentile in (50, 90, 99)
    ]
    assert [row[:3] for row in rows] == expected
    for month, percentile, sessions, duration in rows:
        min_rank = max(1, math.floor(sessions * (percentile - 0.5) / 100))
        max_rank = min(sessions, math.ceil(sessions * (percentile + 0.5) / 100))
        assert (
            durations_by_month[month][min_rank - 1]
            <= duration
            <= durations_by_month[month][max_rank - 1]
        )


def test_heavy_hitter_tracks(spark, data_dir):
    sql = """
        SELECT song, artist, count(*) FROM activity_log
        WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
        GROUP BY ALL
    """
    exact_counts = {
        (song, artist): plays for song, artist, plays in fetch_sql_rows(data_dir, sql)
    }
    total = sum(exact_counts.values())
    rows = collect_sorted_rows(queries.approx_heavy_tracks(spark, data_dir))
    assert {
        track for track, plays in exact_counts.items() if plays >= total / 1000
    } <= {row[:2] for row in rows}
    for song, artist, plays, total_plays in rows:
        assert total_plays == total
        assert (
            exact_counts[song, artist]
            >= total / 2000
            >= abs(plays - exact_counts[song, artist])
        )


def test_detects_heavy_hitters_at_threshold_in_long_tail_data(spark):
    song_expr = "string(if(id % 1000 < 3, id % 1000, id)) AS song"
    log = spark.range(600_000).selectExpr(
        "'NextSong' AS page", song_expr, "'' AS artist"
    )
    rows = collect_sorted_rows(sketches.find_heavy_hitter_tracks(log))
    assert [row[0] for row in rows] == ["0", "1", "2"]
    assert all(600 <= row[2] <= 900 for row in rows)
