"""Tests that models are evaluated on held-out data, with no leakage from after the cutoff."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col

from playlake.functions import utc
from playlake.models import embeddings, forecast, propensity, recommend, segments
from playlake.models.queries import FORECAST_CUTOFF, LISTENER_CUTOFF
from playlake.sources.datasets import activity_log
from playlake.star.index import SongIndex
from tests.compare import collect_sorted_rows, fetch_sql_rows
from tests.samples import event, make_log_df, song, make_song_df

CUTOFF_MS = utc.epoch_ms(LISTENER_CUTOFF)
FOUR_WEEKS_MS = 4 * utc.WEEK_MS


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_habits(data_dir, odd_dir) -> bool:
    """Return False for the edge-case dataset: its rows are random, so only result structure can be checked."""
    return data_dir != odd_dir


def test_recommendations_exclude_played_artists_and_beat_popularity_baseline(
    spark, data_dir, has_habits
):
    sql = """
        SELECT userId, artist, ts FROM activity_log
        WHERE page = 'NextSong' AND userId <> '' AND artist IS NOT NULL AND ts IS NOT NULL
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, artist, ts in fetch_sql_rows(data_dir, sql):
        (train if ts < CUTOFF_MS else holdout)[user].add(artist)
    listener_counts = Counter(
        artist for artists in train.values() for artist in artists
    )
    ranked_artists = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )

    result = recommend.recommend_artists(activity_log(spark, data_dir), LISTENER_CUTOFF)
    for user, *rec in collect_sorted_rows(result.rows):
        recs_by_user[user].append(rec)
    assert recs_by_user.keys() == train.keys()
    hits = baseline_hits = 0
    for user, recs in recs_by_user.items():
        ranks, artists, scores = zip(*recs)
        baseline_recs = set(
            islice(
                (artist for artist in ranked_artists if artist not in train[user]), 10
            )
        )
        assert ranks == tuple(range(1, len(baseline_recs) + 1)) and len(
            set(artists)
        ) == len(baseline_recs)
        assert all(
            artist in listener_counts and artist not in train[user]
            for artist in artists
        )
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
        hits += len(holdout[user].intersection(artists))
        baseline_hits += len(holdout[user] & baseline_recs)
    assert result.metrics == {"hits": hits, "baseline_hits": baseline_hits}
    assert hits >= 1.1 * baseline_hits or not has_habits


@pytest.mark.parametrize(
    ("predict", "population", "outcome"),
    [
        (
            propensity.predict_churn,
            "bool_or(earlier AND page = 'NextSong')",
            "count_if(later AND page = 'NextSong') = 0",
        ),
        (
            propensity.predict_upgrade,
            "bool_or(earlier AND level = 'free') AND count_if(earlier AND level = 'paid') = 0",
            "count_if(later AND page = 'Submit Upgrade') > 0",
        ),
    ],
    ids=["churn", "upgrade"],
)
def test_propensity_scores_rank_listeners_by_outcome(
    spark, data_dir, has_habits, predict, population, outcome
):
    sql = f"""
        SELECT userId, {outcome}
        FROM (SELECT *, ts < {CUTOFF_MS} AS earlier, NOT earlier AS later FROM activity_log)
        WHERE userId <> '' AND ts >= {CUTOFF_MS - FOUR_WEEKS_MS} AND ts < {CUTOFF_MS + FOUR_WEEKS_MS}
        GROUP BY userId HAVING {population}
    """
    result = predict(activity_log(spark, data_dir), LISTENER_CUTOFF)
    rows = collect_sorted_rows(result.rows)
    assert rows and [row[:2] for row in rows] == sorted(fetch_sql_rows(data_dir, sql))
    assert all(0 <= score <= 1 for *_, score in rows)
    if has_habits:
        positives, negatives = (
            [score for _, label, score in rows if label is target]
            for target in (True, False)
        )
        auc = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
        assert auc >= 0.65
        assert result.metrics["area_under_roc"] == pytest.approx(auc)


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, has_habits):
    cutoff_ms = utc.epoch_ms(FORECAST_CUTOFF)
    sql = f"""
        SELECT level, floor((ts - {cutoff_ms}::hugeint) / {utc.HOUR_MS})
        FROM (SELECT DISTINCT * FROM activity_log) WHERE page = 'NextSong'
    """
    plays = Counter(fetch_sql_rows(data_dir, sql))
    slots = [(level, hour) for level in ("free", "paid") for hour in range(14 * 24)]
    result = forecast.forecast_plays(activity_log(spark, data_dir), FORECAST_CUTOFF)
    rows = collect_sorted_rows(result.rows)
    assert [
        (level, (utc.epoch_ms(start) - cutoff_ms) / utc.HOUR_MS)
        for level, start, *_ in rows
    ] == slots
    assert [row[2] for row in rows] == [plays[slot] for slot in slots]
    assert all(0 <= row[3] < math.inf for row in rows)

    def compute_rmse(forecasts: list[float]) -> float:
        return math.dist(forecasts, [plays[slot] for slot in slots]) / math.sqrt(
            len(slots)
        )

    rmse = compute_rmse([row[3] for row in rows])
    baseline_rmse = compute_rmse(
        [plays[level, hour % 168 - 168] for level, hour in slots]
    )
    assert result.metrics == pytest.approx(
        {"rmse": rmse, "baseline_rmse": baseline_rmse}
    )
    assert rmse <= 0.9 * baseline_rmse or not has_habits


def test_forecast_is_robust_to_traffic_spike(spark):
    cutoff_ms = utc.epoch_ms(FORECAST_CUTOFF)
    steady = [
        event(ts=cutoff_ms - step * 15 * utc.MINUTE_MS)
        for step in range(1, 8 * 7 * 24 * 4 + 1)
    ]
    spike = [
        event(ts=cutoff_ms - 2 * utc.WEEK_MS, sessionId=i)
        for i in range(len(steady) // 2)
    ]
    rows = collect_sorted_rows(
        forecast.forecast_plays(
            make_log_df(spark, *steady, *spike), FORECAST_CUTOFF
        ).rows
    )
    assert all(
        plays == pytest.approx(4 if level == "free" else 0, abs=0.25)
        for level, *_, plays in rows
    )


def test_forecast_uses_old_plays_and_logs_error_metrics(spark, caplog):
    caplog.set_level("INFO", "playlake")
    base_events = [event("2020-03-09 10:00"), event(ts=5)]
    old_event = event("2019-11-04 15:00")
    log_dfs = (
        make_log_df(spark, *base_events),
        make_log_df(spark, *base_events, old_event),
    )
    without_old, with_old = (
        collect_sorted_rows(
            forecast.forecast_plays(df, FORECAST_CUTOFF).report("plays")
        )
        for df in log_dfs
    )
    assert max(abs(a[3] - b[3]) for a, b in zip(without_old, with_old)) > 0.005
    assert "plays: rmse = " in caplog.text and "baseline_rmse = " in caplog.text


@pytest.mark.parametrize(
    ("learn", "outcome"),
    [
        (recommend.recommend_artists, []),
        (propensity.predict_churn, ["churned"]),
        (propensity.predict_upgrade, ["upgraded"]),
        (forecast.forecast_plays, ["actual_plays"]),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, small_dir, learn, outcome
):
    log_df = activity_log(spark, small_dir)
    with_future = collect_sorted_rows(
        learn(log_df, LISTENER_CUTOFF).rows.drop(*outcome)
    )
    without_future = collect_sorted_rows(
        learn(log_df.filter(col("ts") < CUTOFF_MS), LISTENER_CUTOFF).rows.drop(*outcome)
    )
    assert [row[:-1] for row in with_future] == [row[:-1] for row in without_future]
    assert [row[-1] for row in with_future] == pytest.approx(
        [row[-1] for row in without_future]
    )


@pytest.mark.parametrize(
    "data_dir", ["small_dir", "large_dir", "odd_dir"], indirect=True
)
def test_segmentation_converges_to_compact_clusters(spark, data_dir, has_habits):
    sql = """
        SELECT userId, list(hour(event_time))
        FROM (SELECT DISTINCT userId, event_time FROM ($timed_events) WHERE page = 'NextSong')
        WHERE userId <> '' AND event_time IS NOT NULL
        GROUP BY userId HAVING count(*) >= 20
    """
    user_hours = sorted(fetch_sql_rows(data_dir, sql))
    rows = collect_sorted_rows(
        segments.segment_listeners(activity_log(spark, data_dir))
    )
    assert [row[:2] for row in rows] == [
        (user, len(hours)) for user, hours in user_hours
    ]
    labels = np.array([segment for *_, segment in rows])
    assert set(labels) == {0, 1, 2, 3}
    if has_habits:
        profiles = np.array(
            [np.bincount(hours, minlength=24) / len(hours) for _, hours in user_hours]
        )
        centroids = np.array(
            [profiles[labels == segment].mean(axis=0) for segment in range(4)]
        )
        distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        assert ((profiles - centroids[labels]) ** 2).sum() <= 0.75 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()
        assert (distances.argmin(axis=1) == labels).mean() >= 0.9


@pytest.mark.parametrize("habits", [1, 2])
def test_one_segment_per_profile_when_fewer_profiles_than_segments(spark, habits):
    events = [
        event(userId=str(user), ts=user % habits * utc.HOUR_MS + play)
        for user in range(6)
        for play in range(20)
    ]
    rows = collect_sorted_rows(segments.segment_listeners(make_log_df(spark, *events)))
    assert len(rows) == 6
    assert (
        len({row[2] for row in rows})
        == len({(int(user) % habits, segment) for user, _, segment in rows})
        == habits
    )


def test_nearest_song_embedding_has_same_genre(spark):
    rng, num_genres = random.Random(7), 4
    catalog = [song(song_id=f"S{i:02}", title=str(i)) for i in range(60)]
    catalog += [
        song(song_id="S99", title="0"),
        song(song_id="never played"),
        song(song_id=None, title="no id"),
        {},
    ]
    events = [
        event(
            sessionId=session,
            ts=item,
            song=str(rng.randrange(session % num_genres, 60, num_genres)),
        )
        for session in range(200)
        for item in range(8)
    ]
    events += [
        event(song="no id"),
        event(song="unknown"),
        event(song="1", ts=None),
        events[0],
        {},
    ]
    rows = collect_sorted_rows(
        embeddings.train_song_embeddings(
            make_log_df(spark, *events), SongIndex(make_song_df(spark, *catalog))
        )
    )

    assert [row[0] for row in rows] == [f"S{i:02}" for i in range(60)]
    vectors = np.array([vector for *_, vector in rows])
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)
    nearest_indices = (vectors @ vectors.T - 2 * np.eye(60)).argmax(axis=1)
    assert list(nearest_indices % num_genres) == [i % num_genres for i in range(60)]
