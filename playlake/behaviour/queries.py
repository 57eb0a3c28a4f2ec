"""Named listening behaviour queries over the activity log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playlake.behaviour import affinity, engagement, playtime, sessions
from playlake.sources.datasets import activity_log


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each app session: duration, event and play counts, and entry and exit pages."""
    return sessions.summary(activity_log(spark, data_dir))


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each track is skipped within its first 30 seconds."""
    return sessions.compute_skip_rates(activity_log(spark, data_dir))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent next tracks for each track, as autoplay candidates."""
    return sessions.rank_next_tracks(activity_log(spark, data_dir))


def daily_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily listening time per listener, counting overlaps once."""
    return playtime.compute_daily_listening_time(activity_log(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per day, for capacity planning."""
    return playtime.compute_daily_peak_concurrency(activity_log(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active listener counts."""
    return engagement.active_listeners(activity_log(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention by week of first play."""
    return engagement.cohort_retention(activity_log(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free listeners who view the upgrade page, submit an upgrade and play on the paid tier."""
    return engagement.upgrade_funnel(activity_log(spark, data_dir))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top five related artists by session co-occurrence, normalized for popularity."""
    return affinity.compute_related_artists(activity_log(spark, data_dir))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist pairs and triples that co-occur in at least 20 sessions, as playlist candidates."""
    return affinity.find_frequent_artist_sets(activity_log(spark, data_dir))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listener pairs whose artist sets have a Jaccard similarity of at least 0.5."""
    return affinity.find_similar_listeners(activity_log(spark, data_dir))
