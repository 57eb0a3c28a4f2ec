"""Named queries that replay a data folder's event log through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from playlake.functions import utc
from playlake.sources import datasets
from playlake.star import inputs
from playlake.star.tables import BY_DAY
from playlake.storage import scratch
from playlake.streaming import replay
from playlake.streaming.hourly import HourlyActivity
from playlake.streaming.ingest import EventIngest
from playlake.streaming.job import StreamingJob
from playlake.streaming.spells import ListeningSpells
from playlake.streaming.star import StreamingSongplays, LiveUsers
from playlake.streaming.trending import TrendingTracks


def _create_stream_root(spark: SparkSession) -> str:
    return scratch.create_temp_folder(spark, "stream").path


def _replay_and_read(job: StreamingJob, data_dir: str) -> DataFrame:
    replay.replay_log(datasets.activity_log(job.table.spark, data_dir), job)
    return job.read()


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each log file exactly once as it lands, and return record counts per date and page."""
    job = EventIngest(spark, _create_stream_root(spark))
    replay.replay_files(datasets.log_files(spark, data_dir), job)
    return (
        job.read()
        .groupBy(utc.date("ts").alias("event_date"), "page")
        .agg(count("*").alias("records"))
    )


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songplays fact table from the event stream, deduplicating across batches."""
    return _replay_and_read(
        StreamingSongplays(
            spark, _create_stream_root(spark), inputs.song_index(spark, data_dir)
        ),
        data_dir,
    )


def stream_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current level, even when plays arrive out of order."""
    return _replay_and_read(LiveUsers(spark, _create_stream_root(spark)), data_dir)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event, play and error counts per level, ignoring duplicate events."""
    return _replay_and_read(
        HourlyActivity(spark, _create_stream_root(spark)), data_dir
    ).drop(*BY_DAY)


def stream_trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracks per 24-hour window, sliding every six hours."""
    return _replay_and_read(
        TrendingTracks(spark, _create_stream_root(spark)), data_dir
    ).drop(*BY_DAY)


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's streamed plays into sessions that end after 30 minutes of inactivity."""
    return _replay_and_read(
        ListeningSpells(spark, _create_stream_root(spark)), data_dir
    ).drop("batch", *BY_DAY)
