"""Named data quality queries for the feeds and star schema of a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playlake.quality import delivery, integrity, profile, quarantine
from playlake.schemas import LOG_FEED, SONG_FEED, Feed
from playlake.session import run_concurrently
from playlake.sources import archive, datasets, feeds
from playlake.star import dimensions, fact, inputs
from playlake.storage import scratch


def _profile_both_feeds(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    log_profile = profile_fn(datasets.activity_log(spark, data_dir)).select(
        lit("activity_log").alias("feed"), "*"
    )
    song_profile = profile_fn(datasets.song_metadata(spark, data_dir)).select(
        lit("song_metadata").alias("feed"), "*"
    )
    return log_profile.unionByName(song_profile)


def _profile_both_archives(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[SparkSession, str, Feed], DataFrame],
) -> DataFrame:
    def unpack_and_profile(archive_df: DataFrame, feed: Feed) -> DataFrame:
        return profile_fn(spark, archive.unpack(archive_df), feed).select(
            lit(feed.folder).alias("feed"), "*"
        )

    song_profile, log_profile = run_concurrently(
        spark,
        lambda: unpack_and_profile(datasets.song_files(spark, data_dir), SONG_FEED),
        lambda: unpack_and_profile(datasets.log_files(spark, data_dir), LOG_FEED),
    )
    return song_profile.unionByName(log_profile)


def feed_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the landed files that the load reads or ignores, with byte and record counts."""
    return _profile_both_archives(spark, data_dir, delivery.file_counts)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields present in landed records with the expected schema."""
    return _profile_both_archives(spark, data_dir, delivery.field_usage)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that duplicate an earlier file and inflate raw record counts."""
    return delivery.find_duplicate_files(datasets.read_landed_files(spark, data_dir))


def input_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how the song feed's many small files are distributed across input partitions."""
    return delivery.profile_partitions(
        spark, archive.unpack(datasets.song_files(spark, data_dir)), SONG_FEED
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log records by the delay in days between event time and file arrival."""
    files = datasets.log_files(spark, data_dir)
    return delivery.profile_late_arrivals(
        feeds.read_feed(spark, archive.unpack(files), LOG_FEED, with_path=True), files
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed and mistyped lines of both feeds, with file paths and line numbers."""
    input_root = archive.unpack(datasets.read_landed_files(spark, data_dir))
    return quarantine.validate_feeds(
        spark, input_root, scratch.create_temp_folder(spark, "validated").path
    ).read()


def preview_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample record from each feed, with one row per field."""
    return _profile_both_feeds(spark, data_dir, profile.preview)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null, distinct and empty-string counts and max string length for each column of both feeds."""
    return _profile_both_feeds(spark, data_dir, profile.column_profile)


def star_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each dimension's key and check whether joining to it drops or duplicates fact rows."""
    song_records = datasets.song_metadata(spark, data_dir)
    songplays = inputs.songplays(spark, data_dir)
    return integrity.check_star_integrity(
        songplays,
        dimensions.songs(song_records),
        dimensions.artists(song_records),
        dimensions.users(datasets.activity_log(spark, data_dir)),
        dimensions.time(songplays),
    )


def play_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the activity log with the fact table by day, including the song match rate."""
    events = datasets.activity_log(spark, data_dir)
    song_index = inputs.song_index(spark, data_dir)
    return integrity.reconcile_plays(
        events, fact.songplays(events, song_index), song_index
    )


def session_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing log events from gaps in each session's sequence numbers."""
    return integrity.find_sequence_gaps(datasets.activity_log(spark, data_dir))
