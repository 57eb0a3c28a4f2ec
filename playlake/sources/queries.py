"""Named queries that unpack the archived files in a data directory and read them as a feed."""

from pyspark.sql import DataFrame, SparkSession

from playlake.schemas import LOG_FEED, SONG_FEED
from playlake.sources import archive, datasets, feeds


def scan_song_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all song records with their source file paths."""
    root = archive.unpack(datasets.song_files(spark, data_dir))
    return feeds.read_feed(spark, root, SONG_FEED, with_path=True)


def scan_log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all log records with their source file paths."""
    root = archive.unpack(datasets.log_files(spark, data_dir))
    return feeds.read_feed(spark, root, LOG_FEED, with_path=True)
