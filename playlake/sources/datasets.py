"""Readers for the Parquet tables in a data directory, used by the named queries.

Each feed has three datasets: typed records, the next incremental batch of typed records, and an archive
of its raw JSON files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playlake.schemas import LOG_FEED, SONG_FEED

ARCHIVE_SCHEMA = "path string, landed_at timestamp, content string"


def _read_dataset(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the app events."""
    return _read_dataset(spark, data_dir, "activity_log", LOG_FEED.schema)


def activity_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental batch of app events, including late-arriving and duplicate rows."""
    return _read_dataset(spark, data_dir, "activity_delta", LOG_FEED.schema)


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of landed log files."""
    return _read_dataset(spark, data_dir, "log_files", ARCHIVE_SCHEMA)


def song_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the song records, including artist attributes."""
    return _read_dataset(spark, data_dir, "song_metadata", SONG_FEED.schema)


def song_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental batch of new and corrected song records."""
    return _read_dataset(spark, data_dir, "song_delta", SONG_FEED.schema)


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of landed song files."""
    return _read_dataset(spark, data_dir, "song_files", ARCHIVE_SCHEMA)


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read users' data erasure requests."""
    return _read_dataset(
        spark, data_dir, "erasure_requests", "user_id string, requested_at timestamp"
    )


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the song and log archives."""
    return song_files(spark, data_dir).unionByName(log_files(spark, data_dir))
