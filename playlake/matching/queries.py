"""Named queries for play-to-song matching on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playlake.matching import diagnosis, tolerant
from playlake.sources import datasets
from playlake.star import inputs


def unmatched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played tracks that have no catalog match, with the reason for each."""
    return diagnosis.diagnose_unmatched_tracks(
        datasets.activity_log(spark, data_dir), inputs.song_index(spark, data_dir)
    )


def ambiguous_song_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match keys that map to multiple songs, with the number of affected plays."""
    return diagnosis.find_ambiguous_keys(
        datasets.activity_log(spark, data_dir), inputs.song_index(spark, data_dir)
    )


def tolerant_track_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match played tracks to songs, tolerating case, whitespace, one title edit and rounded durations."""
    return tolerant.match_tracks(
        datasets.activity_log(spark, data_dir), datasets.song_metadata(spark, data_dir)
    )
