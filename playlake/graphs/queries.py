"""Named queries on the artist graphs of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playlake.graphs import artists
from playlake.sources import datasets


def artist_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over artist-to-artist listening transitions."""
    return artists.rank(datasets.activity_log(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect genre-like artist communities from listening activity, since the catalog has no genres."""
    return artists.detect_communities(datasets.activity_log(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same artist, linked directly or transitively by shared names."""
    return artists.resolve_artist_identities(datasets.song_metadata(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each performer's hop distance from the best-connected performer through shared credits."""
    return artists.compute_collaboration_distance(
        datasets.song_metadata(spark, data_dir)
    )
