"""Shared star schema inputs, computed from the typed tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playlake.sources import datasets
from playlake.star import fact
from playlake.star.index import SongIndex
from playlake.star.tables import Star
from playlake.storage.table import Table


def song_index(spark: SparkSession, data_dir: str) -> SongIndex:
    """Build the index used to match plays to the song catalog."""
    return SongIndex(datasets.song_metadata(spark, data_dir))


def songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table as an unmaterialized DataFrame."""
    return fact.songplays(
        datasets.activity_log(spark, data_dir), song_index(spark, data_dir)
    )


def songplays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with one month per task, so it can be written without another shuffle."""
    return fact.songplays_by_period(
        datasets.activity_log(spark, data_dir), song_index(spark, data_dir)
    )


def stored_songplays(spark: SparkSession, data_dir: str) -> Table:
    """Write the fact table to a scratch folder and return it."""
    table = Star.in_scratch(spark).songplays
    table.unshuffled().overwrite(songplays_by_month(spark, data_dir))
    return table
