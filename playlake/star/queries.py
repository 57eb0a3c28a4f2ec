"""Named queries that build the star schema tables from a data directory. All writes go to scratch space."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playlake.sources import datasets
from playlake.star import declared, dimensions, fact, inputs, tables
from playlake.star.tables import Star
from playlake.storage import scratch
from playlake.storage.table import Table, by_size


def _write_and_read(table: Table, df: DataFrame) -> DataFrame:
    table.overwrite(df)
    return table.read()


def songs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songs dimension partitioned by year and read it back."""
    return _write_and_read(
        Star.in_scratch(spark).songs,
        dimensions.songs(datasets.song_metadata(spark, data_dir)),
    )


def artists_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artists dimension and read it back."""
    song_records_df = datasets.song_metadata(spark, data_dir)
    return _write_and_read(
        Star.in_scratch(spark).artists, dimensions.artists(song_records_df)
    )


def users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users dimension, with the level from each user's latest play, and read it back."""
    return _write_and_read(
        Star.in_scratch(spark).users,
        dimensions.users(datasets.activity_log(spark, data_dir)),
    )


def songplays_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all plays with their matching song and artist ids, partitioned by month, and read them back."""
    return inputs.stored_songplays(spark, data_dir).read()


def time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write calendar fields for every fact row, partitioned by month, and read them back."""
    # The fact table is not written here, so its rows are not already grouped by month.
    table = replace(Star.in_scratch(spark).time, layout=by_size)
    return _write_and_read(table, dimensions.time(inputs.songplays(spark, data_dir)))


def join_song_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog view by joining each song to every recorded version of its artist."""
    song_records_df = datasets.song_metadata(spark, data_dir)
    return dimensions.build_catalog(
        dimensions.songs(song_records_df), dimensions.artists(song_records_df)
    )


def songplays_typed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by joining on individual fields, avoiding false matches from the concatenated key."""
    return fact.songplays_by_field(
        datasets.activity_log(spark, data_dir), inputs.song_index(spark, data_dir)
    )


def songplays_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table with a unique, stable `songplay_id`, partitioned by month, and read it back."""
    table = tables.declared_songplays(
        spark, scratch.create_temp_folder(spark, "star").path
    )
    return _write_and_read(
        table.unshuffled(),
        declared.songplays(inputs.songplays_by_month(spark, data_dir)),
    )


def users_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, with their latest name."""
    return declared.users(
        dimensions.get_user_versions(datasets.activity_log(spark, data_dir))
    )


def artists_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete record for each artist id."""
    return declared.artists(datasets.song_metadata(spark, data_dir))


def time_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar fields for each distinct play timestamp."""
    return declared.time(datasets.activity_log(spark, data_dir))
