"""Catalog usage reports by artist, release decade and artist location.

The fact table is pre-aggregated and the dimension deduplicated by ID before they are joined. This avoids
skew from popular songs and join fan-out from conflicting record versions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnull,
    struct,
    when,
    zeroifnull,
)

from playlake.functions.events import MAX_SONG_SECONDS
from playlake.functions.nulls import all_not_null
from playlake.reports.shares import with_share_of_month


def artist_statement(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute plays, paid plays, play time and share of monthly play time per month and artist."""
    valid_songs = songs.filter(
        (col("duration") > 0) & (col("duration") <= MAX_SONG_SECONDS)
    )
    durations = valid_songs.groupBy("song_id").agg(F.max("duration").alias("duration"))
    per_song = (
        songplays.filter(all_not_null("start_time", "artist_id"))
        .groupBy("year", "month", "artist_id", "song_id")
        .agg(
            count("*").alias("plays"),
            count_if(col("level") == "paid").alias("paid_plays"),
        )
    )
    per_artist = (
        per_song.join(durations, "song_id", "left")
        .groupBy("year", "month", "artist_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("paid_plays").alias("paid_plays"),
            F.sum(col("plays") * zeroifnull("duration")).alias("total_seconds"),
        )
    )
    return with_share_of_month(per_artist, "total_seconds", "time_share")


def catalog_usage_by_decade(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count songs, unplayed songs and plays per release decade. The decade is null if the year is unknown."""
    known_year = when(col("year") > 0, col("year"))
    release_years = (
        songs.filter(all_not_null("song_id"))
        .groupBy("song_id")
        .agg(F.max(known_year).alias("year"))
    )
    per_song = release_years.join(
        songplays.groupBy("song_id").count(), "song_id", "left"
    )
    return per_song.groupBy((col("year") - col("year") % 10).alias("decade")).agg(
        count("*").alias("songs"),
        count_if(isnull("count")).alias("unplayed_songs"),
        F.sum(zeroifnull("count")).alias("plays"),
    )


def origin_grid(
    songplays: DataFrame, artists: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Count artists and their plays per grid cell, keyed by the cell's south-west corner.

    Artists without valid coordinates are grouped under a null cell.
    """
    latitude = col("artist_latitude")
    longitude = col("artist_longitude")
    has_valid_coords = latitude.between(-90, 90) & longitude.between(-180, 180)
    coords = when(
        has_valid_coords,
        struct(latitude.alias("latitude"), longitude.alias("longitude")),
    )
    artist_coords = (
        artists.filter(all_not_null("artist_id"))
        .groupBy("artist_id")
        .agg(F.min(coords).alias("home"))
    )
    cell_cols = [
        (floor(col("home")[axis] / cell_degrees) * cell_degrees)
        .cast("int")
        .alias(f"cell_{axis}")
        for axis in ("latitude", "longitude")
    ]
    per_artist = artist_coords.join(
        songplays.groupBy("artist_id").count(), "artist_id", "left"
    )
    return per_artist.groupBy(*cell_cols).agg(
        count("*").alias("artists"), F.sum(zeroifnull("count")).alias("plays")
    )
