"""The four dimension tables as written by the load.

Source values are preserved: an id with conflicting attributes has several rows, and nothing is
filtered. See `playlake.star.declared` for versions deduplicated to one row per id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    dayofweek,
    dayofyear,
    desc_nulls_last,
    month,
    unix_millis,
    weekofyear,
    year,
)

from playlake.functions import utc
from playlake.functions.events import is_play
from playlake.functions.nulls import all_not_null
from playlake.operators.joins import tiled_join
from playlake.operators.ranking import first_per_key

SONG_COLUMNS = ("song_id", "title", "artist_id", "year", "duration")
ARTIST_COLUMNS = (
    "artist_id",
    "artist_name",
    "artist_location",
    "artist_latitude",
    "artist_longitude",
)
USER_KEY = ("userId", "firstName", "lastName", "gender")


def songs(song_records_df: DataFrame) -> DataFrame:
    """Return all distinct versions of each song."""
    return song_records_df.select(*SONG_COLUMNS).distinct()


def artists(song_records_df: DataFrame) -> DataFrame:
    """Return all distinct versions of each artist."""
    return song_records_df.select(*ARTIST_COLUMNS).distinct()


def build_catalog(songs_df: DataFrame, artists_df: DataFrame) -> DataFrame:
    """Join each song to every version of its artist, dropping songs with a null artist id."""
    has_artist = all_not_null("artist_id")
    joined_df = tiled_join(
        songs_df.filter(has_artist), artists_df.filter(has_artist), ["artist_id"]
    )
    return joined_df.select(*SONG_COLUMNS, *ARTIST_COLUMNS[1:])


def get_user_versions(log_df: DataFrame) -> DataFrame:
    """Return each user's distinct name and level combinations, with the latest play time of each as `last_ts`.

    Plays are partially aggregated before the shuffle, so the raw events are never sorted.
    """
    return (
        log_df.filter(is_play())
        .groupBy(*USER_KEY, "level")
        .agg(F.max("ts").alias("last_ts"))
    )


def get_latest_records(
    versions_df: DataFrame, key_columns: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the row with the latest `last_ts` for each key.

    Null timestamps count as oldest. Ties are broken by `tiebreakers` in the given order, ascending with nulls last.
    """
    return first_per_key(
        versions_df,
        key_columns,
        [desc_nulls_last("last_ts"), *map(asc_nulls_last, tiebreakers)],
    )


def current_users(log_df: DataFrame) -> DataFrame:
    """Return one row per `USER_KEY`, with the level and timestamp of its latest play."""
    return get_latest_records(get_user_versions(log_df), USER_KEY, ["level"])


def users(log_df: DataFrame) -> DataFrame:
    """Return one row per `USER_KEY`, with the level of its latest play. A user gets a row for each name they used."""
    return current_users(log_df).drop("last_ts")


def calendar_fields(epoch_ms: Column) -> list[Column]:
    """Return the UTC calendar columns. `day` is the day of the year, weeks are ISO weeks, and Sunday is 1."""
    date = utc.date(epoch_ms)
    return [
        utc.hour(epoch_ms).alias("hour"),
        dayofyear(date).alias("day"),
        weekofyear(date).alias("weekofyear"),
        month(date).alias("month"),
        year(date).alias("year"),
        dayofweek(date).alias("weekday"),
    ]


def time(songplays_df: DataFrame) -> DataFrame:
    """Return calendar fields for every fact row, without deduplicating timestamps."""
    return songplays_df.select(
        col("start_time").alias("time_stamp"),
        *calendar_fields(unix_millis("start_time"))
    )
