"""Upsert incremental batches into dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, struct, when

from playlake.functions.nulls import all_not_null
from playlake.operators.joins import null_safe_join, null_safe_semi_join
from playlake.operators.ranking import first_per_key
from playlake.star import dimensions, tables
from playlake.star.dimensions import SONG_COLUMNS, USER_KEY
from playlake.storage import scratch
from playlake.storage.table import Table, by_range


def current_users_table(spark: SparkSession, root: str) -> Table:
    """Return the users dimension with `last_ts`, which allows merging a batch without rereading earlier logs."""
    return Table(spark, f"{root}/current_users", tables.CURRENT_USERS_SCHEMA)


def current_songs_table(spark: SparkSession, root: str) -> Table:
    """Return the songs dimension, with one row per song id."""
    return Table(
        spark, f"{root}/current_songs", tables.SONGS_SCHEMA, tables.BY_YEAR, by_range
    )


def upsert_users(users: Table, log: DataFrame) -> DataFrame:
    """Upsert users from a log batch. A late-arriving play never overwrites the level from a newer one.

    Returns the rows written, with an `outcome` of 'inserted' or 'updated'.
    """
    incoming = scratch.materialize(dimensions.current_users(log))
    existing = null_safe_semi_join(users.read_for_update(), incoming, USER_KEY)
    latest = dimensions.get_latest_records(
        existing.unionByName(incoming), USER_KEY, ["level"]
    )
    return _upsert(users, existing, latest, USER_KEY)


def deduplicate_songs(song_records: DataFrame) -> DataFrame:
    """Keep one row per song id, preferring the latest year, then longest duration, then smallest title and artist id."""
    order_by = [
        desc_nulls_last("year"),
        desc_nulls_last("duration"),
        asc_nulls_last("title"),
        asc_nulls_last("artist_id"),
    ]
    valid_songs = song_records.filter(all_not_null("song_id")).select(*SONG_COLUMNS)
    return first_per_key(valid_songs, ["song_id"], order_by)


def upsert_songs(songs: Table, song_records: DataFrame) -> DataFrame:
    """Upsert a song batch. An incoming song replaces the entire stored row and moves partition if its year changed.

    Returns the rows written, with an `outcome` of 'inserted' or 'updated'.
    """
    return _upsert(
        songs, songs.read_for_update(), deduplicate_songs(song_records), ("song_id",)
    )


def _upsert(
    table: Table, existing: DataFrame, updates: DataFrame, key_cols: tuple[str, ...]
) -> DataFrame:
    row_struct = struct(*existing.columns)
    joined = null_safe_join(
        updates,
        existing.select(*key_cols, row_struct.alias("before")),
        key_cols,
        "left",
    )
    changes = scratch.materialize(joined.filter(~row_struct.eqNullSafe(col("before"))))
    is_update = all_not_null("before")
    table.apply_changes(changes, changes.filter(is_update).select("before.*"), key_cols)
    return changes.select(
        *existing.columns,
        when(is_update, "updated").otherwise("inserted").alias("outcome"),
    )
