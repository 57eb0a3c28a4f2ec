"""Named queries that build a table from a data directory and then apply the next incremental batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playlake.maintenance import songplays, upserts
from playlake.maintenance.level_history import LevelHistory
from playlake.operators.joins import null_safe_join
from playlake.sources import datasets
from playlake.star import dimensions, fact, inputs
from playlake.star.index import SongIndex
from playlake.star.tables import Star
from playlake.storage import scratch
from playlake.storage.table import Table


def _with_outcome(
    table: Table, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    labelled = null_safe_join(
        table.read(), changes.select(*key_cols, "outcome"), key_cols, "left"
    )
    return labelled.fillna({"outcome": "unchanged"})


def songplays_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after merging the next log batch, which includes late-arriving and duplicate rows."""
    table = Star.in_scratch(spark).songplays
    index = inputs.song_index(spark, data_dir)
    table.unshuffled().overwrite(
        fact.songplays_by_period(datasets.activity_log(spark, data_dir), index)
    )
    songplays.merge_plays(table, datasets.activity_delta(spark, data_dir), index)
    return table.read()


def songplays_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added to and removed from the fact table when songs arrive after their plays."""
    log = datasets.activity_log(spark, data_dir)
    star = Star.in_scratch(spark)
    old_index = inputs.song_index(spark, data_dir)
    star.songplays.unshuffled().overwrite(fact.songplays_by_period(log, old_index))
    star.play_state.unshuffled().overwrite(fact.build_keyed_plays(log))
    all_songs = datasets.song_metadata(spark, data_dir).unionByName(
        datasets.song_delta(spark, data_dir)
    )
    return songplays.rematch(star, old_index, SongIndex(all_songs)).changes


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users after upserting the next log batch, each marked inserted, updated or unchanged."""
    table = upserts.current_users_table(
        spark, scratch.create_temp_folder(spark, "users").path
    )
    table.overwrite(dimensions.current_users(datasets.activity_log(spark, data_dir)))
    changes = upserts.upsert_users(table, datasets.activity_delta(spark, data_dir))
    return _with_outcome(table, changes, dimensions.USER_KEY)


def songs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs after upserting the next song batch, each marked inserted, updated or unchanged."""
    table = upserts.current_songs_table(
        spark, scratch.create_temp_folder(spark, "songs").path
    )
    table.overwrite(upserts.deduplicate_songs(datasets.song_metadata(spark, data_dir)))
    changes = upserts.upsert_songs(table, datasets.song_delta(spark, data_dir))
    return _with_outcome(table, changes, ["song_id"])


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's free and paid periods, built from the log and merged with the next batch."""
    history = LevelHistory(spark, scratch.create_temp_folder(spark, "history").path)
    history.build(datasets.activity_log(spark, data_dir))
    history.merge(datasets.activity_delta(spark, data_dir))
    return history.read()
