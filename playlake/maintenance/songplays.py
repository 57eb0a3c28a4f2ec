"""Incrementally update the songplays fact table when new plays or songs arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, when, xxhash64

from playlake.operators.joins import hot_key_join, sparse_join
from playlake.star import fact
from playlake.star.index import SongIndex
from playlake.star.tables import BY_MONTH, Star
from playlake.storage import scratch
from playlake.storage.table import Partition, Table


@dataclass(frozen=True)
class RematchResult:
    """The changed rows, with an `outcome` of 'added' or 'removed', and the month partitions that were checked."""

    changes: DataFrame
    months: list[Partition]


def merge_plays(songplays: Table, log: DataFrame, index: SongIndex) -> list[Partition]:
    """Merge a log batch into the fact table and return the month partitions it covers.

    Late-arriving plays go to the partition for their event time, and duplicates are skipped.
    """
    return songplays.unshuffled().append_new(
        fact.songplays_by_period(log, index), fact.GRAIN
    )


def rematch(star: Star, old_index: SongIndex, new_index: SongIndex) -> RematchResult:
    """Update a fact table built with `old_index` to match a full rebuild with `new_index`.

    No logs are read. The match keys in the play state identify the affected months. Only potentially affected
    plays in those months are rematched, and only months with changed rows are rewritten.
    """
    songplays = star.songplays
    play_keys = star.play_state.read_for_update().select("match_key", *BY_MONTH)
    old_matches = old_index.by_key(play_keys)
    new_matches = new_index.by_key(play_keys)
    changed_keys = scratch.materialize_with_stats(
        _diff_rows(old_matches.rows, new_matches.rows).select("match_key")
    )
    months = songplays.partitions_of(
        sparse_join(play_keys, changed_keys, ["match_key"], "left_semi")
    )
    if not months:
        empty = songplays.read([])
        return RematchResult(_diff_rows(empty, empty), [])

    # Several plays can map to one fact row, so all plays with the same play-column hash are rematched together.
    play_hash = xxhash64(*fact.PLAY_COLUMNS).alias("look")
    plays = star.play_state.read(months).select(
        *fact.PLAY_COLUMNS, "match_key", play_hash
    )
    affected_hashes = scratch.materialize_with_stats(
        sparse_join(plays, changed_keys, ["match_key"], "left_semi")
        .select("look")
        .distinct()
    )
    affected_plays = scratch.materialize(
        sparse_join(plays, affected_hashes, ["look"], "left_semi").drop("look")
    )
    rebuilt = scratch.materialize(
        fact.fact_rows(hot_key_join(affected_plays, new_matches, ["match_key"]))
    )
    existing = sparse_join(
        songplays.read_for_update(months).select("*", play_hash),
        affected_hashes,
        ["look"],
        "left_semi",
    )
    changes = scratch.materialize(_diff_rows(existing.drop("look"), rebuilt))

    is_added = col("outcome") == "added"
    songplays.apply_changes(
        changes.filter(is_added), changes.filter(~is_added), fact.GRAIN
    )
    return RematchResult(changes, months)


def _diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference of two DataFrames, with a leading `outcome` column of 'added' or 'removed'."""
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    membership = combined.groupBy(*new.columns).agg(
        bool_or("is_new").alias("in_new"), bool_and("is_new").alias("only_new")
    )
    outcome = when(col("only_new"), "added").otherwise("removed").alias("outcome")
    return membership.filter("only_new OR NOT in_new").select(outcome, *new.columns)
