"""Diagnose failures in exact matching between plays and songs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, length, lit, struct, when

from playlake.functions.events import count_listeners, is_play
from playlake.functions.text import match_key
from playlake.operators.joins import lookup_join, hot_key_join
from playlake.star.index import TRACK_COLUMNS, SongIndex
from playlake.storage import scratch


def diagnose_unmatched_tracks(log: DataFrame, index: SongIndex) -> DataFrame:
    """Return each played track that matches no song, with the most likely reason and its play and listener counts."""
    plays = log.filter(is_play()).withColumn("match_key", match_key(*TRACK_COLUMNS))
    unmatched = (
        hot_key_join(plays, index.by_key(plays), ["match_key"], "left_anti")
        .drop("match_key")
        .distinct()
    )
    counts = unmatched.groupBy(*TRACK_COLUMNS).agg(
        count("*").alias("plays"), count_listeners().alias("listeners")
    )
    tracks = scratch.materialize(counts)

    known_titles = index.known_titles(tracks).withColumn("title_known", lit(True))
    known_artists = index.names.selectExpr("artist", "true AS artist_known").distinct()
    reason = (
        when(match_key(*TRACK_COLUMNS).isNull(), "missing_field")
        .when(col("title_known"), "length_differs")
        .when(col("artist_known"), "unknown_title")
        .otherwise("unknown_artist")
    )
    enriched = lookup_join(
        lookup_join(tracks, known_titles, ["song", "artist"]), known_artists, ["artist"]
    )
    return enriched.select(*TRACK_COLUMNS, reason.alias("reason"), "plays", "listeners")


def find_ambiguous_keys(log: DataFrame, index: SongIndex) -> DataFrame:
    """Return the match keys that map to multiple songs and therefore fan out plays in the join.

    `splits` greater than one indicates a key collision: different title and artist pairs concatenate to the same key.
    """
    # Count structs, since a multi-column count would skip rows with a null song id.
    target_count = count_distinct(struct("song_id", "artist_id")).alias("targets")
    split_count = count_distinct(length("song"), length("artist")).alias("splits")
    ambiguous = (
        index.possible_rivals()
        .groupBy("match_key")
        .agg(target_count, split_count)
        .filter(col("targets") > 1)
    )
    play_counts = (
        log.filter(is_play())
        .groupBy(match_key(*TRACK_COLUMNS).alias("match_key"))
        .agg(count("*").alias("plays"))
    )
    return ambiguous.join(play_counts, "match_key", "left").fillna({"plays": 0})
