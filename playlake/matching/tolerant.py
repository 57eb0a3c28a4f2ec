"""Fuzzy-match played tracks to songs, tolerating case, whitespace, one title edit and rounded durations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from playlake.functions.events import is_play
from playlake.functions.nulls import all_not_null
from playlake.functions.text import normalize_text
from playlake.operators.joins import lookup_join
from playlake.operators.nearest import nearest_join, match_within_one_edit
from playlake.operators.ranking import first_per_key
from playlake.star.index import TRACK_COLUMNS
from playlake.storage import scratch


def match_tracks(
    log: DataFrame, song_records: DataFrame, tolerance_seconds: float = 2.0
) -> DataFrame:
    """Return each distinct played track with its best `song_id` and title edit distance (`edits`), null if unmatched.

    Normalized artist names must be equal. Candidates are ranked by edit distance, then duration difference, then id.
    """
    plays = log.filter(is_play() & all_not_null(*TRACK_COLUMNS))
    tracks = (
        plays.select(*TRACK_COLUMNS)
        .distinct()
        .withColumns(
            {"name": normalize_text("artist"), "heard": normalize_text("song")}
        )
    )
    tracks = scratch.materialize(tracks)
    recordings = scratch.materialize(
        song_records.filter(all_not_null("song_id", "title", "artist_name", "duration"))
        .groupBy(
            normalize_text("artist_name").alias("name"),
            normalize_text("title").alias("title"),
            "duration",
        )
        .agg(F.min("song_id").alias("song_id"))
    )

    similar_titles = match_within_one_edit(
        tracks, recordings, ["name"], "heard", "title"
    )
    title_matches = lookup_join(tracks, similar_titles, ["name", "heard"], "inner")
    duration_matches = nearest_join(
        title_matches,
        recordings,
        ["name", "title"],
        "length",
        "duration",
        tolerance_seconds,
    )

    candidates = duration_matches.unionByName(tracks, allowMissingColumns=True)
    order_by = [
        asc_nulls_last("edits"),
        F.abs(col("duration") - col("length")),
        "song_id",
    ]
    return first_per_key(candidates, TRACK_COLUMNS, order_by).select(
        *TRACK_COLUMNS, "song_id", "edits"
    )
