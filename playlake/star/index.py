"""Index for matching plays to songs. The log has no song or artist ids, only a title, artist name and length.

A song can match under any name recorded for its artist id; each (song, artist name) pair is a candidate.
Most artists have one or two names, but a catch-all id can hold a large share of all songs and names, making
its candidate count quadratic. Songs of such a skewed id (flagged `crowded`) are indexed under one name only.
Its other names are resolved by a reverse lookup from the played tracks, so no matches are lost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    left,
    lit,
    right,
    sequence,
    struct,
    substring_index,
)

from playlake.functions.nulls import all_not_null
from playlake.functions.text import format_decimal
from playlake.operators.joins import lookup_join, tiled_join, without
from playlake.operators.ranking import top_k
from playlake.star.tables import Star
from playlake.storage import scratch

# An artist id with more names than this is treated as skewed.
MAX_INDEXED_NAMES = 16

# The log columns that identify a track. Candidates use the same names for title, artist name and duration.
TRACK_COLUMNS = ("song", "artist", "length")

_ID_COLUMNS = ("song_id", "artist_id")

# Matches a track length formatted as a string.
_NUMBER_PATTERN = r"^-?(\d+\.\d+|NaN|Infinity)$"


class SongIndex:
    """A lookup index over the song catalog, built once and reusable across log batches."""

    def __init__(
        self,
        songs: DataFrame,
        artists: DataFrame | None = None,
        max_indexed_names: int = MAX_INDEXED_NAMES,
    ):
        """Build the index. Omit `artists` for raw song records, which already include the artist columns."""
        artists_df = (songs if artists is None else artists).filter(
            all_not_null("artist_id", "artist_name")
        )
        self.names = artists_df.selectExpr(
            "artist_id", "artist_name AS artist"
        ).distinct()
        # Also keep the length as a string, because deduplication normalizes -0.0 to 0.0.
        self._songs = songs.filter(all_not_null("artist_id", "title")).select(
            *_ID_COLUMNS,
            expr("title AS song"),
            expr("duration AS length"),
            format_decimal("duration").alias("length_text")
        )

        indexed_names_df = _select_names_to_index(self.names, max_indexed_names)
        candidates_df = _with_match_key(
            lookup_join(
                self._songs, indexed_names_df, ["artist_id"], "inner"
            ).distinct()
        )
        self._listed = scratch.materialize_with_stats(
            candidates_df,
            any_crowded=bool_or("crowded"),
            longest=F.max(F.length("length_text")),
        )
        self._crowded_songs = self._listed.rows.filter("crowded").select(
            *self._songs.columns
        )
        self._unlisted = None
        if self._listed.totals["any_crowded"]:
            unindexed_names_df = without(
                self.names, indexed_names_df, self.names.columns
            )
            self._unlisted = scratch.materialize_with_stats(
                unindexed_names_df, longest=F.max(F.length("artist"))
            )

    @classmethod
    def of(cls, star: Star) -> "SongIndex":
        """Build an index from the stored songs and artists tables."""
        return cls(star.songs.read_for_update(), star.artists.read_for_update())

    def by_key(self, plays_df: DataFrame) -> scratch.Measured:
        """Return a lookup from `match_key` to `song_id` and `artist_id` that includes all matches for `plays_df`."""
        indexed = self._listed.select("match_key", *_ID_COLUMNS)
        return (
            self._completed(indexed, self._readings(plays_df))
            if self._unlisted
            else indexed
        )

    def by_fields(self, plays_df: DataFrame) -> scratch.Measured:
        """Return a lookup from `TRACK_COLUMNS` to `song_id` and `artist_id` that includes all matches for `plays_df`."""
        indexed = self._listed.select(*TRACK_COLUMNS, *_ID_COLUMNS)
        return (
            self._completed(indexed, plays_df.select(*TRACK_COLUMNS).distinct())
            if self._unlisted
            else indexed
        )

    def known_titles(self, plays_df: DataFrame) -> DataFrame:
        """Return distinct candidate (`song`, `artist`) pairs, ignoring length, including all matches for `plays_df`."""
        titles_df = self._listed.rows.select("song", "artist")
        if self._unlisted:
            songs_df = self._crowded_songs.select("artist_id", "song").distinct()
            matched_df = self._under_unlisted_names(
                songs_df, plays_df.select(*titles_df.columns).distinct()
            )
            titles_df = titles_df.unionByName(matched_df.drop("artist_id"))
        return titles_df.distinct()

    def possible_rivals(self) -> DataFrame:
        """Return a superset of the candidates whose `match_key` collides with another song's."""
        candidates_df = self._listed.rows.drop("crowded")
        if self._unlisted:
            unindexed_df = tiled_join(
                _find_collision_candidates(self._songs, self.names),
                self._unlisted.rows,
                ["artist_id"],
            )
            candidates_df = candidates_df.unionByName(_with_match_key(unindexed_df))
        return candidates_df.filter(all_not_null("match_key"))

    def _completed(
        self, indexed: scratch.Measured, tracks_df: DataFrame
    ) -> scratch.Measured:
        """Union `indexed` with the candidates that match `tracks_df` under unindexed artist names."""
        matched_df = _with_match_key(
            self._under_unlisted_names(self._crowded_songs, tracks_df)
        )
        return indexed.union(
            scratch.materialize_with_stats(matched_df.select(*indexed.rows.columns))
        )

    def _under_unlisted_names(
        self, songs: DataFrame, tracks_df: DataFrame
    ) -> DataFrame:
        """Join `songs` to the already deduplicated `tracks_df` through unindexed artist names."""
        artist_tracks_df = lookup_join(tracks_df, self._unlisted, ["artist"], "inner")
        join_keys = [
            column for column in artist_tracks_df.columns if column in songs.columns
        ]
        return lookup_join(songs, artist_tracks_df, join_keys, "inner")

    def _readings(self, plays_df: DataFrame) -> DataFrame:
        """Return every split of each undelimited `match_key` into a title, a name and a skewed artist's song length."""
        keys_df = plays_df.select("match_key").distinct()
        splits_df = _cut(
            keys_df,
            "match_key",
            "text",
            "length_text",
            lit(self._listed.totals["longest"] or 0),
        )
        numeric_splits_df = splits_df.filter(col("length_text").rlike(_NUMBER_PATTERN))
        length_matches_df = lookup_join(
            numeric_splits_df,
            self._crowded_songs.select("length_text").distinct(),
            ["length_text"],
            "left_semi",
        )
        parsed_df = _cut(
            length_matches_df,
            "text",
            "song",
            "artist",
            lit(self._unlisted.totals["longest"] or 0),
        )
        return parsed_df.select("song", "artist", "length_text")


def _select_names_to_index(names_df: DataFrame, limit: int) -> DataFrame:
    """Select each artist id's names. Ids with more than `limit` keep only the first and are flagged `crowded`."""
    ranked_df = top_k(names_df, ["artist_id"], ["artist"], limit + 1)
    is_skewed = count("*").over(Window.partitionBy("artist_id")) > limit
    return (
        ranked_df.withColumn("crowded", is_skewed)
        .filter("rank = 1 OR NOT crowded")
        .drop("rank")
    )


def _with_match_key(candidates_df: DataFrame) -> DataFrame:
    return candidates_df.withColumn(
        "match_key", concat("song", "artist", "length_text")
    )


def _find_collision_candidates(songs: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return the songs whose match key could collide with another song's under some artist names.

    Keys can only collide if the lengths have the same fractional digits and the titles are equal or one is a prefix
    of the other. The rest of the longer title must then start an artist name, or start with a name of the shorter
    title's artist.
    """
    with_length_df = songs.filter(all_not_null("length")).withColumn(
        "decimals", substring_index("length_text", ".", -1)
    )
    with_length_df = scratch.materialize(with_length_df.distinct())
    titles_df = with_length_df.groupBy("decimals", "song").agg(
        count_distinct(struct(*_ID_COLUMNS)).alias("songs")
    )
    prefixes_df = with_length_df.selectExpr(
        "decimals", "song AS stem", "artist_id"
    ).distinct()
    splits_df = _cut(
        titles_df.drop("songs"), "song", "stem", "rest", F.length("song")
    ).filter("rest != ''")
    longer_titles_df = scratch.materialize(
        lookup_join(
            splits_df,
            prefixes_df.drop("artist_id").distinct(),
            prefixes_df.columns[:2],
            "left_semi",
        )
    )

    name_prefixes_df = (
        _cut(names_df, "artist", "rest", "unused", F.length("artist"))
        .select("rest")
        .distinct()
    )
    partial_overlap_df = lookup_join(
        longer_titles_df, name_prefixes_df, ["rest"], "left_semi"
    )
    name_matches_df = lookup_join(
        _cut(longer_titles_df, "rest", "artist", "unused", F.length("rest")),
        names_df,
        ["artist"],
        "inner",
    )
    full_overlap_df = lookup_join(
        name_matches_df, prefixes_df, prefixes_df.columns, "left_semi"
    )
    overlapping_titles_df = partial_overlap_df.unionByName(
        full_overlap_df, True
    ).select("decimals", explode(array("song", "stem")).alias("song"))
    candidate_titles_df = overlapping_titles_df.union(
        titles_df.filter("songs > 1").drop("songs")
    ).distinct()
    return scratch.materialize(
        lookup_join(
            with_length_df,
            candidate_titles_df,
            candidate_titles_df.columns,
            "left_semi",
        ).select(*songs.columns)
    )


def _cut(
    df: DataFrame,
    source_column: str,
    prefix_column: str,
    suffix_column: str,
    max_suffix_chars: Column,
) -> DataFrame:
    """Explode `source_column` into one row per prefix/suffix split, with suffixes up to `max_suffix_chars` long."""
    length = F.length(source_column)
    splits_df = df.withColumn(
        "_cut", explode(sequence(greatest(length - max_suffix_chars, lit(0)), length))
    )
    return splits_df.withColumns(
        {
            prefix_column: left(source_column, "_cut"),
            suffix_column: right(source_column, length - col("_cut")),
        }
    ).drop("_cut")
