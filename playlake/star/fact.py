"""The songplays fact table: every play, with its matching song and artist ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_millis

from playlake.functions import utc
from playlake.functions.events import is_play
from playlake.functions.text import match_key
from playlake.operators.codebook import Codebook
from playlake.operators.grouping import distinct_by_group
from playlake.operators.joins import can_broadcast, select_hot_lookup, hot_key_join
from playlake.session import estimate_size_bytes
from playlake.star.dimensions import USER_KEY
from playlake.star.index import TRACK_COLUMNS, SongIndex

# The fact columns that describe the play event, independent of the matched song.
PLAY_COLUMNS = (
    "start_time",
    "user_id",
    "level",
    "session_id",
    "location",
    "user_agent",
)

# The columns that make a fact row unique, in stored order.
GRAIN = (
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
)

# The log fields needed to build the fact table and the users dimension.
LOG_FIELDS = (
    *TRACK_COLUMNS,
    *USER_KEY,
    "page",
    "ts",
    "level",
    "sessionId",
    "location",
    "userAgent",
)

# Below this log size, the dictionary encoding jobs cost more than they save in the shuffle.
_ENCODED_LOG_BYTES = 16 * 1024 * 1024


def start_ms() -> Column:
    """Return `start_time` in epoch milliseconds."""
    return unix_millis("start_time")


def plays(log_df: DataFrame) -> DataFrame:
    """Select play events using the fact table's column names, plus the track columns and `match_key`."""
    return log_df.filter(is_play()).select(
        utc.timestamp("ts").alias("start_time"),
        col("userId").alias("user_id"),
        "level",
        col("sessionId").alias("session_id"),
        "location",
        col("userAgent").alias("user_agent"),
        *TRACK_COLUMNS,
        match_key(*TRACK_COLUMNS).alias("match_key"),
    )


def build_keyed_plays(log_df: DataFrame) -> DataFrame:
    """Build the state needed to rematch each play later."""
    return (
        plays(log_df).drop(*TRACK_COLUMNS).withColumns(utc.month_and_year(start_ms()))
    )


def fact_rows(matched_df: DataFrame) -> DataFrame:
    """Convert plays with song and artist ids to fact rows, deduplicated on `GRAIN`."""
    return (
        matched_df.select(*GRAIN).distinct().withColumns(utc.month_and_year(start_ms()))
    )


def songplays(log_df: DataFrame, index: SongIndex) -> DataFrame:
    """Build the fact table with one row per play and matching song. Unmatched plays get one row with null ids."""
    return fact_rows(_match_plays(log_df, index))


def songplays_by_period(
    log_df: DataFrame, index: SongIndex, period: Column | None = None
) -> DataFrame:
    """Build `songplays` with one month per task, so it can be written without another shuffle.

    To partition by another interval, such as days, pass a numeric `period` derived from `start_time`.
    """
    calendar_columns = utc.month_and_year(start_ms())
    period = (
        calendar_columns["year"] * 12 + calendar_columns["month"]
        if period is None
        else period
    )
    matched_df, codebooks = _build_encoded_matches(log_df, index)
    deduplicated_df = distinct_by_group(
        matched_df, period, plays(log_df).select(*PLAY_COLUMNS)
    )
    for codebook in codebooks:
        deduplicated_df = codebook.decode(deduplicated_df)
    return deduplicated_df.select(*GRAIN).withColumns(calendar_columns)


def songplays_by_field(log_df: DataFrame, index: SongIndex) -> DataFrame:
    """Build the fact table with title, artist and length as separate join keys, so ("ab", "c") != ("a", "bc")."""
    plays_df = plays(log_df).drop("match_key")
    return fact_rows(hot_key_join(plays_df, index.by_fields(plays_df), TRACK_COLUMNS))


def _match_plays(log_df: DataFrame, index: SongIndex) -> DataFrame:
    plays_df = plays(log_df).drop(*TRACK_COLUMNS)
    return hot_key_join(plays_df, index.by_key(plays_df), ["match_key"])


def _build_encoded_matches(
    log_df: DataFrame, index: SongIndex
) -> tuple[DataFrame, list[Codebook]]:
    """Return fact rows before deduplication, with frequent strings dictionary-encoded, and the codebooks used."""
    if estimate_size_bytes(log_df) < _ENCODED_LOG_BYTES:
        return _match_plays(log_df, index).select(*GRAIN), []
    plays_df = encoded_df = plays(log_df).drop(*TRACK_COLUMNS)
    song_lookup = index.by_key(plays_df)
    hot_lookup = select_hot_lookup(plays_df, song_lookup, ["match_key"])
    codebooks = [
        Codebook.of_frequent(plays_df, column) for column in ("location", "user_agent")
    ]
    for codebook in codebooks:
        encoded_df = codebook.encode(encoded_df)
    matched_df = hot_key_join(
        encoded_df, song_lookup, ["match_key"], popular=hot_lookup
    ).drop("match_key")
    if not can_broadcast(log_df.sparkSession, hot_lookup.rows.size_bytes):
        return matched_df, codebooks
    id_codebook = Codebook.of(
        hot_lookup.rows.rows.select("song_id", "artist_id").distinct()
    )
    return id_codebook.encode(matched_df), [*codebooks, id_codebook]
