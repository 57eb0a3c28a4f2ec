"""Constants and predicates that identify plays, listeners and sessions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_distinct, when

from playlake.functions.nulls import all_not_null

# The page that the app logs when a song starts.
PLAY_PAGE = "NextSong"

# Session ids are not unique across listeners, so sessions need a composite key.
SESSION_KEY = ("userId", "sessionId")

# A song duration longer than one day is a data error.
MAX_SONG_SECONDS = 86_400


def is_play() -> Column:
    """True for log events that start a song."""
    return col("page") == PLAY_PAGE


def is_error() -> Column:
    """True for log events whose request failed."""
    return col("status") >= 400


def is_listener(user_id_col: str = "userId") -> Column:
    """True where the user id is non-empty. Guest and logged-out events have a null or empty id."""
    return col(user_id_col) != ""


def listener_id_or_null(user_id_col: str = "userId") -> Column:
    """Return the user id if it is non-empty, otherwise null."""
    return when(is_listener(user_id_col), col(user_id_col))


def count_listeners(user_id_col: str = "userId") -> Column:
    """Return an aggregate expression for the exact number of distinct listeners."""
    return count_distinct(listener_id_or_null(user_id_col))


def in_session() -> Column:
    """True for log events that belong to a listener's session."""
    return is_listener() & all_not_null("sessionId")
