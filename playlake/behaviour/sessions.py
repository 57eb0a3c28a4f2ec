"""Session analytics: summaries, skip rates and track transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnull,
    struct,
    try_divide,
    try_subtract,
)

from playlake.functions import utc
from playlake.functions.events import SESSION_KEY, in_session, is_play
from playlake.functions.nulls import all_not_null
from playlake.operators.ranking import top_k
from playlake.operators.sequences import with_next, with_next_position
from playlake.storage import scratch

SKIP_WITHIN_MS = 30 * utc.SECOND_MS


def summary(log: DataFrame) -> DataFrame:
    """Return each session's duration, event and play counts, and entry and exit pages. Duplicate events count once."""

    def nulls_last(col_name: str) -> list[Column]:
        return [isnull(col_name).alias(f"no_{col_name}"), col(col_name)]

    # Find the first and last events with min/max to avoid sorting each session's events.
    event = struct("ts", *nulls_last("itemInSession"), *nulls_last("page"))
    sessions = (
        log.filter(in_session() & utc.is_valid_epoch_ms("ts"))
        .distinct()
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(event).alias("first"),
            F.max(event).alias("last"),
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
        )
    )
    return sessions.select(
        col("userId").alias("user_id"),
        col("sessionId").alias("session_id"),
        utc.timestamp("first.ts").alias("started_at"),
        utc.timestamp("last.ts").alias("ended_at"),
        (col("last.ts") - col("first.ts")).alias("duration_ms"),
        "events",
        "plays",
        col("first.page").alias("entry_page"),
        col("last.page").alias("exit_page"),
    )


def plays(log: DataFrame, *item_cols: str) -> DataFrame:
    """Return distinct in-session plays with their session key, `ts` and `item_cols`."""
    valid_plays = log.filter(is_play() & in_session() & all_not_null("ts"))
    return valid_plays.select(*SESSION_KEY, "ts", *item_cols).distinct()


def moves(log: DataFrame, *item_cols: str) -> DataFrame:
    """Count in-session transitions (`moves`) from one item to a different item (the `next_` columns).

    Plays with a null in any of `item_cols` are ignored. Timestamp ties are broken by `item_cols`.
    """
    next_cols = {f"next_{col_name}": col_name for col_name in item_cols}
    pairs = with_next(
        plays(log, *item_cols).filter(all_not_null(*item_cols)),
        SESSION_KEY,
        ["ts", *item_cols],
        next_cols,
    )
    transitions = pairs.filter(
        all_not_null(*next_cols) & (struct(*item_cols) != struct(*next_cols))
    )
    return transitions.groupBy(*item_cols, *next_cols).agg(count("*").alias("moves"))


def compute_skip_rates(
    log: DataFrame, skip_within_ms: int = SKIP_WITHIN_MS
) -> DataFrame:
    """Compute the fraction of each track's plays that are followed by another within `skip_within_ms`.

    The last play of a session is excluded from the rate.
    """
    plays_with_next = with_next_position(
        plays(log, "song", "artist"), SESSION_KEY, "ts", "next_ts"
    )
    counts = (
        plays_with_next.filter(all_not_null("song", "artist"))
        .groupBy("song", "artist")
        .agg(
            count("*").alias("plays"),
            count("next_ts").alias("judged_plays"),
            count_if(try_subtract("next_ts", "ts") < skip_within_ms).alias("skips"),
        )
    )
    return counts.withColumn("skip_rate", try_divide("skips", "judged_plays"))


def rank_next_tracks(log: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` most frequent next tracks for each track, with their transition probabilities."""
    track_cols = ["song", "artist"]
    counts = scratch.materialize(moves(log, *track_cols))
    outgoing_totals = counts.groupBy(*track_cols).agg(F.sum("moves").alias("leaving"))
    top_transitions = top_k(
        counts, track_cols, [desc("moves"), "next_song", "next_artist"], k, "next_rank"
    )
    return top_transitions.join(outgoing_totals, track_cols).select(
        *track_cols,
        "next_rank",
        "next_song",
        "next_artist",
        col("moves").alias("transitions"),
        (col("moves") / col("leaving")).alias("probability"),
    )
