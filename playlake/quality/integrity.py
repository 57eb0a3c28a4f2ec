"""Integrity checks for records lost or duplicated between the app, the log and the star schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from playlake.functions import utc
from playlake.functions.events import is_play
from playlake.functions.nulls import all_not_null
from playlake.functions.text import match_key
from playlake.operators.frames import literal_frame
from playlake.operators.sequences import with_previous
from playlake.star import fact
from playlake.star.index import TRACK_COLUMNS, SongIndex


def check_star_integrity(
    songplays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    users: DataFrame,
    time: DataFrame,
) -> DataFrame:
    """Report missing and duplicate IDs, orphaned fact rows and the join output size for each dimension.

    The joins are never executed. Rows are counted per ID on both sides and the counts are multiplied.
    """
    relationships = {
        "songs": (songs, col("song_id"), col("song_id")),
        "artists": (artists, col("artist_id"), col("artist_id")),
        "users": (users, col("userId"), col("user_id")),
        "time": (time, unix_micros("time_stamp"), unix_micros("start_time")),
    }

    def build_key_count(
        dimension: str, key: Column, dim_rows: int, fact_rows: int
    ) -> Column:
        key_str = key.cast("string")
        fields = {
            "dimension": dimension,
            "id": when(key_str != "", key_str),
            "rows": dim_rows,
            "facts": fact_rows,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    key_counts = [
        songplays.select(
            inline(
                array(
                    *(
                        build_key_count(name, foreign_key, 0, 1)
                        for name, (_, _, foreign_key) in relationships.items()
                    )
                )
            )
        ),
        *(
            df.select(inline(array(build_key_count(name, primary_key, 1, 0))))
            for name, (df, primary_key, _) in relationships.items()
        ),
        literal_frame(
            songplays.sparkSession,
            *(build_key_count(name, lit(None), 0, 0) for name in relationships)
        ),
    ]
    per_id = (
        reduce(DataFrame.unionByName, key_counts)
        .groupBy("dimension", "id")
        .agg(F.sum("rows").alias("rows"), F.sum("facts").alias("facts"))
    )
    is_missing_id = col("id").isNull()
    dim_count = col("rows")
    fact_count = col("facts")
    checks = per_id.groupBy("dimension").agg(
        F.sum(dim_count).alias("row_count"),
        _sum_if(is_missing_id, dim_count).alias("missing_id_rows"),
        count_if(~is_missing_id & (dim_count > 1)).alias("repeated_ids"),
        _sum_if(is_missing_id | (dim_count == 0), fact_count).alias("facts_unjoined"),
        _sum_if(~is_missing_id, dim_count * fact_count).alias("joined_rows"),
    )
    return checks.withColumn(
        "key_ok", (col("missing_id_rows") == 0) & (col("repeated_ids") == 0)
    )


def reconcile_plays(
    events: DataFrame, songplays: DataFrame, index: SongIndex
) -> DataFrame:
    """Count log rows, plays, matched plays and fact rows per UTC date. Rows without a timestamp share a null date."""
    keyed_events = events.select(
        utc.date("ts").alias("event_date"),
        is_play().alias("is_play"),
        when(is_play(), match_key(*TRACK_COLUMNS)).alias("match_key"),
    )
    catalog_keys = (
        index.by_key(keyed_events)
        .rows.select("match_key", lit(True).alias("is_known"))
        .distinct()
    )
    # Aggregate before joining to avoid skew: each track has one row per day regardless of its play count.
    log_counts = (
        keyed_events.groupBy(*keyed_events.columns)
        .count()
        .join(catalog_keys, "match_key", "left")
    )
    event_count = col("count")
    fact_dates = songplays.select(utc.date(fact.start_ms()).alias("event_date"))
    daily_counts = (
        log_counts.unionByName(fact_dates, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            _sum_if(event_count.isNotNull(), event_count).alias("log_rows"),
            _sum_if(col("is_play"), event_count).alias("plays"),
            _sum_if(col("is_known"), event_count).alias("matched_plays"),
            count_if(event_count.isNull()).alias("fact_rows"),
        )
    )
    return daily_counts.withColumn("match_rate", try_divide("matched_plays", "plays"))


def find_sequence_gaps(events: DataFrame) -> DataFrame:
    """Find missing events, returning one row per gap in a session's sequence numbers.

    Sessions are keyed by session ID alone here, because logged-out events have no user ID.
    """
    valid_events = events.filter(
        all_not_null("sessionId") & (col("itemInSession") >= 0)
    )
    session_items = valid_events.select(
        col("sessionId").alias("session_id"), col("itemInSession").alias("item")
    ).distinct()
    lagged = with_previous(
        session_items, ["session_id"], ["item"], {"previous": "item"}, slice_width=4096
    )
    gap_start = zeroifnull(col("previous") + 1)
    gap_end = col("item") - 1
    return lagged.filter(gap_start <= gap_end).select(
        "session_id",
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (gap_end - gap_start + 1).alias("missing_events"),
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))
