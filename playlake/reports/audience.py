"""Audience reports: listening activity by user, time and device platform."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    dayofweek,
    desc,
    grouping_id,
    isnull,
    row_number,
    unix_date,
)

from playlake.functions import utc
from playlake.functions.events import count_listeners, is_listener
from playlake.functions.nulls import all_not_null
from playlake.functions.text import platform
from playlake.operators.ranking import first_per_key
from playlake.reports.shares import with_share_of_month
from playlake.star import fact
from playlake.storage import scratch
from playlake.storage.table import Table


def _play_count() -> Column:
    return count("*").alias("plays")


def _listener_count() -> Column:
    return count_listeners("user_id").alias("listeners")


def summarize_month_by_day(songplays: Table, year: int, month: int) -> DataFrame:
    """Count daily plays, listeners and songs for one month, reading only that month's partition."""
    by_day = songplays.read([(year, month)]).groupBy(
        utc.date(fact.start_ms()).alias("play_date")
    )
    return by_day.agg(
        _play_count(), _listener_count(), count_distinct("song_id").alias("songs")
    )


def weekday_hours(songplays: DataFrame) -> DataFrame:
    """Count plays and listeners for all 168 UTC hours of the week.

    Weekday and hour come from the fact table's timestamp because the `time` dimension has duplicate rows.
    """
    slot_cols = [
        dayofweek(utc.date(fact.start_ms())).alias("weekday"),
        utc.hour(fact.start_ms()).alias("hour"),
    ]
    counts = (
        songplays.filter(all_not_null("start_time"))
        .groupBy(*slot_cols)
        .agg(
            _play_count(),
            count_if(col("level") == "free").alias("free_plays"),
            count_if(col("level") == "paid").alias("paid_plays"),
            _listener_count(),
        )
    )
    week_hours = songplays.sparkSession.range(7 * 24, numPartitions=1)
    all_slots = week_hours.selectExpr(
        "int(id DIV 24) + 1 AS weekday", "int(id % 24) AS hour"
    )
    return all_slots.join(counts, ["weekday", "hour"], "left").fillna(0)


def plays_cube(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Count plays and exact distinct listeners by month, level and gender, with all subtotals.

    `users` must have one row per `user_id`. `rolled_up` is the grouping ID bitmask (month = 4, level = 2,
    gender = 1), which distinguishes subtotal nulls from nulls in the data. The fact table is pre-aggregated
    by listener, month and level, so neither the join nor the eight grouping sets process individual plays.
    """
    month = utc.month_start(fact.start_ms()).alias("month_start")
    per_listener = songplays.groupBy("user_id", month, "level").count()
    cube_cols = ["month_start", "level", "gender"]
    cube = per_listener.join(users.select("user_id", "gender"), "user_id", "left").cube(
        *cube_cols
    )
    totals = cube.agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("plays"),
        _listener_count(),
    )
    return totals.select("rolled_up", *cube_cols, "plays", "listeners")


def platform_share(songplays: DataFrame) -> DataFrame:
    """Compute monthly plays, listeners and share of plays per device platform."""
    plays = songplays.filter(all_not_null("start_time"))
    counts = plays.groupBy(
        "year", "month", platform("user_agent").alias("platform")
    ).agg(_play_count(), _listener_count())
    return with_share_of_month(counts, "plays", "play_share")


def listener_summary(songplays: DataFrame) -> DataFrame:
    """Summarize each listener's activity counts, active days, longest daily streak and top artist."""
    valid_plays = songplays.filter(is_listener("user_id") & all_not_null("start_time"))
    plays = scratch.materialize(
        valid_plays.select(
            "user_id", "session_id", "song_id", "artist_id", "start_time"
        )
    )
    user_stats = plays.groupBy("user_id").agg(
        _play_count(),
        count_distinct("session_id").alias("sessions"),
        count_distinct("song_id").alias("songs"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
    per_artist = plays.groupBy(
        "user_id", col("artist_id").alias("top_artist_id")
    ).count()
    top_artists = first_per_key(
        per_artist,
        ["user_id"],
        [isnull("top_artist_id"), desc("count"), "top_artist_id"],
    )
    return user_stats.join(_compute_streaks(plays), "user_id").join(
        top_artists.drop("count"), "user_id"
    )


def _compute_streaks(plays: DataFrame) -> DataFrame:
    active_days = plays.select(
        "user_id", unix_date(utc.date(fact.start_ms())).alias("day")
    ).distinct()
    # Gaps and islands: day minus row number is constant across consecutive days.
    streak_id = col("day") - row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streaks = (
        active_days.withColumn("streak", streak_id).groupBy("user_id", "streak").count()
    )
    return streaks.groupBy("user_id").agg(
        F.sum("count").cast("int").alias("active_days"),
        F.max("count").cast("int").alias("longest_streak"),
    )
