"""Top-N song and artist rankings: overall, by week and by location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lag,
    row_number,
    when,
)

from playlake.functions import utc
from playlake.functions.events import count_listeners, is_listener
from playlake.functions.nulls import all_not_null
from playlake.operators.joins import lookup_join
from playlake.operators.ranking import top_k
from playlake.star import fact
from playlake.storage import scratch


def top_songs(
    songplays: DataFrame, song_records: DataFrame, top_n: int = 100
) -> DataFrame:
    """Rank songs by plays. Names are joined after aggregation so conflicting song versions cannot inflate counts."""
    counts = (
        songplays.filter(all_not_null("song_id"))
        .groupBy("song_id")
        .agg(count("*").alias("plays"), count_listeners("user_id").alias("listeners"))
    )
    chart = scratch.materialize_with_stats(
        top_k(counts, [], [desc("plays"), "song_id"], top_n, "song_rank")
    )
    song_versions = lookup_join(song_records, chart, ["song_id"], "left_semi")
    names = song_versions.groupBy("song_id").agg(
        F.min("title").alias("title"), F.min("artist_name").alias("artist_name")
    )
    enriched = chart.rows.join(names, "song_id", "left")
    return enriched.select(
        "song_rank", "song_id", "title", "artist_name", "plays", "listeners"
    )


def weekly_chart(songplays: DataFrame, top_n: int = 40) -> DataFrame:
    """Rank each week's songs by listeners, with the previous week's rank and cumulative weeks on the chart."""
    valid_plays = songplays.filter(is_listener("user_id")).filter(
        all_not_null("start_time", "song_id")
    )
    weekly_counts = valid_plays.groupBy(
        utc.week_start(fact.start_ms()).alias("week_start"), "song_id"
    ).agg(count_distinct("user_id").alias("listeners"), count("*").alias("plays"))
    chart = top_k(
        weekly_counts,
        ["week_start"],
        [desc("listeners"), desc("plays"), "song_id"],
        top_n,
        "chart_rank",
    )
    song_window = Window.partitionBy("song_id").orderBy("week_start")
    charted_last_week = datediff("week_start", lag("week_start").over(song_window)) == 7
    return chart.select(
        "week_start",
        "song_id",
        "chart_rank",
        "listeners",
        "plays",
        when(charted_last_week, lag("chart_rank").over(song_window)).alias(
            "previous_rank"
        ),
        row_number().over(song_window).alias("weeks_on_chart"),
    )


def top_artists_by_location(songplays: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each location's artists by plays. `lift` is an artist's local share divided by their overall share."""
    valid_plays = songplays.filter(all_not_null("artist_id") & (col("location") != ""))
    counts = valid_plays.groupBy("location", "artist_id").agg(count("*").alias("plays"))
    materialized = scratch.materialize_with_stats(counts, plays=F.sum("plays"))
    per_location = materialized.rows.groupBy("location").agg(
        F.sum("plays").alias("location_plays")
    )
    per_artist = materialized.rows.groupBy("artist_id").agg(
        F.sum("plays").alias("artist_plays")
    )

    top_artists = top_k(
        materialized.rows,
        ["location"],
        [desc("plays"), "artist_id"],
        top_n,
        "artist_rank",
    )
    local_share = col("plays") / col("location_plays")
    overall_share = col("artist_plays") / materialized.totals["plays"]
    return lookup_join(
        top_artists.join(per_location, "location"), per_artist, ["artist_id"], "inner"
    ).select(
        "location",
        "artist_id",
        "artist_rank",
        "plays",
        local_share.alias("local_share"),
        (local_share / overall_share).alias("lift"),
    )
