"""Play interval metrics. A play is assumed to last the song's full length in whole seconds, even if skipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, struct

from playlake.functions import utc
from playlake.functions.events import (
    MAX_SONG_SECONDS,
    SESSION_KEY,
    is_listener,
    is_play,
)
from playlake.operators import spans


def compute_daily_listening_time(log: DataFrame) -> DataFrame:
    """Compute listening time in milliseconds per listener and UTC date, counting overlaps once."""
    plays = _with_play_intervals(
        _filter_valid_plays(log).filter(is_listener())
    ).withColumnRenamed("userId", "user_id")
    hourly_coverage = spans.compute_hourly_coverage(plays, ["user_id"])
    daily_groups = hourly_coverage.groupBy(
        "user_id", utc.date("hour_ms").alias("listen_date")
    )
    return daily_groups.agg(F.sum("covered_ms").alias("listening_ms"))


def compute_daily_peak_concurrency(log: DataFrame) -> DataFrame:
    """Compute plays started, peak concurrency and the time the peak was first reached for each UTC date."""
    plays = _filter_valid_plays(log).select(*SESSION_KEY, "ts", "length").distinct()
    concurrency = spans.count_concurrent_at_starts(_with_play_intervals(plays))
    daily_stats = concurrency.groupBy(utc.date("at_ms").alias("play_date")).agg(
        F.sum("started").alias("started_plays"),
        F.max("running").alias("peak_plays"),
        F.min(struct(-col("running"), "at_ms")).alias("peak"),
    )
    return daily_stats.withColumn("peak_at", utc.timestamp("peak.at_ms")).drop("peak")


def _filter_valid_plays(log: DataFrame) -> DataFrame:
    return log.filter(
        is_play()
        & utc.is_valid_epoch_ms("ts")
        & col("length").between(1, MAX_SONG_SECONDS)
    )


def _with_play_intervals(plays: DataFrame) -> DataFrame:
    end_ms = col("ts") + floor("length") * utc.SECOND_MS
    return plays.withColumns(
        {"start_ms": col("ts"), "end_ms": least(end_ms, lit(utc.LAST_MS + 1))}
    )
