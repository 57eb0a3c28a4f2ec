"""Hourly play count forecasting.

The forecast for each subscription level is its weekly volume, extrapolated with a damped trend and multiplied by
day-of-week and hour-of-day seasonal factors. Each factor is estimated from far more plays than any single hour
contains, which is why the model outperforms the seasonal naive baseline of repeating the last week.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from playlake.functions import utc
from playlake.functions.events import is_play
from playlake.models.result import ModelResult
from playlake.storage import scratch

LEVELS = ("free", "paid")

_WEEK_HOURS = 7 * 24

# Fraction of the historical weekly trend that is applied to the forecast.
_TREND_DAMPING = 0.5

# Hours above this multiple of the 95th percentile play count are outliers; larger outliers get lower weights.
_BURST_FACTOR = 3


def forecast_plays(
    log: DataFrame, cutoff: datetime, days: int = 14, half_life_weeks: float = 3
) -> ModelResult:
    """Return actual and forecast plays per level and hour for `days` from `cutoff`, trained on all earlier plays.

    Weights decay exponentially with age, halving every `half_life_weeks`. All means also downweight outliers by
    the square of their size, so that a single spike is not learned as seasonality. The metrics are the RMSE of
    the model and of a baseline that repeats the last week.
    """
    cutoff_ms = utc.epoch_ms(cutoff)
    hourly_df = _count_hourly_plays(log, cutoff_ms, days * 24)
    hour, plays = col("hour"), col("plays")
    week = floor(hour / _WEEK_HOURS)

    # There is now one row per level and hour, so window partition sizes are bounded by the date range.
    p95_plays = percentile(when((hour < 0) & (plays > 0), plays), 0.95).over(
        Window.partitionBy("level")
    )
    outlier_weight = F.pow(
        least(try_divide(_BURST_FACTOR * p95_plays, plays), lit(1.0)), 2
    )
    hourly_df = hourly_df.withColumn(
        "weight", when(hour < 0, outlier_weight * F.pow(2, week / half_life_weeks))
    )

    def weighted_avg(value: Column, *partition_cols: Column) -> Column:
        window = Window.partitionBy("level", *partition_cols)
        return try_divide(
            F.sum(col("weight") * value).over(window), F.sum("weight").over(window)
        )

    mean_plays = weighted_avg(plays)
    mean_week = weighted_avg(week)
    weekday = pmod(floor(hour / 24), lit(7))
    hour_of_day = pmod(hour, lit(24))
    seasonality = try_divide(
        weighted_avg(plays, weekday) * weighted_avg(plays, hour_of_day),
        mean_plays * mean_plays,
    )
    # Regularize the slope by adding 1 to the variance of `week`, so a short history cannot produce a steep trend.
    slope = (weighted_avg(week * plays) - mean_week * mean_plays) / (
        weighted_avg(week * week) - mean_week * mean_week + 1
    )
    volume = mean_plays + slope * (-1 - mean_week + _TREND_DAMPING * (week + 1))

    hour_of_week_window = Window.partitionBy("level", pmod(hour, lit(_WEEK_HOURS)))
    forecast_df = hourly_df.select(
        "level",
        hour,
        utc.timestamp(hour * utc.HOUR_MS + cutoff_ms).alias("hour_start"),
        plays.alias("actual_plays"),
        greatest(volume * seasonality, lit(0.0)).alias("forecast_plays"),
        F.max(when(week == -1, plays)).over(hour_of_week_window).alias("last_week"),
    )
    scored = scratch.materialize_with_stats(
        forecast_df.filter(hour >= 0),
        rmse=_rmse("forecast_plays"),
        baseline_rmse=_rmse("last_week"),
    )
    return ModelResult(scored.rows.drop("hour", "last_week"), scored.totals)


def _count_hourly_plays(log: DataFrame, cutoff_ms: int, end_hour: int) -> DataFrame:
    """Count distinct plays per level and `hour`, where `hour` is the offset from the cutoff.

    Missing hours are zero-filled from the last week onward and in each earlier week with a play. Other weeks are
    treated as gaps in the log, so an outlier timestamp in 1970 adds one week of rows rather than fifty years.
    """
    in_range = utc.is_valid_epoch_ms("ts") & (
        col("ts") < cutoff_ms + end_hour * utc.HOUR_MS
    )
    plays_df = log.filter(is_play() & col("level").isin(*LEVELS) & in_range).distinct()
    hour = floor((col("ts") - cutoff_ms) / utc.HOUR_MS).alias("hour")
    counts_df = scratch.materialize(plays_df.groupBy("level", hour).count())
    weeks_df = (
        counts_df.filter("hour < 0")
        .selectExpr("level", f"hour - pmod(hour, {_WEEK_HOURS}) AS first")
        .distinct()
    )
    past_df = weeks_df.select(
        "level",
        explode(sequence("first", col("first") + _WEEK_HOURS - 1)).alias("hour"),
    )
    recent_df = log.sparkSession.range(-_WEEK_HOURS, end_hour, numPartitions=1)
    grid_df = past_df.union(recent_df.select(explode(lit(list(LEVELS))), "id"))
    return (
        grid_df.unionByName(counts_df, True)
        .groupBy("level", "hour")
        .agg(zeroifnull(F.sum("count")).alias("plays"))
    )


def _rmse(forecast_col: str) -> Column:
    return sqrt(avg(F.pow(col(forecast_col) - col("actual_plays"), 2)))
