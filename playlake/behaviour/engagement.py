"""Engagement metrics: active listeners, cohort retention and free-to-paid conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from playlake.functions import utc
from playlake.functions.events import is_listener, is_play
from playlake.functions.nulls import all_not_null
from playlake.operators.joins import lookup_join
from playlake.storage import scratch

_ACTIVE_WINDOW_DAYS = (1, 7, 28)


def active_listeners(log: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active listener counts for every UTC date with a play.

    Each active day covers the dates up to the listener's next active day, so on any date a listener is
    counted only through their most recent activity. This allows plain sums instead of distinct counts.
    """
    max_window_days = max(_ACTIVE_WINDOW_DAYS)
    active_days = _get_active_periods(log, utc.date("ts").alias("day"))
    gap_days = datediff(
        lead("day").over(Window.partitionBy("userId").orderBy("day")), "day"
    )
    intervals = (
        active_days.withColumn("reach", least(gap_days, lit(max_window_days)))
        .groupBy("day", "reach")
        .count()
    )
    day_offsets = intervals.withColumn(
        "age", explode(sequence(lit(0), col("reach") - 1))
    )
    counts = day_offsets.groupBy(date_add("day", "age").alias("activity_date")).agg(
        *(
            F.sum(when(col("age") < days, col("count"))).alias(f"active_{days}d")
            for days in _ACTIVE_WINDOW_DAYS
        )
    )
    return counts.filter(col("active_1d") > 0).withColumn(
        "stickiness", col("active_1d") / col("active_28d")
    )


def cohort_retention(log: DataFrame) -> DataFrame:
    """Compute weekly retention rates, with listeners grouped into cohorts by the week of their first play."""
    active_weeks = _get_active_periods(log, utc.week_start("ts").alias("week"))
    cohorts = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("userId"))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    counts = cohorts.groupBy("cohort_week", weeks_since).agg(
        count("*").alias("active_listeners")
    )
    # Every listener is active in their first week, so the maximum count is the cohort size.
    cohort_stats = counts.withColumn(
        "cohort_size", F.max("active_listeners").over(Window.partitionBy("cohort_week"))
    )
    return cohort_stats.withColumn(
        "retention", col("active_listeners") / col("cohort_size")
    )


def upgrade_funnel(log: DataFrame) -> DataFrame:
    """Count listeners at each funnel step (upgrade page view, submission, paid play) by month of first free play."""
    events = log.filter(is_listener() & utc.is_valid_epoch_ms("ts"))
    ts, level = col("ts"), col("level")
    # A paid play follows the submission if and only if the latest one does, so that step needs no join.
    play_times = (
        events.filter(is_play())
        .groupBy("userId")
        .agg(
            F.min(when(level == "free", ts)).alias("started"),
            F.max(when(level == "paid", ts)).alias("last_paid"),
        )
    )
    started = scratch.materialize_with_stats(play_times.filter(all_not_null("started")))

    def get_first_visit(
        page: str, prev_step: scratch.Measured, prev_ts_col: str, output_col: str
    ) -> DataFrame:
        visits = events.filter(col("page") == page).select("userId", ts)
        later_visits = lookup_join(visits, prev_step, ["userId"], "inner").filter(
            ts > col(prev_ts_col)
        )
        return later_visits.groupBy("userId").agg(F.min(ts).alias(output_col))

    viewed = scratch.materialize_with_stats(
        get_first_visit("Upgrade", started, "started", "viewed")
    )
    submitted = get_first_visit("Submit Upgrade", viewed, "viewed", "submitted")
    user_funnel = started.rows.join(viewed.rows, "userId", "left").join(
        submitted, "userId", "left"
    )
    monthly_counts = user_funnel.groupBy(
        utc.month_start("started").alias("month_start")
    ).agg(
        count("*").alias("free_listeners"),
        count("viewed").alias("viewed"),
        count("submitted").alias("submitted"),
        count_if(col("last_paid") > col("submitted")).alias("played_paid"),
    )
    return monthly_counts.withColumn(
        "conversion", col("played_paid") / col("free_listeners")
    )


def _get_active_periods(log: DataFrame, period: Column) -> DataFrame:
    """Return one row per listener and active period, which bounds the size of per-listener window partitions."""
    return (
        log.filter(is_play() & is_listener() & utc.is_valid_epoch_ms("ts"))
        .select("userId", period)
        .distinct()
    )
