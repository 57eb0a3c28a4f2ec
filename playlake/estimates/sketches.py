"""Distinct counts, quantiles and frequent items from Spark's mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    format_string,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    to_json,
)

from playlake.functions import utc
from playlake.functions.events import SESSION_KEY, in_session, is_listener, is_play
from playlake.functions.nulls import all_not_null
from playlake.star.tables import BY_MONTH
from playlake.storage.table import Table

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Number of intermediate groups used to combine per-task frequent-item sketches before the final merge.
_MERGE_GROUPS = 256


def audience_sketch_table(spark: SparkSession, root: str) -> Table:
    """Return the table that stores the output of `audience_sketches`."""
    return Table(
        spark,
        f"{root}/audience_sketches",
        "artist string, plays bigint, sketch binary, month int, year int",
        BY_MONTH,
    )


def audience_sketches(log: DataFrame) -> DataFrame:
    """Compute an exact play count and a HyperLogLog sketch of listeners per artist and UTC month."""
    plays = log.filter(
        is_play() & is_listener() & all_not_null("artist") & utc.is_valid_epoch_ms("ts")
    )
    return (
        plays.withColumns(utc.month_and_year("ts"))
        .groupBy("artist", *BY_MONTH)
        .agg(
            count("*").alias("plays"),
            hll_sketch_agg("userId", _HLL_BITS).alias("sketch"),
        )
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Merge sketches into play counts and estimated listeners per artist, monthly and all-time (period 'all')."""
    periods = explode(array(format_string("%04d-%02d", "year", "month"), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("artist", "period")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"),
        )
    )


def estimate_session_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles, grouped by the UTC month of session start."""
    sessions = (
        log.filter(in_session() & utc.is_valid_epoch_ms("ts"))
        .groupBy(*SESSION_KEY)
        .agg(
            utc.month_start(F.min("ts")).alias("month_start"),
            (F.max("ts") - F.min("ts")).alias("duration"),
        )
    )
    quantiles = percentile_approx(
        "duration", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    monthly_stats = sessions.groupBy("month_start").agg(
        count("*").alias("sessions"), quantiles.alias("durations")
    )
    quantile_cols = explode(map_from_arrays(lit(list(percentiles)), "durations")).alias(
        "percentile", "duration_ms"
    )
    return monthly_stats.select("*", quantile_cols).select(
        "month_start", "percentile", "sessions", "duration_ms"
    )


def find_heavy_hitter_tracks(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find tracks with at least `min_share` of all plays, in a single pass that shuffles only sketches.

    Counts are never underestimated, so there are no false negatives. They are overestimated by less than
    `min_share / 2` of total plays.
    """
    max_items_tracked = math.ceil(10 / min_share)
    k = math.ceil(2 / min_share)
    plays = log.filter(is_play() & all_not_null("song", "artist")).select(
        to_json(array("song", "artist")).alias("track"),
        (spark_partition_id() % _MERGE_GROUPS).alias("group"),
    )
    partial_sketches = plays.groupBy("group").agg(
        expr(f"approx_top_k_accumulate(track, {max_items_tracked})").alias("sketch"),
        count("*").alias("plays"),
    )
    # Group by a constant so that an empty log, which has no sketch to estimate from, returns no rows.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
        ).alias("top"),
        F.sum("plays").alias("total_plays"),
    )
    heavy_hitters = merged.select(inline("top"), "total_plays").filter(
        col("count") / col("total_plays") >= min_share
    )
    track = from_json("item", "array<string>")
    return heavy_hitters.select(
        track[0].alias("song"),
        track[1].alias("artist"),
        col("count").alias("plays"),
        "total_plays",
    )
