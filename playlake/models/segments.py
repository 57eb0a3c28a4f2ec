"""Listener segmentation by hour-of-day listening profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from playlake.functions import utc
from playlake.functions.events import is_listener, is_play
from playlake.session import run_concurrently
from playlake.storage import scratch


def build_hourly_profiles(log: DataFrame, min_plays: int = 20) -> DataFrame:
    """Return each listener's count of distinct `plays` and their distribution over the 24 UTC hours as `profile`."""
    plays_df = (
        log.filter(is_play() & is_listener() & utc.is_valid_epoch_ms("ts"))
        .select("userId", "ts")
        .distinct()
    )
    shares = array(*(expr(f"count_if(hour = {hour}) / count(*)") for hour in range(24)))
    by_listener = plays_df.withColumn("hour", utc.hour("ts")).groupBy(
        col("userId").alias("user_id")
    )
    return by_listener.agg(count("*").alias("plays"), shares.alias("profile")).filter(
        col("plays") >= min_plays
    )


def segment_listeners(
    log: DataFrame, num_segments: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Assign each listener a `segment` by k-means on the hourly profiles, using the restart with the lowest cost."""
    profiles = scratch.materialize_with_stats(build_hourly_profiles(log))
    if not profiles.count:
        return profiles.rows.select("user_id", "plays", lit(0).alias("segment"))
    features_df = profiles.rows.withColumn("features", array_to_vector(col("profile")))
    # The default solver fails when there are fewer distinct profiles than segments.
    kmeans_params = {
        "k": num_segments,
        "maxIter": 50,
        "solver": "row",
        "predictionCol": "segment",
    }
    estimators = [KMeans(seed=seed, **kmeans_params) for seed in range(num_restarts)]
    models = run_concurrently(
        log.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select("user_id", "plays", "segment")
