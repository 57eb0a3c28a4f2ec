"""Named approximate queries over the activity log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playlake.estimates import sketches
from playlake.sources.datasets import activity_log
from playlake.storage import scratch


def approx_listener_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and all-time distinct listeners from stored monthly sketches."""
    table = sketches.audience_sketch_table(
        spark, scratch.create_temp_folder(spark, "sketches").path
    )
    table.overwrite(sketches.audience_sketches(activity_log(spark, data_dir)))
    return sketches.estimate_audiences(table.read())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of session duration per month."""
    return sketches.estimate_session_quantiles(activity_log(spark, data_dir))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks with at least 0.1% of all plays: the hot keys that skew the song join."""
    return sketches.find_heavy_hitter_tracks(activity_log(spark, data_dir))
