"""Named queries that train a model on a data directory, log its evaluation metrics, and return its predictions."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from playlake.models import embeddings, forecast, propensity, recommend, segments
from playlake.sources.datasets import activity_log
from playlake.star import inputs

LISTENER_CUTOFF = datetime(2020, 2, 25, tzinfo=timezone.utc)
FORECAST_CUTOFF = datetime(2020, 3, 10, tzinfo=timezone.utc)


def recommend_artists(
    spark: SparkSession, data_dir: str, cutoff: datetime = LISTENER_CUTOFF
) -> DataFrame:
    """Recommend ten previously unplayed artists to each listener."""
    return recommend.recommend_artists(activity_log(spark, data_dir), cutoff).report(
        "artist recommendations"
    )


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: datetime = LISTENER_CUTOFF
) -> DataFrame:
    """Predict each recently active listener's probability of having no plays in the next four weeks."""
    return propensity.predict_churn(activity_log(spark, data_dir), cutoff).report(
        "churn"
    )


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: datetime = LISTENER_CUTOFF
) -> DataFrame:
    """Predict each free listener's probability of upgrading to paid in the next four weeks."""
    return propensity.predict_upgrade(activity_log(spark, data_dir), cutoff).report(
        "upgrades"
    )


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly plays for the free and paid levels over the next two weeks."""
    return forecast.forecast_plays(activity_log(spark, data_dir), cutoff).report(
        "hourly plays"
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by their hour-of-day listening profile."""
    return segments.segment_listeners(activity_log(spark, data_dir))


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train song embeddings on session play sequences, for song radio and similarity search."""
    return embeddings.train_song_embeddings(
        activity_log(spark, data_dir), inputs.song_index(spark, data_dir)
    )
