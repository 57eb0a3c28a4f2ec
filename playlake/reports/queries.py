"""Named queries that build the fact table from a data directory and report on it."""

from pyspark.sql import DataFrame, SparkSession

from playlake.reports import audience, charts, repertoire
from playlake.sources import datasets
from playlake.star import declared, dimensions, inputs


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most played songs, with title, artist and listener count."""
    return charts.top_songs(
        inputs.songplays(spark, data_dir), datasets.song_metadata(spark, data_dir)
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 40 by listeners, with the previous week's rank and weeks on the chart."""
    return charts.weekly_chart(inputs.songplays(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's five most played artists, with the lift of their local share over their overall share."""
    return charts.top_artists_by_location(inputs.songplays(spark, data_dir))


def read_month_partition(
    spark: SparkSession, data_dir: str, year: int = 2019, month: int = 12
) -> DataFrame:
    """Count daily plays, listeners and songs from one monthly partition of the stored fact table."""
    return audience.summarize_month_by_day(
        inputs.stored_songplays(spark, data_dir), year, month
    )


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free and paid plays for each hour of the week."""
    return audience.weekday_hours(inputs.songplays(spark, data_dir))


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and exact distinct listeners by month, level and gender, with all subtotals."""
    users = declared.users(
        dimensions.get_user_versions(datasets.activity_log(spark, data_dir))
    )
    return audience.plays_cube(inputs.songplays(spark, data_dir), users)


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly plays, listeners and share of plays per device platform."""
    return audience.platform_share(inputs.songplays(spark, data_dir))


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listener's activity counts, active days, longest daily streak and top artist."""
    return audience.listener_summary(inputs.songplays(spark, data_dir))


def artist_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly plays, play time and share of total play time."""
    return repertoire.artist_statement(
        inputs.songplays(spark, data_dir), datasets.song_metadata(spark, data_dir)
    )


def catalog_use_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the catalog has been played, by release decade."""
    return repertoire.catalog_usage_by_decade(
        inputs.songplays(spark, data_dir), datasets.song_metadata(spark, data_dir)
    )


def artist_origin_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists and their plays per five-degree latitude/longitude grid cell."""
    return repertoire.origin_grid(
        inputs.songplays(spark, data_dir), datasets.song_metadata(spark, data_dir)
    )
