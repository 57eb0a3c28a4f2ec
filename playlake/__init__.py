"""A song-play data lake on Spark that loads JSON feeds into a Parquet star schema for analytics."""

__version__ = "0.1.0"
