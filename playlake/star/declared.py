"""The analyst-facing star schema: snake_case columns and one row per id, so joins never fan out plays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, when

from playlake.functions import utc
from playlake.functions.events import is_listener, is_play
from playlake.functions.nulls import all_not_null
from playlake.functions.text import fingerprint
from playlake.operators.ranking import first_per_key
from playlake.star import dimensions, fact


def songplays(fact_df: DataFrame) -> DataFrame:
    """Add the `songplay_id` surrogate key. It is a row hash, so it needs no sort and is stable across runs."""
    key_columns = [
        fact.start_ms() if name == "start_time" else col(name) for name in fact.GRAIN
    ]
    return fact_df.select(fingerprint(*key_columns).alias("songplay_id"), "*")


def users(versions_df: DataFrame) -> DataFrame:
    """Return one row per user, with their latest name and level by `last_ts`."""
    latest_df = dimensions.get_latest_records(
        versions_df.filter(is_listener()),
        ["userId"],
        ["level", "firstName", "lastName", "gender"],
    )
    users_df = latest_df.select(*dimensions.USER_KEY, "level")
    return users_df.toDF("user_id", "first_name", "last_name", "gender", "level")


def artists(song_records_df: DataFrame) -> DataFrame:
    """Return the most complete record for each artist id, breaking ties by ascending attribute values."""
    attributes = ["name", "location", "latitude", "longitude"]
    versions_df = song_records_df.select(*dimensions.ARTIST_COLUMNS).toDF(
        "artist_id", *attributes
    )
    populated_count = sum(
        when(col(name).cast("string") != "", 1).otherwise(0) for name in attributes
    )
    order_by = [populated_count.desc(), *map(asc_nulls_last, attributes)]
    return first_per_key(
        versions_df.filter(all_not_null("artist_id")), ["artist_id"], order_by
    )


def time(log_df: DataFrame) -> DataFrame:
    """Build the time dimension with one row per distinct play start time."""
    timestamps_df = (
        log_df.filter(is_play() & utc.is_valid_epoch_ms("ts")).select("ts").distinct()
    )
    time_df = timestamps_df.select(
        utc.timestamp("ts").alias("start_time"), *dimensions.calendar_fields(col("ts"))
    )
    return time_df.withColumnRenamed("weekofyear", "week")
