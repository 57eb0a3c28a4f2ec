"""Backfill by replaying historical data through a streaming job in several deliveries of roughly equal size.

The job is stopped after each delivery and resumed from its checkpoint for the next.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    unix_millis,
)

from playlake.schemas import LOG_FEED
from playlake.sources import archive
from playlake.storage import scratch
from playlake.storage.table import WORKING_CODEC
from playlake.streaming.job import StreamingJob
from playlake.streaming.ledger import FileLedger

DEFAULT_DELIVERY_COUNT = 3


def replay_log(
    log_df: DataFrame, job: StreamingJob, num_deliveries: int = DEFAULT_DELIVERY_COUNT
) -> None:
    """Replay typed events in storage order."""
    spark = log_df.sparkSession
    indexed_df = log_df.withColumn("position", monotonically_increasing_id())
    delivery = delivery_number(indexed_df, col("position"), num_deliveries)
    with scratch.scope():
        folder = scratch.create_temp_folder(spark, "replay")
        events = spark.readStream.schema(LOG_FEED.schema).parquet(
            f"{folder.path}/landed-*"
        )
        for index in range(num_deliveries):
            # Write deliveries separately, since a single partitioned write would sort the whole log.
            observation = Observation()
            df = (
                indexed_df.filter(delivery == index)
                .drop("position")
                .observe(observation, count("*").alias("events"))
            )
            df.write.parquet(
                f"{folder.path}/waiting-{index}", compression=WORKING_CODEC
            )
            if observation.get["events"]:
                folder.rename(f"waiting-{index}", f"landed-{index}")
                job.start(events).awaitTermination()


def replay_files(
    log_archive: DataFrame,
    job: StreamingJob,
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay archived log files in arrival order."""
    spark = log_archive.sparkSession
    delivery = delivery_number(log_archive, unix_millis("landed_at"), num_deliveries)
    with scratch.scope():
        input_root = scratch.create_temp_folder(spark, "landed").path
        for index in range(num_deliveries):
            archive.unpack(log_archive.filter(delivery == index), input_root)
            FileLedger(job, input_root).catch_up()


def delivery_number(df: DataFrame, position: Column, num_deliveries: int) -> Column:
    """Return each row's zero-based delivery index, bucketing `position` by approximate quantiles to avoid a sort."""
    probabilities = [index / num_deliveries for index in range(1, num_deliveries)]
    boundaries = df.select(position.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    return sum(((position > boundary).cast("int") for boundary in boundaries), lit(0))
