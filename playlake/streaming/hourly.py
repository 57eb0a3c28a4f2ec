"""Streaming aggregation of hourly activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, unhex

from playlake.functions import utc
from playlake.functions.events import is_error, is_play
from playlake.functions.text import fingerprint
from playlake.schemas import LOG_FEED, REAL
from playlake.star.tables import BY_DAY
from playlake.storage.table import Table
from playlake.streaming.job import StreamingJob

_COUNTS_SCHEMA = "hour_start timestamp, level string, events bigint, plays bigint, errors bigint, epoch_day int"
_SEEN_EVENTS_SCHEMA = "digest binary, hour_start timestamp, level string, is_play boolean, is_error boolean, epoch_day int"

# At this digest length, the probability of any collision among 10**12 events is about one in 10**15.
_DIGEST_BYTES = 16


class HourlyActivity(StreamingJob):
    """Counts deduplicated events, plays and errors per UTC hour and level. Late events count by event time.

    A digest of every event is kept in a state table. The days a batch affects are recomputed from that
    state rather than incremented, so reprocessing a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            Table(spark, f"{root}/hourly_activity", _COUNTS_SCHEMA, BY_DAY)
        )
        self._seen = self.table.state(_SEEN_EVENTS_SCHEMA, BY_DAY)

    def prepare(self, events: DataFrame) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0, so equal values get the same digest.
        values = [
            col(field.name) + 0.0 if field.dataType == REAL else col(field.name)
            for field in LOG_FEED.schema
        ]
        return (
            events.filter(utc.is_valid_epoch_ms("ts"))
            .withColumn("epoch_day", utc.epoch_day("ts"))
            .select(
                unhex(fingerprint(*values)).substr(1, _DIGEST_BYTES).alias("digest"),
                utc.timestamp(utc.floor_to("ts", utc.HOUR_MS)).alias("hour_start"),
                "level",
                is_play().alias("is_play"),
                is_error().alias("is_error"),
                *BY_DAY,
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_days = self._seen.append_new(batch_df.distinct(), ["digest"])
        counts = (
            self._seen.read(affected_days)
            .groupBy("hour_start", "level", *BY_DAY)
            .agg(
                count("*").alias("events"),
                count_if("is_play").alias("plays"),
                count_if("is_error").alias("errors"),
            )
        )
        self.table.overwrite_partitions(counts)
