"""Streaming top-k track rankings over sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, sequence

from playlake.functions import utc
from playlake.functions.events import is_play
from playlake.functions.nulls import all_not_null
from playlake.operators.ranking import top_k
from playlake.session import estimate_task_count
from playlake.star.tables import BY_DAY
from playlake.storage.table import Table
from playlake.streaming.job import StreamingJob

WINDOW_SLIDE_MS = 6 * utc.HOUR_MS

# Each stored count is exploded into four windows, and each copy is held twice during aggregation and ranking.
_GROWTH_FACTOR = 8

_CHARTS_SCHEMA = "window_start timestamp, track_rank int, song string, artist string, plays bigint, epoch_day int"
_COUNTS_SCHEMA = "step_ms bigint, song string, artist string, plays bigint, batch bigint, epoch_day int"


class TrendingTracks(StreamingJob):
    """Ranks the most played tracks in 24-hour windows that slide every six hours from midnight UTC.

    Partial counts per track and six-hour bucket are keyed by batch ID, so a retried batch is never counted twice.
    Rankings for the affected days are then recomputed from those counts, no matter how late the plays arrive.
    """

    def __init__(self, spark: SparkSession, root: str, size: int = 10):
        super().__init__(
            Table(spark, f"{root}/trending_tracks", _CHARTS_SCHEMA, BY_DAY)
        )
        self._counts = self.table.state(_COUNTS_SCHEMA, BY_DAY)
        self._size = size

    def prepare(self, events: DataFrame) -> DataFrame:
        plays = events.filter(
            is_play() & all_not_null("song", "artist") & utc.is_valid_epoch_ms("ts")
        )
        return plays.select(
            utc.floor_to("ts", WINDOW_SLIDE_MS).alias("step_ms"), "song", "artist"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(*batch_df.columns).agg(count("*").alias("plays"))
        new_counts = counts.withColumns(
            {"batch": lit(batch_id).cast("long"), "epoch_day": utc.epoch_day("step_ms")}
        )
        affected_days = self._counts.append_new(
            new_counts, [*batch_df.columns, "batch"]
        )

        # A play's windows start on the same day or the day before, and can extend into the day after they start.
        window_start_days = {
            day + offset for (day,) in affected_days for offset in (-1, 0)
        }
        state_df = self._counts.read(
            {(day + offset,) for day in window_start_days for offset in (0, 1)}
        )
        # Repartition by track before exploding into windows, so each count is shuffled once instead of four times.
        # Popular tracks cause no skew, since each has only one count per bucket and batch.
        state_df = state_df.repartition(
            estimate_task_count(state_df, _GROWTH_FACTOR), "song", "artist"
        )
        starts = sequence(
            col("step_ms") - utc.DAY_MS + WINDOW_SLIDE_MS,
            "step_ms",
            lit(WINDOW_SLIDE_MS),
        )
        windows = state_df.withColumn("start_ms", explode(starts)).withColumn(
            "epoch_day", utc.epoch_day("start_ms")
        )
        totals = (
            windows.filter(col("epoch_day").isin(window_start_days))
            .groupBy(
                utc.timestamp("start_ms").alias("window_start"),
                "song",
                "artist",
                *BY_DAY,
            )
            .agg(F.sum("plays").alias("plays"))
        )
        order_by = [desc("plays"), "song", "artist"]
        self.table.overwrite_partitions(
            top_k(totals, ["window_start"], order_by, self._size, "track_rank")
        )
