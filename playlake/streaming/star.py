"""Streaming updates to the fact table and users dimension, using the same merge logic as batch loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from playlake.functions.events import is_play
from playlake.maintenance import upserts
from playlake.maintenance.erasure import drop_erased_events
from playlake.maintenance.songplays import merge_plays
from playlake.operators.joins import lookup_join
from playlake.star import dimensions, fact
from playlake.star.dimensions import USER_KEY
from playlake.star.index import SongIndex
from playlake.star.tables import Star
from playlake.storage import scratch
from playlake.storage.pruning import collect_days, build_day_filter
from playlake.storage.table import WHOLE_TABLE, Partition
from playlake.streaming.job import StreamingJob


class StreamingSongplays(StreamingJob):
    """Matches plays against a static song catalog and inserts the rows missing from the fact table."""

    def __init__(self, spark: SparkSession, root: str, index: SongIndex):
        self._star = Star.at(spark, root)
        self._index = index
        super().__init__(self._star.songplays)

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(is_play()).select(*fact.LOG_FIELDS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_plays(self.table, drop_erased_events(self._star, batch_df), self._index)


class LiveStar(StreamingSongplays):
    """Merges plays into an existing star schema using its own catalog, and updates its `time` table and play state."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, SongIndex.of(Star.existing(spark, root)))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        events = scratch.materialize(drop_erased_events(self._star, batch_df))
        plays = fact.build_keyed_plays(events)
        self._star.play_state.append_new(plays.distinct())
        self._complete_time(plays, merge_plays(self.table, events, self._index))

    def _complete_time(self, plays: DataFrame, months: list[Partition]) -> None:
        """Append the missing `time` dimension rows for these plays' timestamps. Safe to retry after an interruption."""
        distinct_times = plays.select(
            "start_time", xxhash64("start_time").alias("instant")
        ).distinct()
        time_hashes = scratch.materialize_with_stats(
            distinct_times, days=collect_days("start_time")
        ).select("instant")

        def filter_to_play_times(time_df: DataFrame) -> DataFrame:
            pruned_df = time_df.filter(
                build_day_filter("time_stamp", time_hashes.totals["days"])
            )
            hashed_df = pruned_df.withColumn("instant", xxhash64("time_stamp"))
            return lookup_join(hashed_df, time_hashes, ["instant"], "left_semi").drop(
                "instant"
            )

        expected_df = dimensions.time(self.table.read(months))
        existing_df = self._star.time.read_for_update(months)
        self._star.time.append(
            filter_to_play_times(expected_df).exceptAll(
                filter_to_play_times(existing_df)
            )
        )


class LiveUsers(StreamingJob):
    """Tracks each user's level as of their latest play, even when plays arrive out of order.

    Uses merge-on-read: each batch appends its record versions, and `read` selects the latest. Every
    `compact_every` batches, the table is compacted to drop superseded versions.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 50):
        super().__init__(upserts.current_users_table(spark, root))
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        return dimensions.get_latest_records(self.table.read(), USER_KEY, ["level"])

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(is_play()).select(*USER_KEY, "level", "ts", "page")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.recover()
        self.table.append(dimensions.current_users(batch_df))
        if (batch_id + 1) % self._compact_every == 0:
            self.table.replace_partitions(self.read(), [WHOLE_TABLE])
