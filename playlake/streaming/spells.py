"""Streaming sessionization of play events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, unix_millis, when

from playlake.functions import utc
from playlake.functions.events import is_listener, is_play
from playlake.functions.nulls import all_not_null
from playlake.operators.joins import lookup_join
from playlake.operators.spans import with_run_number
from playlake.star.tables import BY_DAY
from playlake.storage import scratch
from playlake.storage.table import Partition, Table
from playlake.streaming.job import StreamingJob

IDLE_TIMEOUT_MS = 30 * utc.MINUTE_MS

_SESSIONS_SCHEMA = "user_id string, first_play timestamp, last_play timestamp, plays bigint, batch bigint, epoch_day int"
_SEEN_PLAYS_SCHEMA = "user_id string, ts bigint, batch bigint, epoch_day int"


class ListeningSpells(StreamingJob):
    """Groups each user's plays into sessions with an `idle_ms` timeout. A late play may extend a session or merge two.

    Plays are stored with the ID of the batch that first delivered them, for deduplication. Sessions record
    the ID of the batch that last updated them, so a retried batch skips the sessions it already wrote.

    Sessions are partitioned by start day. The few that could extend past the following day go to the
    null partition instead, so a batch only reads that partition and the days around its plays.
    """

    def __init__(self, spark: SparkSession, root: str, idle_ms: int = IDLE_TIMEOUT_MS):
        super().__init__(
            Table(spark, f"{root}/listening_spells", _SESSIONS_SCHEMA, BY_DAY)
        )
        self._seen = self.table.state(_SEEN_PLAYS_SCHEMA, BY_DAY)
        self._idle_ms = idle_ms

    def prepare(self, events: DataFrame) -> DataFrame:
        plays = events.filter(is_play() & is_listener() & utc.is_valid_epoch_ms("ts"))
        return plays.select(col("userId").alias("user_id"), "ts")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("long")
        plays = batch_df.distinct().withColumns(
            {"batch": batch_id_col, "epoch_day": utc.epoch_day("ts")}
        )
        affected_days = self._seen.append_new(plays, ["user_id", "ts"])
        new_intervals = self._pieces(
            self._seen.read(affected_days).filter(col("batch") == batch_id_col)
        )

        intervals = self._stored_near(new_intervals, affected_days).unionByName(
            new_intervals, allowMissingColumns=True
        )
        window = Window.partitionBy("user_id", "run")
        needs_update = bool_or(isnull("batch")).over(window) & ~F.max("batch").over(
            window
        ).eqNullSafe(batch_id_col)
        sessionized_df = with_run_number(
            intervals, ["user_id"], self._idle_ms
        ).withColumn("has_news", needs_update)
        changed_df = scratch.materialize(sessionized_df.filter("has_news"))

        sessions = changed_df.groupBy("user_id", "run").agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("plays").alias("plays"),
        )
        time_columns = {
            "first_play": utc.timestamp("start_ms"),
            "last_play": utc.timestamp("end_ms"),
        }
        is_short_session = col("end_ms") + self._idle_ms - col("start_ms") <= utc.DAY_MS
        partition_day = utc.epoch_day(when(is_short_session, col("start_ms")))
        inserts = sessions.withColumns(
            {**time_columns, "batch": batch_id_col, "epoch_day": partition_day}
        )
        self.table.apply_changes(
            inserts, changed_df.filter(all_not_null("batch")), ["user_id", "first_play"]
        )

    def _pieces(self, plays: DataFrame) -> DataFrame:
        """Pre-aggregate plays into one interval per user and `idle_ms` time bucket.

        Plays in a bucket always share a session, and this bounds the intervals per day even for very active users.
        """
        buckets = plays.groupBy(
            "user_id", utc.floor_to("ts", self._idle_ms).alias("period")
        )
        intervals = buckets.agg(
            F.min("ts").alias("start_ms"),
            F.max("ts").alias("end_ms"),
            count("*").alias("plays"),
        )
        return intervals.drop("period")

    def _stored_near(
        self, new_intervals: DataFrame, days: list[Partition]
    ) -> DataFrame:
        """Return existing sessions within `idle_ms` of the time range of each user's new plays, which fall in `days`."""
        sessions = self.table.read_for_update(
            {(None,), *((day + offset,) for (day,) in days for offset in (-1, 0, 1))}
        )
        user_bounds = new_intervals.groupBy("user_id").agg(
            (F.min("start_ms") - self._idle_ms).alias("from_ms"),
            (F.max("end_ms") + self._idle_ms).alias("to_ms"),
        )
        time_columns = {
            "start_ms": unix_millis("first_play"),
            "end_ms": unix_millis("last_play"),
        }
        candidates = lookup_join(
            sessions.withColumns(time_columns), user_bounds, ["user_id"], "inner"
        )
        return candidates.filter("end_ms >= from_ms AND start_ms <= to_ms").drop(
            "from_ms", "to_ms"
        )
