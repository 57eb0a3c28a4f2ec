"""SCD Type 2 history of each listener's subscription level (free or paid), which the users dimension overwrites."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lag, lit, pmod

from playlake.functions import utc
from playlake.functions.events import is_listener, is_play
from playlake.functions.nulls import all_not_null
from playlake.operators.joins import lookup_join
from playlake.operators.sequences import with_next, with_previous, with_running_total
from playlake.star.tables import BY_MONTH
from playlake.storage import scratch
from playlake.storage.table import Table

_OBSERVATIONS_SCHEMA = "user_id string, ts bigint, level string, month int, year int"
_PERIODS_SCHEMA = "user_id string, version int, level string, valid_from timestamp, valid_to timestamp, is_current boolean"


def extract_level_observations(log: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `ts`, `level`) observations from play events, with their month and year."""
    plays = log.filter(
        is_play() & is_listener() & utc.is_valid_epoch_ms("ts") & all_not_null("level")
    )
    observations = plays.select(
        col("userId").alias("user_id"), "ts", "level"
    ).distinct()
    return observations.withColumns(utc.month_and_year("ts"))


def turns(observations: DataFrame) -> DataFrame:
    """Return candidate change points: a listener's first observation in each hour and every level change within it.

    Timestamp ties resolve to the smallest level. Partitioning the window by hour bounds the size of each sort.
    """
    hour_window = Window.partitionBy("user_id", "hour").orderBy("ts")
    min_level = F.min("level").over(
        hour_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    bucketed = observations.withColumn(
        "hour", utc.floor_to("ts", utc.HOUR_MS)
    ).withColumn("smallest", min_level)
    lagged = bucketed.filter("level = smallest").withColumn(
        "earlier", lag("level").over(hour_window)
    )
    return lagged.filter("level IS DISTINCT FROM earlier").select(*observations.columns)


def periods(change_points: DataFrame) -> DataFrame:
    """Build one validity period per listener and run of equal levels from the output of `turns`."""
    key_cols, order_cols = ["user_id"], ["ts"]
    lagged = with_previous(
        change_points.drop(*BY_MONTH),
        key_cols,
        order_cols,
        {"earlier": "level"},
        utc.HOUR_MS,
    )
    period_starts = scratch.materialize(
        lagged.filter("level IS DISTINCT FROM earlier").drop("earlier")
    )
    versioned = with_running_total(
        period_starts, key_cols, "ts", lit(1), "version", utc.HOUR_MS
    )
    return with_next(
        versioned, key_cols, order_cols, {"until": "ts"}, utc.HOUR_MS
    ).select(
        "user_id",
        col("version").cast("int"),
        "level",
        utc.timestamp("ts").alias("valid_from"),
        utc.timestamp("until").alias("valid_to"),
        col("until").isNull().alias("is_current"),
    )


class LevelHistory:
    """Stored level periods. Observations and change points are kept as state because a late play can split a period."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        """Hash-partition periods by listener into `buckets` buckets. The count must not change between runs."""
        self.periods = Table(
            spark,
            f"{root}/level_periods",
            f"{_PERIODS_SCHEMA}, bucket int",
            ("bucket",),
        )
        self._sightings = self.periods.state(
            _OBSERVATIONS_SCHEMA, BY_MONTH, "_sightings"
        )
        self._turns = self.periods.state(_OBSERVATIONS_SCHEMA, BY_MONTH, "_turns")
        self._bucket = pmod(F.hash("user_id"), lit(buckets))

    def read(self) -> DataFrame:
        """Return the stored periods."""
        return self.periods.read().drop("bucket")

    def build(self, log: DataFrame) -> None:
        """Rebuild the full history from `log`."""
        with scratch.scope():
            self._sightings.overwrite(extract_level_observations(log))
            self._turns.overwrite(turns(self._sightings.read()))
            self.periods.overwrite(
                periods(self._turns.read()).withColumn("bucket", self._bucket)
            )

    def merge(self, log: DataFrame) -> None:
        """Merge a log batch. For its listeners only, recompute change points in the affected months, then periods."""
        with scratch.scope():
            incoming = scratch.materialize(extract_level_observations(log))
            months = self._sightings.append_new(incoming)
            listeners = scratch.materialize_with_stats(
                incoming.select("user_id").distinct(), buckets=collect_set(self._bucket)
            )
            buckets = [(bucket,) for bucket in listeners.totals["buckets"]]
            keep_affected = partial(
                lookup_join, lookup=listeners, on=["user_id"], how="left_semi"
            )
            drop_affected = partial(keep_affected, how="left_anti")

            change_points = turns(keep_affected(self._sightings.read(months)))
            self._turns.replace_partitions(
                drop_affected(self._turns.read_for_update(months)).unionByName(
                    change_points
                ),
                months,
            )
            new_periods = periods(
                scratch.materialize(keep_affected(self._turns.read()))
            ).withColumn("bucket", self._bucket)
            self.periods.replace_partitions(
                drop_affected(self.periods.read_for_update(buckets)).unionByName(
                    new_periods
                ),
                buckets,
            )
