"""Delete listeners from a stored star schema, on request or after prolonged inactivity."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, when

from playlake.functions import utc
from playlake.functions.events import is_listener
from playlake.operators.joins import lookup_join, sparse_join
from playlake.session import run_concurrently
from playlake.star import dimensions
from playlake.star.tables import Star
from playlake.storage import scratch
from playlake.storage.location import Location
from playlake.storage.table import Table

logger = logging.getLogger(__name__)


def find_inactive_listeners(star: Star, since: datetime) -> DataFrame:
    """Return each `user_id` whose latest play, across all name variants, is known to be before `since`."""
    listeners = star.user_state.read_for_update().filter(is_listener())
    last_played = listeners.groupBy(col("userId").alias("user_id")).agg(
        F.max("last_ts").alias("last_ts")
    )
    return last_played.filter(col("last_ts") < utc.epoch_ms(since)).select("user_id")


def erase_listeners(
    star: Star, listeners: DataFrame, until: datetime | None = None
) -> None:
    """Delete all rows for each `user_id` in `listeners`, rewriting only the months that contain their plays.

    Subsequent loads, refreshes and streams drop their events. If `until` is given, events known to occur at or
    after it are still accepted. Null and empty ids are ignored.
    """
    until_ms = (
        lit(utc.epoch_ms(until) if until else None).cast("long").alias("until_ms")
    )
    with scratch.scope():
        erased = scratch.materialize_with_stats(
            listeners.filter(is_listener("user_id")).select("user_id").distinct()
        )
        star.erased.append_new(
            erased.rows.select(sha2("user_id", 256).alias("id_digest"), until_ms)
        )
        run_concurrently(
            star.spark,
            partial(_erase_plays, star, erased),
            partial(_erase_rows, star.play_state, erased),
            partial(_erase_rows, star.users, erased.select(userId="user_id")),
        )
        # Erase user state last so that a restarted job finds the same inactive listeners.
        _erase_rows(star.user_state, erased.select(userId="user_id"))
    for table in (
        star.songplays,
        star.time,
        star.play_state,
        star.users,
        star.user_state,
    ):
        table.empty_journal()
    logger.info("erased %d listeners", erased.count)


def drop_erased_events(star: Star, log: DataFrame) -> DataFrame:
    """Filter out the events in `log` that are covered by a recorded erasure."""
    if not Location(star.spark, star.erased.path).exists():
        return log
    # Earliest allowed event time, or null for a permanently erased listener.
    from_ms = when(count("until_ms") == count("*"), F.max("until_ms"))
    tombstones = (
        star.erased.read()
        .groupBy("id_digest")
        .agg(from_ms.alias("from_ms"), count("*").alias("bans"))
    )
    joined = lookup_join(
        log.withColumn("id_digest", sha2("userId", 256)), tombstones, ["id_digest"]
    )
    return joined.filter("bans IS NULL OR ts >= from_ms").select(*log.columns)


def _erase_plays(star: Star, erased: scratch.Measured) -> None:
    to_delete = sparse_join(
        star.songplays.read_for_update(), erased, ["user_id"], "left_semi"
    )
    months = star.songplays.partitions_of(to_delete)
    retained = sparse_join(
        star.songplays.read_by_file(months), erased, ["user_id"], "left_anti"
    )
    # Rewrite `time` first: once the fact table is rewritten, the stale months of `time` can no longer be identified.
    star.time.replace_partitions(dimensions.time(retained), months)
    star.songplays.unshuffled().replace_partitions(retained, months)


def _erase_rows(table: Table, erased: scratch.Measured) -> None:
    key_cols = erased.rows.columns
    to_delete = sparse_join(table.read_for_update(), erased, key_cols, "left_semi")
    partitions = table.partitions_of(to_delete)
    retained = sparse_join(
        table.read_by_file(partitions), erased, key_cols, "left_anti"
    )
    table.unshuffled().replace_partitions(retained, partitions)
