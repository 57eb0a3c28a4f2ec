"""Incremental refresh: apply a new delivery to an existing star schema, with the same result as a full reload.

Only the monthly partitions affected by the delivery are written. The refresh is idempotent, so it is
safe to rerun after an interrupted or completed run.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playlake.maintenance import erasure, songplays, upserts
from playlake.plans.load import LoadReport, parse_plays, parse_songs
from playlake.plans.run_log import RunLog
from playlake.session import run_concurrently
from playlake.star import dimensions, fact
from playlake.star.index import SongIndex
from playlake.star.tables import BY_YEAR, Star
from playlake.storage import scratch
from playlake.storage.location import Location

logger = logging.getLogger(__name__)


def run_refresh(
    spark: SparkSession, delivery_root: str, output_root: str
) -> LoadReport:
    """Apply the feeds under `delivery_root` to the star schema at `output_root`. Earlier deliveries are not needed."""
    star = Star.existing(spark, output_root)
    run_log = RunLog()
    with scratch.scope():
        parsers = (
            partial(parse, spark, delivery_root, run_log)
            for parse in (parse_songs, parse_plays)
        )
        songs, plays = run_concurrently(spark, *parsers)
        apply_delivery(star, songs, plays)
    return LoadReport(star, run_log)


def apply_delivery(star: Star, song_records: DataFrame, events: DataFrame) -> None:
    """Incrementally update all five tables, excluding events from erased listeners."""
    if star.songs.partition_by != BY_YEAR:
        raise ValueError(
            "a star with songs stored by artist cannot be refreshed, only loaded anew"
        )
    if not Location(star.spark, star.play_state.path).exists():
        raise ValueError(
            f"without {star.play_state.path} the star cannot be refreshed, only loaded anew"
        )
    with scratch.scope():
        events = erasure.drop_erased_events(star, events)
        run_concurrently(
            star.spark,
            lambda: _refresh_plays(star, song_records, events),
            lambda: _refresh_users(star, events),
        )
        # Write the catalog last so that a retry can still detect which existing plays need rematching.
        run_concurrently(
            star.spark,
            lambda: star.songs.append_new(dimensions.songs(song_records)),
            lambda: star.artists.append_new(dimensions.artists(song_records)),
        )


def _refresh_plays(star: Star, song_records: DataFrame, events: DataFrame) -> None:
    index, affected_months = SongIndex.of(star), set()
    if not song_records.isEmpty():
        songs = star.songs.read().unionByName(
            song_records.select(*dimensions.SONG_COLUMNS)
        )
        artists = star.artists.read().unionByName(
            song_records.select(*dimensions.ARTIST_COLUMNS)
        )
        old_index = index
        index = SongIndex(songs, artists)
        affected_months.update(songplays.rematch(star, old_index, index).months)
    star.play_state.append_new(fact.build_keyed_plays(events).distinct())
    affected_months.update(songplays.merge_plays(star.songplays, events, index))
    star.time.overwrite_partitions(
        dimensions.time(star.songplays.read(affected_months))
    )
    logger.info("refreshed %d months of plays", len(affected_months))


def _refresh_users(star: Star, events: DataFrame) -> None:
    upserts.upsert_users(star.user_state, events)
    star.users.overwrite(star.user_state.read())
