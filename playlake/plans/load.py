"""Full load: read two directory trees of JSON files and write five Parquet tables.

JSON parsing is the most expensive step, so each feed is parsed once into scratch Parquet and counted
in the same pass. Every table is fully overwritten, which makes the load idempotent.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from playlake.functions.events import is_play
from playlake.maintenance.erasure import drop_erased_events
from playlake.plans.run_log import RunLog
from playlake.schemas import LOG_FEED, SONG_FEED, Feed
from playlake.session import estimate_size_bytes, count_input_files, run_concurrently
from playlake.sources import feeds
from playlake.star import dimensions, fact
from playlake.star.index import SongIndex
from playlake.star.tables import BY_YEAR_AND_ARTIST, Star
from playlake.storage import scratch

logger = logging.getLogger(__name__)

SAMPLE_SONG_FILE_LIMIT = 50

# Logs up to this size are written by a single task, to avoid one tiny file per month per task.
_SMALL_LOG_BYTES = 1024 * 1024


@dataclass(frozen=True)
class LoadReport:
    """The output tables and stage metrics of a load."""

    star: Star
    run_log: RunLog

    @property
    def song_records(self) -> int:
        """Number of records read from the song feed."""
        return self.run_log.stages[SONG_FEED.folder, "read"].items

    @property
    def log_records(self) -> int:
        """Number of records read from the log feed."""
        return self.run_log.stages[LOG_FEED.folder, "read"].items


def run_load(spark: SparkSession, input_root: str, output_root: str) -> LoadReport:
    """Load `song_data` and `log_data` under `input_root` into the star schema at `output_root`."""
    return load_star(input_root, Star.at(spark, output_root))


def run_sample_load(
    spark: SparkSession, input_root: str, output_root: str
) -> LoadReport:
    """Run a sample load of all logs but only the first song files, partitioning songs by year and artist."""
    return load_star(
        input_root,
        Star.at(spark, output_root, BY_YEAR_AND_ARTIST),
        SAMPLE_SONG_FILE_LIMIT,
    )


def load_star(
    input_root: str, star: Star, song_file_limit: int | None = None
) -> LoadReport:
    """Write all five tables. The two feeds are processed concurrently until they are joined for the fact table."""
    spark, run_log = star.spark, RunLog()

    def parse_and_index_songs() -> tuple[DataFrame, SongIndex]:
        songs = parse_songs(spark, input_root, run_log, song_file_limit)
        with run_log.timing(SONG_FEED, "transform"):
            return songs, SongIndex(songs)

    with scratch.scope():
        (songs, index), plays = run_concurrently(
            spark,
            parse_and_index_songs,
            lambda: parse_plays(spark, input_root, run_log),
        )
        write_star(songs, plays, index, star, run_log)
    return LoadReport(star, run_log)


def load_song_tables(input_root: str, star: Star) -> int:
    """Load only the song feed, writing songs and artists. Return the feed's record count."""
    run_log = RunLog()
    with scratch.scope():
        _write_song_tables(parse_songs(star.spark, input_root, run_log), star, run_log)
    return LoadReport(star, run_log).song_records


def load_log_tables(input_root: str, star: Star) -> int:
    """Load only the log feed, matching it against the stored songs and artists. Return the feed's record count."""
    spark, run_log = star.spark, RunLog()
    with scratch.scope():
        plays, index = run_concurrently(
            spark,
            lambda: parse_plays(spark, input_root, run_log),
            lambda: SongIndex.of(star),
        )
        _write_log_tables(plays, index, star, run_log)
    return LoadReport(star, run_log).log_records


def write_star(
    song_records: DataFrame,
    events: DataFrame,
    index: SongIndex,
    star: Star,
    run_log: RunLog,
) -> None:
    """Write all five tables from typed records. Independent tables are written concurrently."""
    run_concurrently(
        star.spark,
        lambda: _write_log_tables(events, index, star, run_log),
        lambda: _write_song_tables(song_records, star, run_log),
    )


def parse_songs(
    spark: SparkSession, input_root: str, run_log: RunLog, file_limit: int | None = None
) -> DataFrame:
    """Parse the song records and materialize them in scratch storage."""
    return _parse_feed(
        spark, input_root, SONG_FEED, run_log, lit(True), file_limit=file_limit
    )


def parse_plays(spark: SparkSession, input_root: str, run_log: RunLog) -> DataFrame:
    """Parse the log's play events and materialize the fields used by the star schema in scratch storage."""
    return _parse_feed(
        spark, input_root, LOG_FEED, run_log, is_play(), fields=fact.LOG_FIELDS
    )


def _parse_feed(
    spark: SparkSession,
    input_root: str,
    feed: Feed,
    run_log: RunLog,
    predicate: Column,
    **options
) -> DataFrame:
    with run_log.timing(feed, "list") as list_stage:
        records = feeds.read_feed(spark, input_root, feed, **options)
        list_stage.items = count_input_files(records)
    with run_log.timing(feed, "read") as read_stage:
        observation = Observation()
        observed = records.observe(observation, count("*").alias("records"))
        parsed = scratch.materialize(
            observed.filter(predicate), sortable=feed is LOG_FEED
        )
        read_stage.items = observation.get["records"]
    level = logging.INFO if read_stage.items else logging.WARNING
    logger.log(
        level,
        "%s: %d records in %d files",
        feed.folder,
        read_stage.items,
        list_stage.items,
    )
    return parsed


def _write_song_tables(song_records: DataFrame, star: Star, run_log: RunLog) -> None:
    with run_log.timing(SONG_FEED, "write"):
        run_concurrently(
            star.spark,
            lambda: star.songs.overwrite(dimensions.songs(song_records)),
            lambda: star.artists.overwrite(dimensions.artists(song_records)),
        )


def _write_log_tables(
    events: DataFrame, index: SongIndex, star: Star, run_log: RunLog
) -> None:
    with run_log.timing(LOG_FEED, "transform"):
        events = drop_erased_events(star, events)
        songplays = fact.songplays_by_period(events, index)

    def write_plays() -> None:
        star.songplays.unshuffled().overwrite(songplays)
        star.time.overwrite(dimensions.time(star.songplays.read()))

    def write_users() -> None:
        star.user_state.overwrite(dimensions.current_users(events))
        star.users.overwrite(star.user_state.read())

    def write_play_state() -> None:
        plays = fact.build_keyed_plays(events)
        star.play_state.unshuffled().overwrite(
            plays.coalesce(1)
            if estimate_size_bytes(events) <= _SMALL_LOG_BYTES
            else plays
        )

    with run_log.timing(LOG_FEED, "write"):
        run_concurrently(star.spark, write_plays, write_users, write_play_state)
