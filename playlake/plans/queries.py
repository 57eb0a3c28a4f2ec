"""Named queries that run the full load and incremental refresh on a data directory, writing to scratch storage."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from playlake.maintenance import erasure, scrubbing
from playlake.plans import audit, load, refresh
from playlake.plans.run_log import RunLog
from playlake.schemas import SONG_FEED
from playlake.sources import archive, datasets, feeds
from playlake.star import dimensions
from playlake.star.index import SongIndex
from playlake.star.tables import BY_YEAR_AND_ARTIST, Star
from playlake.storage import scratch, splits

RETAINED_SINCE = datetime(2020, 1, 1, tzinfo=timezone.utc)


def _unpack_feeds(spark: SparkSession, data_dir: str) -> str:
    return archive.unpack(datasets.read_landed_files(spark, data_dir))


def _build_stored_star(spark: SparkSession, data_dir: str) -> Star:
    star = Star.in_scratch(spark)
    songs = datasets.song_metadata(spark, data_dir)
    events = splits.read_sortable_splits(
        spark, lambda session: datasets.activity_log(session, data_dir)
    )
    load.write_star(songs, events, SongIndex(songs), star, RunLog())
    return star


def etl_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load and return row and distinct ID counts per table and partition."""
    report = load.run_load(
        spark,
        _unpack_feeds(spark, data_dir),
        scratch.create_temp_folder(spark, "star").path,
    )
    return audit.partition_counts(report.star)


def etl_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load and return the duration and file or row count per feed and stage."""
    report = load.run_load(
        spark,
        _unpack_feeds(spark, data_dir),
        scratch.create_temp_folder(spark, "star").path,
    )
    return audit.stage_report(report.star, report.run_log)


def etl_song_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song feed and return all rows of the songs and artists tables."""
    star = Star.in_scratch(spark)
    load.load_song_tables(archive.unpack(datasets.song_files(spark, data_dir)), star)
    songs = star.songs.read().select(lit("songs").alias("table_name"), "*")
    artists = star.artists.read().select(lit("artists").alias("table_name"), "*")
    return songs.unionByName(artists, allowMissingColumns=True)


def etl_log_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song feed, then the log feed, and return all rows of the fact table."""
    input_root = _unpack_feeds(spark, data_dir)
    star = Star.in_scratch(spark)
    load.load_song_tables(input_root, star)
    load.load_log_tables(input_root, star)
    return star.songplays.read()


def etl_sample_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sample load with the first 50 song files and return row and distinct ID counts per table."""
    report = load.run_sample_load(
        spark,
        _unpack_feeds(spark, data_dir),
        scratch.create_temp_folder(spark, "star").path,
    )
    return audit.table_counts(report.star)


def etl_next_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the next delivery of both feeds and return row and distinct ID counts per table and partition."""
    star = _build_stored_star(spark, data_dir)
    songs = datasets.song_delta(spark, data_dir)
    events = datasets.activity_delta(spark, data_dir)
    refresh.apply_delivery(star, songs, events)
    return audit.partition_counts(star)


def erase_lapsed_listeners(
    spark: SparkSession, data_dir: str, since: datetime = RETAINED_SINCE
) -> DataFrame:
    """Erase listeners with no plays since the given date and return the remaining counts per table and partition."""
    star = _build_stored_star(spark, data_dir)
    erasure.erase_listeners(
        star, erasure.find_inactive_listeners(star, since), until=since
    )
    return audit.partition_counts(star)


def erase_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to a stored star schema and return the remaining users, songplays and time rows."""
    star = _build_stored_star(spark, data_dir)
    erasure.erase_listeners(star, datasets.erasure_requests(spark, data_dir))
    column_renames = {"userId": "user_id", "time_stamp": "start_time"}
    users, songplays, time = (
        star.by_name()[name]
        .read()
        .withColumnsRenamed(column_renames)
        .select(lit(name).alias("table_name"), "*")
        for name in ("users", "songplays", "time")
    )
    combined = users.unionByName(songplays, allowMissingColumns=True).unionByName(
        time, allowMissingColumns=True
    )
    return combined.select(*combined.drop("month", "year").columns, "month", "year")


def scrub_landed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the log lines of listeners who requested erasure and return each file with its resulting content."""
    root = archive.unpack(datasets.log_files(spark, data_dir))
    return archive.with_content(
        scrubbing.scrub_logs(root, datasets.erasure_requests(spark, data_dir)), root
    )


def star_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and report rows, files, bytes and compression codecs per table and partition."""
    return audit.file_layout(_build_stored_star(spark, data_dir))


def songs_by_year_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write songs partitioned by year and artist and return the row count per partition."""
    records = feeds.read_feed(
        spark, archive.unpack(datasets.song_files(spark, data_dir)), SONG_FEED
    )
    table = Star.in_scratch(spark, BY_YEAR_AND_ARTIST).songs
    table.overwrite(dimensions.songs(records))
    return table.read().groupBy(*BY_YEAR_AND_ARTIST).agg(count("*").alias("row_count"))
