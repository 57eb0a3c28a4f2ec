"""Tests for executor-side reads and writes of tables with many small partitions."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq

from playlake.star.tables import BY_YEAR_AND_ARTIST, SONGS_SCHEMA, Star
from tests.compare import assert_rows, list_parquet_files
from tests.samples import make_df

ARTISTS = [
    "A1",
    "007",
    "a/b",
    "50%",
    "%2F",
    "x=y",
    "..",
    " a b+c ",
    "é🎵",
    "[*?]{}",
    "tab\t:#'\"\\^",
    None,
]
ROWS = [
    ("S1", "Tide", artist, year, 200.5)
    for artist in ARTISTS
    for year in (0, -1, 2**40, None)
]


def test_read_with_distributed_listing_matches_native_scan(spark, tmp_path):
    songs = Star.at(spark, f"{tmp_path}/out [1]", BY_YEAR_AND_ARTIST).songs
    songs.overwrite(make_df(spark, [*ROWS, (None, None, "", 0, None)], SONGS_SCHEMA))
    assert not songs.read().inputFiles()
    assert songs.read().dtypes == songs.scan().dtypes
    assert_rows(songs.read(), [*ROWS, (None, None, None, 0, None)])
    assert_rows(songs.scan(), [*ROWS, (None, None, None, 0, None)])
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_parquet_files(songs.path)
    } == {"GZIP"}


def test_overwrite_splits_large_partition_and_removes_stale_files(
    spark, tmp_path, settings
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    songs = replace(
        Star.at(spark, str(tmp_path), BY_YEAR_AND_ARTIST).songs, max_file_rows=10
    )
    for rows in (
        [(f"S{i}", "Tide", "A2", 1999, 1.0) for i in range(300)],
        ROWS[:1],
        [],
    ):
        songs.overwrite(make_df(spark, rows, SONGS_SCHEMA))
        assert_rows(songs.read(), rows)
        assert all(
            pq.read_metadata(file).num_rows <= 10
            for file in list_parquet_files(songs.path)
        )
    assert not list(Path(songs.path).glob("year=*"))


def test_rows_round_trip_on_hadoop_only_filesystem(spark, tmp_path, mount):
    songs = Star.at(spark, mount(str(tmp_path)), BY_YEAR_AND_ARTIST).songs
    songs.overwrite(make_df(spark, ROWS[:8], SONGS_SCHEMA))
    assert_rows(songs.read(), ROWS[:8])
