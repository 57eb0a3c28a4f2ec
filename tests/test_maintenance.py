"""Tests for table maintenance: late and duplicate rows, idempotent reruns, and interrupted runs."""

import math
from dataclasses import replace
from datetime import datetime

import pytest

from playlake.maintenance import compaction, songplays, upserts
from playlake.maintenance.level_history import LevelHistory
from playlake.star import fact
from playlake.star.index import SongIndex
from playlake.star.tables import Star
from playlake.storage.table import Table, as_given
from tests.compare import assert_rows, list_parquet_files, collect_sorted_rows
from tests.samples import event, make_log_df, to_epoch_ms, song, make_song_df
from tests.stops import stopped_before
from tests.traffic import traffic


def test_merge_plays_is_idempotent_and_writes_only_affected_partitions(spark, tmp_path):
    table = Star.at(spark, str(tmp_path)).songplays
    index = SongIndex(make_song_df(spark, song()))
    table.overwrite(
        fact.songplays(
            make_log_df(spark, event("2019-11-01"), event("2019-12-01")), index
        )
    )
    november_files = list_parquet_files(f"{table.path}/year=2019/month=11")
    batch_df = make_log_df(
        spark,
        event("2019-12-01"),
        event("2019-12-02"),
        event("2018-05-05"),
        event(ts=None),
    )
    for _ in range(2):
        assert set(songplays.merge_plays(table, batch_df, index)) == {
            (2019, 12),
            (2018, 5),
            (None, None),
        }
        assert_rows(table.read().select("month"), [(11,), (12,), (12,), (5,), (None,)])
    assert list_parquet_files(f"{table.path}/year=2019/month=11") == november_files


def test_rematch_equals_full_rebuild_and_keeps_unmatched_rows(spark, tmp_path):
    log_df = make_log_df(
        spark,
        event("2019-11-01"),
        event("2019-12-01", song="New"),
        event(song="New"),
        event(song="Never"),
    )
    old_index = SongIndex(make_song_df(spark, song()))
    new_index = SongIndex(make_song_df(spark, song(), song(song_id="S2", title="New")))
    star = Star.at(spark, str(tmp_path))
    table = star.songplays
    table.overwrite(fact.songplays(log_df, old_index))
    star.play_state.overwrite(fact.build_keyed_plays(log_df))
    for expected in (
        [("removed", None, 12), ("added", "S2", 12), ("added", "S2", 1)],
        [],
    ):
        assert_rows(
            songplays.rematch(star, old_index, new_index).changes.select(
                "outcome", "song_id", "month"
            ),
            expected,
        )
        assert_rows(
            table.read(), collect_sorted_rows(fact.songplays(log_df, new_index))
        )


def test_late_play_does_not_overwrite_newer_level(spark, tmp_path):
    users = upserts.current_users_table(spark, str(tmp_path))
    upserts.upsert_users(
        users,
        make_log_df(
            spark, event("2020-02-01", level="paid"), event(userId=None, ts=None)
        ),
    )
    batch_df = make_log_df(
        spark,
        event("2020-01-01"),
        event("2020-01-01", userId=None),
        event("2020-01-01", userId=""),
    )
    changes_df = upserts.upsert_users(users, batch_df)
    assert_rows(
        changes_df.select("userId", "outcome"), [(None, "updated"), ("", "inserted")]
    )
    assert_rows(upserts.upsert_users(users, batch_df), [])
    expected = [
        ("7", "paid", to_epoch_ms("2020-02-01")),
        (None, "free", to_epoch_ms("2020-01-01")),
        ("", "free", to_epoch_ms("2020-01-01")),
    ]
    assert_rows(users.read().select("userId", "level", "last_ts"), expected)


def test_upsert_moves_song_to_new_year_partition_after_interrupted_run(spark, tmp_path):
    songs = upserts.current_songs_table(spark, str(tmp_path))
    upserts.upsert_songs(songs, make_song_df(spark, song(year=0), song(song_id="S2")))
    batch_df = make_song_df(
        spark, song(year=2005, title=None), song(year=2001), song(song_id=None)
    )
    with stopped_before("overwrite_partitions", songs):
        upserts.upsert_songs(songs, batch_df)
    upserts.upsert_songs(songs, batch_df)
    assert_rows(
        songs.read().select("song_id", "title", "year"),
        [("S1", None, 2005), ("S2", "Tide", 1999)],
    )


def test_late_play_splits_existing_level_period(spark, tmp_path):
    history = LevelHistory(spark, str(tmp_path))
    history.build(
        make_log_df(
            spark,
            event("2020-01-01"),
            event("2020-03-01"),
            event("2020-01-01", userId="8"),
        )
    )
    january, february, march = (datetime(2020, month, 1) for month in (1, 2, 3))
    expected = [
        ("7", 1, "free", january, february, False),
        ("7", 2, "paid", february, march, False),
        ("7", 3, "free", march, None, True),
        ("8", 1, "free", january, None, True),
    ]
    files_before = list_parquet_files(history.periods.path)
    for _ in range(2):
        history.merge(make_log_df(spark, event("2020-02-01", level="paid")))
        assert_rows(history.read(), expected)
    assert len(files_before & list_parquet_files(history.periods.path)) == 1


def test_compaction_resizes_files_and_preserves_rows_after_interrupted_run(
    spark, tmp_path
):
    table = Table(
        spark,
        f"{tmp_path}/numbers",
        "value bigint, part int",
        ("part",),
        max_file_rows=1000,
    )
    range_df = spark.range(9000, numPartitions=20)
    # A third of the rows are duplicates.
    df = range_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS value", "if(id % 50 = 1, NULL, 1) AS part"
    )
    replace(table, layout=as_given).overwrite(df)
    with stopped_before("overwrite_partitions", table):
        compaction.compact(table)

    report = compaction.compact(table).collect()
    assert_rows(table.read(), collect_sorted_rows(df))
    assert {(row.part, row.row_count) for row in report} == {(1, 8820), (None, 180)}
    for row in report:
        assert (
            math.ceil(row.row_count / 1000)
            <= row.files_after
            <= math.ceil(row.row_count / 500)
        )

    compacted_files = list_parquet_files(table.path)
    compaction.compact(table)
    assert list_parquet_files(table.path) == compacted_files


@pytest.mark.parametrize("limit", [1000, 6000, 15_000])
def test_compaction_fills_partition_files_without_shuffling_data(
    spark, tmp_path, limit
):
    table = Table(
        spark,
        f"{tmp_path}/numbers",
        "value bigint, part int",
        ("part",),
        max_file_rows=limit,
    )
    range_df = spark.range(26_000, numPartitions=40)
    df = range_df.selectExpr(
        "id AS value", "CASE WHEN id < 13000 THEN 1 WHEN id < 19001 THEN 2 END AS part"
    )
    table.unshuffled().overwrite(df)
    with traffic(spark) as metrics:
        report = compaction.compact(table).collect()
    assert metrics.shuffled_rows < 1000
    assert_rows(table.read(), collect_sorted_rows(df))
    assert {(row.part, row.row_count) for row in report} == {
        (1, 13_000),
        (2, 6001),
        (None, 6999),
    }
    assert all(
        row.files_after <= math.ceil(row.row_count / (0.75 * limit)) for row in report
    )
    assert all(
        row.largest_file <= limit
        for row in compaction.compute_file_stats(table).collect()
    )
