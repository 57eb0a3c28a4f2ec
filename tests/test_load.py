"""Tests for load, incremental refresh and erasure, checked against an uninterrupted full load of the same data."""

import logging
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playlake.maintenance import erasure, scrubbing
from playlake.plans import audit, load, refresh
from playlake.star.tables import Star
from tests.compare import assert_rows, list_parquet_files, collect_sorted_rows
from tests.samples import event, make_df, json_lines, make_log_df, song, write_files
from tests.stops import stopped_before

# The malformed JSON lines are intentional test data.
INITIAL_FILES = {
    "song_data/A/one.json": json_lines(song()) + "{cut off\n",
    "log_data/2019/one.json": json_lines(
        event("2019-10-05", userId="8"),
        event("2019-11-05", song="Late"),
        event("2019-12-05", level="paid"),
        event("2019-12-06", page="Home"),
    )
    + "junk\n",
}
INCREMENTAL_FILES = {
    "song_data/B/two.json": json_lines(
        song(), song(song_id="S2", title="Late", year=None, artist_location="Vik")
    ),
    "log_data/2020/two.json": json_lines(
        event("2019-12-05", level="paid"),
        event("2019-12-01"),
        event("2020-01-05", userId="9", song="Late"),
    ),
}


def snapshot_tables(star: Star) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(table.read())
        for name, table in {**star.by_name(), "state": star.user_state}.items()
    }


@pytest.fixture(scope="module")
def roots(tmp_path_factory) -> dict[str, str]:
    datasets = {
        "first": INITIAL_FILES,
        "next": INCREMENTAL_FILES,
        "all": INITIAL_FILES | INCREMENTAL_FILES,
    }
    return {
        name: write_files(tmp_path_factory.mktemp(name), files)
        for name, files in datasets.items()
    }


@pytest.fixture(scope="module")
def full_load(spark, roots, tmp_path_factory) -> load.LoadReport:
    return load.run_load(spark, roots["all"], str(tmp_path_factory.mktemp("star")))


def test_load_reports_record_counts_and_writes_expected_file_layout(full_load):
    assert (full_load.song_records, full_load.log_records) == (4, 8)
    months = [(2019, 10, 1), (2019, 11, 1), (2019, 12, 2), (2020, 1, 1)]
    expected = [
        ("songs", 1999, None, 1),
        ("songs", None, None, 2),
        ("artists", None, None, 3),
        ("users", None, None, 3),
        *((name, *month) for name in ("songplays", "time") for month in months),
    ]
    layout = audit.file_layout(full_load.star)
    assert_rows(
        layout.select("table_name", "year", "month", "row_count", "codecs"),
        [(*row, "gz") for row in expected],
    )

    folders = {
        file.parent
        for table in full_load.star.by_name().values()
        for file in list_parquet_files(table.path)
    }
    file_sizes = [
        [file.stat().st_size for file in list_parquet_files(str(folder))]
        for folder in folders
    ]
    totals = [(len(sizes), sum(sizes), min(sizes)) for sizes in file_sizes]
    assert_rows(layout.select("files", "size_bytes", "smallest_file_bytes"), totals)


def test_load_with_remote_roots_logs_stages(
    spark, roots, full_load, tmp_path, mount, caplog
):
    caplog.set_level(logging.INFO, "playlake")
    start_time = time.monotonic()
    report = load.run_load(spark, mount(roots["all"]), mount(str(tmp_path)))
    stages = audit.stage_report(report.star, report.run_log)
    elapsed = time.monotonic() - start_time
    item_counts = {"song_data": (2, 4, 6, 6), "log_data": (2, 8, 13, 13)}
    stage_names = ("list", "read", "transform", "write")
    assert_rows(
        stages.drop("seconds"),
        [
            (feed, *stage)
            for feed in item_counts
            for stage in zip(stage_names, item_counts[feed])
        ],
    )
    assert all(
        0 < seconds <= elapsed
        for _, seconds in stages.groupBy("feed").sum("seconds").collect()
    )
    assert (
        "log_data: 8 records in 2 files" in caplog.text
        and "song_data, write: 6 items" in caplog.text
    )
    assert snapshot_tables(report.star) == snapshot_tables(full_load.star)


def test_load_without_song_feed_leaves_plays_unmatched(spark, tmp_path):
    input_root = write_files(tmp_path / "in", {"log_data/a.json": json_lines(event())})
    star = load.run_load(spark, input_root, str(tmp_path / "out")).star
    assert star.songs.read().isEmpty() and star.artists.read().isEmpty()
    assert_rows(star.songplays.read().select("user_id", "song_id"), [("7", None)])


def test_separate_song_and_log_loads_match_full_load(spark, roots, full_load, tmp_path):
    star = Star.at(spark, str(tmp_path))
    assert (
        load.load_song_tables(roots["all"], star),
        load.load_log_tables(roots["all"], star),
    ) == (4, 8)
    assert snapshot_tables(star) == snapshot_tables(full_load.star)


def test_interrupted_load_recovers_on_rerun(spark, roots, full_load, tmp_path):
    stale_root = write_files(
        tmp_path / "stale",
        {"log_data/a.json": json_lines(event("2001-01-01", userId="gone"))},
    )
    star = load.run_load(spark, stale_root, str(tmp_path / "out")).star
    with stopped_before("overwrite", star.time):
        load.load_star(roots["all"], star)
    load.load_star(roots["all"], star)
    assert snapshot_tables(star) == snapshot_tables(full_load.star)


def test_missing_input_root_leaves_tables_unchanged(full_load, tmp_path):
    before = snapshot_tables(full_load.star)
    with pytest.raises(FileNotFoundError):
        load.load_star(str(tmp_path / "mistyped"), full_load.star)
    assert snapshot_tables(full_load.star) == before


def test_refresh_is_idempotent_and_matches_full_load_after_failures(
    spark, roots, full_load, tmp_path
):
    star = load.run_load(spark, roots["first"], str(tmp_path)).star
    october_files = {
        file
        for file in list_parquet_files(str(tmp_path))
        if file.parent.name == "month=10"
    }
    failure_points = [
        ("append_new", star.songplays),
        ("overwrite_partitions", star.time),
        ("append_new", star.artists),
    ]
    for method, table in failure_points:
        with stopped_before(method, table):
            refresh.run_refresh(spark, roots["next"], str(tmp_path))
    for _ in range(2):
        refresh.run_refresh(spark, roots["next"], str(tmp_path))
        assert snapshot_tables(star) == snapshot_tables(full_load.star)
    assert len(october_files) == 3 and all(map(Path.exists, october_files))


def test_erasure_deletes_all_listener_rows_and_recovers_from_failure(
    spark, roots, tmp_path
):
    star = load.run_load(spark, roots["all"], str(tmp_path)).star
    unaffected_files = {
        file
        for file in list_parquet_files(str(tmp_path))
        if file.parent.name in ("month=11", "month=12", "month=1")
    }
    cutoff = datetime(2019, 12, 5)
    with stopped_before("overwrite_partitions", star.songplays):
        erasure.erase_listeners(star, erasure.find_inactive_listeners(star, cutoff))
    erasure.erase_listeners(star, erasure.find_inactive_listeners(star, cutoff))
    erasure.erase_listeners(
        star, make_df(spark, [("nobody",), (None,)], "user_id string")
    )

    assert_rows(
        star.songplays.read().select("user_id", "month"),
        [("7", 11), ("7", 12), ("7", 12), ("9", 1)],
    )
    assert_rows(star.time.read().select("month"), [(11,), (12,), (12,), (1,)])
    for table in (star.users, star.user_state):
        assert_rows(table.read().select("userId"), [("7",), ("9",)])
    assert len(unaffected_files) == 9 and all(map(Path.exists, unaffected_files))


def test_refresh_does_not_reintroduce_erased_listener(spark, roots, tmp_path):
    star = load.run_load(spark, roots["first"], str(tmp_path)).star
    request = make_df(spark, [("7",)], "user_id string")
    with stopped_before("overwrite_partitions", star.users):
        erasure.erase_listeners(
            star, make_df(spark, [("8",)], "user_id string"), until=datetime(2020, 1, 1)
        )
    erasure.erase_listeners(star, request)
    refresh.run_refresh(spark, roots["next"], str(tmp_path))
    stored_rows = [
        row
        for file in list_parquet_files(str(tmp_path))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert {row.get("user_id", row.get("userId")) for row in stored_rows} & {
        "7",
        "9",
    } == {"9"}

    log = make_log_df(
        spark,
        event(),
        event("2019-12-31", userId="8"),
        event(userId="8"),
        event(ts=None, userId="8"),
    )
    assert_rows(
        erasure.drop_erased_events(star, log).select("userId", "ts"),
        [("8", event()["ts"])],
    )


def test_scrubbing_removes_only_requested_listener_lines_from_all_files(
    spark, tmp_path
):
    retained_lines = (
        '{"userId": "8"}\r\n\n{"userId": "7"} junk\n{"userId": " 7"}\n{"userId": ""}\n'
    )
    files = {
        "a.json": '{"userId": "7"}\r\n' + retained_lines + '{"userId": 7}',
        "_old/.b.tmp": '{"userId": "\\u0037"}\n',
    }
    root = write_files(tmp_path, {**files, "c.json": retained_lines})
    stat_before = (tmp_path / "c.json").stat()
    requests = make_df(spark, [("7",), ("7",), ("",), (None,)], "user_id string")
    for removed_counts in ([2, 1, 0], [0, 0, 0]):
        assert_rows(
            scrubbing.scrub_logs(root, requests),
            zip([*files, "c.json"], removed_counts),
        )
        contents = {
            path.name: path.read_bytes().decode()
            for path in tmp_path.rglob("*")
            if path.is_file()
        }
        assert contents == {
            "a.json": retained_lines,
            ".b.tmp": "",
            "c.json": retained_lines,
        }
    assert (tmp_path / "c.json").stat().st_mtime_ns == stat_before.st_mtime_ns
