"""Tests for streaming jobs with late and duplicate events, and failures during or after a micro-batch."""

from collections.abc import Callable
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest

from playlake.functions.utc import DAY_MS
from playlake.plans.load import run_load
from playlake.star import dimensions
from playlake.star.index import SongIndex
from playlake.streaming.hourly import HourlyActivity
from playlake.streaming.ingest import EventIngest
from playlake.streaming.job import StreamingJob
from playlake.streaming.ledger import FileLedger
from playlake.streaming.spells import ListeningSpells
from playlake.streaming.star import StreamingSongplays, LiveStar, LiveUsers
from playlake.streaming.trending import TrendingTracks
from tests.compare import assert_rows, list_parquet_files, collect_sorted_rows
from tests.samples import (
    event,
    json_lines,
    to_epoch_ms,
    song,
    make_song_df,
    write_files,
)
from tests.stops import stopped_before


@pytest.fixture
def deliver(tmp_path: Path) -> Callable[..., None]:
    """Return a helper that writes any given events to a new file and runs the job on all pending input."""
    delivery_ids = count()

    def write_and_run(job: StreamingJob, *events: dict) -> None:
        files = (
            {f"log_data/{next(delivery_ids)}/events.json": json_lines(*events)}
            if events
            else {}
        )
        FileLedger(job, write_files(tmp_path / "in", files)).catch_up()

    return write_and_run


def delete_last_commit(job: StreamingJob) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(job.checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_ingest_loads_each_file_once_and_keeps_duplicate_events(
    spark, tmp_path, deliver
):
    job = EventIngest(spark, str(tmp_path))
    deliver(job, event("2020-01-01"), {})
    deliver(job, event("2020-01-01"), event("2019-12-01"))
    delete_last_commit(job)
    deliver(job)
    assert_rows(
        job.table.read().select("year", "month"),
        [(2020, 1), (2020, 1), (2019, 12), (None, None)],
    )


def test_partially_written_batch_is_completed_on_restart(spark, tmp_path, deliver):
    job = EventIngest(spark, str(tmp_path))
    deliver(job, event("2019-12-01"))
    first_batch_files = list_parquet_files(job.table.path)
    deliver(job, event("2020-01-01"), event("2019-12-01"), event("2019-12-01"))
    for file in list_parquet_files(f"{job.table.path}/year=2019") - first_batch_files:
        file.unlink()
    delete_last_commit(job)
    deliver(EventIngest(spark, str(tmp_path)))
    assert_rows(
        job.read().select("batch", "year"), [(0, 2019), (1, 2019), (1, 2019), (1, 2020)]
    )


@pytest.mark.parametrize("mounted", [False, True])
def test_stream_checkpoints_batches_instead_of_files_and_discovers_new_directories(
    spark, tmp_path, mount, mounted
):
    job = EventIngest(spark, str(tmp_path))
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    ledger = FileLedger(
        job, mount(str(input_dir)) if mounted else str(input_dir), files_per_batch=2
    )
    for names in ([], ["a", "b", "c"], ["_late/d"], []):
        write_files(
            input_dir,
            {f"log_data/{name}.json": json_lines(event(song=name)) for name in names},
        )
        ledger.catch_up()
    assert_rows(job.read().select("song"), zip(["a", "b", "c", "_late/d"]))
    source_logs = [
        file.read_text() for file in Path(job.checkpoint, "sources", "0").glob("[0-9]*")
    ]
    assert len(source_logs) == 3 and "log_data" not in "".join(source_logs)


def test_songplays_are_deduplicated_across_batches(spark, tmp_path, deliver):
    job = StreamingSongplays(
        spark, str(tmp_path), SongIndex(make_song_df(spark, song()))
    )
    deliver(job, event(), event(ts=None))
    deliver(job, event(), event(ts=None), event("2015-01-01", song="Unknown"))
    delete_last_commit(job)
    deliver(job)
    assert_rows(
        job.table.read().select("song_id", "year"),
        [("S1", 2020), ("S1", None), (None, 2015)],
    )


def test_users_keep_their_latest_level(spark, tmp_path, deliver):
    job = LiveUsers(spark, str(tmp_path), compact_every=2)
    deliver(job, event("2020-02-01", level="paid"))
    with stopped_before("overwrite_partitions", job.table):
        deliver(job, event("2020-01-01"), event(userId=None, ts=None))
    deliver(job)
    expected = [("7", "paid", to_epoch_ms("2020-02-01")), (None, "free", None)]
    assert_rows(job.table.read().select("userId", "level", "last_ts"), expected)
    compacted_files = list_parquet_files(job.table.path)
    deliver(job, event("2020-01-20"))
    assert_rows(job.read().select("userId", "level", "last_ts"), expected)
    assert compacted_files < list_parquet_files(job.table.path)


def test_hourly_counts_include_late_events_and_ignore_duplicates(
    spark, tmp_path, deliver
):
    job = HourlyActivity(spark, str(tmp_path))
    deliver(job, event("2020-01-01 10:00"), event("2020-03-01 10:00", level=None))
    with stopped_before("overwrite_partitions", job.table):
        deliver(
            job,
            event("2020-01-01 10:00"),
            event("2020-01-01 10:59", page="Error", status=503),
            event(ts=None),
        )
    deliver(job)
    delete_last_commit(job)
    deliver(job)
    expected = [
        (datetime(2020, 1, 1, 10), "free", 2, 1, 1),
        (datetime(2020, 3, 1, 10), None, 1, 1, 0),
    ]
    assert_rows(job.table.read().drop("epoch_day"), expected)


def test_unranked_track_enters_chart_with_cumulative_play_count(
    spark, tmp_path, deliver
):
    job = TrendingTracks(spark, str(tmp_path), size=1)
    top_play = event("2020-02-01 07:00")
    rising_play = event("2020-02-01 06:00", song="Riser")
    deliver(job, top_play, top_play, top_play, rising_play, rising_play)
    with stopped_before("overwrite_partitions", job.table):
        deliver(job, rising_play, rising_play)
    deliver(job)
    delete_last_commit(job)
    deliver(job)
    window_starts = [
        "2020-01-31 12:00",
        "2020-01-31 18:00",
        "2020-02-01 00:00",
        "2020-02-01 06:00",
    ]
    expected = [
        (datetime.fromisoformat(start), 1, "Riser", "Moss", 4)
        for start in window_starts
    ]
    assert_rows(job.table.read().drop("epoch_day"), expected)


@pytest.mark.parametrize("kind", [HourlyActivity, TrendingTracks, ListeningSpells])
def test_batch_does_not_read_or_write_unrelated_day_partitions(
    spark, tmp_path, deliver, kind
):
    job = kind(spark, str(tmp_path))
    batch_day = to_epoch_ms("2020-01-02") // DAY_MS
    deliver(job, *(event(f"2020-01-{day:02} 12:00") for day in range(1, 13)))
    daily_files = tmp_path.rglob("epoch_day=*/*.parquet")
    unrelated_files = [
        file
        for file in daily_files
        if int(file.parent.name.partition("=")[2]) > batch_day + 1
    ]
    for file in unrelated_files:
        # Corrupt the file so that any attempt to scan it fails.
        file.write_text("unreadable")
    deliver(job, event("2020-01-02 12:10"))
    assert len(unrelated_files) == 18 and all(
        file.read_text() == "unreadable" for file in unrelated_files
    )
    assert 2 in [row.plays for row in job.table.read([(batch_day,)]).collect()]


def test_streaming_into_existing_star_schema_keeps_time_dimension_in_sync(
    spark, tmp_path, deliver
):
    with pytest.raises(FileNotFoundError):
        LiveStar(spark, str(tmp_path))
    input_files = {
        "song_data/a.json": json_lines(song()),
        "log_data/a.json": json_lines(event()),
    }
    star = run_load(
        spark, write_files(tmp_path / "first", input_files), str(tmp_path)
    ).star
    job = LiveStar(spark, str(tmp_path))
    with stopped_before("append", star.time):
        deliver(job, event(), event(userId="8"), event(ts=None))
    deliver(job)
    assert_rows(star.songplays.read().select("song_id"), [("S1",)] * 3)
    assert_rows(
        star.time.read(), collect_sorted_rows(dimensions.time(star.songplays.read()))
    )


def test_extends_session_that_started_months_earlier(spark, tmp_path, deliver):
    job = ListeningSpells(spark, str(tmp_path), idle_ms=20 * DAY_MS)
    deliver(
        job,
        *(
            event(ts=to_epoch_ms("2019-11-01") + day * DAY_MS)
            for day in range(0, 120, 15)
        ),
    )
    deliver(job, event("2020-03-01"))
    expected = [(datetime(2019, 11, 1), datetime(2020, 3, 1), 9)]
    assert_rows(job.table.read().select("first_play", "last_play", "plays"), expected)


def test_late_play_merges_sessions_across_month_boundary(spark, tmp_path, deliver):
    job = ListeningSpells(spark, str(tmp_path))
    timestamps = ["2020-01-31 23:30", "2020-02-01 00:30", "2020-02-01 01:00:00.001"]
    deliver(job, *map(event, timestamps))
    assert job.table.read().count() == 3
    with stopped_before("overwrite_partitions", job.table):
        deliver(
            job, event("2020-02-01 00:00"), event(timestamps[0], song="Same instant")
        )
    deliver(job)
    delete_last_commit(job)
    deliver(job)
    first, second, third = map(datetime.fromisoformat, timestamps)
    assert_rows(
        job.table.read().select("first_play", "last_play", "plays"),
        [(first, second, 3), (third, third, 1)],
    )
