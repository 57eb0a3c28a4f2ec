"""Tests for report and analytics queries against hand-calculated results on a small event log."""

from datetime import date, datetime

import pytest

from playlake.catalog import discover_queries
from tests.compare import assert_rows
from tests.samples import event, song, write_data_folder

SONGS = [song(), song(title="A Tide", year=2001), song(song_id="S2", title="Ebb")]

# The 6th, 13th and 20th of January 2020 are Mondays.
LOG = [
    event("2020-01-06 10:00"),
    event("2020-01-06 10:00"),
    event("2020-01-06 10:01", page="Upgrade", itemInSession=1),
    event("2020-01-06 10:02", page="Submit Upgrade", itemInSession=2),
    event("2020-01-20 00:00", level="paid", sessionId=2),
    # This user's Upgrade page view has the same timestamp as their first play, so it does not count as following it.
    event("2020-01-12 23:59", userId="8", song="Ebb", userAgent=None, itemInSession=1),
    event("2020-01-12 23:59", userId="8", page="Upgrade"),
    event("2020-01-13 00:00", userId="8", song="Ebb", itemInSession=2),
    event("2020-01-13 09:00", userId="", song="Unknown"),
    event(ts=None, userId="9", song="Ebb"),
]


def day(day_of_month: int) -> date:
    return date(2020, 1, day_of_month)


def at(day_of_month: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2020, 1, day_of_month, hour, minute)


EXPECTED_RESULTS = {
    "active_users": [
        (day(6), 1, 1, 1, 1.0),
        (day(12), 1, 2, 2, 0.5),
        (day(13), 1, 1, 2, 0.5),
        (day(20), 1, 1, 2, 0.5),
    ],
    "cohort_retention": [
        (day(6), 0, 2, 2, 1.0),
        (day(6), 1, 1, 2, 0.5),
        (day(6), 2, 1, 2, 0.5),
    ],
    "upgrade_funnel": [(day(1), 2, 1, 1, 1, 0.5)],
    "session_summary": [
        ("7", 1, at(6, 10), at(6, 10, 2), 120_000, 3, 1, "NextSong", "Submit Upgrade"),
        ("7", 2, at(20), at(20), 0, 1, 1, "NextSong", "NextSong"),
        ("8", 1, at(12, 23, 59), at(13), 60_000, 3, 2, "Upgrade", "NextSong"),
    ],
    "play_reconciliation": [
        (None, 1, 1, 1, 1, 1.0),
        (day(6), 4, 2, 2, 1, 1.0),
        (day(12), 2, 1, 1, 1, 1.0),
        (day(13), 2, 2, 1, 2, 0.5),
        (day(20), 1, 1, 1, 1, 1.0),
    ],
    "weekly_song_chart": [
        (day(6), "S1", 1, 1, 1, None, 1),
        (day(6), "S2", 2, 1, 1, None, 1),
        (day(13), "S2", 1, 1, 1, 2, 2),
        (day(20), "S1", 1, 1, 1, None, 2),
    ],
    "platform_share": [(2020, 1, "Desk", 4, 2, 0.8), (2020, 1, "unknown", 1, 1, 0.2)],
    "top_songs": [(1, "S2", "Ebb", "Moss", 3, 2), (2, "S1", "A Tide", "Moss", 2, 1)],
    "user_listening_summary": [
        ("7", 2, 2, 1, at(6, 10), at(20), 2, 1, "A1"),
        ("8", 2, 1, 1, at(12, 23, 59), at(13), 2, 2, "A1"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("worked"), activity_log=LOG, song_metadata=SONGS
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, data_dir, name):
    assert_rows(discover_queries()[name](spark, data_dir), EXPECTED_RESULTS[name])
