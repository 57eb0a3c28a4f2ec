"""Tests for data quality checks on incoming feeds. The invalid lines are synthetic."""

import math

from playlake.quality import delivery, profile, quarantine
from playlake.schemas import LOG_FEED, SONG_FEED
from tests.compare import assert_rows
from tests.samples import event, make_df, json_lines, song, write_files

# Each entry is (raw line, rejection reason, invalid fields).
BAD_LINES = [
    ('{"year": 1999', "malformed", None),
    ('{"year": 1999} and more', "malformed", None),
    ('{"year": 1999}{"year": 2000}', "malformed", None),
    ('{"year": 1999},{"year": 2000}', "malformed", None),
    ('[{"year": 1999}]', "malformed", None),
    ('{"duration": NaN}', "malformed", None),
    ('"text"', "malformed", None),
    ("null", "malformed", None),
    (
        '{"year": 1999.0, "duration": "200", "num_songs": 1e0}',
        "mistyped",
        "duration,num_songs,year",
    ),
    ('{"year": 9223372036854775808}', "mistyped", "year"),
    (
        '{"year": "", "artist_latitude": [1], "duration": {}}',
        "mistyped",
        "artist_latitude,duration,year",
    ),
]
GOOD_LINES = [
    "{}",
    '{"year": null, "title": 5, "extra": true}',
    ' {"year": -1, "duration": 3} ',
]


def test_every_record_is_either_accepted_or_quarantined(spark, tmp_path):
    lines = ["", *(line for line, _, _ in BAD_LINES), " ", *GOOD_LINES]
    input_root = write_files(tmp_path / "in", {"song_data/a.json": "\r\n".join(lines)})
    rejected_df = quarantine.validate_feeds(spark, input_root, str(tmp_path)).read()
    expected = [(line_no, *case) for line_no, case in enumerate(BAD_LINES, start=2)]
    assert_rows(
        rejected_df.select("line_no", "raw_line", "reason", "bad_fields"), expected
    )
    accepted_df = quarantine.accepted_table(spark, str(tmp_path), SONG_FEED).read()
    assert_rows(
        accepted_df.select("title", "year", "duration"),
        [(None, None, None), ("5", None, None), (None, -1, 3.0)],
    )
    assert quarantine.accepted_table(spark, str(tmp_path), LOG_FEED).read().isEmpty()


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "4096")
    content = "".join(
        f"junk {i}\n" if i % 37 == 0 else json_lines(event()) for i in range(1, 400)
    )
    input_root = write_files(tmp_path / "in", {"log_data/large.json": content})
    rejected_df = quarantine.validate_feeds(spark, input_root, str(tmp_path)).read()
    assert_rows(
        rejected_df.select("line_no", "raw_line"),
        [(i, f"junk {i}") for i in range(37, 400, 37)],
    )


def test_partition_profile_accounts_for_every_file(spark, tmp_path):
    files = {
        f"song_data/{i % 5}/{i}.json": json_lines(song()) * i + "junk"
        for i in range(40)
    }
    partitions = delivery.profile_partitions(
        spark, write_files(tmp_path, files), SONG_FEED
    ).collect()
    assert sum(partition.files for partition in partitions) == 40
    assert sum(partition.records for partition in partitions) == sum(range(41))
    assert sum(partition.size_bytes for partition in partitions) == sum(
        map(len, files.values())
    )
    assert math.isclose(
        sum(partition.load for partition in partitions), len(partitions)
    )


def test_renamed_field_is_reported_as_unknown_and_missing(spark, tmp_path):
    files = {
        "log_data/a.json": json_lines({"ts": 1}) + "junk",
        "log_data/b.json": json_lines({"time": 2}, {"time": 3}),
    }
    usage_df = delivery.field_usage(spark, write_files(tmp_path, files), LOG_FEED)
    expected = [
        ("ts", True, 1, 2, 1, "log_data/a.json"),
        ("time", False, 2, 1, 1, "log_data/b.json"),
        ("page", True, 0, 3, 0, None),
    ]
    assert_rows(usage_df.filter("field IN ('ts', 'time', 'page')"), expected)


def test_preview_values_come_from_single_input_row(spark):
    rows = [
        ("", 2**62, 0.1 + 0.2),
        (None, -1, 1e-9),
        ("\U0001f3b5", None, 1541016707796.0),
    ]
    fields = profile.preview(
        make_df(spark, rows, "a string, b bigint, c double")
    ).collect()
    assert [field[:3] for field in fields] == [
        ("a", 1, "string"),
        ("b", 2, "bigint"),
        ("c", 3, "double"),
    ]
    values = [field.value_text for field in fields]
    assert (
        tuple(
            None if value is None else parse(value)
            for parse, value in zip((str, int, float), values)
        )
        in rows
    )
