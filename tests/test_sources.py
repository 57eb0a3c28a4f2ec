"""Tests for listing and reading feed files. The invalid lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException

from playlake.functions.events import is_play
from playlake.schemas import LOG_FEED, SONG_FEED
from playlake.sources import archive, feeds, listing
from playlake.sources.listing import list_files
from tests.compare import assert_rows, physical_plan
from tests.samples import event, make_df, json_lines, song, write_files

INCLUDED_PATHS = [
    "song_data/a.json",
    "song_data/A/B/C/D/E/b.json",
    "song_data/x y+%20/[c].json",
    "song_data/year=5/é.json",
    "song_data/_extra/a.json",
    "song_data/_extra/B/.more,still/a.json",
    "song_data/_day=1/a.json",
]
IGNORED_PATHS = [
    "song_data/notes.txt",
    "song_data/a.json.tmp",
    "song_data/a.JSON",
    "song_data/.hidden.json",
    "song_data/A/_draft.json",
    "song_data/_a=1.json",
    "song_data/_extra/_a.json",
    "song_data_old/a.json",
]


@pytest.fixture(params=[1, 100], ids=["walked-by-tasks", "walked-at-once"])
def tree(request, monkeypatch, tmp_path: Path) -> str:
    monkeypatch.setattr("playlake.sources.listing._SERIAL_FOLDERS", request.param)
    return write_files(
        tmp_path / "in [put]*",
        {path: json_lines(song(title=path)) for path in INCLUDED_PATHS + IGNORED_PATHS},
    )


def test_reads_only_feed_files(spark, tree):
    df = feeds.read_feed(spark, tree, SONG_FEED, with_path=True)
    assert_rows(df.select("path", "title"), [(path, path) for path in INCLUDED_PATHS])


def test_stream_reads_same_files_as_batch(spark, tree, tmp_path):
    writer = feeds.stream_feed(spark, tree, SONG_FEED).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/out", "parquet", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("title"), zip(INCLUDED_PATHS)
    )


def test_listing_includes_all_files_and_feed_filter_matches_reader(spark, tree):
    files_df = list_files(spark, tree).withColumn(
        "is_read", feeds.is_feed_file("path", SONG_FEED)
    )
    assert_rows(
        files_df,
        [
            (path, Path(tree, path).stat().st_size, path in INCLUDED_PATHS)
            for path in INCLUDED_PATHS + IGNORED_PATHS
        ],
    )


def test_switches_to_distributed_listing_above_entry_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "_SERIAL_ENTRIES", 20)
    paths = [
        f"log_data/{month}/{day}.json"
        for month in range(6)
        for day in [*range(20), "_late/0"]
    ]
    root = write_files(tmp_path, {path: json_lines(event()) for path in paths})
    expanded_folders, _ = listing._expand_top_folders(spark, root, "log_data")
    assert len(expanded_folders) == 2
    assert_rows(list_files(spark, root).select("path"), zip(paths))
    assert_rows(
        feeds.read_feed(spark, root, LOG_FEED, with_path=True).select("path"),
        zip(paths),
    )


def test_file_limit_takes_first_sorted_paths_including_empty_files(spark, tree):
    write_files(Path(tree), {"song_data/0.json": ""})
    df = feeds.read_feed(spark, tree, SONG_FEED, file_limit=4)
    assert_rows(df.select("title"), [(path,) for path in sorted(INCLUDED_PATHS)[:3]])


def test_invalid_lines_parse_to_nulls_and_blank_lines_are_skipped(spark, tmp_path):
    lines = [
        '{"title": "caf\\u00e9", "year": 1999, "duration": 200, "unknown": [1]}\r',
        '{"title": 42, "year": "1999", "duration": "NaN"}',
        '{"Title": "other case", "year": 1999.5, "duration": 1.5}',
        " \t\r",
        '{"title": "cut off", "year": 19',
        "{'title': 'single quotes'}",
        "",
        "junk",
    ]
    root = write_files(tmp_path, {"song_data/a.json": "\n".join(lines)})
    expected = [
        ("café", 1999, 200.0),
        ("42", None, None),
        (None, None, 1.5),
        *[(None, None, None)] * 3,
    ]
    assert_rows(
        feeds.read_feed(spark, root, SONG_FEED).select("title", "year", "duration"),
        expected,
    )


@pytest.mark.parametrize("file_limit", [None, 50])
def test_missing_feed_returns_empty_dataframe_with_schema(spark, tree, file_limit):
    log_df = feeds.read_feed(spark, tree, LOG_FEED, file_limit=file_limit)
    assert log_df.schema == LOG_FEED.schema and log_df.isEmpty()


def test_reads_all_feed_files_on_hadoop_only_filesystem(spark, tmp_path, mount):
    root = mount(
        write_files(
            tmp_path,
            {
                path: json_lines(song(title=path))
                for path in INCLUDED_PATHS + IGNORED_PATHS
            },
        )
    )
    assert_rows(
        feeds.read_feed(spark, root, SONG_FEED).select("title"), zip(INCLUDED_PATHS)
    )
    assert_rows(
        feeds.read_feed(spark, root, SONG_FEED, file_limit=3).select("title"),
        zip(sorted(INCLUDED_PATHS)[:3]),
    )


def test_line_with_trailing_content_is_malformed_in_batch_and_stream(spark, tmp_path):
    lines = [
        '{"year": 1999}' + suffix
        for suffix in (" and more", '{"year": 2000}', ',{"year": 2000}', ",", "}", "]")
    ]
    root = write_files(
        tmp_path / "in",
        {"song_data/a.json": "\n".join([*lines, '"text"', "null", '{"year": 1} '])},
    )
    writer = feeds.stream_feed(spark, root, SONG_FEED).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/out", "parquet", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    for df in (
        feeds.read_feed(spark, root, SONG_FEED),
        spark.read.parquet(f"{tmp_path}/out"),
    ):
        assert_rows(df, [(None,) * 10] * 8 + [(*(None,) * 9, 1)])


def test_missing_root_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        feeds.read_feed(spark, str(tmp_path / "mistyped"), LOG_FEED)


def test_parses_json_once_and_only_for_requested_fields(spark, tmp_path):
    root = write_files(tmp_path, {"log_data/a.json": json_lines(event())})
    plan = physical_plan(
        feeds.read_feed(spark, root, LOG_FEED, fields=["page", "ts"]).filter(is_play())
    )
    assert plan.count("from_json") == 1 and "userAgent" not in plan


def test_unpack_restores_exact_bytes_and_is_idempotent(spark, tmp_path):
    files = {
        "a/b c/é.json": "one\r\n\U0001f3b5",
        "empty.json": "",
        "not_really.gz": "plain",
    }
    for _ in range(2):
        archive.unpack(
            make_df(spark, files.items(), "path string, content string"), str(tmp_path)
        )
    restored_paths = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(tmp_path)): path.read_bytes().decode()
        for path in restored_paths
    } == files


def test_unpack_rejects_path_traversal(spark, tmp_path):
    traversal_df = make_df(
        spark, [("../outside.json", "x")], "path string, content string"
    )
    with pytest.raises(PythonException, match="leads out of its root"):
        archive.unpack(traversal_df, str(tmp_path / "root"))
    assert not (tmp_path / "outside.json").exists()
