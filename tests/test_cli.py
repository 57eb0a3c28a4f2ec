"""End-to-end CLI tests, from raw input files to report and query output."""

from pathlib import Path

import pytest

from playlake.catalog import discover_queries
from playlake.cli import main
from playlake.reports.stored import REPORTS
from playlake.star.tables import Star
from tests.compare import assert_rows, list_parquet_files
from tests.samples import event, json_lines, song, write_files

# The malformed JSON line is intentional test data.
FILES = {
    "song_data/a.json": json_lines(song()),
    "song_data/b.json": json_lines(song(song_id="S2", title="Second", artist_id="007")),
    "log_data/a.json": json_lines(event(), event(userId="8")) + "junk\n",
}

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: str | Path) -> None:
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def landed(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("landed"), FILES)


@pytest.fixture(scope="module")
def lake(spark, landed, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("lake")
    (folder / "roots.txt").write_text(f"{landed}\n{folder}\n")
    run("load", f"@{folder}/roots.txt")
    return folder


def test_load_refresh_compact_and_erase(spark, landed, tmp_path):
    star = Star.at(spark, str(tmp_path))
    incremental_files = {
        "log_data/b.json": json_lines(event(userId="9", song="Second"))
    }
    run("load", landed, tmp_path)
    run("refresh", write_files(tmp_path / "next", incremental_files), tmp_path)
    assert len(list_parquet_files(star.songplays.path)) == 2
    run("compact", tmp_path)
    assert len(list_parquet_files(star.songplays.path)) == 1
    (tmp_path / "ids.txt").write_text("8\n\n")
    run("erase", tmp_path, "--ids", tmp_path / "ids.txt")
    assert_rows(
        star.songplays.read().select("user_id", "song_id"), [("7", "S1"), ("9", "S2")]
    )


def test_scrub(tmp_path):
    root = write_files(
        tmp_path / "logs", {"a.json": json_lines(event(), event(userId="8"))}
    )
    (tmp_path / "ids.txt").write_text("8\n")
    run("scrub", root, "--ids", tmp_path / "ids.txt")
    assert Path(root, "a.json").read_text() == json_lines(event())


def test_trial_load_limits_song_files_and_partitions_by_artist(landed, tmp_path):
    run("load", landed, tmp_path, "--song-files", "1", "--songs-by-artist")
    assert [file.parent for file in list_parquet_files(f"{tmp_path}/songs")] == [
        tmp_path / "songs/year=1999/artist_id=A1"
    ]
    with pytest.raises(ValueError, match="cannot be refreshed"):
        run("refresh", landed, tmp_path)


def test_erase_raises_on_missing_root(tmp_path):
    with pytest.raises(FileNotFoundError):
        run("erase", tmp_path / "mistyped", "--lapsed-since", "2020-01-01")
    assert not (tmp_path / "mistyped").exists()


def test_validate_and_stream(spark, landed, tmp_path):
    run("validate", landed, tmp_path)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("raw_line"), [("junk",)]
    )
    run("stream", "hourly", landed, tmp_path)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/hourly_activity").select("plays"), [(2,)]
    )


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_stored_star_schema(spark, lake, tmp_path, name):
    run("report", name, lake, "--to", tmp_path / "answer")
    assert not spark.read.parquet(f"{tmp_path}/answer").isEmpty()


def test_report_and_query_print_results(lake, small_dir, capsys):
    run("report", "top-songs", lake)
    assert "|1|S1|Tide|Moss|2|2|" in capsys.readouterr().out.replace(" ", "")
    run("query", "users_declared", small_dir, "--show", "1")
    assert "first_name" in capsys.readouterr().out


def test_set_option_overrides_recommended_config(spark, lake, settings):
    config_key = "spark.sql.files.openCostInBytes"
    settings(config_key, "8m")
    run("--set", f"{config_key}=2m", "report", "decades", lake)
    assert spark.conf.get(config_key) == "2m"


def test_every_query_is_listed_with_one_line_description(capsys):
    run("queries")
    assert all(query.__doc__ for query in discover_queries().values())
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_queries()
    )
