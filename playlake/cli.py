"""The command line. Every root may be a local path, or a URI of a file system that the cluster is set up for."""

import inspect
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from playlake.catalog import discover_queries
from playlake.maintenance import compaction, erasure, scrubbing
from playlake.plans import load, refresh
from playlake.quality import quarantine
from playlake.reports.stored import REPORTS
from playlake.session import create_session
from playlake.star.tables import BY_YEAR, BY_YEAR_AND_ARTIST, Star
from playlake.storage.table import CODEC
from playlake.streaming.hourly import HourlyActivity
from playlake.streaming.ingest import EventIngest
from playlake.streaming.ledger import FileLedger
from playlake.streaming.spells import ListeningSpells
from playlake.streaming.star import LiveStar, LiveUsers
from playlake.streaming.trending import TrendingTracks

STREAMING_JOBS = {
    "events": EventIngest,
    "songplays": LiveStar,
    "users": LiveUsers,
    "hourly": HourlyActivity,
    "trending": TrendingTracks,
    "spells": ListeningSpells,
}

_PATH_ARG_HELP = {
    "input": "the folder that holds song_data and log_data",
    "delivery": "the folder that holds the new song_data and log_data",
    "logs": "the folder of the raw log files, such as input/log_data",
    "output": "the folder of the stored tables",
    "data": "the folder of the feeds' Parquet tables",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failure ends the process with a non-zero status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playlake").setLevel(logging.INFO)
    options.run(options)


def _load(options: Namespace) -> None:
    """Build the five tables from the JSON feeds, replacing earlier output."""
    star = Star.at(
        _create_cli_session(options),
        options.output,
        BY_YEAR_AND_ARTIST if options.songs_by_artist else BY_YEAR,
    )
    load.load_star(options.input, star, options.song_files)


def _refresh(options: Namespace) -> None:
    """Apply the next delivery to the five tables without rebuilding them."""
    refresh.run_refresh(_create_cli_session(options), options.delivery, options.output)


def _validate(options: Namespace) -> None:
    """Sort the feeds' lines into typed records and a quarantine table."""
    quarantine.validate_feeds(
        _create_cli_session(options), options.input, options.output
    )


def _compact(options: Namespace) -> None:
    """Merge the small files that refreshes and streams leave in the partitioned tables."""
    star = Star.existing(_create_cli_session(options), options.output)
    for table in (star.songs, star.songplays, star.time):
        if table.partition_by != BY_YEAR_AND_ARTIST:
            compaction.compact(table)


def _erase(options: Namespace) -> None:
    """Remove listeners and their plays from the five tables."""
    star = Star.existing(_create_cli_session(options), options.output)
    since = options.lapsed_since
    listeners = (
        erasure.find_inactive_listeners(star, since)
        if since
        else _read_user_ids(star.spark, options.ids)
    )
    erasure.erase_listeners(star, listeners, until=since)


def _scrub(options: Namespace) -> None:
    """Remove listeners' lines from the raw log files, in place."""
    scrubbing.scrub_logs(
        options.logs, _read_user_ids(_create_cli_session(options), options.ids)
    )


def _stream(options: Namespace) -> None:
    """Keep a table current from log files as they land."""
    ledger = FileLedger(
        STREAMING_JOBS[options.name](_create_cli_session(options), options.output),
        options.input,
    )
    ledger.catch_up()
    while options.every:
        time.sleep(options.every.total_seconds())
        ledger.catch_up()


def _report(options: Namespace) -> None:
    """Answer a question from the stored tables."""
    _hand_over(
        REPORTS[options.name](
            Star.existing(_create_cli_session(options), options.output)
        ),
        options,
    )


def _query(options: Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    _hand_over(
        discover_queries()[options.name](_create_cli_session(options), options.data),
        options,
    )


def _queries(options: Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:26} {inspect.getdoc(query)}")


def _read_user_ids(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).toDF("user_id")


def _create_cli_session(options: Namespace) -> SparkSession:
    return create_session(f"playlake {options.command}", dict(options.settings))


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _hand_over(result: DataFrame, options: Namespace) -> None:
    if options.to:
        result.write.parquet(options.to, mode="errorifexists", compression=CODEC)
    else:
        result.show(options.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="playlake",
        description="A song-play data lake on Spark. @FILE reads further arguments from a file, one to a line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a Spark setting; it overrides the library's recommended ones",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[Namespace], None], *roots: str, names: Sequence[str] = ()
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if names:
            added.add_argument(
                "name", choices=names, metavar="name", help="one of: %(choices)s"
            )
        for root in roots:
            added.add_argument(root, help=_PATH_ARG_HELP[root])
        return added

    loading = command(_load, "input", "output")
    loading.add_argument(
        "--song-files",
        type=int,
        metavar="N",
        help="a trial: read only the first N song files",
    )
    loading.add_argument(
        "--songs-by-artist",
        action="store_true",
        help="partition songs by year and artist",
    )
    command(_refresh, "delivery", "output")
    command(_validate, "input", "output")
    command(_compact, "output")
    whom = command(_erase, "output").add_mutually_exclusive_group(required=True)
    whom.add_argument("--ids", metavar="FILE", help="the listeners' ids, one to a line")
    whom.add_argument(
        "--lapsed-since",
        type=datetime.fromisoformat,
        metavar="DATE",
        help="all with no play since",
    )
    command(_scrub, "logs").add_argument(
        "--ids", metavar="FILE", required=True, help="their ids, one to a line"
    )
    streaming = command(_stream, "input", "output", names=list(STREAMING_JOBS))
    streaming.add_argument(
        "--every",
        type=pd.Timedelta,
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, stop once caught up",
    )
    reporting = command(_report, "output", names=list(REPORTS))
    querying = command(_query, "data", names=sorted(discover_queries()))
    for asking in (reporting, querying):
        asking.add_argument(
            "--to",
            metavar="FOLDER",
            help="write the whole result as Parquet to a new folder",
        )
        asking.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="else print this many rows",
        )
    command(_queries)
    return parser
