"""Paths, schemas and partitioning of the star schema tables."""

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from playlake.storage import scratch
from playlake.storage.location import Location
from playlake.storage.small_partitions import SmallPartitionsTable
from playlake.storage.table import Table, as_given, by_range

BY_DAY = ("epoch_day",)
BY_MONTH = ("year", "month")
BY_YEAR = ("year",)
BY_YEAR_AND_ARTIST = ("year", "artist_id")

SONGS_SCHEMA = (
    "song_id string, title string, artist_id string, year bigint, duration double"
)
ARTISTS_SCHEMA = (
    "artist_id string, artist_name string, artist_location string, "
    "artist_latitude double, artist_longitude double"
)
USERS_SCHEMA = (
    "userId string, firstName string, lastName string, gender string, level string"
)
CURRENT_USERS_SCHEMA = f"{USERS_SCHEMA}, last_ts bigint"
SONGPLAYS_SCHEMA = (
    "start_time timestamp, user_id string, level string, song_id string, artist_id string, "
    "session_id bigint, location string, user_agent string, month int, year int"
)
KEYED_PLAYS_SCHEMA = (
    "start_time timestamp, user_id string, level string, session_id bigint, location string, "
    "user_agent string, match_key string, month int, year int"
)
ERASED_USERS_SCHEMA = "id_digest string, until_ms bigint"
TIME_SCHEMA = "time_stamp timestamp, hour int, day int, weekofyear int, month int, year int, weekday int"


@dataclass(frozen=True)
class Star:
    """The five star schema tables under one output root."""

    songs: Table
    artists: Table
    users: Table
    songplays: Table
    time: Table

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        songs_partition_by: tuple[str, ...] = BY_YEAR,
    ) -> "Star":
        """Return the star schema at `root`, whether or not it has been written yet."""
        root = root.rstrip("/")
        songs_table_cls = (
            SmallPartitionsTable if songs_partition_by == BY_YEAR_AND_ARTIST else Table
        )
        return cls(
            songs=songs_table_cls(
                spark, f"{root}/songs", SONGS_SCHEMA, songs_partition_by, by_range
            ),
            artists=Table(spark, f"{root}/artists", ARTISTS_SCHEMA),
            users=Table(spark, f"{root}/users", USERS_SCHEMA),
            songplays=Table(
                spark,
                f"{root}/songplays",
                SONGPLAYS_SCHEMA,
                BY_MONTH,
                time_column="start_time",
            ),
            # Written file by file from the stored fact table, so it needs no shuffle or sort of its own.
            time=Table(spark, f"{root}/time", TIME_SCHEMA, BY_MONTH, as_given),
        )

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Star":
        """Open the star schema loaded to `root`, or raise. Missing tables read as empty, which would hide a mistyped root."""
        star = cls.at(spark, root)
        if not Location(spark, star.songplays.path).exists():
            raise FileNotFoundError(f"nothing has been loaded to {root}")
        return cls.at(
            spark, root, Location(spark, star.songs.path).partition_columns() or BY_YEAR
        )

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, songs_partition_by: tuple[str, ...] = BY_YEAR
    ) -> "Star":
        """Return an unwritten star schema in a new scratch folder."""
        return cls.at(
            spark, scratch.create_temp_folder(spark, "star").path, songs_partition_by
        )

    @property
    def spark(self) -> SparkSession:
        """The session used to read and write the tables."""
        return self.songplays.spark

    @property
    def user_state(self) -> Table:
        """State table of `users` with `last_ts`, so incremental batches can be applied without the earlier logs."""
        return self.users.state(CURRENT_USERS_SCHEMA)

    @property
    def play_state(self) -> Table:
        """State table of plays with their `match_key`, so they can be rematched without the logs."""
        return replace(
            self.songplays.state(KEYED_PLAYS_SCHEMA, BY_MONTH), time_column="start_time"
        )

    @property
    def erased(self) -> Table:
        """Tombstones for erased users: a hashed id and the cutoff time before which their events are excluded."""
        return self.users.state(ERASED_USERS_SCHEMA, suffix="_erased")

    def by_name(self) -> dict[str, Table]:
        """Return the tables keyed by name."""
        return dict(vars(self))


def declared_songplays(spark: SparkSession, root: str) -> Table:
    """Return the fact table definition that includes `songplay_id`."""
    return Table(
        spark,
        f"{root}/songplays_declared",
        f"songplay_id string, {SONGPLAYS_SCHEMA}",
        BY_MONTH,
    )
