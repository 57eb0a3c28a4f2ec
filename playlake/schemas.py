"""Landing directories and record schemas for the two raw feeds."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class Feed:
    """A directory tree of JSON Lines files under `folder`. The schema is fixed and all fields are nullable."""

    folder: str
    schema: StructType


# App event schema. `ts` and `registration` are epoch milliseconds.
LOG_FEED = Feed(
    "log_data",
    _build_schema(
        artist=TEXT,
        auth=TEXT,
        firstName=TEXT,
        gender=TEXT,
        itemInSession=WHOLE,
        lastName=TEXT,
        length=REAL,
        level=TEXT,
        location=TEXT,
        method=TEXT,
        page=TEXT,
        registration=REAL,
        sessionId=WHOLE,
        song=TEXT,
        status=WHOLE,
        ts=WHOLE,
        userAgent=TEXT,
        userId=TEXT,
    ),
)

# Song and artist metadata schema. `duration` is in seconds; `year` 0 means unknown.
SONG_FEED = Feed(
    "song_data",
    _build_schema(
        artist_id=TEXT,
        artist_latitude=REAL,
        artist_location=TEXT,
        artist_longitude=REAL,
        artist_name=TEXT,
        duration=REAL,
        num_songs=WHOLE,
        song_id=TEXT,
        title=TEXT,
        year=WHOLE,
    ),
)

FEEDS = (SONG_FEED, LOG_FEED)
