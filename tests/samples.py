"""Test data builders. All listeners, songs and malformed lines are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake.functions import utc
from playlake.schemas import LOG_FEED, SONG_FEED

_ARCHIVE_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("landed_at", pa.timestamp("us", "UTC")),
        ("content", pa.string()),
    ]
)
_SCHEMAS = {
    "activity_log": to_arrow_schema(LOG_FEED.schema),
    "activity_delta": to_arrow_schema(LOG_FEED.schema),
    "song_metadata": to_arrow_schema(SONG_FEED.schema),
    "song_delta": to_arrow_schema(SONG_FEED.schema),
    "log_files": _ARCHIVE_SCHEMA,
    "song_files": _ARCHIVE_SCHEMA,
    "erasure_requests": pa.schema(
        [("user_id", pa.string()), ("requested_at", pa.timestamp("us", "UTC"))]
    ),
}


def to_epoch_ms(timestamp: str) -> int:
    """Convert a UTC timestamp such as '2020-01-31 23:59' to epoch milliseconds."""
    return utc.epoch_ms(datetime.fromisoformat(timestamp))


def song(**changes) -> dict:
    """Build a song record, overriding the defaults with `changes`."""
    defaults = {
        "song_id": "S1",
        "title": "Tide",
        "artist_id": "A1",
        "artist_name": "Moss",
        "duration": 200.5,
    }
    return {**defaults, "year": 1999, "num_songs": 1, **changes}


def event(at: str = "2020-01-15 12:00", **changes) -> dict:
    """Build a play event for `song()`, overriding the defaults with `changes`."""
    user_fields = {
        "userId": "7",
        "firstName": "Ana",
        "lastName": "Vel",
        "gender": "F",
        "level": "free",
    }
    session_fields = {
        "sessionId": 1,
        "itemInSession": 0,
        "location": "Holm, XY",
        "userAgent": "App (Desk; x)",
        "status": 200,
    }
    play_fields = {
        "page": "NextSong",
        "song": "Tide",
        "artist": "Moss",
        "length": 200.5,
    }
    return {
        **user_fields,
        **session_fields,
        **play_fields,
        "ts": to_epoch_ms(at),
        **changes,
    }


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_log_df(spark: SparkSession, *events: dict) -> DataFrame:
    return make_df(spark, events, LOG_FEED.schema)


def make_song_df(spark: SparkSession, *songs: dict) -> DataFrame:
    return make_df(spark, songs, SONG_FEED.schema)


def json_lines(*records: dict) -> str:
    return "".join(json.dumps(record) + "\n" for record in records)


def write_files(root: Path, files: Mapping[str, str]) -> str:
    """Create a tree of files under `root` and return its path."""
    root.mkdir(exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the Parquet input tables for the named queries. Omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate a small version of every table with nulls, extreme values, duplicates, ties and hot keys."""
    rng = random.Random(seed)
    songs = _make_edge_case_songs(rng)
    events = _make_edge_case_events(rng, songs)
    return {
        "song_metadata": songs[:-40],
        "song_delta": songs[-50:],
        "activity_log": events[:-300],
        "activity_delta": events[-350:],
        "song_files": _make_edge_case_files(
            rng, SONG_FEED.folder, songs[:120], files=55
        ),
        "log_files": _make_edge_case_files(
            rng, LOG_FEED.folder, events[:400], files=12
        ),
        "erasure_requests": [
            {"user_id": user_id}
            for user_id in ("3", "3", "7", " 5", "04", "unknown", "", None)
        ],
    }


# Includes the NFC and NFD forms of é, and two characters whose code point order differs from their UTF-16 order.
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "x  y ",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f3b5",
    'a"b\tc',
    "a;b; ;a",
]
_EDGE_CASE_NUMBERS = [None, 0.0, -0.0, -1.0, 0.5, 86400.0, 86401.0, math.nan]
_EDGE_CASE_VALUES = {
    "ts": [
        None,
        0,
        -1,
        1_579_089_600,
        utc.FIRST_MS - 1,
        utc.LAST_MS,
        utc.LAST_MS + 1,
        2**63 - 1,
        -(2**63),
    ],
    "page": [None, "", "nextsong", "NextSong "],
    "userAgent": [
        None,
        "",
        "plain",
        "App ( ;)",
        "App (open",
        '"App (' + "x" * 1200 + ')"',
    ],
    "sessionId": [None, -1, 2**63 - 1],
    "itemInSession": [None, -3, 9000, 2**63 - 1],
    "status": [None, 404, 503],
    "year": [None, 0, -44, 2**40],
    "num_songs": [None],
    "length": _EDGE_CASE_NUMBERS,
    "duration": _EDGE_CASE_NUMBERS,
    "artist_latitude": [*_EDGE_CASE_NUMBERS, -90.0, 90.0, math.inf],
    "artist_longitude": [*_EDGE_CASE_NUMBERS, -180.0, -0.1],
}


def _inject_edge_cases(rng: random.Random, rows: list[dict]) -> list[dict]:
    def mutate_row(row: dict) -> dict:
        fields_to_replace = [name for name in row if rng.random() < 0.03]
        return {
            **row,
            **{
                name: rng.choice(_EDGE_CASE_VALUES.get(name, _EDGE_CASE_STRINGS))
                for name in fields_to_replace
            },
        }

    rows = [*map(mutate_row, rows), {}, {}]
    rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _make_edge_case_songs(rng: random.Random) -> list[dict]:
    songs = [song(song_id="S900", title="ab", artist_id="A90", artist_name="c")]
    songs.append(song(song_id="S901", title="a", artist_id="A91", artist_name="bc"))
    for i in range(200):
        artist = rng.randrange(50)
        name = f"Act {artist}"
        songs.append(
            song(
                song_id=f"S{rng.randrange(170)}",
                title=f"Tune {i % 60}",
                # A third of the songs share one catch-all artist ID with dozens of names.
                artist_id="A0" if i % 3 == 0 else f"A{artist}",
                artist_name=rng.choice(
                    [name] * 5 + [name.upper(), f"{name};Act {rng.randrange(60)}"]
                ),
                duration=rng.choice([29.0, 180.0, 181.25, 1181.25, 4000.5]),
                year=rng.choice([0, 1989, 1990, 2004]),
                artist_location=rng.choice(["", "Holm"]),
                artist_latitude=artist * 3.0 - 75,
                artist_longitude=artist * -7.0 + 170,
            )
        )
    return _inject_edge_cases(rng, songs)


def _make_edge_case_events(rng: random.Random, songs: list[dict]) -> list[dict]:
    pages = ["NextSong"] * 14 + ["Home", "Upgrade", "Submit Upgrade"]
    gaps_ms = [0, 29_999, 30_000, 200_000, 200_000, 1_800_000, 1_800_001]
    popular_songs = [
        record for record in songs if record.get("title") and record.get("artist_name")
    ][:12]
    events = []
    for session in range(130):
        # Skew the data: the first session, and therefore its listener, has a third of all events.
        listener, num_events = (
            (rng.randrange(1, 15), rng.randrange(1, 24)) if session else (0, 750)
        )
        ts = (
            to_epoch_ms("2019-12-20")
            + rng.randrange(5 if listener > 12 else 95) * utc.DAY_MS
            - rng.randrange(10**7)
        )
        for item in range(num_events):
            ts += rng.choice(gaps_ms)
            played_song = rng.choice(
                rng.choice([popular_songs[:1], popular_songs[:4], popular_songs, songs])
            )
            title = played_song.get("title")
            length = played_song.get("duration")
            if title and length and rng.random() < 0.1:
                title = rng.choice([title[1:], title.upper(), f" {title}x"])
                length = length + rng.randrange(4)
            user_fields = {
                "userId": str(listener),
                "gender": "FM"[listener % 2],
                "level": rng.choice(["free", "paid"]),
            }
            session_fields = {
                "sessionId": session % 120,
                "itemInSession": item,
                "location": f"Town {listener % 3}",
            }
            play_fields = {
                "page": rng.choice(pages),
                "song": title,
                "artist": played_song.get("artist_name"),
                "length": length,
            }
            events.append(event(ts=ts, **user_fields, **session_fields, **play_fields))
    return _inject_edge_cases(rng, events)


def _make_edge_case_files(
    rng: random.Random, folder: str, records: list[dict], files: int
) -> list[dict]:
    def make_line(record: dict) -> str:
        finite = {
            name: value
            for name, value in record.items()
            if not isinstance(value, float) or math.isfinite(value)
        }
        text = json.dumps(finite, ensure_ascii=rng.random() < 0.5)
        mistyped = {
            **finite,
            "year": 1.5,
            "duration": "long",
            "ts": "12",
            "length": True,
            "userId": 7,
            "extra": [1],
        }
        malformed = [
            json.dumps(mistyped),
            text[: len(text) // 2],
            "junk",
            "12",
            "null",
            "",
            " \t",
        ]
        return (rng.choice(malformed) if rng.random() < 0.2 else text) + rng.choice(
            ["\n", "\n", "\r\n"]
        )

    contents = ["".join(map(make_line, records[i::files])) for i in range(files)]
    subdirs = [
        "",
        "a/",
        "a/b/c/d/e/",
        "with space+%20/",
        "[x]{y}/",
        "k=v/",
        "é/",
        "dir.json/",
        "_a,b/",
        "a/.b/",
    ]
    content_by_path = {
        f"{folder}/{rng.choice(subdirs)}f{i}.json": text
        for i, text in enumerate(contents)
    }
    special_files = {
        "empty": "",
        "resent": contents[0],
        "unterminated": contents[1].rstrip(),
    }
    content_by_path |= {
        f"{folder}/{name}.json": text for name, text in special_files.items()
    }
    ignored_suffixes = [
        "_old/f.json",
        "/f.JSON",
        "/f.json.tmp",
        "/.f.json",
        "/a/_f.json",
        "/_f=1.json",
        "/notes.txt",
    ]
    content_by_path |= {f"{folder}{suffix}": contents[2] for suffix in ignored_suffixes}
    start = datetime(2019, 12, 15, tzinfo=timezone.utc)
    return [
        {
            "path": path,
            "landed_at": start + timedelta(hours=rng.randrange(900)),
            "content": content,
        }
        for path, content in content_by_path.items()
    ]
