"""Tests for the transformation rules of the five star schema tables, using rows with known results."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit
from playlake.matching import diagnosis
from playlake.sources import datasets
from playlake.star import declared, dimensions, fact
from playlake.star.index import SongIndex
from tests.compare import assert_rows, physical_plan, collect_sorted_rows
from tests.samples import event, make_log_df, song, make_song_df

CATALOG = [
    song(artist_location="Holm"),
    song(artist_location="Vik"),
    song(song_id="S2", title="Other", artist_name="The Moss"),
    song(song_id="S3", title="ab", artist_id="A3", artist_name="c"),
    song(song_id="S4", title="a", artist_id="A4", artist_name="bc"),
    song(song_id="S5", title="Orphan", artist_id=None),
]


@pytest.fixture(scope="module")
def index(spark) -> SongIndex:
    return SongIndex(make_song_df(spark, *CATALOG))


def test_play_yields_one_row_despite_duplicate_events_and_artist_versions(spark, index):
    log_df = make_log_df(
        spark,
        *[event("2019-12-31 23:59:59.999")] * 2,
        event(page="Home"),
        event(page="nextsong"),
    )
    start_time = datetime(2019, 12, 31, 23, 59, 59, 999_000)
    songplays_df = fact.songplays(log_df, index)
    assert_rows(
        songplays_df,
        [
            (
                start_time,
                "7",
                "free",
                "S1",
                "A1",
                1,
                "Holm, XY",
                "App (Desk; x)",
                12,
                2019,
            )
        ],
    )
    assert_rows(dimensions.time(songplays_df), [(start_time, 23, 365, 1, 12, 2019, 3)])


@pytest.mark.parametrize(
    ("changes", "by_key", "by_field"),
    [
        ({"artist": "The Moss"}, ["S1"], ["S1"]),
        ({"song": "ab", "artist": "c"}, ["S3", "S4"], ["S3"]),
        ({"artist": "Moss20", "length": 0.5}, ["S1"], [None]),
        ({"song": "tide"}, [None], [None]),
        ({"length": None}, [None], [None]),
        ({"song": "Orphan"}, [None], [None]),
    ],
)
def test_matches_plays_to_songs_by_key_and_by_field(
    spark, index, changes, by_key, by_field
):
    log_df = make_log_df(spark, event(**changes))
    assert_rows(fact.songplays(log_df, index).select("song_id"), zip(by_key))
    assert_rows(fact.songplays_by_field(log_df, index).select("song_id"), zip(by_field))


def test_deduplicates_unmatched_plays_and_keeps_null_timestamps(spark, index):
    log_df = make_log_df(
        spark, event(song="x"), event(song="y"), event(ts=None), event(ts=2**62)
    )
    assert_rows(
        fact.songplays(log_df, index).select("song_id", "year"),
        [(None, 2020), ("S1", None)],
    )


def test_users_take_level_from_latest_play_per_name(spark):
    log_df = make_log_df(
        spark,
        event("2020-01-01", level="free"),
        event("2020-01-02", level="paid"),
        event("2020-01-09", level="free", page="Home"),
        event(ts=None, level="free"),
        *(
            event("2020-01-03", lastName="New", level=level)
            for level in (None, "paid", "free")
        ),
        event(userId=None),
        event(userId=""),
    )
    expected = [
        ("7", "Vel", "paid"),
        ("7", "New", "free"),
        (None, "Vel", "free"),
        ("", "Vel", "free"),
    ]
    assert_rows(
        dimensions.users(log_df).select("userId", "lastName", "level"), expected
    )
    assert_rows(
        declared.users(dimensions.get_user_versions(log_df)),
        [("7", "Ana", "New", "F", "free")],
    )


def test_songplay_id_depends_only_on_row_values(spark, index, settings):
    single_play_rows = collect_sorted_rows(
        declared.songplays(fact.songplays(make_log_df(spark, event()), index))
    )
    settings("spark.sql.session.timeZone", "UTC")
    log_df = make_log_df(spark, event(location=None), event(location=""), event())
    multi_play_rows = collect_sorted_rows(
        declared.songplays(fact.songplays(log_df, index))
    )
    assert single_play_rows[0] in multi_play_rows
    assert len({row[0] for row in multi_play_rows}) == 3


def test_matches_skewed_artist_without_cross_joining_songs_and_names(spark):
    # Cross joining this artist's songs and names would produce 2.5 billion pairs.
    catalog_df = spark.range(50_000).selectExpr(
        "'S' || id AS song_id",
        "'t' || id || '!' AS title",
        "'A' AS artist_id",
        "'n' || id AS artist_name",
    )
    # An empty title is a prefix of every title. With the second artist name, its join key collides with S7's.
    untitled_df = spark.sql("SELECT 'U', '', 'A', explode(array('n0', 't7!n1'))")
    skewed_index = SongIndex(
        catalog_df.union(untitled_df).withColumn("duration", lit(200.5))
    )
    log_df = make_log_df(spark, event(song="t7!", artist="n49999"))
    assert_rows(fact.songplays(log_df, skewed_index).select("song_id"), [("S7",)])
    assert_rows(
        diagnosis.find_ambiguous_keys(log_df, skewed_index), [("t7!n1200.5", 2, 2, 0)]
    )


def test_fact_plan_has_one_shuffle_with_predicate_pushdown_and_column_pruning(
    spark, small_dir, index, settings
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(fact.songplays(datasets.activity_log(spark, small_dir), index))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EqualTo(page,NextSong)" in plan and "firstName" not in plan
