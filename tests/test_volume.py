"""Tests for shuffle volume and other data transfer between tasks. All users and songs are synthetic."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    md5,
    sequence,
    sha2,
    spark_partition_id,
)

from playlake.functions import utc
from playlake.graphs.communities import louvain
from playlake.maintenance import queries as maintenance
from playlake.matching import diagnosis
from playlake.models import embeddings
from playlake.operators.joins import BROADCAST_SETTING
from playlake.plans import queries as plans
from playlake.schemas import LOG_FEED
from playlake.star import fact
from playlake.star import queries as star
from playlake.star.index import SongIndex
from playlake.star.tables import Star
from playlake.streaming import queries as streaming
from playlake.streaming.ingest import EventIngest
from playlake.streaming.ledger import FileLedger
from playlake.streaming.trending import TrendingTracks
from tests.compare import assert_rows, collect_sorted_rows
from tests.samples import (
    event,
    json_lines,
    make_log_df,
    to_epoch_ms,
    song,
    make_song_df,
    write_files,
)
from tests.traffic import traffic

PLAY_COUNT = 20_000


def generate_plays(spark: SparkSession, **overrides: str) -> DataFrame:
    """Generate one play per second across ten users in one month. `overrides` are SQL expressions over the row `id`."""
    sql_exprs = {
        "ts": f"{to_epoch_ms('2020-01-15')} + id * 1000",
        "userId": "id % 10",
        **overrides,
    }
    values = {name: lit(event().get(name)) for name in LOG_FEED.schema.names}
    values.update({name: expr(sql_expr) for name, sql_expr in sql_exprs.items()})
    columns = (
        values[field.name].cast(field.dataType).alias(field.name)
        for field in LOG_FEED.schema
    )
    return spark.range(PLAY_COUNT, numPartitions=4).select(*columns)


def test_als_item_blocks_do_not_scale_with_shuffle_partitions(
    spark, settings, monkeypatch
):
    def abort_fit(als: embeddings.ALS, ratings_df: DataFrame) -> None:
        raise InterruptedError(f"{als.getNumItemBlocks()} blocks")

    settings("spark.sql.shuffle.partitions", "64")
    monkeypatch.setattr(embeddings.ALS, "fit", abort_fit)
    index = SongIndex(
        make_song_df(spark, *(song(song_id=f"S{i}", title=str(i)) for i in range(3000)))
    )
    log_df = generate_plays(spark).withColumn(
        "sessionId", explode(sequence(lit(1), lit(10)))
    )
    with pytest.raises(InterruptedError, match="^4 blocks"):
        embeddings.train_song_embeddings(
            log_df.withColumn("song", expr("string(pmod(hash(ts, sessionId), 3000))")),
            index,
        )


@pytest.fixture(scope="module")
def busy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write many plays spanning a year end, one of a late-arriving song by an inactive user who requests erasure."""
    data_dir = tmp_path_factory.mktemp("busy")
    log_df = generate_plays(
        spark,
        ts=f"{to_epoch_ms('2019-12-31 20:00')} + id * 1000",
        song="if(id = 0, 'Late', 'Tide')",
        userId="if(id = 0, 99, id % 10)",
    )
    tables = {
        "activity_log": log_df,
        "activity_delta": log_df.limit(3).union(
            make_log_df(spark, event("2019-12-31"))
        ),
        "song_metadata": make_song_df(
            spark, *(song(title=f"Tide{i or ''}") for i in range(500))
        ),
        "song_delta": make_song_df(spark, song(song_id="S2", title="Late")),
        "erasure_requests": spark.sql("SELECT '99' AS user_id"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_load_and_refresh_shuffle_plays_once(spark, busy_dir):
    with traffic(spark) as metrics:
        counts_df = plans.etl_next_delivery(spark, busy_dir)
    assert_rows(
        counts_df.filter("table_name = 'songplays'").agg(F.sum("row_count")),
        [(PLAY_COUNT + 1,)],
    )
    assert metrics.shuffled_rows < 2 * PLAY_COUNT


def test_heavily_duplicated_plays_are_deduplicated_before_fact_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr("playlake.operators.grouping.MAX_TASK_ROWS", 400)
    log_df = generate_plays(spark, ts="CASE WHEN id < 1000 THEN id END", userId="7")
    index = SongIndex(make_song_df(spark, song()))
    with traffic(spark) as metrics:
        songplays_df = fact.songplays_by_period(log_df, index)
        actual = collect_sorted_rows(songplays_df)
    assert actual == collect_sorted_rows(fact.songplays(log_df, index))
    assert metrics.shuffled_rows < PLAY_COUNT / 4
    partition_counts = (
        songplays_df.groupBy(spark_partition_id(), "month").count().collect()
    )
    assert (
        len(partition_counts)
        == len({partition_id for partition_id, _, _ in partition_counts})
        == 4
    )


def test_rematch_does_not_shuffle_unchanged_rows(spark, busy_dir):
    with traffic(spark) as metrics:
        changes_df = maintenance.songplays_rematch(spark, busy_dir)
    assert_rows(
        changes_df.select("outcome", "song_id"), [("added", "S2"), ("removed", None)]
    )
    assert metrics.shuffled_rows < 1.5 * PLAY_COUNT


def test_stream_shuffles_each_play_once(spark, busy_dir):
    with traffic(spark) as metrics:
        songplays_df = streaming.stream_songplays(spark, busy_dir)
    assert songplays_df.count() == PLAY_COUNT
    assert metrics.shuffled_rows < 1.5 * PLAY_COUNT


def test_erasure_does_not_shuffle_retained_plays(spark, busy_dir):
    with traffic(spark) as metrics:
        retained_df = plans.erase_listeners(spark, busy_dir)
    assert_rows(
        retained_df.groupBy("table_name").count(),
        [("users", 10), ("songplays", PLAY_COUNT - 1), ("time", PLAY_COUNT - 1)],
    )
    assert metrics.shuffled_rows < 1.5 * PLAY_COUNT


def test_unmatched_track_diagnosis_does_not_shuffle_plays_of_popular_songs(
    spark, settings
):
    settings(BROADCAST_SETTING, "100000")
    index = SongIndex(
        make_song_df(spark, *(song(title=f"Tide{i or ''}") for i in range(2000)))
    )
    with traffic(spark) as metrics:
        unmatched_df = diagnosis.diagnose_unmatched_tracks(
            generate_plays(spark, song="if(id < 3, 'Late', 'Tide')"), index
        )
        assert_rows(unmatched_df, [("Late", "Moss", 200.5, "unknown_title", 3, 3)])
    assert metrics.shuffled_rows < PLAY_COUNT


def test_play_counts_are_not_shuffled_per_chart_window(spark, tmp_path):
    job = TrendingTracks(spark, str(tmp_path), size=1)
    with traffic(spark) as metrics:
        job.merge(job.prepare(generate_plays(spark, song="greatest(id, 2)")), 0)
    assert_rows(job.read().select("song", "plays"), [("2", 3)] * 4)
    assert metrics.shuffled_rows < 3.5 * PLAY_COUNT


def test_writing_daily_files_shuffles_plays_once(spark, tmp_path):
    log_df = generate_plays(spark, ts="nullif(id, 0) * 10000")
    index = SongIndex(make_song_df(spark, song()))
    table = Star.at(spark, str(tmp_path)).songplays
    day_col = utc.epoch_day(fact.start_ms())
    with traffic(spark) as metrics:
        table.unshuffled().overwrite(fact.songplays_by_period(log_df, index, day_col))
    rows_per_file_df = (
        table.scan().groupBy("_metadata.file_path", day_col).count().drop("file_path")
    )
    assert_rows(rows_per_file_df, [(None, 1), (0, 8639), (1, 8640), (2, 2720)])
    assert metrics.shuffled_rows < 1.5 * PLAY_COUNT


def test_louvain_iterations_do_not_broadcast_node_names(spark):
    def measure_collected_bytes(name_template: str) -> int:
        pairs_df = spark.range(12_000).selectExpr(
            "id % 3000 AS a", "id % 3000 DIV 6 * 6 + pmod(hash(id), 6) AS b"
        )
        edges_df = pairs_df.selectExpr(
            f"{name_template.format('a')} AS src",
            f"{name_template.format('b')} AS dst",
            "1L AS weight",
        )
        with traffic(spark) as metrics:
            louvain(edges_df, min_gain=1.0).write.format("noop").mode("append").save()
        return metrics.collected_bytes

    total_name_bytes = 3000 * 256
    assert (
        measure_collected_bytes("sha2(string({0}), 512) || sha2(string(~{0}), 512)")
        - measure_collected_bytes("{0}")
        < 6 * total_name_bytes
    )


def test_songplay_ids_are_added_after_the_only_shuffle(spark, busy_dir):
    with traffic(spark) as metrics:
        songplays_df = star.songplays_declared(spark, busy_dir)
    assert songplays_df.select("songplay_id").distinct().count() == PLAY_COUNT
    assert (
        metrics.shuffled_rows < 1.5 * PLAY_COUNT
        and metrics.shuffled_bytes < 64 * PLAY_COUNT
    )


def test_ingest_does_not_launch_one_task_per_file(spark, tmp_path):
    num_files = 20 * spark.sparkContext.defaultParallelism
    files = {
        f"log_data/{i}.json": json_lines(event(sessionId=i)) for i in range(num_files)
    }
    job = EventIngest(spark, str(tmp_path))
    with traffic(spark) as metrics:
        FileLedger(job, write_files(tmp_path / "in", files)).catch_up()
    assert_rows(job.read().select("sessionId"), zip(range(num_files)))
    assert metrics.widest_stage < num_files / 2


def test_erasing_inactive_users_does_not_shuffle_retained_plays(spark, busy_dir):
    with traffic(spark) as metrics:
        counts_df = plans.erase_lapsed_listeners(spark, busy_dir)
    assert_rows(
        counts_df.filter("table_name = 'songplays'").agg(F.sum("row_count")),
        [(PLAY_COUNT - 1,)],
    )
    assert metrics.shuffled_rows < 1.5 * PLAY_COUNT


def test_frequent_strings_in_large_log_are_dictionary_encoded_for_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(fact, "_ENCODED_LOG_BYTES", 0, raising=False)
    songs_df = make_song_df(spark, *(song(title=str(i)) for i in range(400)))
    index = SongIndex(
        songs_df.withColumns({"song_id": sha2("title", 256), "artist_id": md5("title")})
    )
    log_df = generate_plays(
        spark,
        song="id % 401",
        location="md5(string(id % 397))",
        userAgent="sha2(string(id % 389), 512)",
    )
    with traffic(spark) as metrics:
        actual = collect_sorted_rows(fact.songplays_by_period(log_df, index))
    assert actual == collect_sorted_rows(fact.songplays(log_df, index))
    assert metrics.shuffled_bytes < 64 * PLAY_COUNT


@pytest.mark.parametrize("broadcast_bytes", ["10", "20000", "10000000"])
def test_dictionary_encoding_preserves_rare_long_and_null_strings(
    spark, settings, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(fact, "_ENCODED_LOG_BYTES", 0)
    monkeypatch.setattr("playlake.operators.codebook._MAX_TEXTS", 3)
    settings(BROADCAST_SETTING, broadcast_bytes)
    # Several titles share a song ID, so plays of a popular title and a rare title can be duplicates.
    songs = (
        song(song_id=f"S{i % 7}" if i % 7 else None, title=str(i)) for i in range(1000)
    )
    index = SongIndex(make_song_df(spark, *songs, song(song_id="Rare", title="999")))
    log_df = generate_plays(
        spark,
        ts="nullif(id % 3, 0)",
        song="if(id % 4 = 0, 1, nullif(id % 1103, 5))",
        location="elt(id % 4 + 1, NULL, '', '0', repeat('é', 600))",
        userAgent="nullif(id % 6, 0)",
    )
    assert collect_sorted_rows(
        fact.songplays_by_period(log_df, index)
    ) == collect_sorted_rows(fact.songplays(log_df, index))


def test_fact_write_and_incremental_merge_shuffle_plays_once(spark, busy_dir):
    with traffic(spark) as metrics:
        songplays_df = maintenance.songplays_incremental(spark, busy_dir)
    assert songplays_df.count() == PLAY_COUNT + 1
    assert metrics.shuffled_rows < 1.5 * PLAY_COUNT


@pytest.mark.parametrize("query", [plans.star_file_layout, star.songplays_table])
def test_writing_star_schema_or_fact_table_shuffles_plays_once(spark, busy_dir, query):
    with traffic(spark) as metrics:
        query(spark, busy_dir)
    assert PLAY_COUNT <= metrics.shuffled_rows < 1.5 * PLAY_COUNT
