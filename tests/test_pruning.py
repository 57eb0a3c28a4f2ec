"""Tests that deduplication prunes stored rows to the incoming batch's days without missing duplicates."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_millis

from playlake.functions.utc import DAY_MS
from playlake.operators.joins import not_yet_stored
from playlake.star.tables import Star
from playlake.storage import scratch
from playlake.storage.pruning import collect_days, build_day_filter
from tests.compare import assert_rows
from tests.samples import make_df, to_epoch_ms

EDGE_CASE_TIMESTAMPS = [
    None,
    to_epoch_ms("0001-01-01"),
    to_epoch_ms("1582-10-10"),
    -1,
    0,
    DAY_MS - 1,
    to_epoch_ms("9999-12-31 23:59:59"),
]


def count_scanned_rows(df: DataFrame) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize(
    "times", [[], EDGE_CASE_TIMESTAMPS, [day * day * DAY_MS for day in range(100)]]
)
def test_day_filter_keeps_all_rows_from_collected_days(spark, times):
    df = make_df(spark, zip(times), "ts bigint").withColumn(
        "at", timestamp_millis("ts")
    )
    materialized = scratch.materialize_with_stats(df, days=collect_days("at"))
    assert_rows(
        materialized.rows.filter(
            build_day_filter("at", materialized.totals["days"])
        ).select("ts"),
        zip(times),
    )


def test_append_new_scan_size_stays_constant_as_history_grows(
    spark, tmp_path, monkeypatch
):
    songplays = Star.at(spark, str(tmp_path)).songplays
    scanned_counts = []

    def make_plays_df(first_day: int, num_days: int) -> DataFrame:
        start_ms = to_epoch_ms("2020-01-01") + first_day * DAY_MS
        timestamps_df = spark.range(
            start_ms, start_ms + num_days * DAY_MS, DAY_MS // 100
        )
        return timestamps_df.selectExpr(
            "timestamp_millis(id) AS start_time", "1 AS month", "2020 AS year"
        )

    def spy_not_yet_stored(incoming_df, stored_df, key):
        scanned_counts.append(count_scanned_rows(stored_df))
        return not_yet_stored(incoming_df, stored_df, key)

    monkeypatch.setattr("playlake.storage.table.not_yet_stored", spy_not_yet_stored)
    for first_day, num_days in [(0, 2), (2, 20)]:
        songplays.append(make_plays_df(first_day, num_days))
        songplays.append_new(make_plays_df(1, 1))
    assert scanned_counts == [200, 200] and songplays.read().count() == 2200
