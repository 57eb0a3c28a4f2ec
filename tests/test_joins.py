"""Tests that the join operators match a plain join while avoiding skew from hot keys."""

import math

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, repeat, spark_partition_id

from playlake.operators import joins
from playlake.storage import scratch
from tests.compare import assert_rows, physical_plan, collect_sorted_rows
from tests.samples import make_df
from tests.traffic import traffic


def largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_tasks(settings):
    settings("spark.sql.shuffle.partitions", "32")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, settings, how):
    keys = (
        [1.0] * 200
        + [None] * 100
        + [math.nan, -0.0, 0.0] * 30
        + [float(key) for key in range(100)]
    )
    facts = make_df(
        spark, [(key, i % 7) for i, key in enumerate(keys)], "key double, fact int"
    )
    lookup_rows = [
        (1.0, "a"),
        (1.0, "b"),
        (0.0, "c"),
        (math.nan, "d"),
        (None, "e"),
        (5.0, "f"),
    ]
    lookup = make_df(spark, lookup_rows, "key double, label string")
    expected = collect_sorted_rows(facts.join(lookup, "key", how))

    settings(joins.BROADCAST_SETTING, "0")
    joined = joins.lookup_join(facts, lookup, ["key"], how)
    assert "SortMergeJoin" in physical_plan(joined)
    assert_rows(joined, expected)


def test_lookup_is_broadcast_only_up_to_threshold(spark, settings):
    facts = spark.range(100)
    # These rows are highly compressible, so the on-disk size would underestimate their actual size.
    lookup = scratch.materialize_with_stats(
        spark.range(1000).withColumn("text", repeat(lit("x"), 1000))
    )
    assert lookup.size_bytes > 1_000_000 > lookup.select("id").size_bytes

    settings(joins.BROADCAST_SETTING, str(lookup.size_bytes))
    assert "SortMergeJoin" not in physical_plan(
        joins.lookup_join(facts, lookup, ["id"])
    )
    settings(joins.BROADCAST_SETTING, str(lookup.size_bytes - 1))
    assert "SortMergeJoin" in physical_plan(joins.lookup_join(facts, lookup, ["id"]))


@pytest.mark.parametrize(
    ("hot_key", "detail"), [("0", "id"), ("NULL", "id"), ("0", "'copy'")]
)
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, settings, many_tasks, hot_key, detail
):
    settings(joins.BROADCAST_SETTING, "0")
    facts = spark.range(60_000, numPartitions=64).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", f"{detail} AS x"
    )
    lookup = spark.range(60_000).selectExpr("id AS key", "-id AS label")
    assert (
        largest_partition_share(facts.join(lookup.hint("merge"), "key", "left")) > 0.33
    )
    assert largest_partition_share(joins.lookup_join(facts, lookup, ["key"])) < 0.1


def test_salted_lookup_allows_predicate_pushdown(spark, settings, many_tasks):
    settings(joins.BROADCAST_SETTING, "0")
    facts = scratch.materialize(
        spark.range(6000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS x")
    )
    joined = joins.lookup_join(
        facts, spark.range(6000).selectExpr("id AS key", "-id AS label"), ["key"]
    )
    assert "EqualTo(x,7)" in physical_plan(joined.filter("x = 7"))
    assert_rows(joined.filter("x = 7"), [(7, 7, -7)])


def test_tiled_join_distributes_key_skewed_on_both_sides(spark, many_tasks):
    left = spark.range(400).selectExpr(
        "CASE WHEN id < 300 THEN 0 WHEN id < 390 THEN id END AS key", "id AS a"
    )
    right = spark.range(500).selectExpr(
        "CASE WHEN id < 200 THEN 0 WHEN id < 450 THEN id END AS key", "id AS b"
    )
    joined = joins.tiled_join(left, right, ["key"], tile_rows=16)
    assert_rows(joined, collect_sorted_rows(left.join(right, "key")))
    assert largest_partition_share(joined) < 0.1


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_not_yet_stored_uses_null_safe_equality(spark, settings, limit):
    settings(joins.BROADCAST_SETTING, limit)
    existing = make_df(
        spark, [("a", None), (None, None), ("b", "c")], "x string, y string"
    )
    # Spark skips nulls when hashing, so (None, "a") collides with the existing ("a", None).
    incoming = make_df(
        spark, [("a", None), (None, "a"), (None, None), ("b", "")], "x string, y string"
    )
    assert_rows(
        joins.not_yet_stored(
            scratch.materialize_with_stats(incoming), existing, ["x", "y"]
        ),
        [(None, "a"), ("b", "")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_join_shuffles_only_facts_with_rare_keys(spark, settings, how):
    key_expr = "CASE WHEN id % 20 = 0 THEN id WHEN id % 20 > 1 THEN id % 50 END AS key"
    facts = spark.range(40_000).selectExpr(key_expr, "id AS x")
    lookup = spark.range(3000).selectExpr("int(id % 2990) AS key", "-id AS label")
    expected = collect_sorted_rows(facts.join(lookup, "key", how))

    settings(joins.BROADCAST_SETTING, "50000")
    with traffic(spark) as metrics:
        assert_rows(
            joins.hot_key_join(
                facts, scratch.materialize_with_stats(lookup), ["key"], how
            ),
            expected,
        )
    assert 2000 < metrics.shuffled_rows < 10_000


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_sparse_join_is_exact_and_avoids_shuffling_most_facts(spark, settings, how):
    facts = spark.range(40_000).selectExpr("nullif(id, 0) AS key")
    lookup = spark.range(500).selectExpr("int(nullif(id * 7, 0)) AS key")
    expected = collect_sorted_rows(facts.join(lookup, "key", how))

    settings(joins.BROADCAST_SETTING, "4000")
    with traffic(spark) as metrics:
        assert_rows(
            joins.sparse_join(
                facts, scratch.materialize_with_stats(lookup), ["key"], how
            ),
            expected,
        )
    assert metrics.shuffled_rows < 10_000


def test_not_yet_stored_returns_new_rows_when_duplicates_exceed_broadcast_threshold(
    spark, settings
):
    settings(joins.BROADCAST_SETTING, "640")
    new_rows = joins.not_yet_stored(
        scratch.materialize_with_stats(spark.range(500, 3000)),
        spark.range(1000),
        ["id"],
    )
    assert_rows(new_rows, zip(range(1000, 3000)))
