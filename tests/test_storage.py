"""Tests for table storage and scratch directories."""

from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, upper

from playlake.session import run_concurrently
from playlake.storage import scratch, splits
from playlake.storage.table import WHOLE_TABLE, Table
from tests.compare import assert_rows, list_parquet_files
from tests.samples import make_df
from tests.stops import stopped_before

DDL = "year bigint, name string"
ROWS = [(2000, "a"), (2000, "b"), (2**40, "c"), (None, "d"), (None, None)]


@pytest.fixture
def table(spark, tmp_path: Path) -> Table:
    names_table = Table(spark, f"{tmp_path}/out [1]/names", DDL, ("year",))
    names_table.overwrite(make_df(spark, ROWS, DDL))
    return names_table


def test_gzip_partition_round_trip_preserves_rows_and_schema(table):
    assert table.read().dtypes == [("year", "bigint"), ("name", "string")]
    assert_rows(table.read(), ROWS)
    files = list_parquet_files(table.path)
    assert len(files) == 3
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"GZIP"}


def test_overwrite_removes_old_partitions_even_in_dynamic_mode(spark, table, settings):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for rows in ([(1999, "z")], []):
        table.overwrite(make_df(spark, rows, DDL))
        assert_rows(table.read(), rows)


def test_read_scans_only_requested_partitions(table):
    pruned_df = table.read([(None,), (1234,)])
    assert_rows(pruned_df, ROWS[3:])
    assert len(pruned_df.inputFiles()) == 1
    assert_rows(table.read([(1234,)]), [])


def test_append_new_skips_existing_rows_without_rewriting_files(spark, table):
    original_files = list_parquet_files(table.path)
    new_rows = [(2000, "c"), (7, "a")]
    for _ in range(2):
        assert set(
            table.append_new(make_df(spark, [*new_rows, (None, None)], DDL))
        ) == {(2000,), (7,), (None,)}
        assert_rows(table.read(), ROWS + new_rows)
    assert original_files < list_parquet_files(table.path)


def test_append_new_does_not_commit_orphaned_task_output(spark, table):
    (existing_file,) = list_parquet_files(f"{table.path}/year=2000")
    orphaned_dir = Path(
        table.path, "_temporary/0/task_202001010000_0001_m_000000/year=2000"
    )
    orphaned_dir.mkdir(parents=True)
    (orphaned_dir / "part-left-behind.gz.parquet").write_bytes(
        existing_file.read_bytes()
    )
    table.append_new(make_df(spark, [(7, "a")], DDL))
    assert_rows(table.read(), [*ROWS, (7, "a")])


def test_apply_changes_can_empty_a_partition_and_skips_unaffected_partitions(
    spark, table
):
    unaffected_files = list_parquet_files(f"{table.path}/year=2000")
    table.apply_changes(
        make_df(spark, [(None, "c")], DDL),
        make_df(spark, [(2**40, "c")], DDL),
        ["name"],
    )
    assert_rows(table.read(), [*ROWS[:2], (None, "c"), *ROWS[3:]])
    assert list_parquet_files(f"{table.path}/year=2000") == unaffected_files
    assert not list_parquet_files(table.beside("_journal"))


def test_unpartitioned_table_can_be_rewritten_in_place(spark, table):
    unpartitioned = replace(table, partition_by=())
    unpartitioned.overwrite(make_df(spark, ROWS, DDL))
    for condition, expected in [("year = 2000", ROWS[:2]), ("name = 'z'", [])]:
        unpartitioned.replace_partitions(
            unpartitioned.read_for_update().filter(condition), [WHOLE_TABLE]
        )
        assert_rows(unpartitioned.read(), expected)


def test_interrupted_replacement_recovers_deleted_partition(table):
    with stopped_before("overwrite_partitions", table):
        table.replace_partitions(
            table.read([(2000,)]).withColumn("name", upper("name")), [(2000,)]
        )
    for file in list_parquet_files(f"{table.path}/year=2000"):
        file.unlink()
    assert_rows(table.read_for_update(), [(2000, "A"), (2000, "B"), *ROWS[2:]])


def test_overwrite_discards_interrupted_replacement(spark, table):
    with stopped_before("overwrite_partitions", table):
        table.replace_partitions(table.read([(2000,)]), [(2000,)])
    table.overwrite(make_df(spark, [(2000, "new")], DDL))
    assert_rows(table.read_for_update(), [(2000, "new")])


def test_replace_partitions_limits_each_task_to_max_file_rows(spark, table):
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    df = spark.range(10 * num_tasks, numPartitions=1).selectExpr(
        "2000L AS year", "string(id) AS name"
    )
    replace(table, max_file_rows=10).unshuffled().replace_partitions(df, [(2000,)])
    assert_rows(table.read([(2000,)]), [(2000, str(i)) for i in range(10 * num_tasks)])
    assert (
        len(
            {
                file.name.split("-")[1]
                for file in list_parquet_files(f"{table.path}/year=2000")
            }
        )
        == num_tasks
    )
    task_counts_df = table.read_by_file([(2000,)]).groupBy(spark_partition_id()).count()
    assert_rows(task_counts_df.select("count"), [(10,)] * num_tasks)


def test_materialize_uses_small_splits_only_when_sortable(spark, monkeypatch):
    monkeypatch.setattr(splits, "SORTABLE_BYTES", 64 * 1024)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    df = spark.range(num_partitions, numPartitions=num_partitions)
    sortable_df = scratch.materialize(df, sortable=True)
    default_df = scratch.materialize(df)
    assert_rows(sortable_df, zip(range(num_partitions)))
    assert sortable_df.sparkSession is spark
    assert (
        default_df.rdd.getNumPartitions()
        < sortable_df.rdd.getNumPartitions()
        == num_partitions
    )


def test_scratch_scope_uses_shared_root_and_deletes_only_its_own_data(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scope():
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(2))
        )
        scoped_dir = Path(scoped_df.inputFiles()[0].removeprefix("file://")).parent
        assert scoped_dir.exists() and scoped_dir.parent == Path(
            scratch.shared_root(spark).removeprefix("file:")
        )
    assert not scoped_dir.exists()
    assert_rows(outer_df, [(0,), (1,), (2,)])


def test_retained_dataframe_is_available_until_outer_scope_exits(spark, scratch_folder):
    with scratch.scope():
        with scratch.scope() as retain:
            retained_df = scratch.materialize(scratch.materialize(spark.range(2)))
            retain(retained_df)
        assert len(list(scratch_folder.iterdir())) == 1
        assert_rows(retained_df, [(0,), (1,)])
    assert not list(scratch_folder.iterdir())


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    cluster_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(cluster_spark)


def test_materialize_with_stats_counts_nested_string_bytes_and_handles_empty_input(
    spark,
):
    df = spark.range(10).selectExpr(
        "id", "named_struct('text', repeat('é', 500)) AS nested"
    )
    stats = scratch.materialize_with_stats(df, top=F.max("id"))
    assert (stats.count, stats.totals) == (10, {"top": 9})
    assert 10_000 < stats.size_bytes < 11_000
    empty_stats = scratch.materialize_with_stats(df.limit(0), top=F.max("id"))
    assert (empty_stats.count, empty_stats.size_bytes, empty_stats.totals) == (
        0,
        0,
        {"top": None},
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
