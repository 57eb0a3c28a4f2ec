"""Compact the small files produced by appends without changing the data."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from playlake.operators.joins import null_safe_join
from playlake.session import with_settings
from playlake.storage import scratch
from playlake.storage.table import Partition, Table

logger = logging.getLogger(__name__)

# Target average fill ratio per file. The slack lets several tasks write one partition in parallel.
_TARGET_FILL = 0.75


def compute_file_stats(table: Table) -> DataFrame:
    """Return `row_count`, `files` and `largest_file` (in rows) for each non-empty partition."""
    rows_per_file = (
        table.read().groupBy(*table.partition_by, "_metadata.file_path").count()
    )
    return rows_per_file.groupBy(*table.partition_by).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("files"),
        F.max("count").alias("largest_file"),
    )


def compact(table: Table) -> DataFrame:
    """Rewrite each partition of a partitioned table that has too many files or an oversized file.

    No shuffle is needed: each task reads files from one partition and coalesces their rows into full-size files.
    Returns every partition with its `row_count`, `files_before` and `files_after`.
    """
    partition_cols = table.partition_by
    table.recover()
    target_files = ceil(col("row_count") / (table.max_file_rows * _TARGET_FILL))
    stats_before = scratch.materialize(
        compute_file_stats(table).withColumn("needed", target_files)
    )
    to_compact = stats_before.filter(
        (col("files") > col("needed")) | (col("largest_file") > table.max_file_rows)
    )

    # Only a task's last file can be partially filled, so each spare file allows one more task, regardless of skew.
    spare_files = col("needed") - ceil(col("row_count") / table.max_file_rows)
    # One row per partition (month or year), so this is small enough to collect.
    task_counts = {
        tuple(partition): count
        for *partition, count in to_compact.select(
            *partition_cols, spare_files + 1
        ).collect()
    }
    if task_counts:
        _merge_files(table, task_counts)
    logger.info("%s: compacted %d partitions", table.path, len(task_counts))

    stats_after = compute_file_stats(table).select(
        *partition_cols, "row_count", col("files").alias("files_after")
    )
    report = null_safe_join(
        stats_after,
        stats_before.select(*partition_cols, col("files").alias("files_before")),
        partition_cols,
        "left",
    )
    return report.select(*partition_cols, "row_count", "files_before", "files_after")


def _merge_files(table: Table, task_counts: Mapping[Partition, int]) -> None:
    # Spark would otherwise collapse a union of single-partition DataFrames into a single task.
    table = replace(
        table,
        spark=with_settings(table.spark, {"spark.sql.unionOutputPartitioning": False}),
    )
    coalesced = (
        table.read([partition]).coalesce(count)
        for partition, count in task_counts.items()
    )
    table.unshuffled().replace_partitions(
        reduce(DataFrame.union, coalesced), list(task_counts)
    )
