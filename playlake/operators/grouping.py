"""Deduplicate rows and partition them by group for writing, in a single shuffle."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from playlake.operators.joins import null_safe_join

# The target rows per task is the row count divided by the number of cores, clamped to these bounds.
MIN_TASK_ROWS, MAX_TASK_ROWS = 50_000, 400_000

# Number of hash buckets used to count each group's rows. An oversized bucket indicates heavy duplication.
_SLOTS = 64


def distinct_by_group(
    df: DataFrame, group_key: Column, sizing_df: DataFrame
) -> DataFrame:
    """Deduplicate `df`, with one value of the integer `group_key` per partition and large groups split over several.

    The key must have low cardinality, like months or days. Group sizes are estimated from `sizing_df`, which is
    cheaper to compute and has roughly the same rows with fewer columns, so that `df` is evaluated only once.
    """
    spark = df.sparkSession
    group_key = group_key.cast("long").alias("_group")
    buckets_df = sizing_df.groupBy(
        group_key, pmod(xxhash64(*sizing_df.columns), lit(_SLOTS))
    ).count()
    groups = (
        buckets_df.groupBy("_group")
        .agg(F.sum("count").alias("size"), F.max("count").alias("fullest"))
        .collect()
    )
    rows_per_core = (
        sum(group.size for group in groups) // spark.sparkContext.defaultParallelism
    )
    rows_per_task = min(max(rows_per_core, MIN_TASK_ROWS), MAX_TASK_ROWS)
    if any(group.fullest - group.size / _SLOTS > rows_per_task for group in groups):
        # This many duplicates would skew a single partition, so deduplicate before repartitioning.
        df = df.distinct()

    partition_counts = [group.size // rows_per_task + 1 for group in groups]
    *offsets, num_partitions = accumulate(partition_counts, initial=0)
    columns = {
        "_group": [group["_group"] for group in groups],
        "_first": offsets,
        "_width": partition_counts,
    }
    ranges_df = spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
    )
    joined_df = null_safe_join(
        df.select("*", group_key), broadcast(ranges_df), ["_group"], "left"
    )
    partition_id = col("_first") + pmod(xxhash64(*df.columns), "_width")
    shuffled_df = joined_df.select(
        *df.columns, partition_id.cast("int").alias("_task")
    ).repartitionById(max(num_partitions, 1), "_task")
    return shuffled_df.distinct().drop("_task")
