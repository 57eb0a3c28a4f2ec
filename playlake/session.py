"""Helpers for creating a Spark session, sizing partitions and running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

# Performance tuning for large and long-running jobs. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Feed files are tiny, and by default Spark adds a 4 MB open cost to each when planning input partitions.
    "spark.sql.files.openCostInBytes": "1m",
    # Unlike the default encoding, this one has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Store streaming state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Streams and graph algorithms rerun the same plans; these settings keep the generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_TARGET_TASK_BYTES = 64 * 1024 * 1024


def create_session(
    app_name: str = "playlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, credentials and connectors come from the cluster configuration."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def with_settings(spark: SparkSession, settings: Mapping[str, Any]) -> SparkSession:
    """Clone the session with config overrides. Jobs running in the original session are not affected."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a stage that is expensive relative to its input and must not be coalesced."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if auto-broadcast is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes Spark packs into one partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on its input file sizes. No data is read."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files from the JVM's existing listing, without transferring the paths to Python."""
    return len(df._jdf.inputFiles())


def estimate_task_count(df: DataFrame, expansion_factor: int = 1) -> int:
    """Estimate the task count for `df` from the target bytes per task, with at least one task per core.

    `expansion_factor` is how many times larger the data becomes within those tasks.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        expansion_factor * estimate_size_bytes(df) // _TARGET_TASK_BYTES,
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then returns their results or raises the first failure in submission order.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
    return [future.result() for future in futures]
