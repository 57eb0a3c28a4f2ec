"""Read Parquet in input splits small enough to sort in memory.

Spark sorts each task's output when writing a partitioned table. Rows are about ten times larger in memory than on
disk, so a task with a default-sized split spills.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlake.operators.frames import empty_frame
from playlake.session import get_max_partition_bytes, with_settings

SORTABLE_BYTES = 16 * 1024 * 1024

_UNSPLIT_FILE_BYTES = 2**40

_SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
_FILE_COST = "spark.sql.files.openCostInBytes"

# Reads files using the given session.
ReadFunction = Callable[[SparkSession], DataFrame]


def read_sortable_splits(spark: SparkSession, read: ReadFunction) -> DataFrame:
    """Run `read` with each task's input capped at about `SORTABLE_BYTES`, or one row group if that is larger."""
    return _read_with_settings(
        spark, read, {_SPLIT_SIZE: min(SORTABLE_BYTES, get_max_partition_bytes(spark))}
    )


def read_whole_files(spark: SparkSession, read: ReadFunction) -> DataFrame:
    """Run `read` with one whole file per task."""
    return _read_with_settings(
        spark, read, {_SPLIT_SIZE: _UNSPLIT_FILE_BYTES, _FILE_COST: _UNSPLIT_FILE_BYTES}
    )


def _read_with_settings(
    spark: SparkSession, read: ReadFunction, settings: dict[str, int]
) -> DataFrame:
    """Apply `settings` to this read only by cloning the session, as the session that opens files plans their splits."""
    df = read(with_settings(spark, settings))
    # A union uses the session of its first DataFrame, so this rebinds the result to the caller's session.
    return empty_frame(spark, df.schema).union(df)
