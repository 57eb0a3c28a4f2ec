"""Top-k rows per group and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from playlake.storage import scratch

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID above them.
_POSITION_BITS = 33


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies rank limits of up to 1000 before the shuffle, so even a hot key shuffles at
    most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, treating null as a regular key value."""
    return top_k(df, keys, order_by, 1, "_rank").drop("_rank")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows from 1 in the given order without moving them to a single partition.

    Each range partition is numbered independently, and only its row count is collected to the driver.
    """
    sorted_df = scratch.materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_col, partition_offset + col("_id") % 2**_POSITION_BITS
    ).drop("_id")
