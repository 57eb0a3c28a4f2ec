"""Window calculations over groups that may be too large for one task.

A regular window sorts each group in a single task. Here each group is split into slices by position,
hourly by default. Slices are processed independently, and only their boundary rows or totals are
combined. The first ordering column is the numeric position; keys and positions must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lead, row_number, when

from playlake.functions.nulls import all_not_null
from playlake.functions.utc import HOUR_MS

# Sets lookahead columns over a window; they are null when there is no following value.
_WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
    slice_width: int = HOUR_MS,
) -> DataFrame:
    """Add columns from the next row in each group, or null for the last row.

    `columns` maps output names to source columns, which must not contain nulls.
    """
    return _apply_sliced_window(
        df,
        keys,
        order_by,
        _slice(order_by[0], slice_width),
        list(columns),
        _lead(columns),
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
    slice_width: int = HOUR_MS,
) -> DataFrame:
    """Add columns from the previous row in each group. See `with_next`."""
    descending = [desc(column) for column in order_by]
    return _apply_sliced_window(
        df,
        keys,
        descending,
        _slice(order_by[0], slice_width),
        list(columns),
        _lead(columns),
    )


def with_next_position(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    output_col: str,
    slice_width: int = HOUR_MS,
) -> DataFrame:
    """Add `output_col` with the next strictly greater position in the group. Tied rows get the same value."""

    def with_next_greater(frame: DataFrame, window: WindowSpec) -> DataFrame:
        with_lead = frame.withColumn(output_col, lead(position_col).over(window))
        with_max_lead = with_lead.withColumn(output_col, F.max(output_col).over(window))
        return with_max_lead.withColumn(
            output_col, when(col(output_col) > col(position_col), col(output_col))
        )

    return _apply_sliced_window(
        df,
        keys,
        [position_col],
        _slice(position_col, slice_width),
        [output_col],
        with_next_greater,
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    output_col: str,
    slice_width: int = HOUR_MS,
) -> DataFrame:
    """Add `output_col` with the group's cumulative sum of `value`, up to and including the current position."""
    sliced = df.withColumn("_slice", _slice(position_col, slice_width))
    slice_totals = sliced.groupBy(*keys, "_slice").agg(F.sum(value).alias("_total"))
    cumulative_total = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = slice_totals.select(
        *keys, "_slice", (cumulative_total - col("_total")).alias("_carried")
    )
    local_sum = F.sum(value).over(
        Window.partitionBy(*keys, "_slice").orderBy(position_col)
    )
    return sliced.join(offsets, [*keys, "_slice"]).select(
        *df.columns, (col("_carried") + local_sum).alias(output_col)
    )


def _slice(position_col: str, width: int) -> Column:
    return floor(col(position_col) / width)


def _lead(columns: Mapping[str, str]) -> _WindowTransform:
    return lambda df, window: df.withColumns(
        {name: lead(source).over(window) for name, source in columns.items()}
    )


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_id: Column,
    output_cols: list[str],
    transform: _WindowTransform,
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    sliced = transform(df.withColumn("_slice", slice_id), slice_window).withColumn(
        "_opens", row_number().over(slice_window) == 1
    )
    sliced = sliced.withColumn("_closes", ~all_not_null(*output_cols))
    boundary_rows = transform(
        sliced.filter("_opens OR _closes"), Window.partitionBy(*keys).orderBy(*order_by)
    )
    return (
        sliced.filter("NOT _closes")
        .unionByName(boundary_rows.filter("_closes"))
        .select(*df.columns, *output_cols)
    )
