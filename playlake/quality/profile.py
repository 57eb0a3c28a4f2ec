"""Data profiling for flat tables: a sample row and per-column statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from playlake.operators.frames import literal_frame


def preview(rows: DataFrame) -> DataFrame:
    """Unpivot an arbitrary row into one row per column. An empty input returns no rows."""
    fields = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            col(name).cast("string").alias("value_text"),
        )
        for position, (name, data_type) in enumerate(rows.dtypes, start=1)
    ]
    return rows.limit(1).select(inline(array(*fields)))


def column_profile(rows: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus empty count and max length for strings.

    The table is scanned once. Aggregating by column and value avoids skew, even for a constant column.
    """
    dtypes = dict(rows.dtypes)
    # Adding zero normalizes -0.0 to 0.0, so equal numbers have the same string representation.
    str_cols = [
        (col(name) + 0.0 if dtype == "double" else col(name)).cast("string")
        for name, dtype in dtypes.items()
    ]
    value_counts = (
        rows.select(posexplode(array(*str_cols)).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )

    value, count = col("value"), col("count")
    stats = value_counts.groupBy("place").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.sum(when(value == "", count)).alias("empty_count"),
        F.max(length(value)).alias("max_length"),
    )
    metadata = [
        struct(*map(lit, (index, name, dtypes[name] == "string")))
        for index, name in enumerate(dtypes)
    ]
    metadata_df = literal_frame(rows.sparkSession, *metadata).toDF(
        "place", "column_name", "is_text"
    )
    return metadata_df.join(stats, "place", "left").select(
        "column_name",
        *(
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        when(col("is_text"), zeroifnull("empty_count")).alias("empty_count"),
        when(col("is_text"), col("max_length")).alias("max_length"),
    )
