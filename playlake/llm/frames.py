"""DataFrame helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    transform,
    xxhash64,
)

from playlake.storage import scratch

KEY_TYPE = "struct<id: bigint, text_hash: bigint>"

# Replaces a null id and sorts last, so a document with an id is always preferred to one without.
NULL_ID_SENTINEL = 2**63 - 1

# The prefilter bitmap has at most 2**_PREFILTER_BITS rows of 64 bits, regardless of the number of keys.
_PREFILTER_BITS = 20

# Spark settings applied while a step is materialized. They do not affect results.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}


def document_key() -> Column:
    """Build a key that sorts by `doc_id` and uses a text hash to distinguish documents with null or duplicate ids."""
    non_null_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    # Match the exact type read back from Parquet, so joining on the key needs no cast or extra shuffle.
    return struct(non_null_id, xxhash64(text_or_empty())).cast(KEY_TYPE)


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty(name).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def bitmap_prefilter(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Prefilter `df` for a join without shuffling it, dropping rows ruled out by a fixed-size bitmap of `keys_df`."""
    slot = expr(f"xxhash64({on}) >>> {64 - _PREFILTER_BITS}")
    bit = expr(f"1L << int(xxhash64({on}) & 63)")
    bitmap = keys_df.groupBy(slot.alias("_slot")).agg(bit_or(bit).alias("_bits"))
    return df.join(
        broadcast(bitmap),
        (slot == col("_slot")) & (col("_bits").bitwiseAND(bit) != 0),
        "left_semi",
    )


def materialize_step(df: DataFrame) -> DataFrame:
    """Write a step's result to shared scratch storage and let Spark delete its shuffle files immediately.

    Later steps read only the written output, so a job needs disk space for its largest step, not for all steps.
    Materializing counts before joining them back also helps with skew: adaptive query execution splits a hot
    join key across tasks, but not if an aggregation on that key runs in the same stage.
    """
    conf = df.sparkSession.conf
    original_settings = {
        name: value
        for name in _STEP_SETTINGS
        if (value := conf.get(name)) != _STEP_SETTINGS[name]
    }
    try:
        for name in original_settings:
            conf.set(name, _STEP_SETTINGS[name])
        return scratch.materialize(df)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)
