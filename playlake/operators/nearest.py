"""Approximate joins on numbers and strings that avoid a cross join within each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    inline,
    last,
    least,
    left,
    levenshtein,
    lit,
    overlay,
    right,
    sequence,
    struct,
    when,
    xxhash64,
)

from playlake.operators.joins import lookup_join
from playlake.storage import scratch

# Length of a string's prefix and suffix. Everything between them is treated as its middle.
_END_CHARS = 32

# Groups of up to this many strings with the same prefix and suffix are compared pairwise.
_SMALL_GROUP_TEXTS = 16


def nearest_join(
    probes: DataFrame,
    targets: DataFrame,
    on: Sequence[str],
    probe_col: str,
    target_col: str,
    within: float,
) -> DataFrame:
    """Join each probe to the nearest target below and above it with the same key, up to a distance of `within`.

    Targets must be unique by key and value. Probes and targets are bucketed by value and sorted
    together, so each probe yields at most two rows regardless of how many targets are in range.
    """
    bucket_width = 2 * within
    probe_value = col(probe_col)
    buckets = array_distinct(
        array(
            *(
                floor((probe_value + offset) / bucket_width)
                for offset in (-within, 0, within)
            )
        )
    )
    payload_cols = [name for name in targets.columns if name not in on]
    bucketed_probes = probes.select(
        "*", probe_value.alias("_at"), explode(buckets).alias("_cell")
    )
    bucketed_targets = targets.select(
        *on,
        col(target_col).alias("_at"),
        floor(col(target_col) / bucket_width).alias("_cell"),
        struct(*payload_cols).alias("_target"),
    )
    is_probe = col("_target").isNull()
    bucket_window = Window.partitionBy(*on, "_cell")
    neighbors = [
        last("_target", ignorenulls=True).over(bucket_window.orderBy(direction("_at")))
        for direction in (asc, desc)
    ]
    combined = bucketed_probes.unionByName(
        bucketed_targets, allowMissingColumns=True
    ).withColumn("_sides", array(*neighbors))
    candidates = combined.filter(is_probe).select(
        *probes.columns, inline(array_distinct("_sides"))
    )
    return candidates.filter(F.abs(col(target_col) - probe_value) <= within)


def match_within_one_edit(
    probes: DataFrame,
    targets: DataFrame,
    on: Sequence[str],
    probe_col: str,
    target_col: str,
) -> DataFrame:
    """Return distinct string pairs with the same key and a Levenshtein distance (`edits`) of at most 1.

    Such strings are equal after deleting at most one character from each, so they are joined on these
    deletion variants. The alphabet size bounds how many strings share a variant, even for a hot key.
    The middle of a long string is deleted as a whole, which catches any edit there without one variant
    per character, unless many strings share the same prefix and suffix.
    """
    probes = _distinct_texts(probes, on, probe_col)
    targets = _distinct_texts(targets, on, target_col)
    affix_counts = (
        targets.filter(F.length(target_col) >= 2 * _END_CHARS)
        .groupBy("_ends")
        .agg(count("*").alias("_alike"))
    )
    large_groups = scratch.materialize_with_stats(
        affix_counts.filter(col("_alike") > _SMALL_GROUP_TEXTS)
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
    target_variants = _with_deletion_hashes(
        lookup_join(targets, large_groups, ["_ends"]), on, target_col
    ).hint("merge")
    candidates = _with_deletion_hashes(
        lookup_join(probes, large_groups, ["_ends"]), on, probe_col
    ).join(target_variants, ["_rest", *on])
    edit_distance = when(col(probe_col) == col(target_col), 0).otherwise(
        levenshtein(probe_col, target_col, 1)
    )
    return (
        candidates.select(*on, probe_col, target_col, edit_distance.alias("edits"))
        .filter(col("edits") >= 0)
        .distinct()
    )


def _distinct_texts(df: DataFrame, on: Sequence[str], text_col: str) -> DataFrame:
    affix_hash = xxhash64(
        *on, left(text_col, lit(_END_CHARS)), right(text_col, lit(_END_CHARS))
    )
    return df.select(*on, text_col).distinct().withColumn("_ends", affix_hash)


def _with_deletion_hashes(df: DataFrame, on: Sequence[str], text_col: str) -> DataFrame:
    """Explode each string into variant hashes (`_rest`): unchanged, middle deleted, and each other character deleted."""
    length, step = F.length(text_col), col("_step")
    affix_length = when(col("_alike").isNull(), _END_CHARS).otherwise(length)
    steps = sequence(
        when(length >= 2 * affix_length, -1).otherwise(0),
        least(length, 2 * affix_length),
    )
    delete_position = when(step <= affix_length, step).otherwise(
        length + affix_length + 1 - step
    )
    variant = (
        when(
            step == -1,
            concat(left(text_col, affix_length), right(text_col, affix_length)),
        )
        .when(step == 0, col(text_col))
        .otherwise(overlay(text_col, lit(""), delete_position, lit(1)))
    )
    exploded = df.withColumn("_step", explode(steps))
    return exploded.select(*on, text_col, xxhash64(variant).alias("_rest"))
