"""Set similarity join using prefix, positional and bitmap filters, none of which produces false negatives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
)

from playlake.operators.joins import lookup_join, tiled_join
from playlake.operators.ranking import number_rows
from playlake.operators.sequences import with_running_total
from playlake.storage import scratch

_BITMAP_WORDS = [f"bits_{word}" for word in range(4)]

# Prevents floating-point error in products such as 0.6 * 5 from making a filter too strict.
_EPSILON = 1e-9


def find_similar_sets(
    memberships: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Find owner pairs whose item sets have a Jaccard similarity of at least `min_similarity`.

    `memberships` must contain distinct (`owner`, `item`) rows.
    Returns `owner_a` < `owner_b`, the intersection size `shared`, and `similarity`.
    """
    memberships = scratch.materialize(memberships)
    token_ids = number_rows(
        memberships.groupBy("item").count(), ["count", "item"], "token"
    ).drop("count")
    tokens = scratch.materialize_with_stats(
        lookup_join(memberships, token_ids, ["item"], "inner").drop("item")
    )
    candidates = scratch.materialize(
        _find_candidate_pairs(tokens.rows, min_similarity - _EPSILON, min_size)
    )

    small_set_tokens = tiled_join(
        candidates, tokens.select("token", small_owner="owner").rows, ["small_owner"]
    )
    shared_tokens = lookup_join(
        small_set_tokens, tokens, ["owner", "token"], "left_semi"
    )
    shared_count = col("count")
    pairs = (
        shared_tokens.groupBy(*candidates.columns)
        .count()
        .select(
            least("owner", "small_owner").alias("owner_a"),
            greatest("owner", "small_owner").alias("owner_b"),
            shared_count.alias("shared"),
            (shared_count / (col("size") + col("small_size") - shared_count)).alias(
                "similarity"
            ),
        )
    )
    return pairs.filter(col("similarity") >= min_similarity)


def _find_candidate_pairs(
    tokens: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Pair each set with the smaller sets that could meet the similarity threshold.

    Similar sets must share one of their rarest items, so frequent items are never used as join keys.
    Each bit that differs between two sets' bitmaps then implies an item in their symmetric difference.
    """
    size = col("size")
    small_size = col("small_size")
    signatures = (
        tokens.groupBy("owner")
        .agg(count("*").alias("size"), *_build_bitmap_aggregates())
        .filter(size >= min_size)
    )
    ranked_tokens = with_running_total(
        tokens, ["owner"], "token", lit(1), "place", slice_width=65_536
    )

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        return col("place") <= size - ceil(size * min_overlap_ratio) + 1

    prefixes = scratch.materialize(
        lookup_join(ranked_tokens, signatures, ["owner"], "inner").filter(
            is_in_prefix(threshold)
        )
    )
    small_prefixes = prefixes.filter(
        is_in_prefix(2 * threshold / (1 + threshold))
    ).select(
        "token",
        *(col(name).alias(f"small_{name}") for name in [*signatures.columns, "place"]),
    )
    is_smaller = (small_size < size) | (
        (small_size == size) & (col("small_owner") < col("owner"))
    )
    bitmap_bound = sum(
        bit_count(col(word).bitwiseXOR(col(f"small_{word}"))) for word in _BITMAP_WORDS
    )
    max_difference = (size + small_size) * ((1 - threshold) / (1 + threshold))
    # Positional filter: the symmetric difference is at least the number of items before the first shared
    # item, plus the difference between the two suffix lengths.
    position = col("place")
    small_position = col("small_place")
    positional_bound = (
        position
        + small_position
        - 2
        + F.abs((size - position) - (small_size - small_position))
    )
    prefix_matches = tiled_join(prefixes, small_prefixes, ["token"])
    candidates = prefix_matches.filter(
        is_smaller & (greatest(positional_bound, bitmap_bound) <= max_difference)
    )
    return candidates.select("owner", "size", "small_owner", "small_size").distinct()


def _build_bitmap_aggregates() -> list[Column]:
    word_index = expr("token DIV 64") % len(_BITMAP_WORDS)
    mask = expr("shiftleft(1L, int(token % 64))")
    return [
        bit_or(when(word_index == index, mask).otherwise(0)).alias(name)
        for index, name in enumerate(_BITMAP_WORDS)
    ]
