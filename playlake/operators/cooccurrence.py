"""Exact item co-occurrence counts from distinct (`basket`, `item`) rows.

Enumerating a basket's pairs is quadratic, so each item excludes its largest baskets from pair generation. An
itemset with support `n` is still generated at least once when each item excludes `n - 1` baskets, and the baskets
excluded by all its items are added back to its count afterwards. A basket with a third of all rows is excluded by
every item in it and generates no pairs. The remaining rows are joined in tiles of bounded size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    sort_array,
)

from playlake.operators.joins import lookup_join, tiled_join
from playlake.operators.ranking import first_per_key, top_k
from playlake.storage import scratch

# Baskets up to this size are cheaper to expand into pairs than to track as exclusions.
SMALL_BASKET_SIZE = 24


class Baskets:
    """Baskets preprocessed for mining frequent itemsets, which occur in at least `min_support` baskets."""

    def __init__(
        self,
        basket_items_df: DataFrame,
        min_support: int,
        small_basket_size: int = SMALL_BASKET_SIZE,
    ):
        self._min_support = min_support
        basket_items_df = scratch.materialize(basket_items_df)
        support_df = basket_items_df.groupBy("item").agg(count("*").alias("support"))
        large_baskets_df = _basket_sizes(basket_items_df).filter(
            col("size") > small_basket_size
        )
        large_basket_items_df = lookup_join(
            basket_items_df, large_baskets_df, ["basket"], "inner"
        )
        largest_baskets_df = top_k(
            large_basket_items_df, ["item"], [desc("size"), "basket"], min_support - 1
        )
        excluded_df = largest_baskets_df.groupBy("item").agg(
            collect_list("basket").alias("aside")
        )
        self._items = scratch.materialize_with_stats(
            support_df.filter(col("support") >= min_support).join(
                excluded_df, "item", "left"
            )
        )

        is_excluded = coalesce(array_contains("aside", col("basket")), lit(False))
        members_df = lookup_join(basket_items_df, self._items, ["item"], "inner")
        self._members = scratch.materialize(
            members_df.select("basket", is_excluded.alias("resting"), "support", "item")
        )

    def pairs(self) -> DataFrame:
        """Return frequent pairs `item_1` < `item_2` with joint `support` and per-item `support_1` and `support_2`."""
        return self._frequent(self._links(), ["item", "other"])

    def pairs_and_triples(self) -> DataFrame:
        """Return frequent itemsets `item_1` < `item_2` < `item_3` with their `support`; `item_3` is null for pairs.

        A triple is a candidate only if all three of its pairs are frequent (Apriori pruning).
        """
        pairs_df = scratch.materialize(
            self.pairs().select("item_1", "item_2", "support")
        )
        symmetric_pairs = scratch.materialize_with_stats(
            pairs_df.select("item_1", "item_2").union(
                pairs_df.select("item_2", "item_1")
            )
        )

        def filter_frequent_pairs(
            df: DataFrame, first_col: str, second_col: str
        ) -> DataFrame:
            frequent_pairs = symmetric_pairs.select(
                **{first_col: "item_1", second_col: "item_2"}
            )
            return lookup_join(df, frequent_pairs, [first_col, second_col], "left_semi")

        links_df = scratch.materialize(
            filter_frequent_pairs(self._links(), "item", "other")
        )
        candidates_df = tiled_join(
            links_df, links_df.withColumnRenamed("other", "third"), ["basket", "item"]
        )
        pruned_df = filter_frequent_pairs(
            candidates_df.filter(col("other") < col("third")), "other", "third"
        )
        triples_df = self._frequent(pruned_df, ["item", "other", "third"])
        return triples_df.select("item_1", "item_2", "item_3", "support").unionByName(
            pairs_df, allowMissingColumns=True
        )

    def _links(self) -> DataFrame:
        """Within a basket, pair each item that has not excluded it with every item that has or that ranks later.

        Items are ranked by ascending support, so popular items, which co-occur the most, generate the fewest pairs.
        """
        others_df = self._members.toDF(
            "basket", "other_resting", "other_support", "other"
        )
        is_rarer = (col("support") < col("other_support")) | (
            (col("support") == col("other_support")) & (col("item") < col("other"))
        )
        joined_df = tiled_join(
            self._members.filter(~col("resting")), others_df, ["basket"]
        )
        return joined_df.filter(col("other_resting") | is_rarer).select(
            "basket", "item", "other"
        )

    def _frequent(self, occurrences_df: DataFrame, item_cols: list[str]) -> DataFrame:
        positions = range(1, len(item_cols) + 1)
        sorted_df = occurrences_df.select(sort_array(array(*item_cols)).alias("set"))
        itemsets_df = sorted_df.groupBy(
            *(element_at("set", pos).alias(f"item_{pos}") for pos in positions)
        ).count()
        for pos in positions:
            item_stats = self._items.select(
                **{f"{name}_{pos}": name for name in ("item", "support", "aside")}
            )
            itemsets_df = lookup_join(itemsets_df, item_stats, [f"item_{pos}"], "inner")
        exclusion_cols = [f"aside_{pos}" for pos in positions]
        excluded_count = coalesce(
            array_size(reduce(array_intersect, exclusion_cols)), lit(0)
        )
        support_df = itemsets_df.withColumn(
            "support", col("count") + excluded_count
        ).drop("count", *exclusion_cols)
        return support_df.filter(col("support") >= self._min_support)


def count_cooccurring_items(basket_items_df: DataFrame) -> DataFrame:
    """Count the distinct items sharing a basket with each `item`, as `partners`. The input is read several times.

    Each item's largest basket is its `home`. Items with the same `home` are counted from the group size, so an
    item is only expanded into pairs in its other baskets.
    """
    with_size_df = lookup_join(
        basket_items_df, _basket_sizes(basket_items_df), ["basket"], "inner"
    )
    largest_baskets_df = first_per_key(with_size_df, ["item"], [desc("size"), "basket"])
    home_baskets = scratch.materialize_with_stats(
        largest_baskets_df.select("item", col("basket").alias("home"))
    )
    members_df = scratch.materialize(
        lookup_join(basket_items_df, home_baskets, ["item"], "inner")
    )

    others_df = members_df.withColumnsRenamed({"item": "other", "home": "other_home"})
    joined_df = tiled_join(
        members_df.filter(col("basket") != col("home")), others_df, ["basket"]
    )
    cross_group_df = joined_df.filter(col("home") != col("other_home"))
    pairs_df = cross_group_df.select(
        least("item", "other").alias("item"), greatest("item", "other").alias("other")
    ).distinct()
    cross_group_counts_df = pairs_df.select(
        explode(array("item", "other")).alias("item"), lit(1).alias("partners")
    )

    group_sizes_df = lookup_join(
        home_baskets.rows, home_baskets.rows.groupBy("home").count(), ["home"], "inner"
    )
    in_group_counts_df = group_sizes_df.select(
        "item", (col("count") - 1).alias("partners")
    )
    return (
        in_group_counts_df.unionByName(cross_group_counts_df)
        .groupBy("item")
        .agg(F.sum("partners").alias("partners"))
    )


def _basket_sizes(basket_items_df: DataFrame) -> DataFrame:
    return basket_items_df.groupBy("basket").agg(count("*").alias("size"))
