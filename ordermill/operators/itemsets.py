"""Frequent itemset mining that extends frequent pairs one item at a time, with no size limit.

As in Apriori, candidates are generated from two frequent itemsets that differ in their last item.
As in Eclat, support is counted by looking up the last item in the baskets that contain the prefix.
Baskets are never collected or expanded, so even a very large one costs only one row per candidate
it could contain.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import skew_join
from ordermill.operators.pairs import frequent_pairs
from ordermill.sources.scratch import materialize


def frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return all sorted itemsets of two or more ``items`` with a ``basket_count`` of at least ``min_count``.

    ``basket_items`` must contain distinct ``(basket, item)`` rows and is scanned several times.
    """
    # Represent each itemset as a prefix and a last item, rarest first, so few baskets contain the prefix.
    pairs = materialize(
        frequent_pairs(basket_items, min_count).selectExpr(
            "array(if(count_a <= count_b, item_a, item_b)) AS prefix",
            "if(count_a <= count_b, item_b, item_a) AS item",
            "pair_count AS basket_count",
        )
    )
    extensions = pairs.selectExpr("prefix[0] AS last", "item")
    itemset = F.array_append("prefix", F.col("item"))
    levels = [pairs]
    prefix_baskets = basket_items.select(F.array("item").alias("prefix"), "basket")
    while True:
        extended = skew_join(
            levels[-1].selectExpr("prefix", "item AS last"), extensions, "last"
        )
        candidates = materialize(
            skew_join(extended, levels[-1], ["prefix", "item"], "left_semi")
        )
        if candidates.isEmpty():
            return reduce(DataFrame.union, levels).select(
                F.sort_array(itemset).alias("items"), "basket_count"
            )

        prefixes = candidates.selectExpr("prefix", "last AS item").distinct()
        prefix_baskets = materialize(
            _find_supporting_baskets(prefixes, prefix_baskets, basket_items).select(
                itemset.alias("prefix"), "basket"
            )
        )
        next_level = candidates.select(
            F.array_append("prefix", F.col("last")).alias("prefix"), "item"
        )
        support_counts = (
            _find_supporting_baskets(next_level, prefix_baskets, basket_items)
            .groupBy("prefix", "item")
            .agg(F.count("*").alias("basket_count"))
        )
        levels.append(
            materialize(support_counts.where(F.col("basket_count") >= min_count))
        )


def _find_supporting_baskets(
    itemsets: DataFrame, prefix_baskets: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row per itemset and supporting basket, given the baskets that contain each prefix."""
    return skew_join(
        skew_join(prefix_baskets, itemsets, "prefix"),
        basket_items,
        ["basket", "item"],
        "left_semi",
    )
