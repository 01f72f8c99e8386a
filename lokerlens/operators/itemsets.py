"""Frequent itemset mining by prefix projection, with measures summed over matching baskets.

Spark's FP-growth only computes counts and mines all baskets for an item in one task. Here each
itemset is stored with its basket suffixes and extended by one item per iteration. Every step is an
aggregation or a skew-aware join, so even an item found in half of all baskets is not a bottleneck.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    explode,
    lit,
    posexplode,
    size,
    transform,
)

from lokerlens.operators.joins import look_up
from lokerlens.session import materialize


def frequent_itemsets(
    baskets: DataFrame, measures: Sequence[str], needed: int
) -> DataFrame:
    """Return the itemsets for which the first of ``measures`` sums to at least ``needed``.

    ``baskets`` must contain ``items``, a sorted array of distinct values, and the ``measures``.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    suffix = col("rest")
    projected = baskets.select(
        F.slice("items", 1, 0).alias("items"), col("items").alias("rest"), *measures
    )
    itemsets_by_size = []
    while True:
        candidates = materialize(
            projected.select("*", posexplode(suffix).alias("at", "item"))
            .groupBy(
                concat("items", array("item")).alias("items"),
                F.slice(suffix, col("at") + 2, size(suffix)).alias("rest"),
            )
            .agg(*sums)
        )
        frequent = (
            candidates.groupBy("items").agg(*sums).filter(col(measures[0]) >= needed)
        )
        itemsets_by_size.append(frequent)
        if candidates.isEmpty():
            return reduce(DataFrame.unionByName, itemsets_by_size)
        projected = look_up(
            candidates, frequent.select("items"), ["items"], "left_semi"
        )


def with_maximal_flag(itemsets: DataFrame) -> DataFrame:
    """Add ``is_maximal``, which is true for itemsets with no frequent immediate superset."""
    items = col("items")
    subset = explode(transform(items, lambda item: array_remove(items, item)))
    subsets = itemsets.select(
        subset.alias("items"), lit(False).alias("is_maximal")
    ).distinct()
    return itemsets.join(subsets, "items", "left").fillna(True, ["is_maximal"])
