"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth cannot limit itemset size, so a few baskets that share a long item list make it enumerate
every subset of that list. This module grows itemsets one item at a time and stops at the requested size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.functions.values import digest


def find_frequent_itemsets(
    baskets: DataFrame, min_weight: int, max_size: int
) -> list[DataFrame]:
    """Return itemsets with weighted support of at least ``min_weight``, as one DataFrame per size starting at 1.

    ``baskets`` holds distinct, sorted arrays of ``items`` with a ``weight``. Within a basket, a frequent itemset
    is only extended by later items that were frequent extensions of its own prefix, so long baskets of
    infrequent combinations are pruned early.
    """
    candidates = baskets.select(
        digest(F.to_json("items")).alias("basket"),
        "weight",
        F.slice("items", 1, 0).alias("prefix"),
        F.explode("items").alias("item"),
    )
    itemsets_by_size = []
    for size in range(1, max_size + 1):
        support = candidates.groupBy("prefix", "item").agg(
            F.sum("weight").alias("weight")
        )
        frequent = materialize(support.where(F.col("weight") >= min_weight))
        itemsets_by_size.append(
            frequent.select(
                F.array_append("prefix", F.col("item")).alias("items"), "weight"
            )
        )
        if size < max_size:
            candidates = _generate_candidates(
                candidates.join(frequent, ["prefix", "item"], "left_semi")
            )
    return itemsets_by_size


def _generate_candidates(frequent_itemsets: DataFrame) -> DataFrame:
    """Generate size k+1 candidates from each basket's frequent k-itemsets, given as ``prefix`` and last ``item``."""
    prefix_groups = materialize(
        frequent_itemsets.groupBy("basket", "weight", "prefix")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .where(F.size("items") > 1)
    )
    exploded = prefix_groups.select(
        "*", F.posexplode("items").alias("position", "item")
    )
    suffix_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return exploded.select(
        "basket",
        "weight",
        F.array_append("prefix", F.col("item")).alias("prefix"),
        suffix_items.alias("items"),
    ).select("basket", "weight", "prefix", F.explode("items").alias("item"))
