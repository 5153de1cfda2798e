"""Frequent itemset mining for all keys in parallel.

MLlib's FP-growth mines a single dataset and collects its frequent items to the driver, so it does
not scale to millions of keys. Here each iteration extends the frequent itemsets by one item. A row
holds an itemset and the remaining items (``rest``) of baskets that contain it. Identical rows are
merged, and each key's itemsets are distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.operators.relations import null_safe_join, union_all
from hearthwatt.sources.scratch import Scratch


def frequent_itemsets(
    baskets: DataFrame, keys: Sequence[str], min_count: int
) -> DataFrame:
    """Find the itemsets that occur in at least ``min_count`` baskets for each key.

    Each row has the sorted ``items`` and their ``count``. The empty itemset is included, with the
    key's total number of baskets as its count.

    Args:
        baskets: rows with the ``keys`` columns and an array of distinct ``items``.
    """
    scratch = Scratch(baskets.sparkSession, "itemsets")
    itemset_keys = [*keys, "items"]
    candidates = baskets.select(
        *keys,
        F.slice("items", 1, 0).alias("items"),
        F.sort_array("items").alias("rest"),
        F.lit(1).alias("weight"),
    )
    results, extendable = [], True
    while extendable:
        candidates = candidates.groupBy(*itemset_keys, "rest").agg(
            F.sum("weight").alias("weight")
        )
        counts = candidates.groupBy(*itemset_keys).agg(F.sum("weight").alias("count"))
        frequent = null_safe_join(
            candidates, counts.filter(F.col("count") >= min_count), itemset_keys
        )
        frequent, extendable = scratch.save(frequent, counting=F.size("rest") > 0)
        results.append(frequent.select(*itemset_keys, "count"))
        candidates = frequent.select(
            "*", F.posexplode("rest").alias("place", "item")
        ).select(
            *keys,
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
            "weight",
        )
    return union_all(results).distinct()
