"""Level-wise frequent itemset mining using joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.operators.relational import broadcast_if_small, lookup_join, union_all
from tallyhouse.operators.similarity import find_overlapping_sets
from tallyhouse.scratch import checkpoint, materialize_and_count, stage


def frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return each set of two or more ``items`` found in at least ``min_support`` baskets, with its ``baskets`` count.

    ``basket_items`` must have distinct rows of ``basket`` and ``item``, and is read more than once. Baskets are never
    collected or exploded into pairs. Frequent pairs come from a prefix-filtered join. An itemset is extended only by a
    more common item that forms a frequent pair with its last item, so the most common items never cause join fan-out.
    """
    overlaps = find_overlapping_sets(
        basket_items.selectExpr("item AS set", "basket AS item"), min_support
    )
    pairs, n_frequent = materialize_and_count(
        checkpoint,
        overlaps.selectExpr("set_a AS last", "set_b AS item", "shared AS baskets"),
    )
    successors = broadcast_if_small(pairs.drop("baskets"), n_frequent)

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        extensions = lookup_join(occurrences, successors, ["last"]).join(
            basket_items, ["basket", "item"], "left_semi"
        )
        return extensions.selectExpr(
            "basket", "array_append(items, item) AS items", "item AS last"
        )

    levels = [pairs.selectExpr("array(last, item) AS items", "baskets")]
    occurrences = extend_itemsets(
        basket_items.selectExpr("basket", "array(item) AS items", "item AS last")
    )
    while n_frequent:
        candidates = checkpoint(extend_itemsets(occurrences))
        support_counts = candidates.groupBy("items").agg(count("*").alias("baskets"))
        frequent, n_frequent = materialize_and_count(
            stage, support_counts.filter(col("baskets") >= min_support)
        )
        levels.append(frequent)
        occurrences = lookup_join(candidates, frequent, ["items"], "left_semi")
    return union_all(levels)
