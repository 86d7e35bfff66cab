"""Frequent itemset mining and association rule generation.

Itemsets are grown one item at a time by projection (Agarwal, Aggarwal and Prasad, JPDC 2001): a basket
becomes rows of a frequent prefix (``stem``) and its candidate extension items (``rest``). MLlib's
FP-growth is unsuitable because a single wholesale order causes a stack overflow on the executors.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.operators.baskets import PAIR, item_counts, pair_counts
from basketworks.operators.joins import lookup
from basketworks.sources.scratch import IterationState, materialize_observed


def count_baskets(items: DataFrame) -> int:
    """Count the baskets, for converting support thresholds to absolute counts."""
    return items.select("order_id").distinct().count()


def frequent_pairs(
    items: DataFrame, min_support: Fraction = Fraction(3, 1000)
) -> DataFrame:
    """Return the pairs that meet ``min_support`` without counting every pair.

    Both items of a frequent pair must be frequent, and at most (mean basket size / min_support) items
    are, regardless of the number of baskets. Only pairs of those items are counted, so
    count_estimate is exact and no frequent pair is missed.
    """
    basket_count = count_baskets(items)
    pairs = pair_counts(items, min_orders=math.ceil(basket_count * min_support))
    return pairs.select(
        *PAIR,
        F.col("pair_order_count").alias("count_estimate"),
        F.lit(basket_count).cast("bigint").alias("total_orders"),
    )


def _extend_prefixes(baskets: DataFrame) -> DataFrame:
    """Explode ``rest`` into one row per item and append that item to the prefix."""
    exploded = baskets.select("*", F.posexplode("rest").alias("place", "moved"))
    return exploded.withColumn("stem", F.array_append("stem", F.col("moved")))


def _project_baskets(baskets: DataFrame, frequent_sets: DataFrame) -> DataFrame:
    """Extend each prefix by one item and prune ``rest`` to the items that are frequent with the new prefix.

    Identical rows are aggregated, and that shuffle distributes a large basket's prefixes before they are exploded.
    """
    extensions = frequent_sets.groupBy("stem").agg(
        F.collect_list("item").alias("viable")
    )
    pruned = lookup(_extend_prefixes(baskets), extensions, ["stem"]).withColumn(
        "rest", F.array_intersect("rest", "viable")
    )
    return (
        pruned.filter(F.size("rest") > 1)
        .groupBy("stem", "rest")
        .agg(F.sum("order_count").alias("order_count"))
    )


def _count_extensions(baskets: DataFrame) -> DataFrame:
    """Return (stem, item, order_count) for each prefix extended by any two items from ``rest``."""
    suffix_item = F.explode(F.slice("rest", F.col("place") + 2, F.size("rest"))).alias(
        "item"
    )
    extensions = _extend_prefixes(baskets).select("stem", suffix_item, "order_count")
    return extensions.groupBy("stem", "item").agg(
        F.sum("order_count").alias("order_count")
    )


def find_frequent_itemsets(
    items: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Return every frequent itemset as a sorted array, with its item_count, order_count and support.

    The arrays contain only frequent items, of which there are at most (mean basket size / min_support).
    """
    basket_count = count_baskets(items)
    threshold = max(min_orders, math.ceil(basket_count * min_support))
    is_frequent = F.col("order_count") >= threshold
    empty_prefix = F.array().cast("array<string>").alias("stem")

    levels = [
        item_counts(items)
        .filter(is_frequent)
        .select(empty_prefix, "item", "order_count")
    ]
    baskets = (
        lookup(items, levels[0], ["item"], "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .select(empty_prefix, "rest", F.lit(1).alias("order_count"))
    )
    pairs = pair_counts(items, min_orders=threshold)
    counts = pairs.selectExpr(
        "array(product_a) AS stem",
        "product_b AS item",
        "pair_order_count AS order_count",
    )
    checkpoints = IterationState(items.sparkSession)
    while True:
        frequent_sets, metrics = materialize_observed(counts.filter(is_frequent))
        if not metrics["rows"]:
            break
        levels.append(frequent_sets)
        baskets, _ = checkpoints.store(
            _project_baskets(baskets.filter(F.size("rest") > 2), frequent_sets)
        )
        counts = _count_extensions(baskets)

    return reduce(DataFrame.union, levels).select(
        F.array_append("stem", F.col("item")).alias("itemset"),
        (F.size("stem") + 1).alias("item_count"),
        "order_count",
        (F.col("order_count") / basket_count).alias("support"),
    )


def generate_association_rules(
    itemsets: DataFrame, min_confidence: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Generate association rules with a single-item consequent from ``find_frequent_itemsets`` output."""
    candidate_rules = (
        itemsets.filter("item_count > 1")
        .withColumn("consequent", F.explode("itemset"))
        .withColumn("antecedent", F.array_remove("itemset", F.col("consequent")))
    )
    antecedents = itemsets.selectExpr(
        "itemset AS antecedent", "order_count AS antecedent_orders"
    )
    consequents = itemsets.filter("item_count = 1").selectExpr(
        "itemset[0] AS consequent", "support AS consequent_support"
    )
    itemset_orders = F.col("order_count")
    antecedent_orders = F.col("antecedent_orders")
    return (
        lookup(candidate_rules, antecedents, ["antecedent"])
        .filter(
            itemset_orders * min_confidence.denominator
            >= antecedent_orders * min_confidence.numerator
        )
        .transform(lookup, consequents, ["consequent"])
        .select(
            "antecedent",
            "consequent",
            "order_count",
            "support",
            (itemset_orders / antecedent_orders).alias("confidence"),
            (itemset_orders / antecedent_orders / F.col("consequent_support")).alias(
                "lift"
            ),
        )
    )
