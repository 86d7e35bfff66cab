"""Find substitute items from basket co-occurrence.

Substitutes are bought with the same partner items but rarely with each other. Each item is
represented by a vector of its log lift with each strong partner, and items are compared by cosine
similarity. Both lift and low co-occurrence are measured against the number of baskets two items
would share by chance, given the sizes of the baskets each appears in.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.functions.text import basket_item
from basketworks.learning.outcome import ModelResult, build_and_log_result
from basketworks.operators.baskets import to_directed_pairs, pair_counts, shared_baskets
from basketworks.operators.itemsets import count_baskets
from basketworks.operators.joins import grid_join, lookup
from basketworks.operators.ranking import top_n_per_group
from basketworks.operators.sales import Sales
from basketworks.sources.scratch import materialize

# Minimum shared baskets, support and lift for a strong partner. The support threshold bounds the
# number of pairs, and so the cost of comparing vectors, regardless of the number of baskets.
MIN_SHARED_ORDERS = 3
MIN_SUPPORT = Fraction(1, 10_000)
MIN_PARTNER_LIFT = 2.0
# Smoothing term added to the expected basket count to dampen the lift of rare items.
CHANCE_ALLOWANCE = 0.1
# Minimum number of shared strong partners and minimum cosine similarity for substitutes.
MIN_SHARED_PARTNERS = 2
MIN_SIMILARITY = 0.2


def _find_similar_items(pairs: DataFrame) -> DataFrame:
    """Return (item, substitute, similarity, shared_partners) for item pairs that share a partner."""
    weights = pairs.select("item", "partner", F.log("lift").alias("weight"))
    norms = weights.groupBy("item").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    vectors = materialize(
        lookup(weights, norms, ["item"]).selectExpr(
            "partner", "item", "weight / length AS weight"
        )
    )
    return (
        grid_join(
            vectors,
            vectors.toDF("partner", "substitute", "other_weight"),
            ["partner"],
            sized_by=vectors,
        )
        .filter("item != substitute")
        .groupBy("item", "substitute")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("other_weight")), 9).alias(
                "similarity"
            ),
            F.count("*").alias("shared_partners"),
        )
    )


def _compute_exposures(items: DataFrame) -> DataFrame:
    """Compute each item's ``exposure`` per basket size class, scaled so that the dot product of two
    items' exposures is the number of baskets they would share by chance.

    A basket of k items has k * (k - 1) ordered pairs of positions. Within a size class, items are
    assumed to fill positions at random while keeping their observed counts. Items that only appear
    in wholesale orders are thus expected to co-occur often, which is not evidence of association.
    """
    sizes = items.groupBy("order_id").agg(F.count("*").cast("double").alias("size"))
    sizes = sizes.withColumn("size_class", F.floor(F.log2("size")))
    scale = F.sqrt(F.sum(F.col("size") * (F.col("size") - 1))) / F.sum("size")
    item_counts = (
        lookup(items, sizes, ["order_id"], "left").groupBy("item", "size_class").count()
    )
    scaled = lookup(
        item_counts,
        sizes.groupBy("size_class").agg(scale.alias("scale")),
        ["size_class"],
        "left",
    )
    entries = F.collect_list(F.struct("size_class", F.col("count") * F.col("scale")))
    return scaled.groupBy("item").agg(
        F.map_from_entries(F.sort_array(entries)).alias("exposure")
    )


def _with_expected_baskets(pairs: DataFrame, exposures: DataFrame) -> DataFrame:
    """Add ``expected_baskets``, the number of baskets each (item, partner) pair would share by chance."""
    joined = lookup(
        lookup(pairs, exposures, ["item"], "left"),
        exposures.toDF("partner", "other"),
        ["partner"],
        "left",
    )
    by_class = F.map_values(
        F.map_zip_with("exposure", "other", lambda _, left, right: left * right)
    )
    expected = F.aggregate(
        F.array_compact(by_class), F.lit(0.0), lambda acc, x: acc + x
    )
    return joined.withColumn("expected_baskets", F.round(expected, 9)).drop(
        "exposure", "other"
    )


def find_substitute_pairs(items: DataFrame, top_n: int = 5) -> DataFrame:
    """For each item, return up to ``top_n`` similar items that co-occur with it less than expected by chance."""
    threshold = max(MIN_SHARED_ORDERS, math.ceil(count_baskets(items) * MIN_SUPPORT))
    exposures = materialize(_compute_exposures(items))
    pairs = _with_expected_baskets(
        to_directed_pairs(pair_counts(items, min_orders=threshold)), exposures
    )
    with_lift = pairs.withColumn(
        "lift",
        F.col("pair_order_count") / (F.col("expected_baskets") + CHANCE_ALLOWANCE),
    )
    similar = _find_similar_items(
        materialize(with_lift.filter(F.col("lift") >= MIN_PARTNER_LIFT))
    ).filter(
        (F.col("shared_partners") >= MIN_SHARED_PARTNERS)
        & (F.col("similarity") >= MIN_SIMILARITY)
    )
    candidates = materialize(
        _with_expected_baskets(
            similar.withColumnRenamed("substitute", "partner"), exposures
        )
    )
    substitutes = shared_baskets(items, candidates, "shared_baskets").filter(
        "shared_baskets < expected_baskets"
    )
    ranked = top_n_per_group(
        substitutes,
        ["item"],
        [F.desc("similarity"), "partner"],
        top_n,
        "substitute_rank",
    )
    metric_columns = (
        "similarity",
        "shared_partners",
        "shared_baskets",
        "expected_baskets",
    )
    return ranked.selectExpr(
        "item", "substitute_rank", "partner AS substitute", *metric_columns
    )


def find_substitutes(sales: Sales, top_n: int = 5) -> ModelResult:
    """Run ``find_substitute_pairs`` on the sales baskets and evaluate the result.

    Categories are not a model input, so quality is measured as the share of substitutes in the same
    category as their item, with the share for random item pairs as a baseline.
    """
    substitutes = materialize(
        find_substitute_pairs(materialize(sales.basket_items()), top_n)
    )
    products = sales.products().groupBy(
        basket_item(F.col("product_name")).alias("item")
    )
    categories = products.agg(
        F.mode("category_name", deterministic=True).alias("category")
    )
    category_sizes = categories.groupBy("category").agg(
        F.count("*").cast("double").alias("items")
    )
    with_categories = lookup(substitutes, categories, ["item"]).transform(
        lookup, categories.toDF("substitute", "other_category"), ["substitute"]
    )
    share, baseline = with_categories.agg(
        F.avg((F.col("category") == F.col("other_category")).cast("int")),
        category_sizes.agg(F.sum(F.col("items") ** 2) / F.sum("items") ** 2).scalar(),
    ).first()
    return build_and_log_result(
        "item substitutes",
        substitutes,
        same_category_share=share,
        share_by_chance=baseline,
    )
