"""Recommend new items to each customer based on their purchase history.

The model is item-based (Deshpande and Karypis, TOIS 2004). An item's score for a customer is the
summed confidence of the association rules from the customer's purchased items to that item, plus
a small popularity term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketworks.functions.numbers import total
from basketworks.learning.outcome import ModelResult, in_last_days, build_and_log_result
from basketworks.operators.baskets import to_directed_pairs, item_counts, pair_counts
from basketworks.operators.joins import lookup, union_with_label
from basketworks.operators.ranking import add_row_numbers, top_n_per_group
from basketworks.operators.sales import Sales
from basketworks.sources.scratch import materialize

# Minimum support count and confidence for a rule. Weaker rules are mostly noise.
MIN_SHARED_ORDERS = 2
MIN_CONFIDENCE = 0.03
# Added to the confidence denominator to shrink the confidence of rules for rare items.
SHRINKAGE = 20
# Weight of the popularity term. The most popular item gets the full amount.
POPULARITY_WEIGHT = 0.05

_STRETCH_PLACES = 1024
# Approximate cap on purchases per task, since each one explodes into dozens of candidates.
_PURCHASES_PER_TASK = 50_000
_PURCHASE = ["customer_email", "item"]


def _mine_rules(items: DataFrame) -> DataFrame:
    directed_pairs = to_directed_pairs(pair_counts(items, min_orders=MIN_SHARED_ORDERS))
    confidence = F.col("pair_order_count") / (F.col("order_count") + SHRINKAGE)
    rules = lookup(directed_pairs, item_counts(items), ["item"]).select(
        "item", "partner", confidence.alias("confidence")
    )
    return rules.filter(F.col("confidence") >= MIN_CONFIDENCE)


def _rank_by_popularity(bought: DataFrame) -> DataFrame:
    """Rank items by customer count and compute popularity as that count divided by the maximum."""
    ranked_items = add_row_numbers(
        bought.groupBy("item").count(), [F.desc("count"), "item"], "place"
    )
    max_count = ranked_items.agg(F.max("count")).scalar()
    return ranked_items.select(
        "item", "place", (F.col("count") / max_count).alias("popularity")
    )


def _num_partitions(bought: DataFrame) -> int:
    """Return an explicit partition count, so AQE doesn't coalesce partitions that only appear small."""
    shuffle_partitions = int(
        bought.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, bought.count() // _PURCHASES_PER_TASK)


def _rank_bucket_start() -> Column:
    """Return the first rank of the bucket containing the popularity rank in ``place``."""
    rank = F.col("place")
    return (rank - (rank - 1) % _STRETCH_PLACES).alias("stretch")


def _popular_candidates(bought: DataFrame, count: int) -> DataFrame:
    """Return the top n + ``count`` popularity ranks for a customer with n items, so at least ``count`` are new."""
    rank_limits = bought.groupBy("customer_email").agg(
        (F.count("*") + count).alias("last")
    )
    buckets = rank_limits.withColumn(
        "stretch", F.explode(F.sequence(F.lit(1), "last", F.lit(_STRETCH_PLACES)))
    )
    ranks = F.sequence(
        "stretch", F.least(F.col("stretch") + _STRETCH_PLACES - 1, "last")
    )
    return buckets.select("customer_email", "stretch", ranks.alias("places"))


def _rule_candidates(
    bought: DataFrame, rules: DataFrame, popular: DataFrame
) -> DataFrame:
    """Return the popularity ranks and confidences of each purchased item's rule consequents, by rank bucket."""
    ranked_rules = lookup(
        rules, popular.selectExpr("item AS partner", "place"), ["partner"]
    )
    bucketed_rules = ranked_rules.groupBy("item", _rank_bucket_start()).agg(
        F.collect_list(F.struct("place", "confidence")).alias("rules")
    )
    bucketed_rules = bucketed_rules.selectExpr(
        "item", "stretch", "rules.place AS places", "rules.confidence AS confidences"
    )
    return lookup(bought, bucketed_rules, ["item"]).drop("item")


def _recommend(
    bought: DataFrame, rules: DataFrame, popular: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top unpurchased items. Of items without a rule, only the most popular can qualify.

    Candidates are shuffled as arrays of their ranks in ``popular`` and exploded just before aggregation.
    A shared account may have bought nearly every item, so ranks are bucketed to limit skew.
    """
    ranked_purchases = lookup(bought, popular, ["item"])
    sources = {
        "bought": ranked_purchases.select(
            "customer_email", _rank_bucket_start(), F.array("place").alias("places")
        ),
        "popular": _popular_candidates(bought, count),
        "rule": _rule_candidates(bought, rules, popular),
    }
    confidence = total(F.get("confidences", F.col("position"))).alias("confidence")
    candidates = (
        union_with_label(sources, "kind")
        .repartition(_num_partitions(bought), "customer_email", "stretch")
        .select("*", F.posexplode("places").alias("position", "place"))
        .groupBy("customer_email", "stretch", "place")
        .agg(confidence, F.some(F.col("kind") == "bought").alias("bought"))
        .filter("NOT bought")
    )
    score = F.col("confidence") + POPULARITY_WEIGHT * F.col("popularity")
    scored_df = lookup(candidates, popular, ["place"]).select(
        *_PURCHASE, score.alias("score")
    )
    recommendations = top_n_per_group(
        scored_df, ["customer_email"], [F.desc("score"), "item"], count, "item_rank"
    )
    return recommendations.select("customer_email", "item_rank", "item", "score")


def _compute_hit_rates(
    later: DataFrame,
    bought: DataFrame,
    recommendations: DataFrame,
    popular: DataFrame,
    count: int,
) -> dict:
    """Compute model and baseline hit rates for customers with recommendations and a new holdout purchase.

    The baseline recommends an item if its popularity rank, skipping purchased items, is within ``count``.
    Each source has at most one row per customer and item, so rows per customer are bounded by the catalogue size.
    """
    sources = {
        "later": later.select(*_PURCHASE).distinct(),
        "bought": bought,
        "offered": recommendations.select(*_PURCHASE),
    }
    running_purchase_count = F.count_if("bought").over(
        Window.partitionBy("customer_email").orderBy("place")
    )
    customer_hits = (
        lookup(union_with_label(sources, "kind"), popular, ["item"], "left")
        .repartition(_num_partitions(bought), "customer_email")
        .groupBy("customer_email", "place")
        .agg(*(F.some(F.col("kind") == source).alias(source) for source in sources))
        .withColumns(
            {
                "new": F.col("later") & ~F.col("bought"),
                "in_baseline": F.col("place") - running_purchase_count <= count,
            }
        )
        .groupBy("customer_email")
        .agg(
            (F.some("new") & F.some("offered")).alias("testable"),
            F.some(F.col("new") & F.col("offered")).alias("hit"),
            F.some(F.col("new") & F.col("in_baseline")).alias("baseline_hit"),
        )
    )
    hit_counts = customer_hits.filter("testable").agg(
        F.count("*"), F.count_if("hit"), F.count_if("baseline_hit")
    )
    testable_count, hits, baseline_hits = hit_counts.first()
    rates = (
        {
            "hit_rate": hits / testable_count,
            "baseline_hit_rate": baseline_hits / testable_count,
        }
        if testable_count
        else {}
    )
    return {"testable_customers": testable_count, **rates}


def recommend_items(
    sales: Sales, count: int = 10, holdout_days: int = 90
) -> ModelResult:
    """Recommend the top ``count`` unpurchased items per customer, training on all but the last ``holdout_days``.

    A customer is testable if they bought a new item in the holdout period, and counts as a hit if such
    an item was recommended. The metrics compare the hit rate with a popularity baseline.
    """
    is_holdout = in_last_days(sales.orders(), holdout_days)
    items = materialize(sales.basket_items("customer_email", "order_date")).filter(
        "customer_email IS NOT NULL"
    )
    train_df = items.filter(~is_holdout)
    # Sort by item so that adjacent rows join to the same rules, which improves compression.
    bought = materialize(
        train_df.select(*_PURCHASE).distinct().sortWithinPartitions("item")
    )
    popular = materialize(_rank_by_popularity(bought))
    recommendations = materialize(
        _recommend(bought, materialize(_mine_rules(train_df)), popular, count)
    )
    return build_and_log_result(
        "item recommendations",
        recommendations,
        **_compute_hit_rates(
            items.filter(is_holdout), bought, recommendations, popular, count
        ),
    )
