"""Algorithms on the co-purchase graph, whose nodes are items and whose edges are pairs bought together.

Both algorithms checkpoint their state after every iteration, so query plans stay short and a lost
executor costs at most one iteration.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.functions.numbers import total
from basketworks.operators.baskets import to_directed_pairs, pair_counts, pair_metrics
from basketworks.operators.itemsets import count_baskets
from basketworks.operators.joins import lookup
from basketworks.sources.scratch import IterationState, materialize

MAX_RANK_STEPS = 200


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Apply one large-star and one small-star step to edges from each item to a smaller anchor."""
    min_by_anchor = edges.groupBy(F.col("item").alias("anchor")).agg(
        F.min("anchor").alias("lowest")
    )
    large_star = lookup(edges, min_by_anchor, ["anchor"], "left").selectExpr(
        "item", "coalesce(lowest, anchor) AS anchor", "lowest IS NOT NULL AS moved"
    )
    min_by_item = large_star.groupBy("item").agg(F.min("anchor").alias("lowest"))
    small_star = lookup(large_star, min_by_item, ["item"], "left").selectExpr(
        "if(anchor = lowest, item, anchor) AS item",
        "lowest AS anchor",
        "moved OR anchor != lowest AS moved",
    )
    return small_star.groupBy("item", "anchor").agg(F.some("moved").alias("moved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (item, anchor) for each connected non-anchor item; the anchor is its component's smallest item.

    ``edges`` has the same two columns, and each edge points to a smaller item. The number of iterations
    grows with the logarithm of a component's size, not with its diameter (Kiveris, Lattanzi,
    Mirrokni, Rastogi and Vassilvitskii, SoCC 2014).
    """
    checkpoints = IterationState(edges.sparkSession)
    while True:
        edges, metrics = checkpoints.store(
            _contract_stars(edges), moved=F.count_if("moved")
        )
        edges = edges.drop("moved")
        if not metrics["moved"]:
            return edges


def item_families(
    items: DataFrame,
    min_lift: int = 2,
    min_orders: int = 3,
    min_support: Fraction = Fraction(1, 5000),
) -> DataFrame:
    """Return each item's degree and family: its component of high-lift pairs, labelled by the smallest item."""
    threshold = max(min_orders, math.ceil(count_baskets(items) * min_support))
    high_lift_pairs = pair_metrics(items, threshold).filter(
        F.col("lift_a_to_b") >= min_lift
    )
    pairs = materialize(high_lift_pairs.select("product_a", "product_b"))
    components = connected_components(
        pairs.selectExpr("product_b AS item", "product_a AS anchor")
    )
    members = (
        items.select("item")
        .unionByName(to_directed_pairs(pairs), allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
        .groupBy("item")
        .agg(
            F.coalesce(F.min("anchor"), "item").alias("family"),
            F.count("partner").alias("link_count"),
        )
    )
    family_sizes = members.groupBy("family").agg(F.count("*").alias("family_size"))
    return lookup(members, family_sizes, ["family"]).select(
        "item", "family", "family_size", "link_count"
    )


def _solve_pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the unnormalized PageRank of each (node, weight): rank = 1 + damping * incoming contributions.

    With x = rank / weight this is a symmetric linear system, because the graph is undirected. The conjugate
    gradient method solves it in about half the passes over the edges that power iteration takes. This
    variant needs one global reduction per pass (Chronopoulos and Gear, 1989), collected as observed metrics
    while the state is written. A node's relative error is bounded by the maximum residual.
    """
    residual = F.col("residual")
    scaled_residual = F.col("residual") / F.col("weight")
    state = nodes.selectExpr(
        "node", "weight", "0D AS x", "1D AS residual", "0D AS direction", "0D AS effect"
    )
    state_aggs = [F.sum(name).alias(name) for name in state.columns[1:]]
    alpha, prev_norm_sq = 1.0, math.inf
    checkpoints = IterationState(nodes.sparkSession)
    for _ in range(MAX_RANK_STEPS):
        contributions = state.select(
            F.col("node").alias("partner"), scaled_residual.alias("share")
        )
        messages = lookup(edges, contributions, ["partner"], "left").selectExpr(
            "node", "strength * share AS inflow"
        )
        aggregated_state = (
            messages.unionByName(state, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *state_aggs,
                (F.sum(residual) - damping * F.sum("inflow")).alias("response"),
            )
        )
        state, metrics = checkpoints.store(
            aggregated_state,
            size=F.sum(scaled_residual * residual),
            curvature=F.sum(scaled_residual * F.col("response")),
            error=F.max(F.abs(residual)),
        )
        if not metrics["rows"] or metrics["error"] <= tolerance:
            return state.selectExpr("node", "x * weight AS rank")

        beta = metrics["size"] / prev_norm_sq
        alpha = metrics["size"] / (
            metrics["curvature"] - beta * metrics["size"] / alpha
        )
        prev_norm_sq = metrics["size"]
        direction = scaled_residual + beta * F.col("direction")
        direction_matvec = F.col("response") + beta * F.col("effect")
        state = state.select(
            "node",
            "weight",
            (F.col("x") + alpha * direction).alias("x"),
            (residual - alpha * direction_matvec).alias("residual"),
            direction.alias("direction"),
            direction_matvec.alias("effect"),
        )
    raise ArithmeticError(
        f"the ranks did not come within {tolerance} in {MAX_RANK_STEPS} steps"
    )


def item_centrality(
    items: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each item's partner_count and PageRank score, with edges weighted by co-occurrence count.

    Isolated items distribute their score uniformly over all items, as random jumps do. That only
    rescales the solution, so they are excluded from the iteration and the ranks are normalized to sum to 1.
    """
    node_ids = materialize(
        items.select("item")
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    encoded_items = materialize(
        lookup(items, node_ids, ["item"]).selectExpr("order_id", "node AS item")
    )
    edges = materialize(
        to_directed_pairs(pair_counts(encoded_items)).toDF(
            "node", "partner", "strength"
        )
    )
    nodes = materialize(
        edges.groupBy("node").agg(
            F.sum("strength").alias("weight"), F.count("*").alias("partner_count")
        )
    )
    ranks = (
        node_ids.join(nodes, "node", "left")
        .join(_solve_pagerank(nodes, edges, damping, tolerance), "node", "left")
        .fillna({"partner_count": 0, "rank": 1.0})
    )
    score = F.col("rank") / ranks.agg(total("rank")).scalar()
    return ranks.select("item", "partner_count", score.alias("score"))
