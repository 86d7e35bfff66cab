"""Incremental maintenance of item pair counts as baskets change.

A ledger is a snapshot containing the baskets, range-partitioned by order ID, and three running totals.
Basket changes are applied to the totals as +1 and -1 deltas, avoiding a full recount.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.concurrency import run_concurrently
from basketworks.functions.numbers import total
from basketworks.operators.baskets import PAIR, metrics_from_counts
from basketworks.operators.joins import grid_join, lookup
from basketworks.operators.sales import Sales
from basketworks.sources.ranges import OrderRanges
from basketworks.sources.running import running_totals_table
from basketworks.sources.scratch import materialize, scratch_scope
from basketworks.sources.snapshots import Snapshot, StoredTable

BASKETS = "baskets"
ITEM_COUNTS = running_totals_table(
    "item_counts", "item string, order_count bigint", ["item"]
)
PAIR_COUNTS = running_totals_table(
    "pair_counts", "product_a string, product_b string, pair_order_count bigint", PAIR
)
BASKET_TOTAL = running_totals_table("basket_total", "total_orders bigint", [])


def _compute_item_transitions(
    baskets: DataFrame, updates_df: DataFrame, keep_held: bool
) -> DataFrame:
    """Return before and after basket membership flags (1 or 0) for each item of the incoming orders.

    A row with a null item marks its order as updated without adding an item.
    """
    existing_df = lookup(
        baskets, updates_df.select("order_id").distinct(), ["order_id"], "left_semi"
    )
    existing_df = existing_df.withColumn("held", F.lit(1))
    incoming_df = updates_df.filter("item IS NOT NULL").withColumn("offered", F.lit(1))
    before_flag = total("held")
    incoming_flag = F.coalesce(F.max("offered"), F.lit(0))
    after_flag = F.greatest(before_flag, incoming_flag) if keep_held else incoming_flag
    return (
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("order_id", "item")
        .agg(
            before_flag.cast("int").alias("before"),
            after_flag.cast("int").alias("after"),
        )
        .filter("before + after > 0")
    )


def _compute_pair_deltas(transitions_df: DataFrame) -> DataFrame:
    """Return a +1 or -1 delta for each pair a basket gains or loses, skipping pairs of unchanged items."""
    other_items_df = transitions_df.toDF(
        "order_id", "other", "other_before", "other_after"
    )
    return (
        grid_join(
            transitions_df.filter("before != after"), other_items_df, ["order_id"]
        )
        .filter("other_before = other_after OR item < other")
        .selectExpr(
            "least(item, other) AS product_a",
            "greatest(item, other) AS product_b",
            "after * other_after - before * other_before AS pair_order_count",
        )
    )


def _stage_baskets(baskets: OrderRanges, changed: DataFrame) -> StoredTable:
    unchanged_df = baskets.read().join(changed, ["order_id", "item"], "left_anti")
    return (
        baskets.stage(
            unchanged_df.union(changed.filter("after = 1").select("order_id", "item"))
        )
        + baskets.untouched
    )


def _stage_ledger_updates(
    ledger: Snapshot, updates_df: DataFrame, keep_held: bool
) -> Mapping[str, StoredTable]:
    with scratch_scope(ledger.spark):
        updates_df = materialize(updates_df)
        baskets = OrderRanges.around(
            updates_df, ledger, BASKETS, "order_id bigint, item string"
        )
        transitions_df = materialize(
            _compute_item_transitions(baskets.read(), updates_df, keep_held)
        )
        changed_df = transitions_df.filter("before != after")
        basket_count_delta = (F.max("after") - F.max("before")).alias("total_orders")
        deltas = {
            ITEM_COUNTS: changed_df.selectExpr("item", "after - before AS order_count"),
            PAIR_COUNTS: _compute_pair_deltas(transitions_df),
            BASKET_TOTAL: transitions_df.groupBy("order_id")
            .agg(basket_count_delta)
            .drop("order_id"),
        }
        jobs = {
            table.name: partial(table.stage, ledger, delta_df)
            for table, delta_df in deltas.items()
        }
        jobs[BASKETS] = partial(_stage_baskets, baskets, changed_df)
        return run_concurrently(ledger.spark, jobs, lambda name: jobs[name]())


def stage_added_items(ledger: Snapshot, items: DataFrame) -> Mapping[str, StoredTable]:
    """Add (order_id, item) rows to their baskets and return the staged ledger tables, ready to publish."""
    return _stage_ledger_updates(ledger, items, keep_held=True)


def apply_delivery(ledger: Snapshot, sales: Sales) -> Snapshot:
    """Upsert the basket of every order in a delivery, deleting baskets that no longer have items.

    Only deltas are applied, so the operation is idempotent.
    """
    updates_df = sales.basket_items().unionByName(
        sales.orders().select("order_id"), allowMissingColumns=True
    )
    return ledger.publish(_stage_ledger_updates(ledger, updates_df, keep_held=False))


def get_current_metrics(ledger: Snapshot) -> DataFrame:
    """Return support, confidence and lift for the item pairs in the ledger's current baskets."""
    basket_count = BASKET_TOTAL.unmerged(ledger).agg(total("total_orders")).scalar()
    return metrics_from_counts(
        PAIR_COUNTS.read(ledger), ITEM_COUNTS.read(ledger), basket_count
    )
